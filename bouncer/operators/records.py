"""Records leaving a pipeline: encoded outputs and dead letters.

Both are envelope-shaped rows whose ``topic`` and ``partition`` name the
*destination* (partition NULL: the writer chooses), as Spark's Kafka sink
reads them. The source position travels in ``source_topic``,
``source_partition`` and ``source_offset``.

A dead letter keeps the source record exactly: key and value bytes as read
(NULL stays NULL, invalid UTF-8 is kept) and the source timestamp. Its
headers are the source headers, in order, followed by entries that carry the
error and the source position, so a consumer of the dead-letter topic can
tell why and where it failed and de-duplicate replays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bouncer.functions.headers import append_headers, header_entry
from bouncer.functions.json_encode import encode_json, utf8_bytes
from bouncer.operators.flight import FAILED, KEPT

# Names of the header entries attached to dead letters.
H_SOURCE_TOPIC = "dlq.source.topic"
H_SOURCE_PARTITION = "dlq.source.partition"
H_SOURCE_OFFSET = "dlq.source.offset"
H_PHASE = "dlq.error.phase"
H_STAGE = "dlq.error.stage"
H_CLASS = "dlq.error.class"
H_MESSAGE = "dlq.error.message"

RECORD_COLUMNS = [
    "topic",
    "partition",
    "key",
    "value",
    "headers",
    "timestamp",
    "source_topic",
    "source_partition",
    "source_offset",
    "error_phase",
    "error_stage",
    "error_class",
    "error_message",
]


def batch_column(rows: DataFrame) -> list[str]:
    """The column that names each row's batch, where rows of several batches are written together."""
    return [c for c in rows.columns if c == "batch"]


def error_columns() -> list[Column]:
    return [
        F.col("error.phase").alias("error_phase"),
        F.col("error.stage").alias("error_stage"),
        F.col("error.class").alias("error_class"),
    ]


def dead_letter_headers() -> Column:
    return append_headers(
        F.col("headers"),
        [
            header_entry(H_PHASE, F.col("error.phase")),
            header_entry(H_STAGE, F.col("error.stage")),
            header_entry(H_CLASS, F.col("error.class")),
            header_entry(H_MESSAGE, F.col("error.message")),
            header_entry(H_SOURCE_TOPIC, F.col("topic")),
            header_entry(H_SOURCE_PARTITION, F.col("partition").cast("string")),
            header_entry(H_SOURCE_OFFSET, F.col("offset").cast("string")),
        ],
    )


def dead_letters(routed: DataFrame) -> DataFrame:
    """Dead-letter records for the failed rows of a routed frame."""
    return routed.where(F.col("outcome") == F.lit(FAILED)).select(
        F.col("dlq_topic").alias("topic"),
        F.col("dlq_partition").alias("partition"),
        F.col("key"),
        F.col("value"),
        dead_letter_headers().alias("headers"),
        F.col("timestamp"),
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        *error_columns(),
        F.col("error.message").alias("error_message"),
        *batch_column(routed),
    )


def raw_failures(routed: DataFrame) -> DataFrame:
    """Failed rows as raw records: source key, value and headers untouched."""
    return routed.where(F.col("outcome") == F.lit(FAILED)).select(
        F.col("dlq_topic").alias("topic"),
        F.col("dlq_partition").alias("partition"),
        F.col("key"),
        F.col("value"),
        F.col("headers"),
        F.col("timestamp"),
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        *error_columns(),
        F.col("error.message").alias("error_message"),
        *batch_column(routed),
    )


def output_value(payload_fields: list[str]) -> Column:
    """Encoded output value: the payload's fields, in order, as compact JSON."""
    return encode_json(F.struct(*[F.col("payload").getField(n).alias(n) for n in payload_fields]))


def output_records(routed: DataFrame, output_topic: str) -> DataFrame:
    """Output records for the kept rows: new key, re-encoded value."""
    return routed.where(F.col("outcome") == F.lit(KEPT)).select(
        F.lit(output_topic).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        utf8_bytes(F.col("out_key")).alias("key"),
        F.col("out_value").alias("value"),
        F.col("headers"),
        F.col("timestamp"),
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.lit(None).cast("string").alias("error_phase"),
        F.lit(None).cast("string").alias("error_stage"),
        F.lit(None).cast("string").alias("error_class"),
        F.lit(None).cast("string").alias("error_message"),
        *batch_column(routed),
    )
