"""Record sinks: where outputs, dead letters and run logs are written.

File sinks lay records out as ``<root>/topic=<destination>/batch=<id>/`` and
write with dynamic partition overwrite, so writing a batch id again replaces
that batch's files instead of adding to them: a replayed micro-batch or a
rerun of a batch job leaves the destination unchanged. Rows are made
distinct before the write, so a record landed twice is written once.

The Kafka sink is a thin adapter over Spark's Kafka writer (it needs the
connector on the classpath): the ``topic`` and ``partition`` columns name the
destination of each row, so one write serves many topics.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bouncer.operators.records import RECORD_COLUMNS, batch_column

# Schema of a record folder as read back: the record columns, the topic and
# batch folders as columns.
RECORD_READ_SCHEMA = (
    "partition int, key binary, value binary, headers array<struct<key:string,value:binary>>, "
    "timestamp timestamp, source_topic string, source_partition int, source_offset bigint, "
    "error_phase string, error_stage string, error_class string, error_message string, "
    "topic string, batch string"
)


def _batch_col(batch_id) -> F.Column:
    return F.lit(str(batch_id))


@dataclass
class FileRecordSink:
    """Parquet folder of records, one sub-folder per destination topic."""

    root: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, records: DataFrame, batch_id, distinct: bool = True, rebalance: bool = False) -> None:
        """Write ``records`` as batch ``batch_id``; ``distinct=False`` when the
        caller has already removed repeated records. With ``batch_id`` None
        their column ``batch`` names each record's batch.

        ``rebalance`` suits a small share of the rows spread over several
        topics (dead letters): without it every write task leaves a small file
        per topic; with it adaptive execution regroups the rows by topic into
        files of the advisory partition size, splitting a topic that holds
        most of them. It also suits records of several batches, which are
        regrouped by batch as well."""
        out = records.select(*RECORD_COLUMNS, *batch_column(records))
        if distinct:
            out = out.distinct()
        if batch_id is not None:
            out = out.withColumn("batch", _batch_col(batch_id))
        if rebalance:
            out = out.hint("rebalance", "topic", *(["batch"] if batch_id is None else []))
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        for k, v in self.options.items():
            writer = writer.option(k, v)
        writer.partitionBy("topic", "batch").parquet(self.root)

    def read(self, spark: SparkSession) -> DataFrame:
        """Everything written, with its topic and batch (empty when nothing was)."""
        return spark.read.schema(RECORD_READ_SCHEMA).parquet(self.root)

    def read_topic(self, spark: SparkSession, topic: str) -> DataFrame:
        """One topic's records; the filter on the folder column prunes the others."""
        return self.read(spark).where(F.col("topic") == F.lit(topic))


@dataclass
class KafkaRecordSink:
    """Records to Kafka; each row's ``topic``/``partition`` columns pick the destination."""

    bootstrap: str
    options: Mapping[str, str] = field(default_factory=dict)

    @staticmethod
    def frame(records: DataFrame) -> DataFrame:
        """The rows as Spark's Kafka writer reads them, in source order within
        each task. A NULL partition lets the producer choose."""
        out = records.sortWithinPartitions("source_topic", "source_partition", "source_offset")
        return out.select("topic", "partition", "key", "value", "headers")

    def write(self, records: DataFrame, batch_id, distinct: bool = True, rebalance: bool = False) -> None:
        """Send ``records``; ``distinct=False`` when repeated records were
        already removed. ``rebalance`` concerns file layout and is ignored."""
        out = records.select(*RECORD_COLUMNS)
        if distinct:
            out = out.distinct()
        self.send(self.frame(out))

    def send(self, frame: DataFrame) -> None:
        """Write the frame with Spark's Kafka writer."""
        writer = frame.write.format("kafka").option("kafka.bootstrap.servers", self.bootstrap)
        for k, v in self.options.items():
            writer = writer.option(k, v)
        writer.save()


@dataclass
class RawBytesPublisher:
    """Publishes failed records as raw bytes through its own writer and settings.

    It writes the source key, value and headers untouched, with the chosen
    destination, to its own sink (a file sink by default, Kafka when given a
    ``KafkaRecordSink``). It never shares a write with the main output.
    """

    sink: FileRecordSink | KafkaRecordSink

    def __call__(self, failed_records: DataFrame, batch_id) -> None:
        if isinstance(self.sink, FileRecordSink):
            self.sink.write(failed_records, batch_id, distinct=False)
        else:
            self.sink.write(failed_records, batch_id)


@dataclass
class OutcomeLog:
    """Per-batch log of every record's outcome and destination (no payload bytes).

    ``schema`` (DDL, without the batch column) lets an empty log be read back."""

    root: str
    schema: str | None = None

    def write(self, outcomes: DataFrame, batch_id) -> None:
        # Without regrouping, every write task would leave a small file per batch.
        out = outcomes.hint("rebalance", "batch") if batch_id is None else outcomes.withColumn("batch", _batch_col(batch_id))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(self.root)
        )

    def read_batches(self, spark: SparkSession) -> DataFrame:
        """Every logged outcome with its batch id."""
        reader = spark.read
        if self.schema:
            reader = reader.schema(f"{self.schema}, batch string")
        return reader.parquet(self.root)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.read_batches(spark).drop("batch")


@dataclass
class JsonLinesCallback:
    """A recoverer callback that delivers failed records to another system:
    here JSON-lines files, one folder per batch (key and value bytes are
    written as base64 text by the JSON writer).

    Any ``(failed_records, batch_id)`` function can take its place; it runs on
    the driver and launches its own distributed write, so rows stay on the
    executors. Writing a batch id again replaces that batch's folder.
    """

    root: str

    def __call__(self, failed_records: DataFrame, batch_id) -> None:
        out = failed_records.select(
            "source_topic",
            "source_partition",
            "source_offset",
            F.col("topic").alias("dlq_topic"),
            F.col("partition").alias("dlq_partition"),
            "error_phase",
            "error_stage",
            "error_class",
            "error_message",
            "key",
            "value",
        ).distinct()
        out.write.mode("overwrite").json(f"{self.root.rstrip('/')}/batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        schema = (
            "source_topic string, source_partition int, source_offset bigint, dlq_topic string, dlq_partition int, "
            "error_phase string, error_stage string, error_class string, error_message string, "
            "key binary, value binary, batch string"
        )
        return spark.read.schema(schema).json(self.root)
