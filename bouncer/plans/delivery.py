"""The delivery job: booked deliveries from the input topic to the output topic.

Pipeline, per record:

1. decode the JSON value against :data:`DELIVERY_SCHEMA`
   (failures: phase ``deserialization``, class ``DECODE_ERROR``);
2. stage ``select-key-processor``: the new key is ``deliveryId`` followed by
   ``truckId``; a tombstone or a NULL id fails with ``NULL_FIELD``;
3. stage ``filter-tires-processor``: a NULL count fails with ``NULL_FIELD``,
   a negative count fails with ``INVALID_DELIVERY``, counts 0 to 9 are
   dropped and counts of 10 or more are kept;
4. a kept record whose encoded key plus value exceed the output topic's
   ``max_message_bytes`` fails in phase ``production`` (``RECORD_TOO_LARGE``).

Failures then go where the policy says. The presets are the ordered rules
(:func:`delivery_rules`), one fixed topic, a recoverer publishing raw bytes to
``default-dlq-topic`` partition 0, a policy per phase, and fail-stop.

Everything up to routing is a chain of projections: no shuffle, one JSON
parse per row. Landed tables can hold a record twice at one position; since
the copies are equal, their classifications are equal too, and the narrow
classified rows are made distinct, which is far cheaper than shuffling the
raw values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from bouncer.functions.expressions import per_context
from bouncer.functions.json_encode import utf8_bytes
from bouncer.operators import stages
from bouncer.operators.decode import decode_failure, decode_records
from bouncer.operators.flight import KEPT, Fail, settle
from bouncer.operators.records import batch_column, output_value
from bouncer.operators.routing import ErrorTypes, FixedTopic, Recoverer, RoutingRules, Rule, route

# Topic and stage names of the delivery job.
INPUT_TOPIC = "delivery-booked-topic"
OUTPUT_TOPIC = "filtered-delivery-booked-topic"
SELECT_KEY_STAGE = "select-key-processor"
FILTER_TIRES_STAGE = "filter-tires-processor"
DEFAULT_DLQ_TOPIC = "default-dlq-topic"
INVALID_DELIVERY_DLQ_TOPIC = "invalid-delivery-dlq-topic"
NULL_TIRES_DLQ_TOPIC = "null-number-of-tires-dlq-topic"
SELECT_KEY_DLQ_TOPIC = "select-key-processor-dlq-topic"

INVALID_DELIVERY = "INVALID_DELIVERY"
NEGATIVE_TIRES_MESSAGE = "Number of tires cannot be negative"
MIN_TIRES = 10

DELIVERY_SCHEMA = StructType(
    [
        StructField("deliveryId", StringType(), True),
        StructField("truckId", StringType(), True),
        StructField("numberOfTires", IntegerType(), True),
        StructField("destination", StringType(), True),
    ]
)
PAYLOAD_FIELDS = [f.name for f in DELIVERY_SCHEMA.fields]

RESULT_SCHEMA = (
    "topic string, partition int, offset bigint, outcome string, out_key string, error_phase string, "
    "error_stage string, error_class string, dlq_topic string, dlq_partition int"
)

RESULT_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "outcome",
    "out_key",
    "error_phase",
    "error_stage",
    "error_class",
    "dlq_topic",
    "dlq_partition",
]


@per_context
def delivery_steps(max_bytes: int | None) -> tuple[list, Column]:
    """The job's steps in order, and the new key."""
    tires = F.col("payload.numberOfTires")
    key_steps, new_key = stages.select_key(SELECT_KEY_STAGE, ["deliveryId", "truckId"])
    steps = decode_failure() + key_steps
    steps += stages.require_fields(FILTER_TIRES_STAGE, ["numberOfTires"])
    steps += stages.validate(FILTER_TIRES_STAGE, tires >= 0, INVALID_DELIVERY, NEGATIVE_TIRES_MESSAGE)
    steps += stages.keep_where(tires >= MIN_TIRES)
    if max_bytes is not None:
        steps += stages.limit_record_size(
            max_bytes, F.octet_length(utf8_bytes(F.col("out_key"))), F.octet_length(F.col("out_value"))
        )
    return steps, new_key


def classify(records: DataFrame, max_bytes: int | None, output_checks: Sequence[Fail] = ()) -> DataFrame:
    """Every input row with its ``outcome``, ``error``, ``out_key`` and ``out_value``.

    ``max_bytes`` is the output topic's record size limit; None disables the
    production check. ``output_checks`` (see :func:`bouncer.operators.stages.check_output`)
    judge the encoded rows that would be written. One row per input row: duplicates are not removed here.
    ``out_value`` is the encoded output value of rows that would be written.
    """
    decoded = decode_records(records, DELIVERY_SCHEMA)
    steps, new_key, out_value, kept_value = _classify_expressions(max_bytes)
    keyed = decoded.withColumns({"out_key": new_key, "out_value": out_value})
    return settle(keyed, [*steps, *output_checks]).withColumn("out_value", kept_value)


@per_context
def _classify_expressions(max_bytes: int | None) -> tuple:
    steps, new_key = delivery_steps(max_bytes)
    # Only rows that pass every processing step are encoded.
    would_keep = F.col("out_key").isNotNull() & (F.col("payload.numberOfTires") >= MIN_TIRES)
    out_value = F.when(would_keep, output_value(PAYLOAD_FIELDS))
    kept_value = F.when(F.col("outcome") == F.lit(KEPT), F.col("out_value"))
    return steps, new_key, out_value, kept_value


# Ordered routing rules of the delivery job; the first match wins.
@per_context
def delivery_rules(types: ErrorTypes = ErrorTypes()) -> RoutingRules:
    return RoutingRules(
        rules=[
            Rule(F.col("payload").isNotNull() & F.col("payload.numberOfTires").isNull(), NULL_TIRES_DLQ_TOPIC, -1),
            Rule(types.is_a(F.col("error.class"), INVALID_DELIVERY), INVALID_DELIVERY_DLQ_TOPIC, -1),
            Rule(F.col("error.stage").eqNullSafe(F.lit(SELECT_KEY_STAGE)), SELECT_KEY_DLQ_TOPIC, -1),
        ],
        default_topic=DEFAULT_DLQ_TOPIC,
        default_partition=0,
    )


def fixed_topic(name: str = DEFAULT_DLQ_TOPIC) -> FixedTopic:
    return FixedTopic(name)


def recoverer(publish=None) -> Recoverer:
    return Recoverer(DEFAULT_DLQ_TOPIC, 0, publish)


def result_columns(routed: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """The narrow per-record result of a run, and the ``carried`` columns."""
    return routed.select(
        "topic",
        "partition",
        "offset",
        "outcome",
        "out_key",
        F.col("error.phase").alias("error_phase"),
        F.col("error.stage").alias("error_stage"),
        F.col("error.class").alias("error_class"),
        "dlq_topic",
        "dlq_partition",
        *batch_column(routed),
        *carried,
    )


def run_rows(records: DataFrame, policy, max_bytes, extra: list[Column] | None = None) -> DataFrame:
    """One row per distinct position: the result columns and ``extra``.

    ``extra`` are further columns computed from the routed row (for example
    the value's size); they are functions of the row, so the rows stay
    distinct per position.
    """
    routed = route(classify(records, max_bytes), policy)
    base = routed.select(
        "*",
        F.col("error.phase").alias("error_phase"),
        F.col("error.stage").alias("error_stage"),
        F.col("error.class").alias("error_class"),
    )
    cols = [F.col(c) for c in RESULT_COLUMNS] + list(extra or [])
    return base.select(*cols).distinct()


def is_kept() -> Column:
    return F.col("outcome") == F.lit(KEPT)
