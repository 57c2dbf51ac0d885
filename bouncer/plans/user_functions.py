"""The delivery job with user-written Python functions.

:func:`guarded_user_function` runs the re-key and the tire filter as plain
Python functions (in Arrow-batched UDFs) instead of Column expressions. They
behave like code in a record-at-a-time job: ``None + str`` raises, a
negative count raises, and each raise fails only its own record, recorded
with the exception's class and message at the stage that raised it.

:func:`recoverer_callback_custom` hands each batch of failed records to a
user callback that owns their delivery.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bouncer.functions.json_encode import utf8_bytes
from bouncer.operators import stages
from bouncer.operators.decode import decode_failure, decode_records
from bouncer.operators.flight import KEPT, settle
from bouncer.operators.guarded import guard_column, guarded_key, guarded_predicate
from bouncer.operators.records import output_value
from bouncer.operators.routing import Recoverer, route
from bouncer.plans import delivery
from bouncer.plans.delivery import MIN_TIRES, NEGATIVE_TIRES_MESSAGE
from bouncer.plans.jobs import JobSinks, booking_records, output_limit, run_delivery_job, write_batch
from bouncer.plans.workspace import run_folder
from bouncer.sources.envelopes import POSITION
from bouncer.sources.sinks import JsonLinesCallback


class InvalidDelivery(ValueError):
    """Raised by the user predicate for a negative tire count."""


# The user functions below refer only to plain constants, so that they
# pickle small when shipped to executors.


def delivery_key(payload: dict) -> str:
    """User key mapper: delivery id then truck id (raises on a missing one)."""
    return payload["deliveryId"] + payload["truckId"]


def enough_tires(payload: dict) -> bool:
    """User predicate: keep deliveries with at least ten tires (raises on a
    missing or negative count)."""
    tires = payload["numberOfTires"]
    if tires < 0:
        raise InvalidDelivery(NEGATIVE_TIRES_MESSAGE)
    return tires >= MIN_TIRES


class MissingValue(ValueError):
    """Raised by the user functions for a record that lacks a value they need."""


ERROR_CLASSES = {MissingValue: stages.NULL_FIELD, InvalidDelivery: delivery.INVALID_DELIVERY}


def key_of_record(record: dict) -> str:
    """User key mapper over ``key`` and ``payload``: delivery id then truck id."""
    payload = record["payload"]
    if payload is None or payload["deliveryId"] is None or payload["truckId"] is None:
        raise MissingValue("Delivery id or truck id is null")
    return payload["deliveryId"] + payload["truckId"]


def record_has_enough_tires(record: dict) -> bool:
    """User predicate over ``key`` and ``payload``: at least ten tires."""
    tires = record["payload"]["numberOfTires"]
    if tires is None:
        raise MissingValue("Number of tires is null")
    if tires < 0:
        raise InvalidDelivery(NEGATIVE_TIRES_MESSAGE)
    return tires >= MIN_TIRES


def classify_with_functions(
    records: DataFrame,
    key_fn: Callable[[dict], str],
    predicate_fn: Callable[[dict], bool],
    max_bytes: int | None,
    argument: Column | None = None,
    error_classes: Mapping[type, str] | None = None,
) -> DataFrame:
    """The delivery pipeline with a user key mapper and a user predicate.

    Both take ``argument``, a struct (by default the payload). ``error_classes``
    maps the exceptions they throw to error classes."""
    argument = F.col("payload") if argument is None else argument
    classes = {kind.__name__: name for kind, name in (error_classes or {InvalidDelivery: delivery.INVALID_DELIVERY}).items()}
    decoded = decode_records(records, delivery.DELIVERY_SCHEMA)
    key_steps, key_guard, new_key = guarded_key(delivery.SELECT_KEY_STAGE, key_fn, argument, classes)
    # A record whose key mapper threw never reaches the predicate.
    keyed = F.when(F.col(f"{guard_column(delivery.SELECT_KEY_STAGE)}.error_class").isNull(), argument)
    keep_steps, keep_guard = guarded_predicate(delivery.FILTER_TIRES_STAGE, predicate_fn, keyed, classes)
    guarded = decoded.withColumn(guard_column(delivery.SELECT_KEY_STAGE), key_guard).withColumn(
        guard_column(delivery.FILTER_TIRES_STAGE), keep_guard
    )
    keyed = guarded.withColumn("out_key", new_key).withColumn(
        "out_value",
        F.when(F.col(f"{guard_column(delivery.FILTER_TIRES_STAGE)}.result"), output_value(delivery.PAYLOAD_FIELDS)),
    )
    steps = decode_failure() + key_steps + keep_steps
    if max_bytes is not None:
        steps += stages.limit_record_size(
            max_bytes, F.octet_length(utf8_bytes(F.col("out_key"))), F.octet_length(F.col("out_value"))
        )
    settled = settle(keyed, steps)
    return settled.withColumn("out_value", F.when(F.col("outcome") == F.lit(KEPT), F.col("out_value")))


def guarded_user_function(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery job with a throwing user key mapper and predicate; each
    record's outcome and, for failures, the exception recorded."""
    classified = classify_with_functions(booking_records(spark, folder), delivery_key, enough_tires, None)
    return classified.select(
        *POSITION,
        "outcome",
        F.when(F.col("error").isNull() | (F.col("error.stage") != F.lit(delivery.SELECT_KEY_STAGE)), F.col("out_key")).alias("out_key"),
        F.col("error.phase").alias("error_phase"),
        F.col("error.stage").alias("error_stage"),
        F.col("error.class").alias("error_class"),
        F.col("error.message").alias("error_message"),
    ).distinct()


def user_function_delivery_job(
    spark: SparkSession,
    folder: str,
    key_fn: Callable[[dict], str] = key_of_record,
    predicate_fn: Callable[[dict], bool] = record_has_enough_tires,
    error_classes: Mapping[type, str] = ERROR_CLASSES,
) -> DataFrame:
    """Run the delivery job with a user key mapper and predicate over each
    record's key and payload; thrown errors are routed by their type."""
    record = F.when(F.col("decode_status") != F.lit("failed"), F.struct("key", "payload"))
    records, limit = booking_records(spark, folder), output_limit(spark, folder)
    classified = classify_with_functions(records, key_fn, predicate_fn, limit, record, error_classes)
    rules, sinks = delivery.delivery_rules(), JobSinks.under(run_folder(spark, "user-function-delivery-job"))
    write_batch(route(classified, rules), "0", rules, sinks)
    return sinks.outcomes.read(spark).select(*delivery.RESULT_COLUMNS)


def recoverer_callback_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Run the delivery job handing each batch of failures to a user callback
    (JSON lines for another system); return what the callback delivered."""
    root = run_folder(spark, "recoverer-callback-custom")
    callback = JsonLinesCallback(f"{root}/delivered")
    policy = Recoverer(delivery.DEFAULT_DLQ_TOPIC, 0, callback)
    run_delivery_job(booking_records(spark, folder), policy, output_limit(spark, folder), JobSinks.under(root))
    return callback.read(spark).select(
        F.col("source_topic").alias("topic"),
        F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"),
        "dlq_topic",
        "dlq_partition",
        "error_phase",
        "error_stage",
        "error_class",
        "key",
        "value",
    )
