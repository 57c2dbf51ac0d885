"""The delivery job for consumers that need the records of a key in order.

If a record fails and later ones with its key are written, a replay of the
failure puts an old record behind newer ones. Here a failure holds its key back:
later records of the same partition and source key go to the failure's
dead-letter destination too, so a replay can send them all in their order.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bouncer.operators.flight import ERROR_TYPE, FAILED
from bouncer.operators.records import output_records
from bouncer.operators.routing import Policy, route
from bouncer.plans import delivery
from bouncer.plans.jobs import JobSinks, booking_records, distinct_for_writes, output_limit, write_failures
from bouncer.plans.workspace import run_folder
from bouncer.sources.sinks import OutcomeLog

HELD = "held"
# The error class that dead letters of held records carry.
HELD_BACK = "HELD_BACK"
KEY = ["topic", "partition", "key"]


def hold_back(routed: DataFrame, failures: DataFrame) -> DataFrame:
    """Fail the records that follow a failure of their key; ``held_by`` is that failure's offset, NULL on all others.

    ``failures`` has one row for each partition and key with a failure: its
    first one, as offset, dlq_topic and dlq_partition in the struct ``first``.
    Keys compare as bytes, and a NULL key neither holds nor is held."""
    joined = routed.join(failures, KEY, "left")
    held = F.coalesce(F.col("offset") > F.col("first.offset"), F.lit(False))
    message = F.concat(F.lit("Held back behind offset "), F.col("first.offset").cast("string"))
    fields = {"phase": None, "stage": None, "class": HELD_BACK}
    error = F.struct(*[F.lit(v).cast("string").alias(k) for k, v in fields.items()], message.alias("message")).cast(ERROR_TYPE)
    changed = {
        "held_by": F.when(held, F.col("first.offset")),
        "outcome": F.when(held, F.lit(FAILED)).otherwise(F.col("outcome")),
        "error": F.when(held, error).otherwise(F.col("error")),
        "out_key": F.when(~held, F.col("out_key")),
        "out_value": F.when(~held, F.col("out_value")),
        "dlq_topic": F.when(held, F.col("first.dlq_topic")).otherwise(F.col("dlq_topic")),
        "dlq_partition": F.when(held, F.col("first.dlq_partition")).otherwise(F.col("dlq_partition")),
    }
    return joined.withColumns(changed).drop("first")


def run_in_key_order(records: DataFrame, policy: Policy, max_bytes: int, sinks: JobSinks, work_root: str, batch_id="0") -> None:
    """Run the delivery job over ``records`` as one batch, holding back keys behind their first failure."""
    routed = route(delivery.classify(records, max_bytes), policy)
    first = F.min_by(F.struct("offset", "dlq_topic", "dlq_partition"), "offset").alias("first")
    failures = routed.where((F.col("outcome") == F.lit(FAILED)) & F.col("key").isNotNull()).groupBy(*KEY).agg(first)
    path = f"{work_root}/first-failures/batch={batch_id}"
    failures.write.mode("overwrite").parquet(path)
    ordered = hold_back(routed, records.sparkSession.read.parquet(path))
    batch = distinct_for_writes(ordered, ["held_by"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_failures(batch, batch_id, policy, sinks)
        sinks.topics.write(output_records(batch, sinks.output_topic), batch_id, distinct=False)
        held = F.col("held_by").isNotNull()
        told = batch.withColumns({"outcome": F.when(held, F.lit(HELD)).otherwise(F.col("outcome")), "error": F.when(~held, F.col("error"))})
        sinks.outcomes.write(delivery.result_columns(told, ["held_by"]), batch_id)
    finally:
        batch.unpersist()


def order_preserving_delivery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the delivery job so that a failure holds back later records of its key; return each record's outcome."""
    root = run_folder(spark, "order-preserving-delivery-job")
    sinks = JobSinks.under(root)
    sinks.outcomes = OutcomeLog(f"{root}/outcomes", f"{delivery.RESULT_SCHEMA}, held_by bigint")
    run_in_key_order(booking_records(spark, folder), delivery.delivery_rules(), output_limit(spark, folder), sinks, root)
    return sinks.outcomes.read(spark).select(*delivery.RESULT_COLUMNS, "held_by")
