"""Delivery batches published as a whole, and published again under another failure policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bouncer.operators.flight import FAILED, KEPT
from bouncer.operators.routing import Policy, route
from bouncer.plans import delivery
from bouncer.plans.daily import stored_day_ends, with_run_date
from bouncer.plans.jobs import JobSinks, booking_records, output_limit, write_batch
from bouncer.plans.workspace import run_folder
from bouncer.sources.envelopes import POSITION
from bouncer.sources.publication import Publication


def publish_days(publication: Publication, records: DataFrame, days: DataFrame, policy: Policy, max_bytes: int) -> None:
    """Run the delivery job over ``records`` (with run_date) and publish each of ``days`` (run_date) as a batch.

    All days are written in one pass and published together."""
    attempt = publication.attempt()
    routed = route(delivery.classify(records, max_bytes), policy)
    write_batch(routed.withColumn("batch", F.col("run_date").cast("string")), None, policy, JobSinks.of(attempt))
    publication.publish(attempt, days.select(F.col("run_date").cast("string").alias("batch")))


def published_records(publication: Publication, spark: SparkSession) -> DataFrame:
    """What a reader of the outputs and dead letters finds: one row per published record.

    A kept record's key is the new key. Dead letters keep their source key, so theirs comes from the outcome log, which is published with them."""
    kept = F.col("topic") == F.lit(delivery.OUTPUT_TOPIC)
    records = publication.read(spark).select(
        F.col("batch").cast("date").alias("run_date"),
        *[F.col(f"source_{c}").alias(f"_{c}") for c in POSITION],
        F.when(kept, F.lit(KEPT)).otherwise(F.lit(FAILED)).alias("outcome"),
        F.when(~kept, F.col("topic")).alias("dlq_topic"),
        F.when(~kept, F.col("partition")).alias("dlq_partition"),
        F.when(kept, F.col("key").cast("string")).alias("out_key"),
    )
    records = records.withColumnsRenamed({f"_{c}": c for c in POSITION})
    failed = F.col("outcome") == F.lit(FAILED)
    keys = publication.read_outcomes(spark).where(failed).select(*POSITION, "out_key")
    dead = records.where(failed).drop("out_key").join(keys, POSITION, "left")
    columns = ["run_date", *POSITION, "outcome", "out_key", "dlq_topic", "dlq_partition"]
    return records.where(~failed).select(*columns).unionByName(dead.select(*columns))


def republish_delivery_batches(spark: SparkSession, folder: str, since: str = "2026-03-09") -> DataFrame:
    """Publish each day's batch with the routing rules, then those from ``since`` on again with one fixed dead-letter topic."""
    root = run_folder(spark, "republish-delivery-batches")
    publication = Publication(f"{root}/published", delivery.RESULT_SCHEMA)
    records, limit = booking_records(spark, folder), output_limit(spark, folder)
    ends = stored_day_ends(records, f"{root}/day-ends")
    dated, days = with_run_date(records, ends), ends.select("run_date").distinct()
    publish_days(publication, dated, days, delivery.delivery_rules(), limit)
    again = F.col("run_date") >= F.lit(since).cast("date")
    publish_days(publication, dated.where(again), days.where(again), delivery.fixed_topic(), limit)
    return published_records(publication, spark)
