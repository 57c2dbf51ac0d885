"""Retrying landed dead letters whose error was transient.

A retry replays the dead letter's source record through the delivery job. Waits
between attempts double. Dead letters that a retry can't help, because their
error isn't transient or too many attempts failed, are parked for a person to look at.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bouncer.functions.headers import header_text
from bouncer.operators.flight import DROPPED, KEPT
from bouncer.operators.records import H_CLASS
from bouncer.operators.routing import ErrorTypes
from bouncer.plans import delivery
from bouncer.plans.dead_letters import as_source_records, first_dead_letters, identity, landed, with_context
from bouncer.plans.jobs import JobSinks, output_limit, run_delivery_job
from bouncer.plans.offsets import utc_timestamp
from bouncer.plans.workspace import run_folder
from bouncer.sources.envelopes import POSITION, read_table

TRANSIENT = "TRANSIENT"
ERROR_TYPES = ErrorTypes((("TIMEOUT", TRANSIENT), ("ILLEGAL_STATE", TRANSIENT)))
RETRY, WAIT, PARK = "retry", "wait", "park"
SOURCE = [f"_{c}" for c in POSITION]


def attempts_so_far(letters: DataFrame, replays: DataFrame) -> DataFrame:
    """Per source record that was replayed, through any of its dead letters: attempts, last_attempt and settled."""
    known = with_context(letters.select(*POSITION, "headers")).select(*POSITION, *identity()).distinct()
    done = F.bool_or(F.coalesce(F.col("outcome").isin(KEPT, DROPPED), F.lit(False)))
    runs = replays.join(known, POSITION).groupBy(*SOURCE, "run_id").agg(F.max("replay_ts").alias("last"), done.alias("done"))
    return runs.groupBy(*SOURCE).agg(
        F.count("*").alias("attempts"), F.max("last").alias("last_attempt"), F.bool_or("done").alias("settled")
    )


def decide(
    letters: DataFrame, attempts: DataFrame, as_of: Column, wait_hours: int = 24, limit: int = 3, types: ErrorTypes = ERROR_TYPES
) -> DataFrame:
    """``letters`` that no replay has settled, with error_class, attempts, due_at and action (retry, wait or park)."""
    found = letters.join(attempts, SOURCE, "left").where("settled is null or not settled")
    found = found.withColumns({"error_class": header_text(F.col("headers"), H_CLASS), "attempts": F.coalesce("attempts", F.lit(0))})
    hours = F.lit(wait_hours) * F.pow(F.lit(2), F.col("attempts") - 1)
    next_time = F.col("last_attempt") + F.make_dt_interval(hours=hours.cast("int"))
    parked = ~types.is_a(F.col("error_class"), TRANSIENT) | (F.col("attempts") >= limit)
    due = F.when(~parked, F.when(F.col("attempts") == 0, F.col("timestamp")).otherwise(next_time))
    action = F.when(parked, PARK).when(F.col("due_at") <= as_of, RETRY).otherwise(WAIT)
    return found.withColumn("due_at", due).withColumn("action", action).drop("settled", "last_attempt")


def retry_transient_dead_letters(
    spark: SparkSession,
    folder: str,
    as_of: str = "2026-03-03T00:00:00Z",
    wait_hours: int = 24,
    limit: int = 3,
    types: ErrorTypes = ERROR_TYPES,
    root: str | None = None,
) -> DataFrame:
    """Retry what is due, park what a retry can't help, leave the rest; return what was done with each unsettled dead letter.

    ``root`` holds outputs, parked dead letters and the log of attempts. A
    later run with the same one counts those attempts; by default each run has its own."""
    root, run_id = root or run_folder(spark, "retry-dead-letters"), uuid.uuid4().hex
    replays = read_table(spark, folder, "dead_letter_replays")
    replays.limit(0).write.mode("append").parquet(f"{root}/attempts")
    replays = replays.unionByName(spark.read.schema(replays.schema).parquet(f"{root}/attempts"))
    now = utc_timestamp(as_of)
    decided = decide(first_dead_letters(spark, folder), attempts_so_far(landed(spark, folder), replays), now, wait_hours, limit, types)
    decided.write.parquet(f"{root}/runs/{run_id}")
    decided = spark.read.parquet(f"{root}/runs/{run_id}")
    sinks = JobSinks.under(root)
    retried = decided.where(F.col("action") == RETRY)
    run_delivery_job(as_source_records(retried), delivery.delivery_rules(), output_limit(spark, folder), sinks, run_id)
    parked = decided.where(F.col("action") == PARK).select(*POSITION, "timestamp", "key", "value", "headers")
    # Parked dead letters stay unsettled, so each run finds them all again: the latest run's folder is complete.
    parked.write.parquet(f"{root}/parked/run={run_id}")
    outcomes = sinks.outcomes.read_batches(spark).where(F.col("batch") == F.lit(run_id))
    outcomes = outcomes.select(*[F.col(c).alias(f"_{c}") for c in POSITION], "outcome", "dlq_topic")
    result = decided.join(outcomes, SOURCE, "left")
    attempt = result.where(F.col("action") == RETRY).withColumns({"run_id": F.lit(run_id), "replay_ts": now.cast(replays.schema["replay_ts"].dataType)})
    attempt.select(*replays.columns).write.mode("append").parquet(f"{root}/attempts")
    return result.select(
        *[F.col(f"_{c}").alias(f"source_{c}") for c in POSITION], "error_class", "attempts", "action", "due_at", "outcome", "dlq_topic"
    )
