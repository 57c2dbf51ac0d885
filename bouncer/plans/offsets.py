"""Offsets: where consumers stand, and reprocessing a slice of the input topic.

Per-partition bounds (a start offset resolved from a time or a committed
offset) are one row per source partition. They are computed with hash
aggregations, counted, and broadcast to the record scan only under the
broadcast row bound (:func:`bouncer.operators.ordered.join_small`).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bouncer.operators.ordered import join_small
from bouncer.plans import delivery
from bouncer.plans.jobs import JobSinks, booking_records, output_limit, run_delivery_job
from bouncer.plans.workspace import run_folder
from bouncer.sources.envelopes import POSITION, read_table, table_path
from bouncer.sources.offset_index import OffsetIndex

PARTITION = ["topic", "partition"]
COMMIT_SCHEMA = "group_id string, topic string, partition int, committed_offset bigint, commit_ts timestamp"


def utc_timestamp(text: str):
    """A UTC instant from ISO-8601 text such as ``2026-03-05T00:00:00Z``, as a column."""
    when = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if when.tzinfo is None:
        when = when.replace(tzinfo=timezone.utc)
    micros = int(when.timestamp()) * 1_000_000 + when.microsecond
    return F.timestamp_micros(F.lit(micros))


def latest_commits(offsets: DataFrame) -> DataFrame:
    """Per (group_id, topic, partition): the commit with the greatest commit time,
    ties broken by the greatest offset; a backwards commit counts if latest."""
    best = offsets.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("commit_ts", "committed_offset")).alias("_c")
    )
    return best.select(
        "group_id", "topic", "partition", F.col("_c.committed_offset").alias("committed_offset"), F.col("_c.commit_ts").alias("commit_ts")
    )


def latest_committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """The offset from which a restarted consumer group resumes, per partition."""
    return latest_commits(read_table(spark, folder, "consumer_offsets"))


def consumer_lag_per_partition(spark: SparkSession, folder: str, range_offsets: int = 1 << 20) -> DataFrame:
    """How far each consumer group is behind the input topic, per partition.

    Records are counted once per range of offsets. Only those in the range that
    holds a group's commit are compared with the commit itself."""
    commits = latest_commits(read_table(spark, folder, "consumer_offsets")).drop("commit_ts")
    range_of = lambda c: F.floor(F.col(c) / range_offsets).alias("_range")
    positions = read_table(spark, folder, "booking_records").select(*POSITION).distinct().select("*", range_of("offset"))
    ranges = positions.groupBy(*PARTITION, "_range").agg(F.count(F.lit(1)).alias("records"), F.max("offset").alias("last")).checkpoint()
    ends = ranges.groupBy(*PARTITION).agg((F.max("last") + 1).alias("end_offset"))
    commits = commits.checkpoint()
    n = commits.count()
    own = ["group_id", *PARTITION, "committed_offset"]
    later = commits.join(ranges, PARTITION).where(F.col("_range") > range_of("committed_offset")).select(*own, "records")
    within = join_small(positions, commits.select("*", range_of("committed_offset")), [*PARTITION, "_range"], "inner", n)
    within = within.where(F.col("offset") >= F.col("committed_offset")).select(*own, F.lit(1).alias("records"))
    behind = later.unionByName(within).groupBy("group_id", *PARTITION).agg(F.sum("records").alias("records_behind"))
    out = commits.join(ends, PARTITION, "left").join(behind, ["group_id", *PARTITION], "left")
    return out.select(
        "group_id",
        "topic",
        "partition",
        "committed_offset",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
        F.coalesce("records_behind", F.lit(0)).cast("long").alias("records_behind"),
    )


def first_offset_at(records: DataFrame, when, name: str) -> DataFrame:
    """Per partition, the lowest offset whose timestamp is at or after ``when``."""
    return records.where(F.col("timestamp") >= when).groupBy(*PARTITION).agg(F.min("offset").alias(name))


def bounded(
    records: DataFrame, bounds: DataFrame, how: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Join per-partition ``bounds`` (one row per source partition) to the records.

    The bounds are cut from their lineage with ``checkpoint()`` into the
    shared checkpoint folder, counted and broadcast under the row bound.
    With ``start`` naming the bounds' start column, the lowest start offset
    (one value) also filters the scan, so Parquet skips row groups below it;
    likewise with ``end`` and the highest end offset, unless a bound has none.
    """
    bounds = bounds.checkpoint()
    n = bounds.count()
    if start is not None and how == "inner":
        highest = F.max(end) if end else F.lit(None)
        unbounded = F.count_if(F.col(end).isNull()) if end else F.lit(1)
        low, high, endless = bounds.agg(F.min(start), highest, unbounded).first()
        if low is not None:
            records = records.where(F.col("offset") >= F.lit(int(low)))
        if high is not None and not endless:
            records = records.where(F.col("offset") < F.lit(int(high)))
    return join_small(records, bounds, PARTITION, how, n)


def slice_from(records: DataFrame, start: str, index: OffsetIndex | None = None) -> DataFrame:
    """Records at or above each partition's first offset at or after ``start``; with an ``index``, from the files that hold them."""
    return slice_between(records, start, None, index)


def slice_between(records: DataFrame, start: str, until: str | None, index: OffsetIndex | None = None) -> DataFrame:
    """Records between the offsets that ``start`` and ``until`` (None: the end) resolve to, per partition."""
    spark = records.sparkSession

    def first_at(when: str, name: str) -> DataFrame:
        found = index.since(spark, utc_timestamp(when)) if index else records
        return first_offset_at(found, utc_timestamp(when), name)

    bounds = first_at(start, "start_offset")
    if until is None:
        bounds = bounds.withColumn("end_offset", F.lit(None).cast("long"))
    else:
        bounds = bounds.join(first_at(until, "end_offset"), PARTITION, "left")
    if index:
        bounds = bounds.checkpoint()
        records = index.overlapping(spark, bounds)
    joined = bounded(records, bounds, "inner", "start_offset", "end_offset")
    keep = (F.col("offset") >= F.col("start_offset")) & (F.col("end_offset").isNull() | (F.col("offset") < F.col("end_offset")))
    return joined.where(keep).drop("start_offset", "end_offset")


def run_slice(spark: SparkSession, folder: str, records: DataFrame, name: str) -> DataFrame:
    root = run_folder(spark, name)
    sinks = JobSinks.under(root)
    run_delivery_job(records, delivery.delivery_rules(), output_limit(spark, folder), sinks)
    return sinks.outcomes.read(spark).select(*delivery.RESULT_COLUMNS)


def booking_index(spark: SparkSession, folder: str, root: str) -> OffsetIndex:
    """The offset index of the input table, kept at ``root`` and brought up to date."""
    index = OffsetIndex(table_path(folder, "booking_records"), root)
    index.refresh(spark)
    return index


def replay_from_timestamp(
    spark: SparkSession, folder: str, start: str = "2026-03-10T00:00:00Z", index_root: str | None = None
) -> DataFrame:
    """Reprocess the input topic from each partition's first record at or after ``start``.

    With ``index_root``, an offset index is kept there, and only files that hold the slice are opened."""
    index = booking_index(spark, folder, index_root) if index_root else None
    return run_slice(spark, folder, slice_from(booking_records(spark, folder), start, index), "replay-from-timestamp")


def backfill_time_range(
    spark: SparkSession,
    folder: str,
    start: str = "2026-03-05T00:00:00Z",
    until: str = "2026-03-06T00:00:00Z",
    index_root: str | None = None,
) -> DataFrame:
    """Backfill the records between the offsets two points in time resolve to.

    With ``index_root``, an offset index is kept there, and only files that hold the slice are opened."""
    index = booking_index(spark, folder, index_root) if index_root else None
    return run_slice(spark, folder, slice_between(booking_records(spark, folder), start, until, index), "backfill-time-range")


def read_ranges(commits: DataFrame, records: DataFrame, group: str) -> DataFrame:
    """What ``group``'s next run reads from each partition of ``records``, and how many offsets left the topic before it read them.

    A commit outside a partition's offsets is moved to its nearest end."""
    low, end = F.min("offset").alias("low"), (F.max("offset") + 1).alias("end_offset")
    committed = latest_commits(commits.where(F.col("group_id") == F.lit(group))).select(*PARTITION, "committed_offset")
    found = records.groupBy(*PARTITION).agg(low, end).join(committed, PARTITION, "left")
    start = F.least(F.greatest(F.coalesce("committed_offset", "low"), "low"), "end_offset")
    lost = F.coalesce(F.greatest(F.col("low") - F.col("committed_offset"), F.lit(0)), F.lit(0))
    return found.select(*PARTITION, "committed_offset", start.alias("start_offset"), "end_offset", lost.cast("long").alias("lost_offsets"))


def committed_read_ranges(spark: SparkSession, folder: str, group: str = "delivery-router") -> DataFrame:
    """The range that ``group``'s next run reads from each partition of the input topic.

    :func:`bouncer.sources.envelopes.kafka_ranges` turns these rows into the Kafka reader's options."""
    return read_ranges(read_table(spark, folder, "consumer_offsets"), read_table(spark, folder, "booking_records"), group)


def stored_commits(spark: SparkSession, path: str) -> DataFrame | None:
    """Commits that earlier runs appended to ``path``; None before the first."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def resume_from_committed_offsets(
    spark: SparkSession, folder: str, group: str = "delivery-router", root: str | None = None
) -> DataFrame:
    """Restart the delivery job for ``group`` from its latest committed offsets,
    process the rest of each partition and commit the new offsets.

    ``root`` holds the job's outputs and commits. A later run with the same one
    goes on from those commits and adds to those outputs; by default each run has its own."""
    root = root or run_folder(spark, "resume-from-committed-offsets")
    records = booking_records(spark, folder)
    known = read_table(spark, folder, "consumer_offsets")
    own = stored_commits(spark, f"{root}/commits")
    if own is not None:
        known = known.unionByName(own, allowMissingColumns=True)
    commits = latest_commits(known.where(F.col("group_id") == F.lit(group)))
    starts = commits.select(*PARTITION, F.col("committed_offset").alias("start_offset"))
    joined = bounded(records, starts, "left")
    todo = joined.where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))).drop("start_offset")
    sinks = JobSinks.under(root)
    # The batch is named for the commits it starts from, so a run repeated after a crash replaces what it wrote.
    batch = str(own.select("commit_ts").distinct().count() if own is not None else 0)
    run_delivery_job(todo, delivery.delivery_rules(), output_limit(spark, folder), sinks, batch)
    result = sinks.outcomes.read_batches(spark).where(F.col("batch") == F.lit(batch)).select(*delivery.RESULT_COLUMNS)
    new_commits = result.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("committed_offset"))
    (
        new_commits.select(
            F.lit(group).alias("group_id"), *PARTITION, "committed_offset", F.current_timestamp().alias("commit_ts")
        )
        .write.mode("append")
        .parquet(f"{root}/commits")
    )
    return result


# Reference SQL (DuckDB dialect, over tables registered under their names).

LATEST_COMMITTED_OFFSETS_SQL = """
SELECT group_id, topic, "partition", committed_offset, commit_ts
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY group_id, topic, "partition"
      ORDER BY commit_ts DESC, committed_offset DESC) AS rn
  FROM consumer_offsets)
WHERE rn = 1
"""

CONSUMER_LAG_SQL = """
WITH c AS (
  SELECT group_id, topic, "partition", committed_offset
  FROM (
    SELECT *, row_number() OVER (
        PARTITION BY group_id, topic, "partition"
        ORDER BY commit_ts DESC, committed_offset DESC) AS rn
    FROM consumer_offsets)
  WHERE rn = 1),
p AS (SELECT DISTINCT topic, "partition", "offset" FROM booking_records),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM p GROUP BY topic, "partition"),
b AS (
  SELECT c.group_id, c.topic, c."partition", count(p."offset") AS records_behind
  FROM c LEFT JOIN p ON p.topic = c.topic AND p."partition" = c."partition" AND p."offset" >= c.committed_offset
  GROUP BY c.group_id, c.topic, c."partition")
SELECT c.group_id, c.topic, c."partition", c.committed_offset, e.end_offset,
       e.end_offset - c.committed_offset AS lag, b.records_behind
FROM c
LEFT JOIN e ON e.topic = c.topic AND e."partition" = c."partition"
JOIN b ON b.group_id = c.group_id AND b.topic = c.topic AND b."partition" = c."partition"
"""
