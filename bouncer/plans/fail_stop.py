"""Fail-stop: the delivery job with no dead-letter destination.

A run classifies every distinct record as the routed job does. Each source
partition stops at its lowest failing offset: the kept records below it are
written to the output topic, nothing at or after it is written, and no
dead letter is written at all. Progress is committed per partition up to the
stop (the stop offset is the next offset to read), so a restart meets the
same record and stops again, writing nothing twice. The run then ends with
:class:`DeliveryStopped`, which names every stop position.

There is no single "first" failure across partitions, since partitions are
read in parallel; each stops at its own. The stop offsets are one row per
source partition, a table bounded by the topic's partition count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bouncer.operators.flight import DESERIALIZATION, FAILED, KEPT, PHASES, PROCESSING
from bouncer.operators.ordered import DEFAULT_BUCKET_SIZE, join_small, prefix_aggregate
from bouncer.operators.records import output_records
from bouncer.plans import delivery
from bouncer.operators.routing import FailStop, PerPhase, Policy, route
from bouncer.plans.jobs import JobSinks, booking_records, distinct_for_writes, output_limit, write_failures
from bouncer.plans.workspace import run_folder, stored
from bouncer.sources.envelopes import POSITION

POSITION_KEYS = ["topic", "partition"]


class DeliveryStopped(RuntimeError):
    """A fail-stop run met failures; ``stops`` lists (topic, partition, offset)."""

    def __init__(self, stops: list[tuple[str, int, int]]):
        self.stops = sorted(stops)
        shown = ", ".join(f"{t}-{p}@{o}" for t, p, o in self.stops)
        super().__init__(f"delivery job stopped at {len(self.stops)} partition(s): {shown}")


@dataclass
class OffsetCommits:
    """Committed next offsets per source partition, one folder per run."""

    root: str

    def write(self, offsets: DataFrame, run_id) -> None:
        (
            offsets.select("topic", "partition", F.col("next_offset").cast("long"))
            .withColumn("run", F.lit(int(run_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run")
            .parquet(self.root)
        )

    def _read(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.schema("topic string, partition int, next_offset bigint, run int").parquet(self.root)
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def latest(self, spark: SparkSession) -> DataFrame | None:
        """The latest committed next offset of every partition, or None."""
        df = self._read(spark)
        return None if df is None else df.groupBy("topic", "partition").agg(F.max_by("next_offset", "run").alias("next_offset"))

    def next_run(self, spark: SparkSession) -> int:
        """The id after the last committed run's.

        A run that crashed between its output and its commit leaves no commit,
        so the restart has the same id and replaces what that run wrote."""
        df = self._read(spark)
        last = None if df is None else df.agg(F.max("run")).first()[0]
        return 0 if last is None else last + 1


def resume_from(records: DataFrame, starts: DataFrame | None, known_rows: int | None = None) -> DataFrame:
    """Records at or after each partition's start offset (all records of a
    partition without one). ``starts`` has ``topic, partition, next_offset``."""
    if starts is None:
        return records
    joined = join_small(records, starts, POSITION_KEYS, "left", known_rows)
    return joined.where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))).drop("next_offset")


def first_offsets(stopping: DataFrame) -> DataFrame:
    """Each partition's lowest offset in ``stopping``, as its stop."""
    return stopping.groupBy(*POSITION_KEYS).agg(F.min("offset").alias("stop_offset"))


def run_fail_stop(
    spark: SparkSession,
    records: DataFrame,
    max_bytes,
    sinks: JobSinks,
    commits: OffsetCommits,
    work_root: str,
    policy: Policy = FailStop(),
    find_stops: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """One run that stops each partition at its first failure; raises :class:`DeliveryStopped` when one stopped.

    ``find_stops`` may stop partitions elsewhere: from the classified records
    it returns topic, partition and stop_offset of each partition to stop.

    With a :class:`PerPhase` policy only the phases that it tells to stop do so.
    Other failures before a stop are routed, and an outcome log is written."""
    phases = policy.stopping_phases() if isinstance(policy, PerPhase) else [] if policy.routes else list(PHASES)
    run_id = commits.next_run(spark)
    starts = commits.latest(spark)
    todo = resume_from(records, starts, starts.count() if starts else None)
    routed = route(delivery.classify(todo, max_bytes), policy)
    classified = distinct_for_writes(routed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stops_path = f"{work_root}/stops/run={run_id}"
        stopping = classified.where((F.col("outcome") == F.lit(FAILED)) & F.col("error.phase").isin(phases))
        found = find_stops(classified) if find_stops else first_offsets(stopping)
        found.write.mode("overwrite").parquet(stops_path)
        stops = spark.read.parquet(stops_path)
        stop_rows = [(r["topic"], r["partition"], r["stop_offset"]) for r in stops.collect()]
        passed = join_small(classified, stops, POSITION_KEYS, "left", len(stop_rows)).where(
            F.col("stop_offset").isNull() | (F.col("offset") < F.col("stop_offset"))
        )
        if policy.routes:
            write_failures(passed, run_id, policy, sinks)
        sinks.topics.write(output_records(passed, sinks.output_topic), run_id, distinct=False)
        if policy.routes and sinks.outcomes is not None:
            sinks.outcomes.write(delivery.result_columns(passed), run_id)
        ends = classified.groupBy(*POSITION_KEYS).agg((F.max("offset") + 1).alias("end_offset"))
        next_offsets = join_small(ends, stops, POSITION_KEYS, "left", len(stop_rows)).select(
            *POSITION_KEYS, F.coalesce("stop_offset", "end_offset").alias("next_offset")
        )
        commits.write(next_offsets, run_id)
    finally:
        classified.unpersist()
    if stop_rows:
        raise DeliveryStopped(stop_rows)


def read_output(spark: SparkSession, sinks: JobSinks) -> DataFrame:
    """Kept records read back from the output topic: source position and key."""
    out = sinks.topics.read_topic(spark, sinks.output_topic)
    return out.select(
        F.col("source_topic").alias("topic"),
        F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"),
        F.col("key").cast("string").alias("out_key"),
    )


def _run_catching(spark, records, max_bytes, sinks, commits, root, policy=FailStop(), find_stops=None) -> DeliveryStopped | None:
    try:
        run_fail_stop(spark, records, max_bytes, sinks, commits, root, policy, find_stops)
    except DeliveryStopped as stopped:
        return stopped
    return None


def fail_stop_delivery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the fail-stop job once; return the kept records it wrote before stopping."""
    root = run_folder(spark, "fail-stop-delivery-job")
    sinks = JobSinks.under(root)
    _run_catching(spark, booking_records(spark, folder), output_limit(spark, folder), sinks, OffsetCommits(f"{root}/commits"), root)
    return read_output(spark, sinks)


def stop_on_write_failures() -> PerPhase:
    """Route undecodable and invalid records; stop at a record that can't be written."""
    return PerPhase({DESERIALIZATION: delivery.delivery_rules(), PROCESSING: delivery.delivery_rules()})


def write_stop_delivery_job(spark: SparkSession, folder: str, policy: PerPhase | None = None) -> DataFrame:
    """Run the delivery job so that each partition stops at its first failure of
    a stopping phase; return the outcomes of the records before the stops."""
    root = run_folder(spark, "write-stop-delivery-job")
    sinks = JobSinks.under(root)
    records, limit = booking_records(spark, folder), output_limit(spark, folder)
    _run_catching(spark, records, limit, sinks, OffsetCommits(f"{root}/commits"), root, policy or stop_on_write_failures())
    return sinks.outcomes.read(spark).select(*delivery.RESULT_COLUMNS)


def crowded_failures(rows: DataFrame, window: int, limit: int, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """The failures that are preceded by so many others that the last ``window`` records up to them hold more than ``limit``.

    Every record gets its rank in its partition and the number of failures
    before it. Those are enough to compare a failure with the one ``limit``
    failures earlier by an equi-join, so no task sees a whole partition."""
    flag = (F.col("outcome") == F.lit(FAILED)).cast("long")
    ranked = prefix_aggregate(rows.select(*POSITION, flag.alias("failed")), F.lit(1), "rank", bucket_size=bucket_size)
    failures = prefix_aggregate(ranked, F.col("failed"), "nth", bucket_size=bucket_size).where("failed = 1")
    earlier = failures.select(*POSITION_KEYS, (F.col("nth") + limit).alias("nth"), F.col("rank").alias("earlier_rank"))
    return failures.join(earlier, [*POSITION_KEYS, "nth"]).where(F.col("rank") - F.col("earlier_rank") < window).select(*POSITION)


def failure_limit_delivery_job(spark: SparkSession, folder: str, window: int = 100, limit: int = 10) -> DataFrame:
    """Route single failures, but stop a partition at the record where more than ``limit`` of the last ``window`` failed.

    Returns the outcomes of the records before the stops."""
    root = run_folder(spark, "failure-limit-delivery-job")
    sinks = JobSinks.under(root)
    records, max_bytes = booking_records(spark, folder), output_limit(spark, folder)

    def find_stops(classified: DataFrame) -> DataFrame:
        return first_offsets(crowded_failures(classified, window, limit))

    _run_catching(spark, records, max_bytes, sinks, OffsetCommits(f"{root}/commits"), root, delivery.delivery_rules(), find_stops)
    return sinks.outcomes.read(spark).select(*delivery.RESULT_COLUMNS)


def fail_stop_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Run the fail-stop job, then restart it from its committed offsets on the
    same input; the restart must stop at the same positions and add nothing."""
    root = run_folder(spark, "fail-stop-restart")
    sinks = JobSinks.under(root)
    commits = OffsetCommits(f"{root}/commits")
    records = booking_records(spark, folder)
    limit = output_limit(spark, folder)
    first = _run_catching(spark, records, limit, sinks, commits, root)
    second = _run_catching(spark, records, limit, sinks, commits, root)
    first_stops = first.stops if first else []
    second_stops = second.stops if second else []
    if first_stops != second_stops:
        raise AssertionError(f"restart stopped elsewhere: {first_stops[:5]} vs {second_stops[:5]}")
    return read_output(spark, sinks)


def failure_rounds(failures: DataFrame) -> DataFrame:
    """``failures`` (distinct positions) with ``round``: 1 + failures at lower offsets.

    Operating fail-stop by rounds (stop, skip the stopping failure, resume)
    makes a failure's round exactly this number, so the rounds are computed in
    one pass instead of one job per round.
    """
    counted = prefix_aggregate(failures, F.lit(1), "failures_before", "sum")
    return counted.withColumn("round", (F.col("failures_before") + 1).cast("int")).drop("failures_before")


def fail_stop_skip_and_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Operate fail-stop by rounds until no failure is left; return the skipped
    failures with their round. Kept records are written once.

    They go to one batch folder: the number of rounds grows with the failures
    in a partition, so a folder per round would scatter the output into that
    many small files. The round of each skipped failure is in the skip log."""
    root = run_folder(spark, "fail-stop-skip-and-resume")
    sinks = JobSinks.under(root)
    classified = delivery.classify(booking_records(spark, folder), output_limit(spark, folder))
    columns = [*POSITION, "outcome", F.col("error.class").alias("error_class"), "out_key", "out_value", "headers", "timestamp"]
    rows = stored(classified.where(F.col("outcome").isin(KEPT, FAILED)).select(*columns).distinct(), "classified-records")
    sinks.topics.write(output_records(rows, sinks.output_topic), "rounds", distinct=False)
    failures = rows.where(F.col("outcome") == F.lit(FAILED)).select(*POSITION, "error_class")
    failure_rounds(failures).select(*POSITION, "error_class", "round").write.parquet(f"{root}/skipped")
    return spark.read.parquet(f"{root}/skipped")
