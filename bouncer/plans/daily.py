"""The delivery job as one run a day, each resuming where the last one committed.

A run takes, in every partition, the records up to the last one that had
arrived by the end of its day: the offsets whose records, and all before them,
carry no later timestamp. Late records thus go with the run that reaches
their offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bouncer.operators.flight import DROPPED, FAILED, KEPT
from bouncer.operators.ordered import prefix_aggregate
from bouncer.plans import delivery
from bouncer.plans.fail_stop import OffsetCommits
from bouncer.plans.jobs import JobSinks, booking_records, output_limit, run_delivery_job
from bouncer.plans.offsets import PARTITION, booking_index, bounded
from bouncer.plans.reports import day_of
from bouncer.plans.workspace import run_folder
from bouncer.sources.envelopes import POSITION, spread_by_position
from bouncer.sources.offset_index import OffsetIndex


def day_ends(records: DataFrame) -> DataFrame:
    """Per partition and day with records: the offset after the last one that the day's run takes."""
    rows = records.select(*POSITION, "timestamp").distinct()
    scanned = prefix_aggregate(rows, F.col("timestamp"), "latest_before", "max")
    day = day_of(F.greatest("latest_before", "timestamp"))
    return scanned.groupBy(*PARTITION, day.alias("run_date")).agg((F.max("offset") + 1).alias("next_offset"))


def with_run_date(records: DataFrame, ends: DataFrame) -> DataFrame:
    """``records`` with the day whose run takes them (``run_date``), from :func:`day_ends`, which has a row per partition and day.

    Each day is joined as a range of offsets. Records after the last day's end are left out, as no run takes them yet."""
    before = F.lag("next_offset").over(Window.partitionBy(*PARTITION).orderBy("next_offset"))
    days = ends.select(*[F.col(c).alias(f"_{c}") for c in PARTITION], before.alias("_start"), F.col("next_offset").alias("_end"), "run_date")
    same = [F.col(c) == F.col(f"_{c}") for c in PARTITION]
    taken = (F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))) & (F.col("offset") < F.col("_end"))
    return records.join(days, [*same, taken]).select(*records.columns, "run_date")


def stored_day_ends(records: DataFrame, path: str) -> DataFrame:
    """:func:`day_ends` as written to ``path``, so that all runs agree on them."""
    day_ends(records).write.parquet(path)
    return records.sparkSession.read.parquet(path)


def run_day(index: OffsetIndex, ends: DataFrame, max_bytes: int, sinks: JobSinks, commits: OffsetCommits, day) -> None:
    """Process the records between the last commits and ``ends``, from the files that hold them, then commit ``ends``.

    The day names the batch, so a run repeated after a crash replaces what it wrote."""
    spark = ends.sparkSession
    run_id, starts = commits.next_run(spark), commits.latest(spark)
    bounds = ends.withColumnRenamed("next_offset", "end_offset")
    if starts is None:
        bounds = bounds.withColumn("start_offset", F.lit(0).cast("long"))
    else:
        bounds = bounds.join(starts, PARTITION, "left").withColumn("start_offset", F.coalesce("next_offset", F.lit(0)))
    bounds = bounds.select(*PARTITION, "start_offset", "end_offset")
    records = spread_by_position(index.overlapping(spark, bounds))
    todo = bounded(records, bounds, "inner", "start_offset", "end_offset").where(
        (F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset"))
    )
    run_delivery_job(todo.select(*records.columns), delivery.delivery_rules(), max_bytes, sinks, day)
    commits.write(ends, run_id)


def daily_delivery_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the delivery job once for each day of the input; return what each run did per partition."""
    root = run_folder(spark, "daily-delivery-runs")
    sinks, commits = JobSinks.under(root), OffsetCommits(f"{root}/commits")
    records, limit = booking_records(spark, folder), output_limit(spark, folder)
    ends = stored_day_ends(records, f"{root}/day-ends")
    index = booking_index(spark, folder, f"{root}/offset-index")
    for row in ends.select("run_date").distinct().orderBy("run_date").collect():
        day = row["run_date"]
        run_day(index, ends.where(F.col("run_date") == F.lit(day)).drop("run_date"), limit, sinks, commits, day)

    def rows_with(outcome: str):
        return F.count_if(F.col("outcome") == F.lit(outcome)).alias(outcome)

    done = sinks.outcomes.read_batches(spark).groupBy(F.col("batch").cast("date").alias("run_date"), *PARTITION).agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("committed_offset"),
        *[rows_with(outcome) for outcome in (KEPT, DROPPED, FAILED)],
    )
    previous = F.lag("committed_offset").over(Window.partitionBy(*PARTITION).orderBy("run_date"))
    start = F.coalesce(previous, F.col("first_offset")).alias("start_offset")
    return done.select("run_date", *PARTITION, start, "committed_offset", KEPT, DROPPED, FAILED)
