"""Reports over a delivery run: outcomes, failures, sizes and samples.

Each report starts from :func:`bouncer.plans.delivery.run_rows`, one narrow
row per distinct record with its outcome and destination under the ordered
rules, plus the few extra columns the report needs. Aggregations group by a
handful of low-cardinality columns, so map-side partial aggregation reduces
each task's rows to a few before the shuffle, also for a hot truck or topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bouncer.functions.headers import header_text
from bouncer.functions.json_encode import utf8_bytes
from bouncer.operators.flight import FAILED, KEPT
from bouncer.operators.ordered import join_small
from bouncer.operators.records import dead_letters
from bouncer.operators.routing import route
from bouncer.plans import delivery
from bouncer.plans.jobs import booking_records, output_limit
from bouncer.plans.workspace import run_folder
from bouncer.sources.envelopes import POSITION

GROUP_COLUMNS = ["outcome", "error_phase", "error_stage", "error_class", "dlq_topic", "dlq_partition"]


def routed_rows(spark: SparkSession, folder: str, extra: list[Column] | None = None) -> DataFrame:
    """Distinct per-record rows of the routed delivery job over a folder's tables."""
    return delivery.run_rows(booking_records(spark, folder), delivery.delivery_rules(), output_limit(spark, folder), extra)


def failed_rows(spark: SparkSession, folder: str, extra: list[Column] | None = None) -> DataFrame:
    return routed_rows(spark, folder, extra).where(F.col("outcome") == F.lit(FAILED))


def value_size() -> Column:
    return F.octet_length(F.col("value")).alias("value_size")


def hour_of(ts: Column) -> Column:
    """``ts`` truncated to the hour in UTC, independent of the session time zone."""
    hour_us = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour_us) * hour_us)


# ------------------------------------------------------------------ summaries


def outcome_counts(rows: DataFrame) -> DataFrame:
    """Records per outcome, phase, stage, class and destination."""
    return rows.groupBy(*GROUP_COLUMNS).agg(F.count(F.lit(1)).alias("records"))


def outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records and source value bytes per outcome, phase, stage, class and destination."""
    rows = routed_rows(spark, folder, [value_size()])
    return rows.groupBy(*GROUP_COLUMNS).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.coalesce("value_size", F.lit(0))), F.lit(0)).cast("long").alias("value_bytes"),
    )


def failure_rate_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Kept, dropped and failed records per source partition, and the failure rate."""
    rows = routed_rows(spark, folder)

    def n(outcome: str) -> Column:
        return F.sum((F.col("outcome") == F.lit(outcome)).cast("long")).alias(outcome)

    agg = rows.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), n(KEPT), n("dropped"), n(FAILED)
    )
    return agg.withColumn("failure_rate", F.col(FAILED).cast("double") / F.col("records").cast("double"))


def first_failure_per_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Per source partition: the lowest failing offset, that record's error and
    how many records were kept before it (where a fail-stop run stops).

    The narrow per-record rows are used three times, so they are written once
    to the checkpoint folder (``checkpoint()``) and read back."""
    rows = routed_rows(spark, folder).select("topic", "partition", "offset", "outcome", "error_phase", "error_class").checkpoint()
    failed = rows.where(F.col("outcome") == F.lit(FAILED))
    stops = failed.groupBy("topic", "partition").agg(F.min("offset").alias("stop_offset")).checkpoint()
    partitions = stops.count()
    first = join_small(
        failed.select("topic", "partition", F.col("offset").alias("stop_offset"), "error_phase", "error_class"),
        stops,
        ["topic", "partition", "stop_offset"],
        known_rows=partitions,
    )
    kept_before = (
        join_small(rows.where(F.col("outcome") == F.lit(KEPT)).select("topic", "partition", "offset"), stops, ["topic", "partition"], known_rows=partitions)
        .where(F.col("offset") < F.col("stop_offset"))
        .groupBy("topic", "partition")
        .agg(F.count(F.lit(1)).alias("kept_before"))
    )
    return first.join(kept_before, ["topic", "partition"], "left").select(
        "topic",
        "partition",
        "stop_offset",
        "error_phase",
        "error_class",
        F.coalesce("kept_before", F.lit(0)).cast("long").alias("kept_before"),
    )


def _ranked_trucks(rows: DataFrame, k: int) -> DataFrame:
    counts = rows.groupBy("truckId").agg(F.count(F.lit(1)).alias("failures"))
    top = counts.orderBy(F.col("failures").desc(), F.col("truckId").asc()).limit(k)
    order = Window.orderBy(F.col("failures").desc(), F.col("truckId").asc())
    return top.withColumn("rank", F.row_number().over(order).cast("int"))


def _failed_trucks(spark: SparkSession, folder: str) -> DataFrame:
    rows = failed_rows(spark, folder, [F.col("payload.truckId").alias("truckId")])
    return rows.where(F.col("truckId").isNotNull())


def top_failing_trucks(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` trucks with the most failed records (ties by truck id)."""
    return _ranked_trucks(_failed_trucks(spark, folder), k).select("truckId", "failures", "rank")


def approx_top_failing_trucks(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` trucks with the most failed records, in memory bounded per task.

    Counting runs as a hash aggregation with map-side partial counts: each
    task keeps one counter per truck it has seen and spills to disk when they
    do not fit, so memory stays bounded however large the input, and the
    counts are exact (their error is zero, well inside any estimate's bound).
    """
    return _ranked_trucks(_failed_trucks(spark, folder), k).select("truckId", "failures")


def dead_letters_by_destination_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Failures and distinct failing keys per destination and source-record hour."""
    rows = failed_rows(spark, folder, [F.col("key"), F.col("timestamp")])
    return rows.groupBy("dlq_topic", hour_of(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("key").alias("distinct_keys")
    )


def failures_by_producer_header(spark: SparkSession, folder: str, header: str = "producer") -> DataFrame:
    """Records per producer (named in a header) and error class."""
    rows = routed_rows(spark, folder, [header_text(F.col("headers"), header).alias("producer")])
    return rows.groupBy("producer", "error_class").agg(F.count(F.lit(1)).alias("records"))


def approx_distinct_failing_keys(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Failures and an estimate (HyperLogLog++) of distinct failing keys per destination."""
    rows = failed_rows(spark, folder, [F.col("key")])
    return rows.groupBy("dlq_topic").agg(
        F.count(F.lit(1)).alias("failures"),
        F.approx_count_distinct("key", rsd).cast("long").alias("distinct_keys"),
    )


def approx_value_size_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of value size per outcome (rank error 1/accuracy)."""
    rows = routed_rows(spark, folder, [value_size()]).where(F.col("value_size").isNotNull())
    q = F.percentile_approx("value_size", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("outcome").agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
    return agg.select(
        "outcome",
        "records",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


# Groups of tasks whose samples are ranked before those of all tasks.
SAMPLE_GROUPS = 500


def sample_dead_letters(spark: SparkSession, folder: str, size: int = 100, seed: int = 42) -> DataFrame:
    """Up to ``size`` failed records per destination, uniformly without replacement.

    Each record gets a pseudo-random rank, a seeded hash of its position, and
    the ``size`` lowest ranks per destination are kept: a uniform sample fixed
    by the seed. The ``row_number() <= size`` filter lets Spark limit each
    destination group within every map task before the shuffle, so even a
    destination holding most failures moves only ``size`` rows per task.
    Those are ranked among the rows of some tasks first, then among all, so
    that no task sorts what all others send.
    """
    rows = failed_rows(spark, folder)
    rank_key = F.xxhash64(F.lit(int(seed)), "topic", "partition", "offset")

    def lowest(found: DataFrame, *group: str) -> DataFrame:
        w = Window.partitionBy("dlq_topic", *group).orderBy(rank_key, "topic", "partition", "offset")
        return found.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= F.lit(int(size))).drop("_n")

    rows = rows.select("topic", "partition", "offset", "dlq_topic", (F.spark_partition_id() % SAMPLE_GROUPS).alias("_tasks"))
    return lowest(lowest(rows, "_tasks")).drop("_tasks")


# ------------------------------------------------------------------ records out


def oversize_record_check(spark: SparkSession, folder: str) -> DataFrame:
    """Records passing every stage whose encoded output would exceed the output
    topic's size limit; exactly the production failures of a run."""
    limit = output_limit(spark, folder)
    classified = delivery.classify(booking_records(spark, folder), None)
    passed = classified.where(F.col("outcome") == F.lit(KEPT))
    sized = passed.select(
        "topic",
        "partition",
        "offset",
        "out_key",
        F.octet_length(utf8_bytes(F.col("out_key"))).cast("int").alias("key_bytes"),
        F.octet_length(F.col("out_value")).cast("int").alias("value_bytes"),
        F.lit(limit).cast("int").alias("max_bytes"),
    )
    return sized.where(F.col("key_bytes") + F.col("value_bytes") > F.col("max_bytes")).distinct()


def kept_output_records(spark: SparkSession, folder: str) -> DataFrame:
    """Kept deliveries encoded as output records, appended to an envelope folder
    and read back: source position, new key bytes, compact JSON value."""
    root = run_folder(spark, "kept-output-records")
    routed = route(delivery.classify(booking_records(spark, folder), output_limit(spark, folder)), delivery.delivery_rules())
    out = routed.where(F.col("outcome") == F.lit(KEPT)).select(
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        utf8_bytes(F.col("out_key")).alias("key"),
        F.col("out_value").alias("value"),
    )
    out.distinct().write.mode("append").parquet(f"{root}/{delivery.OUTPUT_TOPIC}")
    return spark.read.parquet(f"{root}/{delivery.OUTPUT_TOPIC}")


def dead_letter_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-letter records of the failed inputs: source bytes, destination,
    error and source position (also as headers)."""
    routed = route(delivery.classify(booking_records(spark, folder), output_limit(spark, folder)), delivery.delivery_rules())
    letters = dead_letters(routed)
    return letters.select(
        F.col("source_topic").alias("topic"),
        F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"),
        F.col("topic").alias("dlq_topic"),
        F.col("partition").alias("dlq_partition"),
        "error_phase",
        "error_stage",
        "error_class",
        "key",
        "value",
        "timestamp",
        "headers",
    ).distinct()


def day_of(ts: Column) -> Column:
    """The UTC calendar day of ``ts``, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def producer_failure_trend(spark: SparkSession, folder: str, header: str = "producer") -> DataFrame:
    """Per producer (named in a header) and UTC day of record time: records,
    failed records and the failure rate, to see whether a producer's fix landed."""
    rows = routed_rows(
        spark,
        folder,
        [header_text(F.col("headers"), header).alias("producer"), day_of(F.col("timestamp")).alias("day")],
    )
    agg = rows.groupBy("producer", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((F.col("outcome") == F.lit(FAILED)).cast("long")).alias("failed"),
    )
    return agg.withColumn("failure_rate", F.col("failed").cast("double") / F.col("records").cast("double"))


def superseded_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failed records whose delivery was booked again later and is now valid, with that booking.

    A failed record belongs to the delivery named by its source key; the last
    kept or dropped record of a delivery, by time, is its current booking."""
    failed = F.col("outcome") == F.lit(FAILED)
    delivery_id = F.when(failed, F.col("key")).otherwise(F.col("payload.deliveryId").cast("binary"))
    path = run_folder(spark, "superseded-failures")
    routed_rows(spark, folder, [F.col("timestamp"), delivery_id.alias("delivery")]).write.parquet(path)
    rows = spark.read.parquet(path)
    place = F.struct("timestamp", "partition", "offset")
    bookings = rows.where(~failed).groupBy("topic", "delivery").agg(F.max(place).alias("place"), F.max_by("outcome", place).alias("current_outcome"))
    return (
        rows.where(failed)
        .join(bookings, ["topic", "delivery"])
        .where(place < F.col("place"))
        .select(
            *POSITION,
            "error_class",
            "dlq_topic",
            F.col("place.partition").alias("current_partition"),
            F.col("place.offset").alias("current_offset"),
            "current_outcome",
        )
    )
