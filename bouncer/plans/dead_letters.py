"""Working with dead letters already landed from the dead-letter topics.

A landed dead letter keeps its source record's key and value bytes and
carries the error and the source position in headers (names in
:mod:`bouncer.operators.records`). These jobs make them readable, remove
copies published more than once, report on them, route them again by the
rules, and replay them through the delivery job after a fix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bouncer.functions.headers import header_int, header_text
from bouncer.operators.decode import decode_records
from bouncer.operators.flight import DROPPED, KEPT
from bouncer.operators.records import (
    H_CLASS,
    H_MESSAGE,
    H_PHASE,
    H_SOURCE_OFFSET,
    H_SOURCE_PARTITION,
    H_SOURCE_TOPIC,
    H_STAGE,
    RECORD_COLUMNS,
    output_value,
)
from bouncer.operators.routing import route
from bouncer.plans import delivery
from bouncer.plans.jobs import JobSinks, output_limit, run_delivery_job
from bouncer.plans.offsets import utc_timestamp
from bouncer.plans.workspace import run_folder
from bouncer.sources.envelopes import POSITION, read_envelopes, read_table, table_path
from bouncer.sources.sinks import FileRecordSink

SOURCE = ["source_topic", "source_partition", "source_offset"]


def landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_envelopes(spark, table_path(folder, "dead_letter_landing"))


def with_context(df: DataFrame) -> DataFrame:
    """Add the source position and error read from the headers."""
    h = F.col("headers")
    return df.select(
        "*",
        header_text(h, H_SOURCE_TOPIC).alias("source_topic"),
        header_int(h, H_SOURCE_PARTITION, "int").alias("source_partition"),
        header_int(h, H_SOURCE_OFFSET, "bigint").alias("source_offset"),
        header_text(h, H_PHASE).alias("error_phase"),
        header_text(h, H_STAGE).alias("error_stage"),
        header_text(h, H_CLASS).alias("error_class"),
        header_text(h, H_MESSAGE).alias("error_message"),
    )


def source_complete() -> Column:
    return F.col("source_topic").isNotNull() & F.col("source_partition").isNotNull() & F.col("source_offset").isNotNull()


def dead_letter_inspection(spark: SparkSession, folder: str) -> DataFrame:
    """One readable row per dead letter: source position, error and decoded payload."""
    df = decode_records(with_context(landed(spark, folder)), delivery.DELIVERY_SCHEMA)
    return df.select(
        *POSITION,
        *SOURCE,
        "error_phase",
        "error_stage",
        "error_class",
        "error_message",
        F.col("decode_status").alias("status"),
        *[F.col("payload").getField(n).alias(n) for n in delivery.PAYLOAD_FIELDS],
    ).distinct()


def _first_per(df: DataFrame, group: list[Column]) -> DataFrame:
    """The earliest row (timestamp, partition, offset) of each group.

    ``row_number() = 1`` lets Spark keep one row per group inside each map
    task before the shuffle, so a source position dead-lettered many times
    moves one row per task.
    """
    w = Window.partitionBy(*group).orderBy("timestamp", "partition", "offset")
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def deduped(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters with copies removed: one per dead-letter topic and source
    position; a dead letter with an incomplete source position is kept alone."""
    df = with_context(landed(spark, folder))
    identity = F.when(source_complete(), F.struct(*[F.col(c).cast("string") for c in SOURCE])).otherwise(
        F.struct(F.lit(None).cast("string"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    )
    return _first_per(df.withColumn("_identity", identity), [F.col("topic"), F.col("_identity")]).drop("_identity")


def dead_letter_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Remove dead letters published more than once; write the kept ones,
    bytes and headers unchanged, and return their positions."""
    root = run_folder(spark, "dead-letter-dedupe")
    kept = deduped(spark, folder)
    kept = kept.select("partition", "offset", "timestamp", "key", "value", "headers", "topic")
    kept.write.partitionBy("topic").parquet(f"{root}/deduped")
    out = spark.read.schema(", ".join(f"{c} {t}" for c, t in kept.dtypes)).parquet(f"{root}/deduped")
    return with_context(out).select(*POSITION, *SOURCE)


def dead_letter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters per topic, phase and class: how many, from how many source
    records, first and last seen."""
    rows = with_context(landed(spark, folder)).select(*POSITION, "timestamp", *SOURCE, "error_phase", "error_class").distinct()
    return rows.groupBy("topic", "error_phase", "error_class").agg(
        F.count(F.lit(1)).alias("dead_letters"),
        F.count_distinct(*[F.col(c) for c in SOURCE]).alias("sources"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def reroute_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed dead letters with the destination the ordered rules give them now."""
    df = decode_records(with_context(landed(spark, folder)), delivery.DELIVERY_SCHEMA)
    with_error = df.withColumn(
        "error",
        F.struct(
            F.col("error_phase").alias("phase"),
            F.col("error_stage").alias("stage"),
            F.col("error_class").alias("class"),
            F.col("error_message").alias("message"),
        ),
    )
    payload = F.when(F.col("decode_status") == F.lit("decoded"), F.col("payload"))
    return route(with_error.withColumn("payload", payload), delivery.delivery_rules())


def reroute_dead_letters_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Route landed dead letters again by the ordered rules, from their error
    headers and decoded values; write each, bytes unchanged, to its new topic."""
    root = run_folder(spark, "reroute-dead-letters")
    routed = reroute_rows(spark, folder).persist()
    try:
        records = routed.select(
            F.col("dlq_topic").alias("topic"),
            F.col("dlq_partition").alias("partition"),
            "key",
            "value",
            "headers",
            "timestamp",
            *[F.col(c).alias(f"source_{c}") for c in POSITION],
            "error_phase",
            "error_stage",
            "error_class",
            "error_message",
        ).select(*RECORD_COLUMNS)
        FileRecordSink(f"{root}/topics").write(records, 0)
        result = routed.select(
            *POSITION, F.col("dlq_topic").alias("new_dlq_topic"), F.col("dlq_partition").alias("new_dlq_partition")
        ).distinct()
        result.write.parquet(f"{root}/result")
    finally:
        routed.unpersist()
    return spark.read.parquet(f"{root}/result")


def identity() -> list[Column]:
    """What a dead letter stands for, as topic, partition and offset: its source record, or itself when the source is incomplete."""
    complete = source_complete()
    return [F.when(complete, F.col(f"source_{c}")).otherwise(F.col(c)).alias(f"_{c}") for c in POSITION]


def first_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """The dead letter that a replay takes for each source record: the earliest by timestamp, partition, offset.

    Copies of one source record in several dead-letter topics count once. The
    source record's position is in _topic, _partition and _offset."""
    df = deduped(spark, folder).select(*identity(), *POSITION, "timestamp", "key", "value", "headers")
    return _first_per(df, [F.col(f"_{c}") for c in POSITION])


def as_source_records(letters: DataFrame) -> DataFrame:
    """:func:`first_dead_letters` as the source records they hold."""
    return letters.select(*[F.col(f"_{c}").alias(c) for c in POSITION], "timestamp", "key", "value", "headers")


def replay_input(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated dead letters as source records, one per identity."""
    return as_source_records(first_dead_letters(spark, folder))


def replay_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Replay landed dead letters through the delivery job: now-valid ones go
    to the output, the rest are routed again. Rerunning replaces, never adds."""
    root = run_folder(spark, "replay-dead-letters")
    sinks = JobSinks.under(root)
    run_delivery_job(replay_input(spark, folder), delivery.delivery_rules(), output_limit(spark, folder), sinks, "replay")
    out = sinks.outcomes.read(spark)
    return out.select(
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        *delivery.RESULT_COLUMNS[3:],
    )


def replay_effect_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of a replay: per original error class of the deduplicated dead
    letters, how many would now be kept, dropped or fail again, and where.
    Nothing is written."""
    rows = delivery.run_rows(
        replay_input(spark, folder),
        delivery.delivery_rules(),
        output_limit(spark, folder),
        [header_text(F.col("headers"), H_CLASS).alias("original_error_class")],
    )
    return rows.groupBy("original_error_class", "outcome", "error_class", "dlq_topic").agg(
        F.count(F.lit(1)).alias("records")
    )


def dead_letter_backlog(spark: SparkSession, folder: str, as_of: str = "2026-03-03T00:00:00Z") -> DataFrame:
    """Dead letters that no replay has settled yet, per topic, error class and age.

    A replay settles a dead letter when it was kept or dropped. It settles the
    dead letters of the same source record in every topic too."""
    replays = read_table(spark, folder, "dead_letter_replays").where(F.col("outcome").isin(KEPT, DROPPED))
    settled = replays.select(*POSITION).distinct()
    sources = with_context(landed(spark, folder)).where(source_complete()).join(settled, POSITION, "left_semi")
    waiting = (
        deduped(spark, folder)
        .select(*POSITION, "timestamp", *SOURCE, "error_class")
        .join(settled, POSITION, "left_anti")
        .join(sources.select(*SOURCE).distinct(), SOURCE, "left_anti")
    )
    now = utc_timestamp(as_of)
    age = (
        F.when(F.col("timestamp") > now - F.make_dt_interval(F.lit(1)), "under 1 day")
        .when(F.col("timestamp") > now - F.make_dt_interval(F.lit(7)), "1 to 7 days")
        .otherwise("7 days or more")
    )
    return waiting.groupBy("topic", "error_class", age.alias("age_bucket")).agg(F.count(F.lit(1)).alias("dead_letters"))


def with_delivery_id_from_key(records: DataFrame) -> DataFrame:
    """The records whose payload lacks only its delivery id's value, with the key's text as that id.

    The key must be text and must not be the truck's id, which some producers
    send as the key."""
    rows = decode_records(records, delivery.DELIVERY_SCHEMA)
    payload = F.col("payload")
    text = F.try_validate_utf8(F.col("key").cast("string"))
    lacks_id = (F.col("decode_status") == F.lit("decoded")) & payload.getField("deliveryId").isNull()
    usable = (F.length(text) > 0) & ~text.eqNullSafe(payload.getField("truckId"))
    repaired = rows.where(lacks_id & usable).withColumn("payload", payload.withField("deliveryId", text))
    return repaired.withColumn("value", output_value(delivery.PAYLOAD_FIELDS)).select(*records.columns)


def repair_and_replay_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Give landed dead letters without a delivery id the id in their source key,
    and replay those through the delivery job. The others are left alone."""
    root = run_folder(spark, "repair-and-replay")
    with_delivery_id_from_key(replay_input(spark, folder)).write.parquet(f"{root}/repaired")
    records = spark.read.parquet(f"{root}/repaired")
    rules, limit = delivery.delivery_rules(), output_limit(spark, folder)
    run_delivery_job(records, rules, limit, JobSinks.under(root), "repair")
    rows = delivery.run_rows(records, rules, limit, [F.col("key").cast("string").alias("deliveryId")])
    source = [F.col(c).alias(f"source_{c}") for c in POSITION]
    return rows.select(*source, "deliveryId", *delivery.RESULT_COLUMNS[3:])


# Reference SQL (DuckDB dialect, over tables registered under their names):
# the dead-letter report with the headers parsed in SQL; the last entry of a
# name wins and source positions must be decimal integers.
DEAD_LETTER_REPORT_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", headers FROM dead_letter_landing),
h AS (
  SELECT topic, "partition", "offset", "timestamp",
         decode(list_filter(headers, lambda x: x.key = 'dlq.source.topic')[-1].value) AS source_topic,
         decode(list_filter(headers, lambda x: x.key = 'dlq.source.partition')[-1].value) AS sp,
         decode(list_filter(headers, lambda x: x.key = 'dlq.source.offset')[-1].value) AS so,
         decode(list_filter(headers, lambda x: x.key = 'dlq.error.phase')[-1].value) AS error_phase,
         decode(list_filter(headers, lambda x: x.key = 'dlq.error.class')[-1].value) AS error_class
  FROM d),
s AS (
  SELECT *,
         CASE WHEN regexp_full_match(sp, '[+-]?[0-9]+') THEN TRY_CAST(sp AS INTEGER) END AS source_partition,
         CASE WHEN regexp_full_match(so, '[+-]?[0-9]+') THEN TRY_CAST(so AS BIGINT) END AS source_offset
  FROM h)
SELECT topic, error_phase, error_class,
       count(*) AS dead_letters,
       count(DISTINCT CASE WHEN source_topic IS NOT NULL AND source_partition IS NOT NULL AND source_offset IS NOT NULL
                           THEN (source_topic, source_partition, source_offset) END) AS sources,
       min("timestamp") AS first_seen,
       max("timestamp") AS last_seen
FROM s
GROUP BY topic, error_phase, error_class
"""

# Reference SQL (DuckDB dialect): one dead letter per dead-letter topic and
# complete source position, the earliest by timestamp, partition, offset; a
# dead letter with an incomplete source position is kept alone.
DEAD_LETTER_DEDUPE_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", headers FROM dead_letter_landing),
h AS (
  SELECT topic, "partition", "offset", "timestamp",
         decode(list_filter(headers, lambda x: x.key = 'dlq.source.topic')[-1].value) AS source_topic,
         decode(list_filter(headers, lambda x: x.key = 'dlq.source.partition')[-1].value) AS sp,
         decode(list_filter(headers, lambda x: x.key = 'dlq.source.offset')[-1].value) AS so
  FROM d),
s AS (
  SELECT *,
         CASE WHEN regexp_full_match(sp, '[+-]?[0-9]+') THEN TRY_CAST(sp AS INTEGER) END AS source_partition,
         CASE WHEN regexp_full_match(so, '[+-]?[0-9]+') THEN TRY_CAST(so AS BIGINT) END AS source_offset
  FROM h),
k AS (
  SELECT *, source_topic IS NOT NULL AND source_partition IS NOT NULL AND source_offset IS NOT NULL AS complete
  FROM s),
r AS (
  SELECT *, row_number() OVER (
      PARTITION BY topic, complete,
                   CASE WHEN complete THEN source_topic END,
                   CASE WHEN complete THEN source_partition ELSE "partition" END,
                   CASE WHEN complete THEN source_offset ELSE "offset" END
      ORDER BY "timestamp", "partition", "offset") AS rn
  FROM k)
SELECT topic, "partition", "offset", source_topic, source_partition, source_offset
FROM r
WHERE rn = 1
"""
