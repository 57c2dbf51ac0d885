"""Kept deliveries merged into tables that hold the newest record per key.

:func:`kept_deliveries_upsert` keys them by the new key, as a compacted output
topic would; :func:`daily_booking_changes` keys them by delivery and also
publishes what each merge changed.

A :class:`CompactedTable` deals its keys over hash buckets. A merge reads and
rewrites only the buckets that its updates fall into, and a small log names the
folder that holds each bucket now. That log entry publishes the merge: all its
buckets and its changes at once. "Newest" is a total order (source timestamp,
then partition, then offset), so merging is idempotent and insensitive to how
the input is split or ordered: merging the same rows again, or in several
parts, gives the same table.

Keeping one row per key uses ``row_number() = 1`` over the key, which Spark
limits to one row per key inside each map task before the shuffle, so even
a key repeated across a third of the input moves one row per task.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from bouncer.operators.flight import KEPT
from bouncer.operators.routing import route
from bouncer.plans import delivery
from bouncer.plans.daily import stored_day_ends, with_run_date
from bouncer.plans.jobs import booking_records, output_limit
from bouncer.plans.workspace import run_folder

UPSERT_COLUMNS = [
    "out_key",
    "deliveryId",
    "truckId",
    "numberOfTires",
    "destination",
    "source_partition",
    "source_offset",
    "source_timestamp",
]


def newest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` (all descending)."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


_LOG_SCHEMA = "version int, run string, buckets int, bucket int, folder string"
ROWS_PER_BUCKET = 2_000_000


@dataclass
class CompactedTable:
    """A keyed table where a merge keeps the newest row per key.

    The first merge fixes the number of ``buckets``; by default it makes them
    large enough for its own rows, so give it for a table that will grow."""

    root: str
    key: str = "out_key"
    order: Sequence[str] = ("source_timestamp", "source_partition", "source_offset")
    buckets: int | None = None

    def _log(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/_versions")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], _LOG_SCHEMA)

    def _buckets(self, spark: SparkSession, run: str | None = None) -> list[Row]:
        """Each bucket's current folder, and its last version. ``done`` tells whether ``run`` merged into it."""
        return self._log(spark).groupBy("bucket").agg(
            F.max_by("folder", "version").alias("folder"),
            F.max("version").alias("version"),
            F.max("buckets").alias("buckets"),
            F.coalesce(F.bool_or(F.col("run") == F.lit(run)), F.lit(False)).alias("done"),
        ).collect()

    def current_version(self, spark: SparkSession) -> int | None:
        return max((b.version for b in self._buckets(spark)), default=None)

    def _read(self, spark: SparkSession, buckets: list[Row]) -> DataFrame:
        return spark.read.parquet(*[f"{self.root}/data/{b.folder}/bucket={b.bucket}" for b in buckets])

    def read(self, spark: SparkSession) -> DataFrame:
        buckets = [b for b in self._buckets(spark) if b.bucket is not None]
        if not buckets:
            raise FileNotFoundError(f"{self.root} holds no rows")
        return self._read(spark, buckets)

    def merge(self, spark: SparkSession, updates: DataFrame, run: str | None = None) -> int:
        """Insert new keys, replace rows by newer ones, keep the rest; returns the table's version.

        A merge named ``run`` happens once: repeated after a crash it either
        starts afresh, if the first one was never logged, or does nothing."""
        held = self._buckets(spark, run)
        version = max((b.version for b in held), default=-1)
        if any(b.done for b in held):
            return version
        version, folder = version + 1, f"merge={version + 1}-{uuid.uuid4().hex[:12]}"
        new = newest_per_key(updates, self.key, self.order).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            count = held[0].buckets if held else self.buckets or 1 + new.count() // ROWS_PER_BUCKET
            bucket = F.pmod(F.xxhash64(self.key), F.lit(count)).cast("int")
            touched = {row[0] for row in new.select(bucket).distinct().collect()}
            rows = new.withColumn("_old", F.lit(False))
            if old := [b for b in held if b.bucket in touched]:
                rows = rows.unionByName(self._read(spark, old).select(*updates.columns).withColumn("_old", F.lit(True)))
            # At most two rows a key: the one held and the newest update. Of equal ones the held one stays.
            newest = Window.partitionBy("bucket", self.key).orderBy(*[F.col(c).desc() for c in self.order], F.col("_old").desc())
            before = F.struct(*[F.lead(c).over(newest).alias(c) for c in self.order])
            # One task, and so one file, a bucket.
            dealt = rows.withColumn("bucket", bucket).repartition("bucket")
            merged = dealt.withColumns({"_n": F.row_number().over(newest), "previous": before}).where("_n = 1").drop("_n")
            merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                merged.drop("_old", "previous").write.partitionBy("bucket").parquet(f"{self.root}/data/{folder}")
                merged.where("not _old").drop("_old", "bucket").write.parquet(f"{self.root}/changes/{folder}")
            finally:
                merged.unpersist()
        finally:
            new.unpersist()
        entries = [(version, run, count, b, folder) for b in touched or [None]]
        spark.createDataFrame(entries, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_versions")
        return version

    def changes(self, spark: SparkSession) -> DataFrame:
        """The rows that merges put into the table, with the merge's ``run`` and, in ``previous``, the order columns of the row replaced (NULL if inserted)."""
        merges = self._log(spark).select("run", "folder").distinct().collect()
        if not merges:
            raise FileNotFoundError(f"{self.root} holds no rows")
        changed = spark.read.parquet(*[f"{self.root}/changes/{m.folder}" for m in merges])
        folder = F.regexp_extract(F.col("_metadata.file_path"), "/(merge=[^/]+)/[^/]+$", 1)
        names = spark.createDataFrame(merges, "run string, _folder string")
        return changed.withColumn("_folder", folder).join(names, "_folder").drop("_folder")


def kept_deliveries(records: DataFrame, max_bytes, carried: Sequence[str] = ()) -> DataFrame:
    """Kept rows of the routed delivery job with their decoded fields and the ``carried`` columns of the records."""
    routed = route(delivery.classify(records, max_bytes), delivery.delivery_rules())
    return routed.where(F.col("outcome") == F.lit(KEPT)).select(
        "out_key",
        *[F.col("payload").getField(n).alias(n) for n in delivery.PAYLOAD_FIELDS],
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("timestamp").alias("source_timestamp"),
        *carried,
    )


def kept_deliveries_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the kept deliveries into a compacted table keyed by the new key."""
    table = CompactedTable(f"{run_folder(spark, 'kept-deliveries-upsert')}/table")
    table.merge(spark, kept_deliveries(booking_records(spark, folder), output_limit(spark, folder)))
    return table.read(spark).select(*UPSERT_COLUMNS)


def daily_booking_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each day's kept records into a table of current bookings by delivery; return what each merge changed."""
    root = run_folder(spark, "daily-booking-changes")
    records = booking_records(spark, folder)
    dated = with_run_date(records, stored_day_ends(records, f"{root}/day-ends"))
    kept_deliveries(dated, output_limit(spark, folder), ["run_date"]).write.partitionBy("run_date").parquet(f"{root}/kept")
    kept = spark.read.parquet(f"{root}/kept")
    table = CompactedTable(f"{root}/bookings", "deliveryId", buckets=1 + kept.count() // ROWS_PER_BUCKET)
    for day in [row[0] for row in kept.select("run_date").distinct().orderBy("run_date").collect()]:
        table.merge(spark, kept.where(F.col("run_date") == F.lit(day)).drop("run_date"), str(day))
    return table.changes(spark).select(
        F.col("run").cast("date").alias("run_date"),
        "deliveryId",
        F.when(F.col("previous.source_offset").isNull(), "inserted").otherwise("replaced").alias("change"),
        F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"),
        "truckId",
        "numberOfTires",
        "destination",
        F.col("previous.source_partition").alias("previous_partition"),
        F.col("previous.source_offset").alias("previous_offset"),
    )


def compacted_output_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Kept records whose new key repeats on the (compacted) output topic: per
    such key, how many records share it and which one a compacted consumer
    keeps (greatest source timestamp, then partition, then offset).

    The count (partial aggregation) and the winner (one row per key and map
    task before the shuffle) are each computed per key, and only those
    one-row-per-key results are joined, so a key shared by a large share of
    the records never meets a skewed join."""
    kept = kept_deliveries(booking_records(spark, folder), output_limit(spark, folder)).distinct()
    counts = kept.groupBy("out_key").agg(F.count(F.lit(1)).alias("records")).where(F.col("records") > 1)
    winners = newest_per_key(kept, "out_key", ["source_timestamp", "source_partition", "source_offset"])
    return winners.join(counts, "out_key", "inner").select(
        "out_key",
        "records",
        F.col("source_partition").alias("winner_partition"),
        F.col("source_offset").alias("winner_offset"),
        F.col("source_timestamp").alias("winner_timestamp"),
    )
