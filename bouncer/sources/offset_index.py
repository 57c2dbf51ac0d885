"""Which input files hold which offsets.

A landed table has many files, and a replay, a backfill or a day's run needs a
small slice of it. :class:`OffsetIndex` keeps the lowest and highest offset and
timestamp of each source partition in each file, so that only the files that
overlap a slice are opened. It reads no values to do so, and each file once.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bouncer.sources.envelopes import read_envelopes

INDEX_SCHEMA = (
    "file string, topic string, partition int, first_offset bigint, last_offset bigint, "
    "first_time timestamp, last_time timestamp"
)


@dataclass
class OffsetIndex:
    """The index, at ``root``, of the envelope table at ``table``. It names files as Spark does, percent-encoded."""

    table: str
    root: str

    def read(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(INDEX_SCHEMA).parquet(self.root)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], INDEX_SCHEMA)

    def refresh(self, spark: SparkSession) -> int:
        """Add the files that landed since the last time; returns how many."""
        known = {row.file for row in self.read(spark).select("file").distinct().collect()}
        new = set(read_envelopes(spark, self.table).inputFiles()) - known
        if new:
            rows = spark.read.parquet(*map(unquote, new)).select(F.input_file_name().alias("file"), "topic", "partition", "offset", "timestamp")
            bounds = rows.groupBy("file", "topic", "partition").agg(
                F.min("offset").alias("first_offset"),
                F.max("offset").alias("last_offset"),
                F.min("timestamp").alias("first_time"),
                F.max("timestamp").alias("last_time"),
            )
            bounds.coalesce(1).write.mode("append").parquet(self.root)
        return len(new)

    def _records(self, spark: SparkSession, entries: DataFrame) -> DataFrame:
        files = sorted(unquote(row.file) for row in entries.select("file").distinct().collect())
        records = read_envelopes(spark, self.table)
        return spark.read.schema(records.schema).parquet(*files) if files else records.where("false")

    def overlapping(self, spark: SparkSession, bounds: DataFrame) -> DataFrame:
        """All records of the files that hold offsets within ``bounds``.

        ``bounds`` has a row for each wanted topic partition, with start_offset
        and end_offset (not wanted itself); NULL leaves a side open."""
        within = (F.col("start_offset").isNull() | (F.col("last_offset") >= F.col("start_offset"))) & (
            F.col("end_offset").isNull() | (F.col("first_offset") < F.col("end_offset"))
        )
        return self._records(spark, self.read(spark).join(bounds, ["topic", "partition"]).where(within))

    def since(self, spark: SparkSession, when: Column) -> DataFrame:
        """All records of the files that hold a timestamp at or after ``when``."""
        return self._records(spark, self.read(spark).where(F.col("last_time") >= when))
