"""Publishing whole batches at once, and replacing them at once.

A batch is several writes: dead letters, kept records, the outcome log. Here
they go into a folder of their own, an *attempt*, which no reader looks at. One
row in the manifest then names the attempt for the batch, and that row is what
publishes it. It is written as one file, so it is there or not. Readers take each
batch from the attempt that the manifest names last. Thus

* a reader finds a batch wholly old or wholly new, never half of it,
* a batch published again, even under another failure policy, replaces all of
  its old records, whatever topics they went to,
* a run that dies before its manifest row leaves readers what they had.

``<root>/topics/attempt=<id>/topic=<name>/batch=<id>``, ``<root>/outcomes/attempt=<id>/batch=<id>``
and ``<root>/manifest`` hold the files. Old attempts stay on disk, since a
reader may still be on them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bouncer.sources.sinks import RECORD_READ_SCHEMA, FileRecordSink, OutcomeLog

MANIFEST_SCHEMA = "batch string, attempt string, version bigint"


@dataclass
class Attempt:
    """Where one attempt at publishing writes."""

    name: str
    topics: FileRecordSink
    outcomes: OutcomeLog


@dataclass
class Publication:
    """Published batches below ``root``; ``outcome_schema`` is that of the outcome log."""

    root: str
    outcome_schema: str | None = None

    def attempt(self) -> Attempt:
        """A new attempt; nothing that is written to it can be read before :meth:`publish`."""
        name = uuid.uuid4().hex
        return Attempt(
            name,
            FileRecordSink(f"{self.root}/topics/attempt={name}"),
            OutcomeLog(f"{self.root}/outcomes/attempt={name}", self.outcome_schema),
        )

    def publish(self, attempt: Attempt, batches: DataFrame) -> None:
        """Make ``attempt`` the current content of ``batches`` (column ``batch``), all at once.

        A batch without any record in the attempt becomes empty."""
        last = self._manifest(batches.sparkSession).agg(F.max("version")).first()[0]
        rows = batches.select(F.col("batch").cast("string").alias("batch")).distinct()
        named = rows.withColumns({"attempt": F.lit(attempt.name), "version": F.lit(0 if last is None else last + 1).cast("long")})
        named.coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")

    @contextmanager
    def publishing(self, spark: SparkSession, batch_id) -> Iterator[Attempt]:
        """An attempt at one batch, published when the block ends without an error."""
        attempt = self.attempt()
        yield attempt
        self.publish(attempt, spark.createDataFrame([(str(batch_id),)], "batch string"))

    def _manifest(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/manifest")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], MANIFEST_SCHEMA)

    def current(self, spark: SparkSession) -> DataFrame:
        """The attempt that holds each published batch: batch, attempt."""
        latest = self._manifest(spark).groupBy("batch").agg(F.max(F.struct("version", "attempt")).alias("last"))
        return latest.select("batch", F.col("last.attempt").alias("attempt"))

    def _read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        # One row a batch, and a reader keeps to what was current when it began.
        current = self.current(spark).collect()
        attempts = sorted({row.attempt for row in current})
        if not attempts:
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(f"{schema}, attempt string").parquet(path).where(F.col("attempt").isin(attempts))
        frozen = spark.createDataFrame(current, "batch string, attempt string")
        return rows.join(frozen, ["batch", "attempt"], "left_semi").drop("attempt")

    def read(self, spark: SparkSession) -> DataFrame:
        """All published records, as :meth:`FileRecordSink.read` returns them."""
        return self._read(spark, f"{self.root}/topics", RECORD_READ_SCHEMA)

    def read_outcomes(self, spark: SparkSession) -> DataFrame:
        """The outcome log of the published batches, with their ids."""
        return self._read(spark, f"{self.root}/outcomes", f"{self.outcome_schema}, batch string")
