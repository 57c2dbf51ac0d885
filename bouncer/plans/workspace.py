"""Folders for the files a run writes.

Runs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (read from the session), one new sub-folder per
run, so that executors on any machine see the same files and nothing is
written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: runs need a shared folder to write to")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of ``name``."""
    return f"{shared_root(spark)}/bouncer-runs/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once and read back, for a plan that uses them more than once.

    What made them isn't computed again, also when an executor is lost."""
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
