"""From raw documents to token sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all documents that the
one before it kept, and returns them as a DataFrame; ``folder`` holds the
tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bouncer.llm.compression_quality import drop_poor_documents
from bouncer.llm.exact_duplicates import drop_exact_duplicates
from bouncer.llm.near_duplicates import drop_near_duplicates
from bouncer.llm.sampled_pieces import default_model, sample_pieces
from bouncer.llm.source_mixing import mix_documents
from bouncer.llm.text import table
from bouncer.plans.workspace import run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_poor_documents(docs, table(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return sample_pieces(docs, default_model())


STAGES = [
    ("quality", keep_good_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("encode_pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``; each result is written before the next stage reads it."""
    target = run_folder(spark, "corpus-pipeline")
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
