"""Exact de-duplication that takes frequent texts out of the shuffle.

Texts are equal when they are identical after lower-casing A to Z; NULL
counts as empty. A Misra-Gries summary (``freqItems``) names every digest
that more than ``support`` of the rows carry. Those candidates are counted
exactly, and the small table of their winners is broadcast, so copies of a
frequent text are settled where they are read. All other groups are smaller
than ``support`` of the rows and meet through an ordinary shuffle of digests;
texts themselves are not moved.

Of equal texts the row with the largest ``doc_id`` stays. Rows that repeat
that ``doc_id`` too are copies like any other: one of them stays. NULL ids
rank below all others. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bouncer.llm.text import ascii_lower, table

# Share of all rows above which a text is frequent. The broadcast holds at most 1 / SUPPORT rows.
SUPPORT = 0.001


def text_digest(text: Column) -> Column:
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))).cast("binary"), 256)


def exact_duplicates(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256."""
    # The checkpoint fixes the row numbers that decide between repeated ids.
    rows = docs.select(
        F.col("doc_id"), text_digest(F.col("text")).alias("text_sha256"), F.monotonically_increasing_id().alias("row")
    ).checkpoint()
    best = F.max(F.struct("doc_id", "row"))
    frequent = rows.freqItems(["text_sha256"], support).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    winners = (
        rows.join(F.broadcast(frequent), "text_sha256")
        .groupBy("text_sha256")
        .agg(best.alias("best"), F.count("*").alias("group_size"))
    )
    marked = rows.join(F.broadcast(winners), "text_sha256", "left")
    group = Window.partitionBy("text_sha256")
    rest = (
        marked.where(F.col("group_size").isNull())
        .withColumn("best", best.over(group))
        .withColumn("group_size", F.count("*").over(group))
    )
    return marked.where(F.col("group_size").isNotNull()).unionByName(rest).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """``docs`` with one row of each group of equal texts; all columns stay as they are."""
    digest, keep = "__digest", "__keep"
    found = exact_duplicates(docs, support)
    same_id = (
        found.where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .groupBy("text_sha256", "keep_id")
        .agg(F.count("*").alias("copies"))
        .select(F.col("text_sha256").alias(digest), F.col("keep_id").alias(keep), "copies")
        .checkpoint()
    )

    def holding(keys: DataFrame) -> DataFrame:
        marked = docs.withColumn(digest, text_digest(F.col("text")))
        return marked.join(keys, (marked[digest] == keys[digest]) & marked["doc_id"].eqNullSafe(keys[keep]), "left_semi")

    single = holding(same_id.where("copies = 1")).drop(digest)
    repeated = same_id.where("copies > 1")
    if repeated.isEmpty():
        return single
    return single.unionByName(holding(repeated).dropDuplicates([digest, "doc_id"]).drop(digest))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of each group of equal documents stays."""
    return exact_duplicates(table(spark, folder, "documents"))
