"""Consistent hashing with virtual nodes and bounded loads.

Every shard owns ``virtual_nodes`` points of a hash ring. A row belongs to
the first point clockwise of its own position, so a further shard takes over
only the arcs before its points. No shard holds more rows than its capacity:
what overflows a full shard continues clockwise to the next shard with room.

Rows are never walked one by one. The ring is decided on a histogram with one
count per arc (its size depends on the ring, not on the data), which gives
each arc a few ranges of ranks and the shard of each. Rows then only need
their rank within their arc. Ranks come from counts per arc and part, where a
row's part follows from its key and text: a key that repeats in a third of the rows
is ranked by many tasks, and rows are placed alike however the input is partitioned.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bouncer.llm.text import table

# Into so many parts the rows of an arc are dealt for ranking.
PARTS = 64


def ring_points(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(position, shard) of every virtual node, in ring order. Positions are signed 64-bit numbers, as rows have them."""
    return sorted((xxhash.xxh64_intdigest(f"{s}/{v}") - (1 << 63), s) for s in range(shards) for v in range(virtual_nodes))


def arc_of(position: Column, points: list[tuple[int, int]]) -> Column:
    """The arc of a position: the number of the first point at or after it, or 0 past the last one."""
    starts = np.array([p for p, _ in points], dtype=np.int64)

    @F.pandas_udf("int")
    def find(positions: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, positions.to_numpy()) % len(starts))

    return find(position)


def capacities(rows: int, shards: int, headroom: float) -> list[int]:
    """Most rows of each shard. Without headroom they add up to ``rows``: counts differ by one at most."""
    if headroom:
        return [math.ceil((1 + headroom) * rows / shards)] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def fill_ring(points: list[tuple[int, int]], arcs: dict[int, int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Deals the rows of each arc to shards: (arc, first rank, end rank, shard, first slot).

    First every shard takes rows of its own arcs; then what is left over
    continues clockwise from its arc.
    """
    room, used, dealt, over = list(room), [0] * len(room), [], []

    def take(arc: int, rank: int, end: int, shard: int) -> int:
        n = min(end - rank, room[shard])
        if n:
            dealt.append((arc, rank, rank + n, shard, used[shard]))
            room[shard] -= n
            used[shard] += n
        return rank + n

    for arc in sorted(arcs):
        rank = take(arc, 0, arcs[arc], points[arc][1])
        if rank < arcs[arc]:
            over.append((arc, rank))
    for arc, rank in over:
        step = arc
        while rank < arcs[arc]:
            step = (step + 1) % len(points)
            rank = take(arc, rank, arcs[arc], points[step][1])
    return dealt


def shard_rows(docs: DataFrame, shards: int, virtual_nodes: int = 128, headroom: float = 0.0) -> DataFrame:
    """doc_id, size (UTF-8 bytes plus 1), text_crc32, shard, and slot: the row's number in its shard.

    Slots run from 0 without gaps. NULL text counts as empty and NULL ids as
    a key of their own. An empty table gives an empty result.
    """
    points = ring_points(shards, virtual_nodes)
    text = F.coalesce(F.col("text"), F.lit(""))
    spark = docs.sparkSession
    rows = (
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64("doc_id").alias("position"),
            F.pmod(F.xxhash64("doc_id", text), F.lit(PARTS)).alias("part"),
        )
        .withColumn("arc", arc_of(F.col("position"), points))
        .checkpoint()
    )

    counts = rows.groupBy("arc", "part").agg(F.count("*").alias("n"))
    arcs = {r.arc: r.n for r in counts.groupBy("arc").agg(F.sum("n").alias("n")).collect()}
    dealt = fill_ring(points, arcs, capacities(sum(arcs.values()), shards, headroom))
    deals: dict[int, list] = {}
    for a, low, end, shard, slot in dealt:
        deals.setdefault(a, []).append((low, end, shard, slot))
    ranges = spark.createDataFrame(
        list(deals.items()), "arc int, deals array<struct<low: long, end: long, shard: int, slot: long>>"
    )
    before = F.sum("n").over(Window.partitionBy("arc").orderBy("part")) - F.col("n")
    within = Window.partitionBy("arc", "part").orderBy("position", "doc_id", "text_crc32", "size")
    ranked = (
        rows.withColumn("rank", F.row_number().over(within) - 1)
        .join(counts.select("arc", "part", before.alias("before")), ["arc", "part"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .join(F.broadcast(ranges), "arc")
        .withColumn("deal", F.filter("deals", lambda d: (d.low <= F.col("rank")) & (F.col("rank") < d.end))[0])
    )
    return ranked.select(
        "doc_id", "size", "text_crc32", F.col("deal.shard").alias("shard"),
        (F.col("deal.slot") + F.col("rank") - F.col("deal.low")).alias("slot"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    placed = shard_rows(table(spark, folder, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
