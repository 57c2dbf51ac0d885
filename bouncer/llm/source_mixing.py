"""Mixing sources to target weights by Sainte-Laguë apportionment.

Every source's documents lie end to end in seeded order, in shards of about
``SHARD_WORDS`` words. A seat of the mix is one word, so that small sources get
their share too. All seats go to the sources by highest quotients, then those
of a source to its shards, again by highest quotients. So every shard gets an
integer quota of words, and a shard can be selected from without looking at any
other: whole passes over its documents first, then the rest of its quota from
its start. As the order is seeded, that start is a random choice of documents,
and only the last of them can be cut.

Nothing is taken more than ``MOST_REPEATS`` times. The same rows and seed give
the same mix, however they are partitioned.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bouncer.llm.text import table, word_count

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
SHARD_WORDS = 1 << 18


def targets(sizes: Sequence[int], weights: Sequence[float], most_repeats: int = MOST_REPEATS) -> list[float]:
    """Words wanted of each source: all sizes shared by weight, none above ``most_repeats`` times its size.

    What a source can't give is shared among the others by weight.
    """
    wanted, left, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while left:
        total = sum(weights[i] for i in left)
        full = {i for i in left if rest * weights[i] / total > most_repeats * sizes[i]}
        if not full:
            for i in left:
                wanted[i] = rest * weights[i] / total
            break
        for i in full:
            wanted[i] = float(most_repeats * sizes[i])
        rest -= sum(wanted[i] for i in full)
        left -= full
    return wanted


def apportion(votes: Sequence[float], seats: int, most: Sequence[int]) -> list[int]:
    """Sainte-Laguë: each seat goes to the highest quotient votes / (2 * seats so far + 1).

    No one gets more than ``most``. Seats that are certain are dealt at once
    by a divisor just too large; only the last ones are dealt one by one.
    """
    total = sum(votes)
    won = [0] * len(votes)
    if total > 0 and seats > len(votes):
        divisor = total / (seats - len(votes) / 2)
        won = [min(m, int(v / divisor + 0.5)) for v, m in zip(votes, most, strict=True)]
    queue = [(-v / (2 * w + 1), i) for i, (v, w, m) in enumerate(zip(votes, won, most, strict=True)) if w < m and v > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(won)):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        won[i] += 1
        if won[i] < most[i]:
            heapq.heappush(queue, (-votes[i] / (2 * won[i] + 1), i))
    return won


def shard_quotas(shards: DataFrame) -> DataFrame:
    """``shards`` with column quota: each source's seats dealt to its shards as ``apportion`` does.

    Needs columns place (of the source), shard, words and seats. A shard can
    win few seats more than the divisor gives it for certain, so only that
    many quotients of each are ranked.
    """
    source, most = Window.partitionBy("place"), MOST_REPEATS * F.col("words")
    total, count = F.greatest(F.sum("words").over(source), F.lit(1)), F.count("*").over(source)
    certain = F.when(F.col("seats") > count, F.floor(F.col("words") * (F.col("seats") - count / 2) / total + 0.5)).otherwise(0)
    sure = shards.withColumn("sure", F.coalesce(F.least(most, certain), F.lit(0)).cast("long")).withColumn(
        "more", F.least(most - F.col("sure"), F.coalesce(F.ceil(F.col("words") / total * count), F.lit(0)) + 1)
    )
    sure = sure.withColumn("open", F.col("seats") - F.sum("sure").over(source))
    next_seats = sure.withColumn("next", F.explode(F.sequence(F.lit(0).cast("long"), F.col("more"))))
    quotient = F.when(F.col("next") < F.col("more"), F.col("words") / (2 * (F.col("sure") + F.col("next")) + 1)).otherwise(-1.0)
    won = (F.row_number().over(source.orderBy(F.desc("quotient"), "shard")) <= F.col("open")) & (F.col("quotient") > 0)
    return (
        next_seats.withColumn("quotient", quotient)
        .withColumn("won", won)
        .groupBy("place", "shard", "words")
        .agg((F.max("sure") + F.count_if("won")).alias("quota"))
    )


def _placed(docs: DataFrame, seed: int, weights: Sequence[float]) -> DataFrame:
    """``docs`` as column doc, with size, source_size, target, passes (how often it is taken whole) and rest (words of one more pass)."""
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("doc")).select(
        "doc",
        F.col("doc.source").alias("source"),
        word_count(F.col("doc.text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text").alias("order"),
    )
    found = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in found]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    seats = apportion(wanted, round(sum(wanted)), [MOST_REPEATS * s for s in sizes])
    parts = [-(-s // SHARD_WORDS) or 1 for s in sizes]
    plan = spark.createDataFrame(
        [(i, r.source, s, float(t), n, p) for i, (r, s, t, n, p) in enumerate(zip(found, sizes, wanted, seats, parts, strict=True))],
        "place int, of string, source_size long, target double, seats long, shards long",
    )
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("shard", F.pmod("order", "shards"))

    quotas = shard_quotas(rows.groupBy("place", "shard", "seats").agg(F.sum("size").alias("words")))
    words = F.greatest("words", F.lit(1))
    taken = quotas.select("place", "shard", F.floor(F.col("quota") / words).alias("passes"), (F.col("quota") % words).alias("open"))
    line = Window.partitionBy("place", "shard").orderBy("order", "doc.doc_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("start", F.sum("size").over(line) - F.col("size")).join(taken, ["place", "shard"])
    rest = F.greatest(F.lit(0), F.least(F.col("size"), F.col("open") - F.col("start")))
    return rows.select("doc", "size", "source_size", "target", "passes", rest.alias("rest"))


def mix_sizes(docs: DataFrame, seed: int = 0, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """doc_id, size, source_size, target, and taken: the words the mix takes of each document, repeats counted.

    Sources in code point order, NULL last, weigh ``weights`` in turn.
    Documents without words, also those with NULL text, have size and taken 0.
    """
    taken = F.col("passes") * F.col("size") + F.col("rest")
    return _placed(docs, seed, weights).select("doc.doc_id", "size", "source_size", "target", taken.alias("taken"))


def mix_documents(docs: DataFrame, seed: int = 0, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The mix itself: ``docs`` with each document as often as it is taken, and its columns unchanged.

    Documents stay whole: the one that a shard's last pass would take in part is taken
    in full, so a source's total may exceed its target by a document per shard.
    Documents without words are not in the mix.
    """
    times = (F.col("passes") + (F.col("rest") > 0).cast("long")).cast("int")
    taken = _placed(docs, seed, weights).where("size > 0").select("doc", F.explode(F.array_repeat(F.lit(0), times)))
    return taken.select([F.col("doc")[c].alias(c) for c in docs.columns])


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mix_sizes(table(spark, folder, "documents"))
