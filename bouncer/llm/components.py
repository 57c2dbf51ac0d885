"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# So few links are worked on in one task, as their many small shuffles would take more time and disk than the work itself.
FEW_LINKS = 100_000


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a, b); the component is its smallest id.

    Alternates two steps until nothing changes: each node's larger
    neighbours are linked to its smallest one, then its smaller ones are.
    Every component ends as a star, in a number of rounds that grows with the
    logarithm of its size. Links stay in Spark; each round is checkpointed.
    """

    def to_smallest(pairs: DataFrame) -> DataFrame:
        """(node, other) rows become (other, the node's smallest neighbour or itself)."""
        least = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        return pairs.join(least, "a")

    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        if state[0] <= FEW_LINKS:
            both = both.coalesce(1)
        large = to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = to_smallest(large)
        edges = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(small.select("a", F.col("least").alias("b"))).where("a != b")
        if state[0] <= FEW_LINKS:
            edges = edges.coalesce(1)
        edges = edges.distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
