"""Scans in offset order within each topic partition, without a hot task.

A window ``PARTITION BY topic, partition ORDER BY offset`` puts a whole topic
partition into one task; one partition may hold a third of all records. These
helpers split each topic partition into offset ranges of ``bucket_size``
(``bucket = offset DIV bucket_size``) and work in two levels:

1. a per-bucket summary (``groupBy`` with map-side partial aggregation),
   scanned in bucket order with a window over the small summary table;
2. a window within each bucket, so no task sees more than one bucket of rows;

then combine the two. The summary has one row per non-empty bucket. It is
joined back by its key with a plain equi-join: adaptive execution measures
the summary's shuffle output at run time and broadcasts it only when that
measured size is under the broadcast threshold, else the join stays a
sort-merge join.

Inputs must hold one row per position (see
:func:`bouncer.sources.envelopes.distinct_positions`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SIZE = 1 << 20
BROADCAST_MAX_ROWS = 2_000_000

KEYS = ("topic", "partition")


def join_small(
    big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner", known_rows: int | None = None
) -> DataFrame:
    """Join ``small`` to ``big``.

    ``small`` is broadcast only when its row count is known (for example a
    materialised table that was counted) and under :data:`BROADCAST_MAX_ROWS`;
    otherwise the join is left to adaptive execution, which broadcasts from the
    measured run-time size or keeps a shuffle join.
    """
    side = F.broadcast(small) if known_rows is not None and known_rows <= BROADCAST_MAX_ROWS else small
    return big.join(side, list(on), how)


def _bucket(order: str, bucket_size: int) -> Column:
    return F.floor(F.col(order) / F.lit(int(bucket_size))).cast("long")


def prefix_aggregate(
    df: DataFrame,
    value: Column,
    out: str,
    kind: str = "sum",
    keys: Sequence[str] = KEYS,
    order: str = "offset",
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Add ``out``: the sum or max of ``value`` over the rows at lower ``order``
    in the same ``keys`` group. NULL (for max) or 0 (for sum) when there are none.
    """
    if kind not in ("sum", "max"):
        raise ValueError(kind)
    agg = F.sum if kind == "sum" else F.max
    keys = list(keys)
    b = "_bucket"
    with_b = df.withColumn(b, _bucket(order, bucket_size)).withColumn("_v", value)
    summary = with_b.groupBy(*keys, b).agg(agg("_v").alias("_bucket_v"))
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, b, agg("_bucket_v").over(before).alias("_prior_buckets"))
    inside = Window.partitionBy(*keys, b).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = with_b.withColumn("_prior_rows", agg("_v").over(inside))
    joined = join_small(scanned, summary, keys + [b], "left")
    if kind == "sum":
        combined = F.coalesce(F.col("_prior_buckets"), F.lit(0)) + F.coalesce(F.col("_prior_rows"), F.lit(0))
    else:
        combined = F.greatest(F.col("_prior_buckets"), F.col("_prior_rows"))
    return joined.withColumn(out, combined).drop(b, "_v", "_prior_buckets", "_prior_rows")


def with_predecessor(
    df: DataFrame,
    columns: Sequence[str],
    out: str = "prev",
    keys: Sequence[str] = KEYS,
    order: str = "offset",
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Add struct ``out`` with ``order`` and ``columns`` of the row at the next
    lower ``order`` value in the same group; NULL for a group's first row.

    Within a bucket this is ``lag``. The first row of a bucket takes the last
    row of the previous non-empty bucket: the bucket summary keeps only the
    highest ``order`` value (a hash aggregate on a number), and those last rows
    are fetched with an equi-join instead of carrying whole rows through an
    aggregation buffer.
    """
    keys = list(keys)
    b = "_bucket"
    fields = [order] + [c for c in columns if c != order]
    with_b = df.withColumn(b, _bucket(order, bucket_size)).withColumn("_row", F.struct(*fields))
    last = with_b.groupBy(*keys, b).agg(F.max(order).alias("_last"))
    by_bucket = Window.partitionBy(*keys).orderBy(b)
    last = last.select(*keys, F.col("_last").alias(order), F.lead(b).over(by_bucket).alias("_next_bucket"))
    tails = join_small(with_b.select(*keys, order, "_row"), last.where(F.col("_next_bucket").isNotNull()), keys + [order])
    tails = tails.select(*keys, F.col("_next_bucket").alias(b), F.col("_row").alias("_prev_bucket_last"))
    inside = Window.partitionBy(*keys, b).orderBy(order)
    scanned = with_b.withColumn("_prev_row", F.lag("_row").over(inside))
    joined = join_small(scanned, tails, keys + [b], "left")
    return joined.withColumn(out, F.coalesce(F.col("_prev_row"), F.col("_prev_bucket_last"))).drop(
        b, "_row", "_prev_row", "_prev_bucket_last"
    )
