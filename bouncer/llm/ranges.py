"""Splitting a table into ranges of its ids, so that work in id order needs no single task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWEST = -(1 << 63)


@dataclass(frozen=True)
class IdRanges:
    """Ranges of ``doc_id``: ``starts`` holds the first id of every range but the lowest. NULL ids rank lowest."""

    starts: tuple[int, ...]
    least: int

    def range_of(self, doc_id: Column) -> Column:
        starts = np.array(self.starts, dtype=np.int64)

        @F.pandas_udf("long")
        def find(ids: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(starts, ids.to_numpy(), side="right"))

        return find(F.coalesce(doc_id, F.lit(LOWEST)))


def id_ranges(docs: DataFrame, range_bytes: int) -> IdRanges:
    """Ranges that hold about ``range_bytes`` of text each, from quantiles of the ids."""
    doc_id = F.coalesce(F.col("doc_id"), F.lit(LOWEST))
    total, least = docs.select(F.sum(F.octet_length("text")), F.min(doc_id)).first()
    count = -(-(total or 0) // range_bytes)
    if count < 2:
        return IdRanges((), LOWEST if least is None else least)
    cuts = [i / count for i in range(1, count)]
    found = docs.select(F.percentile_approx(doc_id, cuts, F.lit(max(10_000, 20 * count)))).first()[0]
    return IdRanges(tuple(sorted(set(found) - {least})), least)
