"""I-Match fingerprints: hashes of a text's terms within a band of inverse document frequency.

A term belongs to the lexicon if between ``RAREST`` and ``COMMONEST`` of all
documents hold it; that leaves out noise and what says nothing. A text's
distinct lexicon terms are sorted, and one hash is taken for each of several
random subsets of the lexicon. The subsets differ in size, so that texts of
any length have subsets that hold few of their terms: an edit changes some of
a text's hashes, rarely all.

Document frequencies are counted over all documents, in a table of
``BUCKETS`` hashed terms. Its size doesn't depend on the vocabulary, so the
lexicon is small enough for every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS, SLICES = 1 << 20, 64
RAREST, COMMONEST = 0.0005, 0.2
# How many subsets hold each lexicon term with a chance of one in 2 ** key: the fewer terms, the more subsets.
SUBSETS = {0: 1, 2: 4, 4: 16, 6: 32, 8: 64}
HASH_DIGITS = 4
EMPTY = "-" * HASH_DIGITS


def term_hashes(text: bytes) -> np.ndarray:
    """Distinct terms of a text, hashed and sorted."""
    found = list(set(text.split()))
    return np.sort(pd.util.hash_array(np.array(found, dtype=object), categorize=False)) if found else np.empty(0, np.uint64)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, dtype=np.uint32)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            if text:
                counts[np.unique(term_hashes(text) % np.uint64(BUCKETS)).astype(np.int64)] += 1
    if counts.any():
        parts = counts.reshape(SLICES, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array([zstandard.compress(p.tobytes()) for p in parts])], ["slice", "counts"])


def fit_lexicon(docs: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> np.ndarray:
    """Which buckets of hashed terms lie within the band, as BUCKETS flags."""
    total = docs.count()

    def within(group: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(zstandard.decompress(c), dtype=np.uint32).astype(np.int64) for c in group["counts"])
        flags = (counts >= max(2, rarest * total)) & (counts <= commonest * total)
        return pd.DataFrame({"slice": group["slice"].iloc[:1], "flags": [np.packbits(flags).tobytes()]})

    parts = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(_count_terms, "slice int, counts binary")
    lexicon = np.zeros((SLICES, BUCKETS // SLICES), dtype=bool)
    for row in parts.groupBy("slice").applyInPandas(within, "slice int, flags binary").collect():
        lexicon[row["slice"]] = np.unpackbits(np.frombuffer(row["flags"], dtype=np.uint8)).astype(bool)
    return lexicon.reshape(-1)


def subset_hashes(terms: np.ndarray) -> str:
    """One hash of the sorted terms in each subset; dashes where a subset holds none of them."""
    counts = list(SUBSETS.values())
    seeds = np.arange(sum(counts), dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    masks = np.repeat(np.array([(1 << k) - 1 for k in SUBSETS], dtype=np.uint64), counts)[:, None]
    chance = (terms ^ seeds) * np.uint64(0xBF58476D1CE4E5B9)
    subset, place = np.nonzero((chance ^ (chance >> np.uint64(32))) & masks == 0)
    held, ends = terms[place].tobytes(), (8 * np.searchsorted(subset, np.arange(1, len(seeds) + 1))).tolist()
    size = HASH_DIGITS // 2
    return "".join(
        hashlib.blake2b(held[a:b], digest_size=size).hexdigest() if b > a else EMPTY for a, b in zip([0, *ends], ends, strict=False)
    )


def text_fingerprint(lexicon: np.ndarray, text: bytes) -> str:
    """The fingerprint of one text: its subset hashes one after the other."""
    terms = term_hashes(text)
    return subset_hashes(terms[lexicon[(terms % np.uint64(BUCKETS)).astype(np.int64)]])


def fingerprint(lexicon: np.ndarray, text: Column) -> Column:
    """The fingerprints of a column of texts. NULL counts as empty."""
    shared = np.packbits(lexicon)

    @F.pandas_udf("string")
    def hashes(texts: pd.Series) -> pd.Series:
        flags = np.unpackbits(shared).astype(bool)
        return pd.Series([text_fingerprint(flags, t) for t in texts], dtype=object)

    return hashes(F.coalesce(text, F.lit("")).cast("binary"))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes among the subsets that hold a term of either text; 1 for equal fingerprints."""
    width, empty = F.lit(HASH_DIGITS), F.lit(EMPTY).cast("binary")

    def share(pair: Column) -> Column:
        a, b = pair["one"], pair["other"]
        starts = F.sequence(F.lit(1), F.length(a), width)
        held = F.filter(starts, lambda i: (F.substr(a, i, width) != empty) | (F.substr(b, i, width) != empty))
        same = F.filter(held, lambda i: F.substr(a, i, width) == F.substr(b, i, width))
        return F.size(same) / F.size(held)

    # A hash is found at once in bytes; in a string, every character before it is passed first.
    # The array of one pair has the bytes made once, not for each hash.
    pairs = F.array(F.struct(one.cast("binary").alias("one"), other.cast("binary").alias("other")))
    return F.when(one == other, F.lit(1.0)).otherwise(F.transform(pairs, share)[0])
