"""Removing passages that repeat across documents, located by Aho-Corasick automata.

A window is a run of ``WINDOW`` words of one document. It repeats if its words
also start earlier: in a document with a smaller id, or earlier in the same
one. Every word that a repeating window covers is removed.

Documents are dealt to ranges of ids, a few megabytes each. First every range
sends the hashes of its distinct windows, packed, to be compared with those of
the other ranges; it learns which of them an earlier range holds. That
confirms the recurring passages, so the range then compiles them into an
automaton of its own and streams its documents through it, which finds every
place of every passage. Each passage is compiled only where it occurs: a
range's automaton doesn't grow with the table.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bouncer.llm.ranges import id_ranges
from bouncer.llm.text import table

WINDOW = 20
RANGE_BYTES = 8 << 20


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` hashed words in a row, joined from runs of 1, 2, 4 and so on."""
    out, done, run, length = None, 0, words, 1

    def join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        mixed = (a ^ (a >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + b
        return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)

    count = max(0, len(words) - size + 1)
    while True:
        if size & length:
            part = run[done : done + count]
            out = part if out is None else join(out, part)
            done += length
        if 2 * length > size:
            return out
        run, length = join(run[:-length], run[length:]), 2 * length


class RangeText:
    """The words and windows of one range's documents, in order of id and text."""

    def __init__(self, rows: pa.Table, window: int):
        ids, texts = rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is not None, ids[i] or 0, texts[i] or b""))
        self.ids = [ids[i] for i in order]
        self.words = [(texts[i] or b"").split() for i in order]
        self.ends = np.cumsum([0, *map(len, self.words)])
        joined = np.array([w for words in self.words for w in words], dtype=object)
        self.hashes = pd.util.hash_array(joined, categorize=False) if len(joined) else np.empty(0, np.uint64)
        document = np.repeat(np.arange(len(ids)), np.diff(self.ends))
        if len(joined) < window:
            self.starts = np.empty(0, np.int64)
            self.keys = np.empty(0, np.uint64)
        else:
            self.starts = np.flatnonzero(document[: len(joined) - window + 1] == document[window - 1 :])
            self.keys = window_hashes(self.hashes, window)[self.starts]


def shard_cuts(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's part of the sorted keys begins and ends."""
    bounds = np.array([i * (1 << 64) // shards for i in range(1, shards)], dtype=np.uint64)
    return np.r_[0, np.searchsorted(keys, bounds), len(keys)]


def recurring_passages(text: RangeText, known: np.ndarray, window: int) -> list[tuple[int, int, int]]:
    """Runs of repeating windows: (first word, end, first place).

    ``known`` tells of each distinct window whether an earlier range holds it;
    the first place of such a run is -1. Other runs have their first place in
    this range, which is not a repetition itself.
    """
    _, first, which = np.unique(text.keys, return_index=True, return_inverse=True)
    place = np.where(known[which], -1, text.starts[first[which]])
    repeats = np.flatnonzero(place != text.starts)
    if not len(repeats):
        return []
    start, place = text.starts[repeats], place[repeats]
    goes_on = (np.diff(start) == 1) & np.where(place[1:] < 0, place[:-1] < 0, np.diff(place) == 1)
    begin = np.flatnonzero(np.r_[True, ~goes_on])
    last = np.r_[begin[1:], len(start)] - 1
    return list(zip(start[begin].tolist(), (start[last] + window).tolist(), place[begin].tolist(), strict=True))


def covered_words(text: RangeText, passages: list[tuple[int, int, int]]) -> np.ndarray:
    """Which words lie in a passage anywhere but at its first place."""
    change = np.zeros(len(text.hashes) + 1, dtype=np.int64)
    if passages:
        words = np.unique(text.hashes, return_inverse=True)[1].tolist()
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for begin, end, place in passages:
            automaton.add_word(tuple(words[begin:end]), (end - begin, place))
        automaton.make_automaton()
        for offset, stop in zip(text.ends[:-1].tolist(), text.ends[1:].tolist(), strict=True):
            for at, (length, place) in automaton.iter(tuple(words[offset:stop])):
                end = offset + at + 1
                if end - length != place:
                    change[end - length] += 1
                    change[end] -= 1
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, window: int = WINDOW, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """doc_id, n_words, removed (word numbers from and to, in order) and text: the words that stay, joined by spaces.

    Words are split at ASCII white space. NULL text has no words. Rows that
    share a doc_id count as documents in order of their text, and NULL ids
    come first. Windows are compared by 64-bit hashes.
    """
    ranges = id_ranges(docs, range_bytes)
    shards = len(ranges.starts) + 1
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), ranges.range_of(F.col("doc_id")).alias("range")
    )

    def send(group: pa.Table) -> pa.Table:
        keys = np.unique(RangeText(group, window).keys)
        cuts = shard_cuts(keys, shards)
        parts = [(i, keys[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        own = group.column("range")[0].as_py()
        return pa.table({"shard": pa.array([i for i, _ in parts], pa.int64()), "range": pa.array([own] * len(parts), pa.int64()), "keys": pa.array([k for _, k in parts], pa.binary())})

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("range")
        keys = [np.frombuffer(k, np.uint64) for k in group.column("keys").to_pylist()]
        joined = np.concatenate(keys)
        first = np.unique(joined, return_index=True)[1]  # the first one is that of the earliest range
        known = np.ones(len(joined), dtype=bool)
        known[first] = False
        bits = [np.packbits(k).tobytes() for k in np.split(known, np.cumsum([*map(len, keys)])[:-1])]
        return pa.table({"range": group.column("range"), "shard": group.column("shard"), "known": pa.array(bits, pa.binary())})

    def remove(group: pa.Table, answers: pa.Table) -> pa.Table:
        text = RangeText(group, window)
        keys = np.unique(text.keys)
        known, cuts = np.zeros(len(keys), dtype=bool), shard_cuts(keys, shards)
        for shard, bits in zip(answers.column("shard").to_pylist(), answers.column("known").to_pylist(), strict=True):
            a, b = cuts[shard], cuts[shard + 1]
            known[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
        gone = covered_words(text, recurring_passages(text, known, window))
        removed, kept = [], []
        for words, a, b in zip(text.words, text.ends[:-1], text.ends[1:], strict=True):
            edges = np.flatnonzero(np.diff(np.r_[False, gone[a:b], False]))
            removed.append(edges.reshape(-1, 2).tolist())
            kept.append(b" ".join([w for w, x in zip(words, gone[a:b].tolist(), strict=True) if not x] if len(edges) else words))
        return pa.table({
            "doc_id": pa.array(text.ids, pa.int64()),
            "n_words": pa.array(np.diff(text.ends), pa.int64()),
            "removed": pa.array(removed, pa.list_(pa.list_(pa.int64()))),
            "text": pa.array(kept, pa.binary()).cast(pa.string()),
        })

    by_range = rows.groupBy("range")
    sent = by_range.applyInArrow(send, "shard long, range long, keys binary")
    answers = sent.groupBy("shard").applyInArrow(compare, "range long, shard long, known binary")
    return by_range.cogroup(answers.groupBy("range")).applyInArrow(
        remove, "doc_id long, n_words long, removed array<array<long>>, text string"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat, and a digest of the text without them."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
