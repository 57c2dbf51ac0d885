"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

A document is the set of its distinct word shingles. Two permutations of the
32-bit numbers give its whole signature: the first scatters the shingles, the
second, shifted by k places, gives the k-th coordinate. Documents that agree
on a band of coordinates are candidates, and every link is confirmed on the
full sets. With ``BANDS`` bands of ``ROWS`` coordinates, a pair at a
similarity of 0.8 escapes all bands with a probability under 1e-7.

Large groups stay cheap. Equal sets are merged before banding. The members of
a bucket are compared with one of them, not with each other; only where that
leaves a bucket in several components are its other members compared with the
largest component and each other. Comparisons are spread over tasks in
portions of a group, so no group has to fit in one. Where many members are
left over, as among pages of one template that differ too much, only sets that
differ from the template in some of the same shingles are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bouncer.llm.components import components
from bouncer.llm.text import table

BANDS, ROWS = 45, 5
# Documents of a group that one task compares with others.
PORTION = 256
# Shingles are ranked by how often they occur in buckets of so many; at most one number a bucket reaches the driver.
RARITY_BUCKETS = 1 << 20
# Shingles hashed at a time, to stay in the processor's cache.
BLOCK = 1 << 16


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Distinct shingles of ``size`` words, hashed and sorted; a shorter text is one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    size = min(size, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(mixed)]
    return np.unique(mixed)


def _permute(x: np.ndarray, a: int, b: int) -> np.ndarray:
    """A permutation of the 32-bit numbers: multiplications by odd numbers and shifts."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(a)
    x ^= x >> np.uint32(13)
    x *= np.uint32(b)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """One row of circulant MinHash coordinates for each set; sets must not be empty."""
    out = np.full((len(sets), coordinates), 0xFFFFFFFF, dtype=np.uint32)
    done = 0
    while done < len(sets):
        stop, held = done, 0
        while stop < len(sets) and (stop == done or held + len(sets[stop]) <= BLOCK):
            held += len(sets[stop])
            stop += 1
        joined = np.concatenate(sets[done:stop])
        scattered = _permute((joined >> np.uint64(32)).astype(np.uint32) ^ joined.astype(np.uint32), 0x7FEB352D, 0x846CA68B)
        starts = np.cumsum([0, *map(len, sets[done : stop - 1])])
        for k in range(coordinates):
            out[done:stop, k] = np.minimum.reduceat(_permute(scattered + np.uint32(k), 0x85EBCA6B, 0xC2B2AE35), starts)
        done = stop
    return out


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each band of each signature; keys of different bands differ."""
    bands = signature.reshape(len(signature), -1, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(rows):
        keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i]
    return keys.astype(np.int64)


def set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketch(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, digest (of the text), n_shingles, set (NULL without words) and bands of each document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, size) for t in batch.column("text").to_pylist()]
            full = [i for i, s in enumerate(sets) if len(s)]
            keys: list = [None] * len(sets)
            for i, k in zip(full, band_keys(signatures([sets[i] for i in full], BANDS * ROWS), ROWS) if full else [], strict=True):
                keys[i] = k
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("digest"),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["doc_id", "digest", "n_shingles", "set", "bands"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(sketch, "doc_id long, digest long, n_shingles long, set long, bands array<long>")


def _sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """set and shingles of the documents in ``wanted`` (doc_id, set), each set once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, size) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(map(set_id, sets), pa.int64()), pa.array([s.tobytes() for s in sets])], ["set", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    held = texts.join(wanted.select("doc_id").distinct(), texts["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi")
    return held.select("text").mapInArrow(read, "set long, shingles binary").dropDuplicates(["set"])


def _links(probes: DataFrame, targets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a probe and a target of the same group (columns group, set) whose sets are similar.

    A group's targets are dealt to tasks in portions; its probes go to each portion.
    """
    counts = targets.groupBy("group").agg(F.ceil(F.count("*") / PORTION).alias("portions"))
    portion = F.pmod(F.xxhash64("set"), "portions")
    dealt = targets.join(counts, "group").select("group", portion.alias("portion"), "set", F.lit(0).alias("probe"))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("portions") - 1))
    sent = probes.join(counts, "group").select("group", each.alias("portion"), "set", F.lit(1).alias("probe"))
    rows = dealt.unionByName(sent).join(sets, "set").select("group", "portion", "probe", "set", "shingles")
    rows = rows.repartition("group", "portion").sortWithinPartitions("group", "portion", "probe")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, held, joined = None, [], [], None
        for batch in batches:
            found: list[tuple[int, int]] = []
            for group, part, probe, own, shingles in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != (group, part):
                    at, ids, held, joined = (group, part), [], [], None
                shingles = np.frombuffer(shingles, np.uint64)
                if not probe:
                    ids.append(own)
                    held.append(shingles)
                elif ids:
                    if joined is None:
                        joined, sizes = np.concatenate(held), np.array([*map(len, held)])
                        starts = np.cumsum(sizes) - sizes
                    place = np.minimum(np.searchsorted(shingles, joined), len(shingles) - 1)
                    both = np.add.reduceat((shingles[place] == joined).astype(np.int64), starts)
                    near = np.flatnonzero(100 * both >= percent * (sizes + len(shingles) - both))
                    found += [(own, ids[i]) for i in near if ids[i] != own]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return rows.mapInArrow(compare, "a long, b long")


def _rarity(sets: DataFrame) -> np.ndarray:
    """How frequent the shingles of each bucket are in ``sets``, on a logarithmic scale from 0 to 255."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RARITY_BUCKETS, np.int64)
        for batch in batches:
            shingles = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.uint64)
            counts += np.bincount((shingles % np.uint64(RARITY_BUCKETS)).astype(np.int64), minlength=RARITY_BUCKETS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    totals = sets.select("shingles").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = totals.select("bucket", F.least(F.floor(6 * F.log2("n")), F.lit(255)).alias("level")).toArrow()
    levels = np.zeros(RARITY_BUCKETS, np.uint8)
    levels[found.column("bucket").to_numpy()] = found.column("level").to_numpy()
    return levels


def _references(pool: DataFrame) -> DataFrame:
    """group and reference of each group in ``pool``: the shingles that more than half of its sets have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(s, np.int64) for s in batch.column("shingles").to_pylist()]
            if held:
                rows = pa.array(np.repeat(np.arange(len(held)), [*map(len, held)]))
                found = pa.table({"group": batch.column("group").take(rows), "shingle": np.concatenate(held)})
                found = found.group_by(["group", "shingle"]).aggregate([([], "count_all")])
                yield from found.select(["group", "shingle", "count_all"]).rename_columns(["group", "shingle", "n"]).to_batches()

    counts = pool.select("group", "shingles").mapInArrow(count, "group long, shingle long, n long").groupBy("group", "shingle").agg(F.sum("n").alias("n"))
    common = counts.join(pool.groupBy("group").agg(F.count("*").alias("members")), "group").where("2 * n > members")
    return common.groupBy("group").agg(F.collect_list("shingle").alias("reference"))


def rare_sharing_pairs(pool: DataFrame, percent: int) -> DataFrame:
    """Pairs (group, set) of sets from ``pool`` that may be similar; the first one is called the group.

    ``pool`` has group, set, shingles, component and outside. Sets of one
    component, and two sets that aren't outside, aren't paired.

    Near copies of one text share most shingles, so sets are told apart by
    where they differ from their group's reference, the shingles most of its
    sets have. With differences of x and y shingles, of which both have c, two
    sets differ in x + y - 2c. Similar sets differ in a ninth of their sizes'
    sum at most (at 80 percent). So either x + y is that small, and both are
    similar to the set closest to the reference, which is all they are paired
    with. Or they share differences. All sets of a group rank those alike, the
    rarest first, and the first one shared must leave room for as many as are needed.
    """
    apart, alike = 100 - percent, 100 + percent  # similar: alike * (x + y - 2c) <= apart * (sum of sizes)

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(s, np.uint64) for s in batch.column("shingles").to_pylist()]
            references = (np.array(r or [], np.int64).view(np.uint64) for r in batch.column("reference").to_pylist())
            found = [np.setxor1d(s, r, assume_unique=True).tobytes() for s, r in zip(sets, references, strict=True)]
            own = [batch.column(c) for c in ("group", "set", "component", "outside")]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array([*map(len, sets)], pa.int64()), pa.array(found, pa.binary())], ["group", "set", "component", "outside", "size", "shingles"]
            )

    schema = "group long, set long, component long, outside boolean, size long, shingles binary"
    described = pool.join(_references(pool), "group", "left").select("group", "set", "component", "outside", "shingles", "reference")
    distance = F.length("shingles") / 8
    different = described.mapInArrow(differ, schema).withColumn("excess", (alike * distance - apart * F.col("size")).cast("long")).checkpoint()
    closest = different.groupBy("group").agg(F.min(F.struct("excess", "set", "component")).alias("closest"))
    near = different.join(closest, "group").where("excess + closest.excess <= 0 AND component != closest.component")

    levels = _rarity(different)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, indexed, room = [], [], []
            for shingles, n, excess in zip(*(batch.column(c).to_pylist() for c in ("shingles", "size", "excess")), strict=True):
                shingles = np.frombuffer(shingles, np.uint64)
                # Differences that any similar set shares, and that one with no less excess does.
                least = max(1, len(shingles) - apart * n * (100 + percent) // (alike * percent))
                least_as_lower = max(1, -(-excess // alike))
                order = np.lexsort((shingles, levels[(shingles % np.uint64(RARITY_BUCKETS)).astype(np.int64)]))
                first.append(shingles[order[: max(0, len(shingles) - least + 1)]].view(np.int64))
                room.append(len(shingles) - np.arange(len(first[-1])))
                indexed.append(room[-1] >= least_as_lower)
            if first:
                rows = pa.array(np.repeat(np.arange(len(first)), [*map(len, first)]))
                own = [batch.column(c).take(rows) for c in ("group", "set", "component", "outside", "size", "excess")]
                columns = [pa.array(np.concatenate(first)), *own, pa.array(np.concatenate(room)), pa.array(np.concatenate(indexed))]
                yield pa.RecordBatch.from_arrays(columns, ["shingle", "group", "set", "component", "outside", "size", "excess", "room", "indexed"])

    rows = different.select("group", "set", "component", "outside", "size", "excess", "shingles").mapInArrow(
        rarest, "shingle long, group long, set long, component long, outside boolean, size long, excess long, room long, indexed boolean"
    )
    rows = rows.checkpoint()
    higher, lower = rows.alias("x"), rows.where("indexed").alias("y")
    wanted = [
        "x.group = y.group AND x.shingle = y.shingle AND x.component != y.component AND (x.outside OR y.outside)",
        "(x.excess > y.excess OR x.excess = y.excess AND x.set > y.set) AND x.excess + y.excess > 0",
        f"2 * {alike} * least(x.room, y.room) >= x.excess + y.excess",
        f"100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)",
    ]
    sharing = higher.join(lower, F.expr(" AND ".join(wanted))).select(F.col("x.set").alias("group"), F.col("y.set").alias("set"))
    return sharing.unionByName(near.select(F.col("closest.set").alias("group"), "set")).distinct()


def _grouped(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The rows of ``_sketch`` with component: the same for all rows that links connect, NULL without words."""
    rows = _sketch(docs, shingle_words).checkpoint()
    distinct = rows.where("set IS NOT NULL").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"))
    entries = distinct.select("set", F.explode("bands").alias("band"))
    # The smallest member stands for its bucket, so that the buckets of a group of copies mostly share one.
    shared = entries.groupBy("band").agg(F.min("set").alias("head"), F.count("*").alias("members")).where("members > 1")
    members = entries.join(shared, "band").checkpoint()
    wanted = distinct.select("doc_id", "set").join(members.select("set").distinct(), "set", "left_semi")
    sets = _sets(docs, wanted, shingle_words).checkpoint()

    stars = members.where("set != head").select(F.col("head").alias("group"), "set").distinct()
    heads = stars.select("group", F.col("group").alias("set")).distinct()
    links = _links(heads, stars, sets, percent).checkpoint()
    joined = components(links).withColumnRenamed("id", "set")
    # Buckets whose members are still apart: what is outside a bucket's main component is compared
    # with that whole component, and with all else that was found beside it.
    rest = members.where("members > 2 AND set != head").join(joined, "set", "left").select("band", "set", F.coalesce("component", "set").alias("component"))
    sizes = rest.groupBy("band", "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy("band").agg(F.max_by("component", F.struct("size", "component")).alias("group"), F.count("*").alias("parts"))
    outside = rest.join(main.where("parts > 1"), "band").where("component != group").select("group", "set").distinct().checkpoint()
    whole = outside.select("group").distinct()
    inside = whole.join(joined, whole["group"] == joined["component"]).select("group", "set").unionByName(whole.select("group", F.col("group").alias("set")))
    targets = inside.unionByName(outside).distinct()
    crowded = outside.groupBy("group").agg(F.count("*").alias("left")).where(F.col("left") > PORTION).select("group").checkpoint()
    more = _links(outside.join(crowded, "group", "left_anti"), targets.join(crowded, "group", "left_anti"), sets, percent)
    if not crowded.isEmpty():
        loose = outside.join(crowded, "group", "left_semi").withColumn("outside", F.lit(True))
        pool = targets.join(crowded, "group", "left_semi").join(loose, ["group", "set"], "left").join(joined, "set", "left")
        pool = pool.select("group", "set", F.coalesce("component", "set").alias("component"), F.coalesce("outside", F.lit(False)).alias("outside"))
        pairs = rare_sharing_pairs(pool.join(sets, "set"), percent).checkpoint()
        heads = pairs.select("group", F.col("group").alias("set")).distinct()
        more = more.unionByName(_links(heads, pairs, sets, percent))
    groups = components(links.unionByName(more))

    return rows.join(groups.withColumnRenamed("id", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row.

    Rows are linked when their shingle sets have ``percent`` of their union
    in common; ``component_id`` is the smallest doc_id a row reaches. Words
    are split at ASCII white space and compared after lower-casing A to Z. A
    text without words, or NULL, has no shingles and no links. Of rows that
    repeat a doc_id every one is kept if one is. NULL ids reach no others'
    component, but link them.
    """
    grouped = _grouped(docs, shingle_words, percent)
    least = grouped.where("set IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = grouped.join(least, "component", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group, that of the smallest doc_id; all rows without words stay.

    NULL ids rank above all others. Rows are told apart by id and text, so
    rows of other texts stay, whatever id they share with a dropped one.
    """
    rows = _grouped(docs, shingle_words, percent).where("set IS NOT NULL")
    keys = rows.groupBy("component", "doc_id", "digest").agg(F.count("*").alias("copies")).checkpoint()
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    best = keys.groupBy("component").agg(F.min(rank).alias("best"))
    marked = keys.join(best, "component").select(
        F.col("doc_id").alias("__id"), F.col("digest").alias("__digest"), "copies", rank.eqNullSafe(F.col("best")).alias("kept")
    )

    def matching(rows: DataFrame, wanted: DataFrame, how: str) -> DataFrame:
        same = (F.xxhash64(rows["text"]) == wanted["__digest"]) & rows["doc_id"].eqNullSafe(wanted["__id"])
        return rows.join(wanted, same, how)

    left = matching(docs, marked.where("NOT kept"), "left_anti")
    repeated = marked.where("kept AND copies > 1")
    if repeated.isEmpty():
        return left
    return matching(left, repeated, "left_anti").unionByName(matching(left, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share four fifths of their word pairs."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=2, percent=80)
