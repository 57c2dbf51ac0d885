"""Prefix trie of conversations: which openings are shared, and what sharing them saves.

A node stands for one sequence of first turns. The trie is built as a burst
trie. At first all conversations hang below the root as suffixes. A container
of suffixes that holds too many turns is burst: its suffixes are dealt out by
their next turn ids, one turn deeper at first, then two, four and so on. Every
container left is small enough for one task, which sorts it and sweeps through
it once to emit its nodes. The trie heads above the containers are summed up
from one row for each container.

Equal conversations count as one suffix with a weight, so copies never make a
container large. Texts are replaced by digests before anything is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bouncer.llm.digests import ordered_digests

CONTAINER_TURNS = 50_000
NO_ENDS = hashlib.sha256(b"").hexdigest()

_PATH = "array<struct<id: string, size: int>>"
_SUMS = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
# Of a container's top node, ``above`` has the turns that lead to it, and parent_conv_id is still open.
_SWEPT = f"depth long, parent_conv_id long, {_SUMS}, above {_PATH}"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one (the root) included.

    conv_id (the smallest member), depth, parent_conv_id (the parent's conv_id),
    n_convs (members), n_children, n_leaves (childless nodes in the subtree, the
    top included), saved_tokens (over the subtree, (n_convs - 1) times the UTF-8
    bytes of the node's last text) and ends_sha256 (digest of the ids of the
    members that end here, ascending, joined by commas).

    ``turns`` has conv_id (a number), turn, role and text; other columns are
    ignored. NULL roles and texts count as empty, NULL turn numbers come first,
    and turns that share a number are put in order of role and the text's
    digest. ``conversations`` (conv_id) may name conversations without turns; they end
    at the root. Rows with NULL conv_id are left out, as they belong to no
    conversation. Without conversations there are no nodes. The digests of one
    conversation's turns, 40 bytes each, have to fit in a task.
    """
    suffixes = _suffixes(turns, conversations)
    dealt = _burst(suffixes, container_turns).checkpoint()
    within = F.col("depth") <= F.size("path")
    order = dealt.where(within).repartition("head").sortWithinPartitions("head", "path")
    swept = order.select("head", "depth", "path", "n_convs", "conv_id", "ends_sha256").mapInArrow(_sweep, _SWEPT).checkpoint()
    tops = swept.where(F.col("above").isNotNull())
    ended = dealt.where(~within).select(F.col("path").alias("above"), "conv_id", "n_convs", F.lit(0).alias("tops"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"), "ends_sha256")
    below = tops.select("above", "conv_id", "n_convs", F.lit(1).alias("tops"), "n_leaves", "saved_tokens", F.lit(None).alias("ends_sha256"))
    heads = _heads(below.unionByName(ended))
    named = heads.select(F.col("key").alias("over"), F.col("conv_id").alias("parent"))
    topmost = tops.withColumn("over", _key(F.col("above"))).join(named, "over").withColumn("parent_conv_id", F.col("parent"))
    inner = heads.join(named, "over", "left").withColumn("parent_conv_id", F.col("parent"))
    return swept.where(F.col("above").isNull()).select(COLUMNS).unionByName(topmost.select(COLUMNS)).unionByName(inner.select(COLUMNS))


def _key(path: Column) -> Column:
    return F.md5(F.array_join(F.transform(path, lambda t: t.id), "").cast("binary"))


def _suffixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Distinct sequences of turns: key, path, n_convs, conv_id (the smallest) and ends_sha256."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", role.alias("role"), digest.alias("id"), F.octet_length(text).alias("size"))
    rows = turns.select("conv_id", turn.alias("item"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    paths = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    path = F.transform("items", lambda t: F.struct(t.id.alias("id"), t["size"].alias("size")))
    paths = paths.select(F.col("conv_id").cast("long").alias("conv_id"), path.alias("path")).withColumn("key", _key(F.col("path")))
    distinct = paths.groupBy("key").agg(F.any_value("path").alias("path"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    members = paths.select("key", "conv_id", F.col("conv_id").cast("string").alias("text"))
    return distinct.join(ordered_digests(members, ["key"], ["conv_id"], ",").withColumnRenamed("sha256", "ends_sha256"), "key")


def _burst(suffixes: DataFrame, container_turns: int) -> DataFrame:
    """``suffixes`` with the container (head) that each falls into, and the depth where that begins.

    A suffix that ends before gets the depth after its own end.
    """
    left, depth, settled = suffixes.checkpoint(), 1, []
    while True:
        ends = F.size("path") < depth
        settled.append(left.where(ends).withColumn("head", F.lit(None).cast("string")).withColumn("depth", F.size("path") + 1))
        left = left.where(~ends).withColumn("head", _key(F.slice("path", 1, depth)))
        held = left.groupBy("head").agg(F.sum(F.size("path") - depth + 1).alias("turns"))
        large = held.where(F.col("turns") > container_turns).select("head").checkpoint()
        settled.append(left.join(large, "head", "left_anti").withColumn("depth", F.lit(depth)))
        if large.isEmpty():
            break
        left = left.join(large, "head", "left_semi").drop("head").checkpoint()
        depth *= 2
    dealt = settled[0]
    for part in settled[1:]:
        dealt = dealt.unionByName(part)
    return dealt


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each container, whose suffixes arrive in order."""
    current, held = None, []
    for batch in batches:
        nodes: list[dict] = []
        for row in batch.to_pylist():
            if held and row["head"] != current:
                nodes += container_nodes(held)
                held = []
            current = row["head"]
            held.append(row)
        yield _as_batch(nodes)
    if held:
        yield _as_batch(container_nodes(held))


def _as_batch(nodes: list[dict]) -> pa.RecordBatch:
    path = pa.list_(pa.struct([("id", pa.string()), ("size", pa.int32())]))
    kinds = {"ends_sha256": pa.string(), "above": path}
    names = [part.split(" ")[0] for part in _SWEPT.replace(f"above {_PATH}", "above").split(", ")]
    return pa.RecordBatch.from_pylist(nodes, pa.schema([(name, kinds.get(name, pa.int64())) for name in names]))


def container_nodes(suffixes: list[dict]) -> list[dict]:
    """One sweep over the sorted suffixes of a container: a node opens where a suffix leaves the one before, and closes when the next one leaves it."""
    first = suffixes[0]["depth"] - 1
    nodes: list[dict] = []
    sizes: list[int] = []
    parents: list[int] = []
    opened: list[int] = []
    before: list[dict] = []

    def add(i: int, conv_id: int, n_convs: int) -> None:
        node = nodes[i]
        node["conv_id"] = conv_id if node["conv_id"] is None else min(conv_id, node["conv_id"])
        node["n_convs"] += n_convs

    def close() -> None:
        i = opened.pop()
        node = nodes[i]
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * sizes[i]
        if opened:
            above = nodes[opened[-1]]
            add(opened[-1], node["conv_id"], node["n_convs"])
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]

    for suffix in suffixes:
        turns, shared = suffix["path"][first:], 0
        while shared < min(len(before), len(turns)) and before[shared]["id"] == turns[shared]["id"]:
            shared += 1
        while len(opened) > shared:
            close()
        for at in range(shared, len(turns)):
            parents.append(opened[-1] if opened else -1)
            opened.append(len(nodes))
            sizes.append(turns[at]["size"])
            nodes.append({"depth": first + at + 1, "conv_id": None, "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "ends_sha256": NO_ENDS})
        add(opened[-1], suffix["conv_id"], suffix["n_convs"])
        nodes[opened[-1]]["ends_sha256"] = suffix["ends_sha256"]
        before = turns
    while opened:
        close()
    for node, parent in zip(nodes, parents, strict=True):
        if parent < 0:
            node["above"] = suffixes[0]["path"][:first]
        else:
            node["parent_conv_id"] = nodes[parent]["conv_id"]
    return nodes


def _with_heads(rows: DataFrame) -> DataFrame:
    """Each row once for every head on its path ``above``: key, over (the parent's key), depth, size (of its last text) and path."""
    heads = rows.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("above")))).withColumn("path", F.slice("above", 1, F.col("depth")))
    over = F.when(F.col("depth") > 0, _key(F.slice("path", 1, F.greatest(F.col("depth") - 1, F.lit(0)))))
    return heads.withColumns({"key": _key(F.col("path")), "over": over, "size": F.coalesce(F.get("path", F.col("depth") - 1)["size"], F.lit(0))})


def _heads(below: DataFrame) -> DataFrame:
    """Nodes above the containers, from one row for each container and for each suffix that ends above them."""
    own = F.col("depth") == F.size("above")
    heads = _with_heads(below).groupBy("key").agg(
        *[F.any_value(c).alias(c) for c in ("over", "depth", "size", "path")],
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_leaves", "saved_tokens")],
        F.sum(F.when(own, F.col("tops")).otherwise(0)).alias("tops"),
        F.coalesce(F.max(F.when(own, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"),
    ).checkpoint()
    inner = heads.where(F.col("over").isNotNull()).groupBy(F.col("over").alias("key")).agg(F.count("*").alias("inner"))
    heads = heads.join(inner, "key", "left").withColumn("n_children", F.col("tops") + F.coalesce("inner", F.lit(0)))
    added = heads.select(
        F.col("path").alias("above"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf")
    )
    sums = _with_heads(added).groupBy("key").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf"))
    return heads.join(sums, "key").withColumns({"n_leaves": F.col("n_leaves") + F.col("leaf"), "saved_tokens": F.col("saved_tokens") + F.col("saved")})
