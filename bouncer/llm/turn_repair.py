"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A well-formed conversation is empty, or an optional system turn and then user
and assistant turns in alternation, ending with an assistant turn. Each
conversation is brought into that form by the cheapest edits:

=======  ====  ==============================================================
edit     cost  meaning
=======  ====  ==============================================================
keep     0     the turn stays as it is
rerole   2     the turn stays, as a user or assistant turn
delete   3     the turn goes; blank and duplicate turns always do
insert   2     an empty user or assistant turn is added
=======  ====  ==============================================================

A truncated turn that stays costs 1 more. Edits are found by Wagner-Fischer
alignment of the turns with the grammar's string of every length that can
still win: the best cost so far bounds both the lengths and the band of table
cells to fill. Of equally cheap repairs the one whose audit (the edits'
initials) comes first in ASCII order is taken.

Turns travel in runs of 64 turn numbers, so even a conversation that holds a
large share of all rows is spread over many tasks. What meets in one place is
two letters a turn. Runs are aligned piece by piece, once for each role that
the piece before may end with, which gives the same result as one alignment.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
RUN_TURNS = 64
PIECE_TURNS = 32
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
LEGAL_PAIRS = ("su", "ua", "au")
# NULL turn numbers come before all others.
FIRST_RUN = -(1 << 63)

_EDITS = "array<struct<run: long, edits: array<struct<edit: string, role: string, source: int>>>>"
_FOUND = f"illegal long, cost long, audit string, runs {_EDITS}"


class Repair(NamedTuple):
    """``report``: one row a conversation, with conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit.

    ``turns``: one row an edit, with conv_id, run, step (its order in the run),
    edit (K, R, D or I), role, text, and the turn and fault of the turn it was
    made on. Without the rows where edit is D these are the repaired conversations.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Faults of each conversation and its cheapest repair.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. NULL
    roles and texts count as empty, and a role that begins with neither s, u
    nor a fits nowhere. NULL turn numbers come first; turns that share a number
    are put in order of role and text. Rows with NULL conv_id form one
    conversation. An empty table gives two empty ones.
    """
    runs = _runs(_judged(turns))
    count = lambda fault: F.sum(F.size(F.filter("turns", lambda t: t.fault.eqNullSafe(fault)))).cast("long").alias(fault)
    numbers = F.array_compact(F.array_distinct(F.transform("turns", lambda t: t.turn)))
    span = F.max(F.array_max(numbers)) - F.min(F.array_min(numbers)) + 1 - F.sum(F.size(numbers))
    letters = F.struct("run", _letters(_initial).alias("roles"), _letters(lambda t: F.coalesce(F.left(t.fault, F.lit(1)), F.lit("-"))).alias("faults"))
    found = runs.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *[count(fault) for fault in ("blank", "duplicate", "truncated")],
        F.array_sort(F.collect_list(letters)).alias("letters"),
    )
    aligned = found.withColumn("found", F.udf(lambda runs: align(runs), _FOUND)("letters")).drop("letters").checkpoint()
    report = aligned.select("conv_id", "gaps", "blank", "duplicate", "truncated", "found.illegal", "found.cost", "found.audit")
    edits = aligned.select(F.col("conv_id").alias("id"), F.inline("found.runs")).withColumnRenamed("run", "of")
    edited = runs.join(edits, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("run") == F.col("of")))
    steps = edited.select("conv_id", "run", "turns", F.posexplode("edits").alias("step", "made"))
    source = F.get("turns", F.col("made.source"))
    return Repair(
        report,
        steps.select(
            "conv_id",
            "run",
            "step",
            F.col("made.edit").alias("edit"),
            F.coalesce("made.role", source.role).alias("role"),
            F.coalesce(source.text, F.lit("")).alias("text"),
            source.turn.alias("turn"),
            source.fault.alias("fault"),
        ),
    )


def _judged(turns: DataFrame) -> DataFrame:
    """Turns with their first fault: blank, duplicate of an earlier turn, or truncated."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    seen = Window.partitionBy("conv_id", "role", F.sha2(F.col("text").cast("binary"), 256)).orderBy(F.asc_nulls_first("turn"))
    visible = F.rtrim(F.col("text"), F.lit(WHITE))
    fault = (
        F.when(visible == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return rows.withColumn("copy", F.row_number().over(seen)).withColumn("fault", fault)


def _runs(judged: DataFrame) -> DataFrame:
    """One row for each run of turn numbers of a conversation, with its turns in order."""
    run = F.coalesce(F.floor(F.col("turn") / RUN_TURNS), F.lit(FIRST_RUN)).cast("long")
    turn = F.struct("turn", "role", "text", "copy", "fault")
    return judged.groupBy("conv_id", run.alias("run")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))


def _initial(turn: Column) -> Column:
    first = F.left(turn.role, F.lit(1))
    return F.when(first.isin("s", "u", "a"), first).otherwise("o")


def _letters(letter) -> Column:
    return F.array_join(F.transform("turns", letter), "")


def align(runs: list) -> dict:
    """The cheapest repair of a conversation, from its runs' role initials (s, u, a or o) and faults (b, d, t or -)."""
    roles = "".join(run["roles"] for run in runs)
    pieces, counts = [], []
    for run in runs:
        marks = "".join(_mark(role, fault) for role, fault in zip(run["roles"], run["faults"], strict=True))
        cut = [marks[i : i + PIECE_TURNS] for i in range(0, len(marks), PIECE_TURNS)]
        pieces += cut
        counts.append(len(cut))
    # By the last role so far: cost, rank among the audits so far, and those audits as a chain.
    ways = {"": (0, 0, None)}
    for i, piece in enumerate(pieces):
        best: dict = {}
        for before, (cost, rank, chain) in ways.items():
            for after, more, audit in piece_alignments(piece, before, i == len(pieces) - 1):
                way = (cost + more, rank, audit)
                if after not in best or way < best[after][0]:
                    best[after] = (way, chain)
        order = sorted({way[1:] for way, _ in best.values()})
        ways = {after: (way[0], order.index(way[1:]), (chain, way[2])) for after, (way, chain) in best.items()}
    cost, _, chain = min(ways.values(), key=lambda way: way[:2])
    audits: list[str] = []
    while chain:
        chain, audit = chain
        audits.append(audit)
    audits.reverse()
    edited, role = [], ""
    for run, count in zip(runs, counts, strict=True):
        edits, source = [], 0
        for letter in "".join(audits[:count]):
            given = None
            if letter == "K":
                role = run["roles"][source]
            elif letter != "D":
                role = "a" if role == "u" else "u"
                given = "assistant" if role == "a" else "user"
            edits.append({"edit": letter, "role": given, "source": None if letter == "I" else source})
            source += letter != "I"
        edited.append({"run": run["run"], "edits": edits})
        del audits[:count]
    return {
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:])),
        "cost": cost,
        "audit": "".join(e["edit"] for run in edited for e in run["edits"]),
        "runs": edited,
    }


def _mark(role: str, fault: str) -> str:
    """One letter a turn: x if it has to go, a capital if it is truncated."""
    return "x" if fault in "bd" else role.upper() if fault == "t" else role


def _gap(turns: int, letters: int) -> int:
    """The least cost of aligning so many turns with so many letters."""
    return DELETE * (turns - letters) if turns > letters else INSERT * (letters - turns)


@lru_cache(maxsize=1 << 16)
def piece_alignments(turns: str, before: str, last: bool) -> list[tuple[str, int, str]]:
    """(last role, cost, audit) of the best alignments of a piece that follows role ``before``.

    Inserts stand before the turn that follows them, so only the last piece may
    end with one, and it has to end well-formed.
    """
    best: dict[str, tuple[int, str]] = {}
    for length in sorted(range(2 * len(turns) + 3), key=lambda length: _gap(len(turns), length)):
        alternating = ("au" if before == "u" else "ua") * (length // 2 + 1)
        targets = [alternating[:length]]
        if not before and length:
            targets.append("s" + alternating[: length - 1])
        for target in targets:
            after = target[-1:] or before
            if last and after not in ("", "a"):
                continue
            limit = best[after][0] if after in best else DELETE * len(turns) + INSERT * (length + 1)
            if _gap(len(turns), length) <= limit and (found := aligned(turns, target, limit, last)):
                best[after] = min(best.get(after, found), found)
    return [(after, *found) for after, found in best.items()]


def aligned(turns: str, target: str, limit: int, open_end: bool) -> tuple[int, str] | None:
    """Cost and first audit of the cheapest edits that turn ``turns`` into ``target``; None if they cost over ``limit``."""
    n, m, never = len(turns), len(target), limit + 1

    def fits(turn: str, letter: str) -> int:
        if turn == "x" or letter == "s" != turn.lower():
            return never
        return REROLE * (turn.lower() != letter) + TRUNCATED * turn.isupper()

    # rest[i][j]: cost of the turns from i on against the target from j on. Cells outside the band can't be on a path within the limit.
    rest = [[never] * (m + 2) for _ in range(n + 2)]
    for i in range(n, -1, -1):
        for j in range(min(m, i + limit // INSERT), max(0, i - limit // DELETE) - 1, -1):
            if _gap(i, j) + _gap(n - i, m - j) > limit:
                continue
            if i == n and j == m:
                rest[i][j] = 0
                continue
            insert = INSERT if j < m and target[j] != "s" and (i < n or open_end) else never
            change = fits(turns[i], target[j]) if i < n and j < m else never
            rest[i][j] = min(never, DELETE + rest[i + 1][j], insert + rest[i][j + 1], change + rest[i + 1][j + 1])
    if rest[0][0] > limit:
        return None
    audit, i, j = [], 0, 0
    while i < n or j < m:
        here = rest[i][j]
        if i < n and here == DELETE + rest[i + 1][j]:
            audit.append("D")
            i += 1
        elif j < m and target[j] != "s" and (i < n or open_end) and here == INSERT + rest[i][j + 1]:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return rest[0][0], "".join(audit)
