"""Repaired conversations and their prefix trie, compared with brute-force versions on rows made up for the tests."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from bouncer.llm import turn_repair
from bouncer.llm.conversation_trie import conversation_trie
from bouncer.llm.digests import ordered_digests
from bouncer.llm.turn_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, edit string, path int"


def invented(seed, conversations=60):
    """Made-up turns with copies, NULLs, blanks, odd roles, gaps, shared openings and one long conversation."""
    r = random.Random(seed)
    says = ["Yes.", "No?", "Why", " ", "", None, "a b!\n", "cut off"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    rows = []
    for c in range(conversations):
        for t in range(r.randrange(7) if c else 300):
            turn = None if r.random() < 0.05 else t + (t > 3) - (t == 2)
            rows.append((c, turn, roles[t % 2] if r.random() < 0.8 else r.choice(roles), r.choice(says) if t < 3 else f"{r.random()}.", "x", 1))
    return rows + rows[:40:8]


def conversations(rows):
    found = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        found[c].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: sorted(turns, key=lambda t: (*t[:2], t[2].encode(), t[3].encode())) for c, turns in found.items()}


def cheapest(roles, faults):
    """Least cost and, among its ways, the first audit: a search that extends the cheapest audit so far by one edit."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    open_ways, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(open_ways)
        if i == len(roles) and last in ("", "a"):
            return cost, audit
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i < len(roles):
            heapq.heappush(open_ways, (cost + 3, audit + "D", i + 1, last))
        for role in follow[last]:
            if role != "s":
                heapq.heappush(open_ways, (cost + 2, audit + "I", i, role))
            if i < len(roles) and faults[i] not in "bd":
                cut = faults[i] == "t"
                if roles[i] == role:
                    heapq.heappush(open_ways, (cost + cut, audit + "K", i + 1, role))
                elif role != "s":
                    heapq.heappush(open_ways, (cost + 2 + cut, audit + "R", i + 1, role))


@pytest.mark.parametrize("piece", [2, 5, 32])
def test_alignment_finds_the_first_of_the_cheapest_repairs(monkeypatch, piece):
    monkeypatch.setattr(turn_repair, "PIECE_TURNS", piece)
    r = random.Random(piece)
    for _ in range(400):
        n = r.randrange(1, 14)
        roles, faults = "".join(r.choice("suauao") for _ in range(n)), "".join(r.choice("bdt-----") for _ in range(n))
        cut = r.randrange(1, n + 1)
        runs = [{"run": i, "roles": roles[a:b], "faults": faults[a:b]} for i, (a, b) in enumerate([(0, cut), (cut, n)]) if a < b]
        found = turn_repair.align(runs)
        assert (found["cost"], found["audit"]) == cheapest(roles, faults), (roles, faults)


def test_repaired_conversations(spark):
    rows = invented(1)
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    report = {r.conv_id: r for r in repair.report.collect()}
    kept = defaultdict(list)
    for r in sorted(repair.turns.where("edit != 'D'").collect(), key=lambda r: (r.run, r.step)):
        kept[r.conv_id].append((r.role, r.text))
    expected = conversations(rows)
    assert report.keys() == expected.keys()
    for c, turns in expected.items():
        seen, faults = set(), ""
        for *_, role, text in turns:
            end = text.strip(" \t\n\x0b\x0c\r")[-1:]
            faults += "b" if not end else "d" if (role, text) in seen else "t" if end not in ".!?" else "-"
            seen.add((role, text))
        roles = "".join(t[2][0] if t[2][:1] in ("s", "u", "a") else "o" for t in turns)
        numbers = {t[1] for t in turns if t[0]}
        found = report[c]
        assert (found.cost, found.audit) == cheapest(roles, faults)
        assert [found.blank, found.duplicate, found.truncated] == [faults.count(f) for f in "bdt"]
        assert found.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert found.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        repaired, source = [], 0
        for edit in found.audit:
            role, text = (None, "") if edit == "I" else turns[source][2:]
            source += edit != "I"
            if edit != "D":
                expected_role = "assistant" if repaired and repaired[-1][0].startswith("u") else "user"
                repaired.append((role if edit == "K" else expected_role, text))
        assert kept[c] == repaired


def test_nothing_to_repair(spark):
    repair = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repair.report.count() == repair.turns.count() == 0


@pytest.mark.parametrize("container_turns", [1, 20, 50_000])
def test_conversation_trie(spark, container_turns):
    rows = [r for r in invented(2) if r[0] % 9] + [(70 + c, t, "user", f"Hello {t}", "", 0) for c in range(9) for t in range(5 + c % 3)]
    own = {c: [t[2:] for t in turns] for c, turns in conversations(rows).items()} | {500: []}
    members, nodes = defaultdict(list), {}
    for c, turns in own.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for path in sorted(members, key=len, reverse=True):
        below = [p for p in nodes if len(p) == len(path) + 1 and p[:-1] == path]
        saved = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        ends = ",".join(str(c) for c in sorted(members[path]) if len(own[c]) == len(path))
        nodes[path] = (
            min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(below),
            sum(nodes[p][5] for p in below) or 1, saved + sum(nodes[p][6] for p in below), hashlib.sha256(ends.encode()).hexdigest(),
        )
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = conversation_trie(turns, spark.createDataFrame([(500,), (71,)], "conv_id long"), container_turns)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(nodes.values(), key=repr)


def test_trie_of_nothing(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digests_of_ordered_groups(spark):
    rows = [(i % 4 or None, i, None if i % 7 == 3 else f"é{i}") for i in range(200)]
    found = ordered_digests(spark.createDataFrame(rows, "k int, i int, text string").repartition(4), ["k"], ["i"], ", ").collect()
    want = {k: hashlib.sha256(", ".join(t or "" for g, _, t in rows if g == k).encode()).hexdigest() for k in (1, 2, 3, None)}
    assert {r.k: r.sha256 for r in found} == want
