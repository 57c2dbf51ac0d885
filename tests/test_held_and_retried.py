"""Jobs that hold back, limit, retry or hand over failures, against plain-Python answers."""

import collections
from datetime import timedelta

import pytest

import brute
from bouncer.operators.flight import FAILED
from bouncer.operators.routing import ErrorTypes
from bouncer.plans import delivery, fail_stop, handovers, key_order, offsets, retries
from bouncer.plans.dead_letters import replay_dead_letters
from bouncer.plans.jobs import JobSinks, booking_records, output_limit, run_delivery_job
from bouncer.sources.envelopes import kafka_ranges
from bouncer.sources.handover import AppendOnlyStore, Handover


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def outcome(r):
    return (r["outcome"], r["out_key"], r["phase"], r["stage"], r["cls"], r["dlq_topic"], r["dlq_partition"])


def by_position(df):
    rows = df.collect()
    found = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert len(found) == len(rows)
    return found


def in_order(folder):
    return sorted(brute.job_rows(folder), key=brute.pos)


def test_a_failure_holds_back_its_key(spark, folder):
    first, want = {}, {}
    for r in in_order(folder):
        key = (r["topic"], r["partition"], r["key"])
        if key in first and r["key"] is not None:
            f = first[key]
            want[brute.pos(r)] = ("held", None, None, None, None, f["dlq_topic"], f["dlq_partition"], f["offset"])
        else:
            want[brute.pos(r)] = (*outcome(r), None)
        if r["outcome"] == "failed":
            first.setdefault(key, r)
    assert any(w[0] == "held" for w in want.values())
    assert by_position(key_order.order_preserving_delivery_job(spark, folder)) == want


def test_held_records_are_written_with_their_source_bytes(spark, sf001, tmp_path):
    sinks, source = JobSinks.under(str(tmp_path)), {brute.pos(r): r for r in brute.job_rows(sf001)}
    records, limit = booking_records(spark, sf001), output_limit(spark, sf001)
    for _ in range(2):
        key_order.run_in_key_order(records, delivery.delivery_rules(), limit, sinks, str(tmp_path))
    rows = sinks.topics.read(spark).collect()
    positions = [(r.source_topic, r.source_partition, r.source_offset) for r in rows]
    assert len(set(positions)) == len(positions)
    held = [(p, r) for p, r in zip(positions, rows) if r.error_class == key_order.HELD_BACK]
    assert held and all((r.key, r.value) == (source[p]["key"], source[p]["value"]) for p, r in held)


@pytest.mark.parametrize(("window", "limit"), [(100, 10), (20, 2), (100, 0), (50, 50)])
def test_too_many_failures_stop_a_partition(spark, folder, window, limit):
    recent, stopped, want = collections.defaultdict(lambda: collections.deque(maxlen=window)), set(), {}
    for r in in_order(folder):
        partition = (r["topic"], r["partition"])
        recent[partition].append(r["outcome"] == FAILED)
        if sum(recent[partition]) > limit:
            stopped.add(partition)
        if partition not in stopped:
            want[brute.pos(r)] = outcome(r)
    assert by_position(fail_stop.failure_limit_delivery_job(spark, folder, window, limit)) == want


def test_committed_ranges_are_what_a_resumed_run_processes(spark, folder, tmp_path):
    group, latest = "delivery-router", brute.latest_commits(brute.load(folder, "consumer_offsets"))
    partitions = collections.defaultdict(list)
    for r in brute.load(folder, "booking_records"):
        partitions[r["topic"], r["partition"]].append(r["offset"])
    want = {}
    for partition, found in partitions.items():
        low, end = min(found), max(found) + 1
        committed = latest.get((group, *partition), (None, None))[1]
        start = low if committed is None else min(max(committed, low), end)
        want[partition] = (committed, start, end, max(low - committed, 0) if committed is not None else 0)
    ranges = offsets.committed_read_ranges(spark, folder)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in ranges.collect()} == want
    root = f"{tmp_path}/job"
    first = {tuple(r)[:3] for r in offsets.resume_from_committed_offsets(spark, folder, root=root).collect()}
    assert first == {(*p, o) for p, found in partitions.items() for o in found if want[p][1] <= o < want[p][2]}
    # The next run starts from what the first one committed, and finds nothing new.
    assert offsets.resume_from_committed_offsets(spark, folder, root=root).count() == 0
    assert JobSinks.under(root).outcomes.read(spark).count() == len(first)


def test_commits_outside_a_partition_move_to_its_ends(spark):
    """Made-up commits below, inside and above the offsets of their partitions, and one for a partition that is gone."""
    records = spark.createDataFrame([("t", p, o) for p in range(4) for o in (10, 12, 19)], "topic string, partition int, offset long")
    commits = [("g", "t", 0, 4), ("g", "t", 1, 12), ("g", "t", 2, 30), ("g", "t", 9, 1), ("other", "t", 3, 15)]
    stamped = spark.createDataFrame(commits, "group_id string, topic string, partition int, committed_offset long").selectExpr("*", "timestamp'2026-01-01' AS commit_ts")
    ranges = offsets.read_ranges(stamped, records, "g")
    assert sorted(map(tuple, ranges.collect())) == [("t", 0, 4, 10, 20, 6), ("t", 1, 12, 12, 20, 0), ("t", 2, 30, 20, 20, 0), ("t", 3, None, 10, 20, 0)]
    assert kafka_ranges(ranges) == {
        "assign": '{"t": [0, 1, 2, 3]}',
        "startingOffsets": '{"t": {"0": 10, "1": 12, "2": 20, "3": 10}}',
        "endingOffsets": '{"t": {"0": 20, "1": 20, "2": 20, "3": 20}}',
    }


def test_a_restarted_recoverer_sends_only_what_is_missing(spark, folder):
    rows = handovers.recoverer_handover_restart(spark, folder).collect()
    want = sorted((*brute.pos(r), r["cls"], r["key"], r["value"]) for r in brute.job_rows(folder) if r["outcome"] == "failed")
    assert sorted(((r.topic, r.partition, r.offset, r.error_class, r.key, r.value) for r in rows), key=lambda r: r[:3]) == sorted(want, key=lambda r: r[:3])
    assert {r.run for r in rows} == {1, 2}


def test_a_repeated_handover_sends_nothing(spark, sf001, tmp_path):
    records, limit, store = booking_records(spark, sf001), output_limit(spark, sf001), AppendOnlyStore(f"{tmp_path}/received", 1)
    assert store.read(spark).count() == 0
    for _ in range(2):
        run_delivery_job(records, delivery.recoverer(Handover(store, f"{tmp_path}/ledger", chunk=7)), limit, JobSinks.under(str(tmp_path)))
    assert store.read(spark).count() == sum(r["outcome"] == "failed" for r in brute.job_rows(sf001))


def test_rules_catch_subtypes(spark):
    types = ErrorTypes((("TOO_FEW", "INVALID"), ("NONE", "TOO_FEW"), ("INVALID", "NONE"), ("OTHER", "ANY")))
    assert sorted(types.subtypes("INVALID")) == ["INVALID", "NONE", "TOO_FEW"]
    rows = spark.createDataFrame([("NONE",), ("OTHER",), ("none",), (None,)], "c string")
    assert [r[0] for r in rows.select(types.is_a(rows.c, "INVALID")).collect()] == [True, False, False, False]


def test_retried_dead_letters(spark, folder, tmp_path):
    letters, now = brute.distinct(brute.load(folder, "dead_letter_landing")), brute.parse_time("2026-03-03T00:00:00Z")

    def stands_for(r):
        source = (brute.header(r["headers"], brute.H["topic"]), *(brute.header_int(r["headers"], brute.H[c]) for c in ("partition", "offset")))
        return brute.pos(r) if None in source else source

    taken = {}
    for r in sorted(letters, key=lambda r: (brute.as_utc(r["timestamp"]), r["partition"], r["offset"]), reverse=True):
        taken[stands_for(r)] = r
    identities, runs, last, settled = {brute.pos(r): stands_for(r) for r in letters}, collections.defaultdict(set), {}, set()
    for r in brute.load(folder, "dead_letter_replays"):
        if (i := identities.get(brute.pos(r))) is not None:
            runs[i].add(r["run_id"])
            last[i] = max(brute.as_utc(r["replay_ts"]), last.get(i, brute.as_utc(r["replay_ts"])))
            if r["outcome"] in ("kept", "dropped"):
                settled.add(i)
    replayed, want = by_position(replay_dead_letters(spark, folder)), {}
    for i, r in taken.items():
        if i in settled:
            continue
        error, attempts, due = brute.header(r["headers"], brute.H["class"]), len(runs[i]), None
        action = "park"
        if error in ("TRANSIENT", "TIMEOUT", "ILLEGAL_STATE") and attempts < 3:
            due = last[i] + timedelta(hours=24 * 2 ** (attempts - 1)) if attempts else brute.as_utc(r["timestamp"])
            action = "retry" if due <= now else "wait"
        result = (replayed[i][0], replayed[i][5]) if action == "retry" else (None, None)
        want[i] = (error, attempts, action, due, *result)
    root = f"{tmp_path}/retries"
    found = by_position(retries.retry_transient_dead_letters(spark, folder, root=root))
    assert {k: (*v[:3], v[3] and brute.as_utc(v[3].astimezone(brute.UTC)), *v[4:]) for k, v in found.items()} == want
    # A run right after finds the retries of the first one settled, or waiting for their next turn.
    again = by_position(retries.retry_transient_dead_letters(spark, folder, root=root))
    for i, (_, attempts, action, _, result, _) in want.items():
        if action != "retry":
            assert again[i] == found[i]
        elif result == "failed":
            assert again[i][1] == attempts + 1 and again[i][2] in ("wait", "park")
        else:
            assert i not in again
