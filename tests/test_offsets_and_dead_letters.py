import collections

import pytest

import brute
import model
from bouncer.plans import dead_letters, fail_stop, offsets
from bouncer.plans.jobs import JobSinks, booking_records
from bouncer.plans.workspace import run_folder

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_latest_committed_offsets(spark, folder):
    exp = brute.latest_commits(brute.load(folder, "consumer_offsets"))
    got = {(x.group_id, x.topic, x.partition): (brute.as_utc(x.commit_ts), x.committed_offset) for x in offsets.latest_committed_offsets(spark, folder).collect()}
    assert got == exp


def test_consumer_lag_per_partition(spark, folder):
    commits = brute.latest_commits(brute.load(folder, "consumer_offsets"))
    positions = collections.defaultdict(set)
    for r in brute.load(folder, "booking_records"):
        positions[(r["topic"], r["partition"])].add(r["offset"])
    got = {(x.group_id, x.topic, x.partition): x for x in offsets.consumer_lag_per_partition(spark, folder).collect()}
    assert set(got) == set(commits)
    for (g, t, p), (_, committed) in commits.items():
        offs = positions.get((t, p), set())
        end = max(offs) + 1 if offs else None
        x = got[(g, t, p)]
        assert (x.committed_offset, x.end_offset) == (committed, end)
        assert x.lag == (None if end is None else end - committed)
        assert x.records_behind == sum(1 for o in offs if o >= committed)


def _expected_slice(folder, keep):
    rows = brute.job_rows(folder)
    return {brute.pos(r): (r["outcome"], r["out_key"], r["phase"], r["stage"], r["cls"], r["dlq_topic"], r["dlq_partition"]) for r in rows if keep(r)}


def _first_at(rows, when):
    first = {}
    for r in rows:
        if brute.as_utc(r["timestamp"]) >= when:
            k = (r["topic"], r["partition"])
            first[k] = min(first.get(k, r["offset"]), r["offset"])
    return first


def test_replay_from_timestamp(spark, folder):
    rows = brute.load(folder, "booking_records")
    starts = _first_at(rows, brute.parse_time("2026-03-10T00:00:00Z"))
    exp = _expected_slice(folder, lambda r: (r["topic"], r["partition"]) in starts and r["offset"] >= starts[(r["topic"], r["partition"])])
    got = {(x.topic, x.partition, x.offset): tuple(x)[3:] for x in offsets.replay_from_timestamp(spark, folder).collect()}
    assert got == exp


def test_backfill_time_range(spark, folder):
    rows = brute.load(folder, "booking_records")
    starts = _first_at(rows, brute.parse_time("2026-03-05T00:00:00Z"))
    ends = _first_at(rows, brute.parse_time("2026-03-06T00:00:00Z"))

    def keep(r):
        k = (r["topic"], r["partition"])
        return k in starts and r["offset"] >= starts[k] and (k not in ends or r["offset"] < ends[k])

    exp = _expected_slice(folder, keep)
    got = {(x.topic, x.partition, x.offset): tuple(x)[3:] for x in offsets.backfill_time_range(spark, folder).collect()}
    assert got == exp


def test_resume_from_committed_offsets(spark, folder):
    commits = brute.latest_commits(brute.load(folder, "consumer_offsets"))
    start = {(t, p): off for (g, t, p), (_, off) in commits.items() if g == "delivery-router"}
    exp = _expected_slice(folder, lambda r: r["offset"] >= start.get((r["topic"], r["partition"]), r["offset"]))
    got = {(x.topic, x.partition, x.offset): tuple(x)[3:] for x in offsets.resume_from_committed_offsets(spark, folder).collect()}
    assert got == exp


# ------------------------------------------------------------- dead letters


def _inspect(r):
    h = r["headers"]
    status, _, p = model.decode(r["value"])
    return {
        "source_topic": brute.header(h, brute.H["topic"]),
        "source_partition": brute.header_int(h, brute.H["partition"]),
        "source_offset": brute.header_int(h, brute.H["offset"]),
        "error_phase": brute.header(h, brute.H["phase"]),
        "error_stage": brute.header(h, brute.H["stage"]),
        "error_class": brute.header(h, brute.H["class"]),
        "error_message": brute.header(h, brute.H["message"]),
        "status": status,
        **{f: (p[f] if p else None) for f in model.FIELDS},
    }


def test_dead_letter_inspection(spark, folder):
    rows = brute.distinct(brute.load(folder, "dead_letter_landing"))
    got = {(x.topic, x.partition, x.offset): x.asDict() for x in dead_letters.dead_letter_inspection(spark, folder).collect()}
    assert len(got) == len(rows)
    for r in rows:
        x = got[brute.pos(r)]
        for k, v in _inspect(r).items():
            assert x[k] == v, (k, r["headers"])


def _kept_dead_letters(rows):
    groups = collections.defaultdict(list)
    for r in rows:
        i = _inspect(r)
        src = (i["source_topic"], i["source_partition"], i["source_offset"])
        ident = src if None not in src else ("own", r["partition"], r["offset"])
        groups[(r["topic"], ident)].append((brute.as_utc(r["timestamp"]), r["partition"], r["offset"], r, src))
    return [min(g, key=lambda e: e[:3]) for g in groups.values()]


def test_dead_letter_dedupe(spark, folder):
    rows = brute.distinct(brute.load(folder, "dead_letter_landing"))
    exp = {brute.pos(e[3]): e[4] for e in _kept_dead_letters(rows)}
    got = {(x.topic, x.partition, x.offset): (x.source_topic, x.source_partition, x.source_offset) for x in dead_letters.dead_letter_dedupe(spark, folder).collect()}
    assert got == exp


def test_dead_letter_report(spark, folder):
    rows = brute.distinct(brute.load(folder, "dead_letter_landing"))
    exp = collections.defaultdict(lambda: [0, set(), None, None])
    for r in rows:
        i = _inspect(r)
        e = exp[(r["topic"], i["error_phase"], i["error_class"])]
        e[0] += 1
        src = (i["source_topic"], i["source_partition"], i["source_offset"])
        if None not in src:
            e[1].add(src)
        ts = brute.as_utc(r["timestamp"])
        e[2] = ts if e[2] is None else min(e[2], ts)
        e[3] = ts if e[3] is None else max(e[3], ts)
    got = {(x.topic, x.error_phase, x.error_class): (x.dead_letters, x.sources, brute.as_utc(x.first_seen), brute.as_utc(x.last_seen)) for x in dead_letters.dead_letter_report(spark, folder).collect()}
    assert got == {k: (v[0], len(v[1]), v[2], v[3]) for k, v in exp.items()}


def test_reroute_dead_letters_by_rules(spark, folder):
    rows = brute.distinct(brute.load(folder, "dead_letter_landing"))
    exp = {}
    for r in rows:
        i = _inspect(r)
        if i["status"] == "decoded" and i["numberOfTires"] is None:
            exp[brute.pos(r)] = ("null-number-of-tires-dlq-topic", None)
        elif i["error_class"] == "INVALID_DELIVERY":
            exp[brute.pos(r)] = ("invalid-delivery-dlq-topic", None)
        elif i["error_stage"] == "select-key-processor":
            exp[brute.pos(r)] = ("select-key-processor-dlq-topic", None)
        else:
            exp[brute.pos(r)] = ("default-dlq-topic", 0)
    got = {(x.topic, x.partition, x.offset): (x.new_dlq_topic, x.new_dlq_partition) for x in dead_letters.reroute_dead_letters_by_rules(spark, folder).collect()}
    assert got == exp


def test_replay_dead_letters(spark, folder):
    rows = brute.distinct(brute.load(folder, "dead_letter_landing"))
    limit = brute.output_limit(folder)
    best = {}
    for ts, part, off, r, src in _kept_dead_letters(rows):
        ident = src if None not in src else (r["topic"], r["partition"], r["offset"])
        cand = (ts, part, off, r)
        if ident not in best or cand[:3] < best[ident][:3]:
            best[ident] = cand
    exp = {}
    for ident, (_, _, _, r) in best.items():
        res = model.classify(r["value"], limit)
        t, p = model.route_rules(res)
        exp[ident] = (res["outcome"], res["out_key"], res["phase"], res["stage"], res["cls"], t, p)
    got = {(x.source_topic, x.source_partition, x.source_offset): tuple(x)[3:] for x in dead_letters.replay_dead_letters(spark, folder).collect()}
    assert got == exp


# ---------------------------------------------------------------- fail-stop


def _stops(folder):
    rows = brute.job_rows(folder)
    stop = {}
    for r in rows:
        if r["outcome"] == "failed":
            k = (r["topic"], r["partition"])
            stop[k] = min(stop.get(k, r["offset"]), r["offset"])
    return rows, stop


def test_fail_stop_delivery_job(spark, folder):
    rows, stop = _stops(folder)
    exp = {brute.pos(r): r["out_key"] for r in rows if r["outcome"] == "kept" and r["offset"] < stop.get((r["topic"], r["partition"]), float("inf"))}
    got = {(x.topic, x.partition, x.offset): x.out_key for x in fail_stop.fail_stop_delivery_job(spark, folder).collect()}
    assert got == exp
    again = fail_stop.fail_stop_restart(spark, folder).collect()
    assert len(again) == len(got)
    assert {(x.topic, x.partition, x.offset): x.out_key for x in again} == exp


def test_fail_stop_rounds(spark, folder):
    rows, _ = _stops(folder)
    by_part = collections.defaultdict(list)
    for r in rows:
        by_part[(r["topic"], r["partition"])].append(r)
    exp = {}
    for rs in by_part.values():
        n = 0
        for r in sorted(rs, key=lambda r: r["offset"]):
            if r["outcome"] == "failed":
                n += 1
                exp[brute.pos(r)] = (r["cls"], n)
    got = {(x.topic, x.partition, x.offset): (x.error_class, x.round) for x in fail_stop.fail_stop_skip_and_resume(spark, folder).collect()}
    assert got == exp


def test_fail_stop_raises_with_positions(spark, sf001):
    rows, stop = _stops(sf001)
    root = run_folder(spark, "test-fail-stop")
    commits = fail_stop.OffsetCommits(f"{root}/commits")
    with pytest.raises(fail_stop.DeliveryStopped) as first:
        fail_stop.run_fail_stop(spark, booking_records(spark, sf001), brute.output_limit(sf001), JobSinks.under(root), commits, root)
    assert first.value.stops == sorted((t, p, o) for (t, p), o in stop.items())
    with pytest.raises(fail_stop.DeliveryStopped) as second:
        fail_stop.run_fail_stop(spark, booking_records(spark, sf001), brute.output_limit(sf001), JobSinks.under(root), commits, root)
    assert second.value.stops == first.value.stops


def test_replay_effect_summary(spark, folder):
    rows = brute.distinct(brute.load(folder, "dead_letter_landing"))
    limit = brute.output_limit(folder)
    best = {}
    for ts, part, off, r, src in _kept_dead_letters(rows):
        ident = src if None not in src else (r["topic"], r["partition"], r["offset"])
        if ident not in best or (ts, part, off) < best[ident][:3]:
            best[ident] = (ts, part, off, r)
    exp = collections.Counter()
    for _, _, _, r in best.values():
        res = model.classify(r["value"], limit)
        exp[(_inspect(r)["error_class"], res["outcome"], res["cls"], model.route_rules(res)[0])] += 1
    got = {tuple(x)[:4]: x.records for x in dead_letters.replay_effect_summary(spark, folder).collect()}
    assert got == dict(exp)


def test_slices_without_records_are_empty(spark, sf001):
    assert offsets.replay_from_timestamp(spark, sf001, start="2030-01-01T00:00:00Z").count() == 0
    assert offsets.backfill_time_range(spark, sf001, start="2020-01-01T00:00:00Z", until="2020-01-02T00:00:00Z").count() == 0


def test_fail_stop_restart_after_a_crash_before_the_commit(spark, sf001, monkeypatch):
    root = run_folder(spark, "test-fail-stop-crash")
    sinks, commits = JobSinks.under(root), fail_stop.OffsetCommits(f"{root}/commits")
    run = lambda: fail_stop.run_fail_stop(spark, booking_records(spark, sf001), brute.output_limit(sf001), sinks, commits, root)

    def crash(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(fail_stop.OffsetCommits, "write", crash)
        with pytest.raises(OSError):
            run()
    written = fail_stop.read_output(spark, sinks).count()
    for _ in range(2):
        with pytest.raises(fail_stop.DeliveryStopped):
            run()
    assert written and fail_stop.read_output(spark, sinks).count() == written
