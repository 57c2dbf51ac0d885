"""Jobs that route, stop or resume by other rules, and replays of dead letters, against plain-Python answers."""

import collections
import re
from datetime import timedelta

import pytest

import brute
import model
from bouncer.operators.routing import PerPhase
from bouncer.plans import daily, dead_letters, fail_stop, jobs, reports, user_functions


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


def test_failures_go_to_their_producers_topic(spark, folder):
    want = {}
    for r in brute.job_rows(folder):
        if r["outcome"] == "failed":
            name = (brute.header(r["headers"], "producer") or "") + "-dlq-topic"
            legal = len(name) <= 249 and re.fullmatch(r"[A-Za-z0-9._-]+", name) and name != "-dlq-topic"
            r["dlq_topic"], r["dlq_partition"] = (name, None) if legal else ("default-dlq-topic", 0)
        want[brute.pos(r)] = outcome(r)
    assert by_position(jobs.producer_dead_letter_job(spark, folder)) == want


def test_thrown_errors_are_routed_by_type(spark, folder):
    want = {brute.pos(r): outcome(r) for r in brute.job_rows(folder)}
    assert by_position(user_functions.user_function_delivery_job(spark, folder)) == want


def test_a_subtype_takes_the_class_of_its_ancestor(spark, folder):
    class TooFewTires(user_functions.InvalidDelivery):
        pass

    def refuse_every_record(record):
        raise TooFewTires("refused") if record["key"] else KeyError("no key")

    got = by_position(user_functions.user_function_delivery_job(spark, folder, predicate_fn=refuse_every_record))
    rows = [r for r in brute.job_rows(folder) if r["phase"] != "deserialization" and r["stage"] != "select-key-processor"]
    assert rows and all(got[brute.pos(r)][4] == ("INVALID_DELIVERY" if r["key"] else "KeyError") for r in rows)


@pytest.mark.parametrize("stopping", [{"production"}, {"deserialization", "processing", "production"}, set()])
def test_only_stopping_phases_stop_a_partition(spark, folder, stopping):
    rows = brute.job_rows(folder)
    stops = {}
    for r in rows:
        if r["phase"] in stopping:
            stops[r["partition"]] = min(r["offset"], stops.get(r["partition"], r["offset"]))
    want = {brute.pos(r): outcome(r) for r in rows if r["offset"] < stops.get(r["partition"], r["offset"] + 1)}
    phases = {"deserialization", "processing", "production"} - stopping
    policy = PerPhase({phase: jobs.delivery.delivery_rules() for phase in phases})
    assert by_position(fail_stop.write_stop_delivery_job(spark, folder, policy)) == want


def test_daily_runs_resume_from_the_last_commit(spark, folder):
    want, high, committed = {}, {}, {}
    for r in sorted(brute.job_rows(folder), key=brute.pos):
        place = brute.pos(r)[:2]
        high[place] = max(high.get(place, r["timestamp"]), r["timestamp"])
        run = want.setdefault((brute.as_utc(high[place]).date(), *place), [committed.get(place, r["offset"]), 0, 0, 0, 0])
        run[1] = committed[place] = r["offset"] + 1
        run[2 + ["kept", "dropped", "failed"].index(r["outcome"])] += 1
    assert by_position(daily.daily_delivery_runs(spark, folder)) == {k: tuple(v) for k, v in want.items()}


def test_superseded_failures(spark, folder):
    def place(r):
        return (r["timestamp"], r["partition"], r["offset"])

    rows, current = brute.job_rows(folder), {}
    for r in sorted(rows, key=place):
        if r["outcome"] != "failed":
            current[(r["topic"], r["payload"]["deliveryId"].encode())] = r
    want = {}
    for r in rows:
        now = current.get((r["topic"], r["key"]))
        if r["outcome"] == "failed" and now and place(r) < place(now):
            want[brute.pos(r)] = (r["cls"], r["dlq_topic"], now["partition"], now["offset"], now["outcome"])
    assert by_position(reports.superseded_failures(spark, folder)) == want


def source(r):
    found = (brute.header(r["headers"], brute.H["topic"]), *(brute.header_int(r["headers"], brute.H[n]) for n in ("partition", "offset")))
    return None if None in found else found


def landed(folder):
    """Landed dead letters, the first of each topic and source record."""
    first = {}
    for r in sorted(brute.distinct(brute.load(folder, "dead_letter_landing")), key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        first.setdefault((r["topic"], source(r) or brute.pos(r)), r)
    return list(first.values())


def test_dead_letter_backlog(spark, folder):
    done = {brute.pos(r) for r in brute.load(folder, "dead_letter_replays") if r["outcome"] in ("kept", "dropped")}
    sources = {source(r) for r in brute.load(folder, "dead_letter_landing") if brute.pos(r) in done} - {None}
    want = collections.Counter()
    for r in landed(folder):
        if brute.pos(r) not in done and source(r) not in sources:
            age = brute.parse_time("2026-03-03T00:00:00Z") - brute.as_utc(r["timestamp"])
            name = "under 1 day" if age < timedelta(days=1) else "1 to 7 days" if age < timedelta(days=7) else "7 days or more"
            want[(r["topic"], brute.header(r["headers"], brute.H["class"]), name)] += 1
    assert by_position(dead_letters.dead_letter_backlog(spark, folder)) == {k: (n,) for k, n in want.items()}


def test_repaired_dead_letters(spark, folder):
    first = {}
    for r in sorted(landed(folder), key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        first.setdefault(source(r) or brute.pos(r), r)
    want = {}
    for place, r in first.items():
        status, _, payload = model.decode(r["value"])
        try:
            key = (r["key"] or b"").decode()
        except UnicodeDecodeError:
            continue
        if status == "decoded" and payload["deliveryId"] is None and key and key != payload["truckId"]:
            res = model.classify(model.encode({**payload, "deliveryId": key}), brute.output_limit(folder))
            topic, partition = model.route_rules(res)
            want[place] = (key, *outcome({**res, "dlq_topic": topic, "dlq_partition": partition}))
    assert by_position(dead_letters.repair_and_replay_dead_letters(spark, folder)) == want
