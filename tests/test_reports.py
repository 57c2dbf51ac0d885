import collections

import pytest

import brute
import model
from bouncer.plans import reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def rows(folder):
    return brute.job_rows(folder)


def key(r, cols):
    return tuple(r[c] for c in cols)


def test_outcome_summary(spark, folder, rows):
    exp = collections.defaultdict(lambda: [0, 0])
    for r in rows:
        k = (r["outcome"], r["phase"], r["stage"], r["cls"], r["dlq_topic"], r["dlq_partition"])
        exp[k][0] += 1
        exp[k][1] += len(r["value"]) if r["value"] is not None else 0
    got = {tuple(x)[:6]: [x.records, x.value_bytes] for x in reports.outcome_summary(spark, folder).collect()}
    assert got == dict(exp)
    assert sum(v[0] for v in got.values()) == len(rows)


def test_failure_rate_by_partition(spark, folder, rows):
    exp = collections.defaultdict(collections.Counter)
    for r in rows:
        exp[(r["topic"], r["partition"])][r["outcome"]] += 1
    for x in reports.failure_rate_by_partition(spark, folder).collect():
        c = exp[(x.topic, x.partition)]
        assert (x.kept, x.dropped, x.failed) == (c["kept"], c["dropped"], c["failed"])
        assert x.records == x.kept + x.dropped + x.failed == sum(c.values())
        assert x.failure_rate == pytest.approx(c["failed"] / sum(c.values()))


def test_first_failure_per_partition(spark, folder, rows):
    by_part = collections.defaultdict(list)
    for r in rows:
        by_part[(r["topic"], r["partition"])].append(r)
    exp = {}
    for k, rs in by_part.items():
        failed = sorted((r for r in rs if r["outcome"] == "failed"), key=lambda r: r["offset"])
        if failed:
            stop = failed[0]
            kept = sum(1 for r in rs if r["outcome"] == "kept" and r["offset"] < stop["offset"])
            exp[k] = (stop["offset"], stop["phase"], stop["cls"], kept)
    got = {(x.topic, x.partition): (x.stop_offset, x.error_phase, x.error_class, x.kept_before) for x in reports.first_failure_per_partition(spark, folder).collect()}
    assert got == exp


def test_top_failing_trucks(spark, folder, rows):
    counts = collections.Counter(r["payload"]["truckId"] for r in rows if r["outcome"] == "failed" and r["payload"] and r["payload"]["truckId"] is not None)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    got = [(x.truckId, x.failures, x.rank) for x in reports.top_failing_trucks(spark, folder).orderBy("rank").collect()]
    assert got == [(t, n, i + 1) for i, (t, n) in enumerate(ranked)]
    approx = {x.truckId: x.failures for x in reports.approx_top_failing_trucks(spark, folder).collect()}
    assert approx == dict(ranked)


def test_dead_letters_by_destination_hour(spark, folder, rows):
    exp = collections.defaultdict(lambda: [0, set()])
    for r in rows:
        if r["outcome"] == "failed":
            e = exp[(r["dlq_topic"], brute.hour(r["timestamp"]))]
            e[0] += 1
            if r["key"] is not None:
                e[1].add(r["key"])
    got = {(x.dlq_topic, brute.as_utc(x.hour)): (x.failures, x.distinct_keys) for x in reports.dead_letters_by_destination_hour(spark, folder).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in exp.items()}


def test_failures_by_producer_header(spark, folder, rows):
    exp = collections.Counter((brute.header(r["headers"], "producer"), r["cls"]) for r in rows)
    got = {(x.producer, x.error_class): x.records for x in reports.failures_by_producer_header(spark, folder).collect()}
    assert got == dict(exp)


def test_approx_distinct_failing_keys(spark, folder, rows):
    exp = collections.defaultdict(lambda: [0, set()])
    for r in rows:
        if r["outcome"] == "failed":
            exp[r["dlq_topic"]][0] += 1
            if r["key"] is not None:
                exp[r["dlq_topic"]][1].add(r["key"])
    got = {x.dlq_topic: (x.failures, x.distinct_keys) for x in reports.approx_distinct_failing_keys(spark, folder).collect()}
    assert set(got) == set(exp)
    for t, (n, keys) in exp.items():
        assert got[t][0] == n
        assert abs(got[t][1] - len(keys)) <= 0.05 * len(keys)


def test_approx_value_size_quantiles(spark, folder, rows):
    sizes = collections.defaultdict(list)
    for r in rows:
        if r["value"] is not None:
            sizes[r["outcome"]].append(len(r["value"]))
    got = {x.outcome: x for x in reports.approx_value_size_quantiles(spark, folder).collect()}
    assert set(got) == set(sizes)
    for outcome, vals in sizes.items():
        n = len(vals)
        assert got[outcome].records == n
        for q, v in ((0.5, got[outcome].p50), (0.9, got[outcome].p90), (0.99, got[outcome].p99)):
            assert sum(1 for s in vals if s <= v) / n >= q - 0.01
            assert sum(1 for s in vals if s < v) / n <= q + 0.01


def test_sample_dead_letters(spark, folder, rows):
    truth = {brute.pos(r): r["dlq_topic"] for r in rows if r["outcome"] == "failed"}
    per_topic = collections.Counter(truth.values())
    first = reports.sample_dead_letters(spark, folder, size=5, seed=7).collect()
    again = reports.sample_dead_letters(spark, folder, size=5, seed=7).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    drawn = collections.Counter(x.dlq_topic for x in first)
    assert drawn == {t: min(5, n) for t, n in per_topic.items()}
    for x in first:
        assert truth[(x.topic, x.partition, x.offset)] == x.dlq_topic
    assert len({(x.topic, x.partition, x.offset) for x in first}) == len(first)


def test_oversize_record_check(spark, folder, rows):
    limit = brute.output_limit(folder)
    got = {(x.topic, x.partition, x.offset): x for x in reports.oversize_record_check(spark, folder).collect()}
    exp = {brute.pos(r) for r in rows if r["cls"] == "RECORD_TOO_LARGE"}
    assert set(got) == exp
    for k, x in got.items():
        assert x.max_bytes == limit and x.key_bytes + x.value_bytes > limit


def test_kept_output_records(spark, folder, rows):
    got = {(x.source_topic, x.source_partition, x.source_offset): x for x in reports.kept_output_records(spark, folder).collect()}
    kept = {brute.pos(r): r for r in rows if r["outcome"] == "kept"}
    assert set(got) == set(kept)
    for k, r in kept.items():
        assert got[k].key == r["out_key"].encode("utf-8")
        assert got[k].value == model.encode(r["payload"])


def test_dead_letter_envelopes(spark, folder, rows):
    got = {(x.topic, x.partition, x.offset): x for x in reports.dead_letter_envelopes(spark, folder).collect()}
    failed = {brute.pos(r): r for r in rows if r["outcome"] == "failed"}
    assert set(got) == set(failed)
    for k, r in failed.items():
        x = got[k]
        assert (x.key, x.value, x.dlq_topic, x.dlq_partition, x.error_phase, x.error_stage, x.error_class) == (
            r["key"], r["value"], r["dlq_topic"], r["dlq_partition"], r["phase"], r["stage"], r["cls"]
        )
        source_headers = r["headers"] or []
        assert [h.asDict() for h in x.headers[: len(source_headers)]] == source_headers
        extra = {h.key: h.value for h in x.headers[len(source_headers):]}
        assert extra["dlq.source.offset"] == str(r["offset"]).encode()
        assert extra["dlq.error.class"] == r["cls"].encode()


def test_kept_deliveries_upsert(spark, folder, rows):
    from pyspark.sql import functions as F

    from bouncer.plans import upsert
    from bouncer.plans.jobs import booking_records
    from bouncer.plans.workspace import run_folder

    exp = {}
    for r in rows:
        if r["outcome"] != "kept":
            continue
        cand = (brute.as_utc(r["timestamp"]), r["partition"], r["offset"])
        if r["out_key"] not in exp or cand > exp[r["out_key"]][0]:
            exp[r["out_key"]] = (cand, r)
    got = {x.out_key: x for x in upsert.kept_deliveries_upsert(spark, folder).collect()}
    assert set(got) == set(exp)
    for k, (cand, r) in exp.items():
        x = got[k]
        assert (brute.as_utc(x.source_timestamp), x.source_partition, x.source_offset) == cand
        assert (x.deliveryId, x.truckId, x.numberOfTires, x.destination) == tuple(r["payload"][f] for f in model.FIELDS)

    # Merging in two parts, then everything again, leaves the same table.
    table = upsert.CompactedTable(f"{run_folder(spark, 'test-upsert')}/table")
    kept = upsert.kept_deliveries(booking_records(spark, folder), brute.output_limit(folder))
    table.merge(spark, kept.where(F.col("source_partition") % 2 == 1))
    table.merge(spark, kept.where(F.col("source_partition") % 2 == 0))
    first = sorted(map(tuple, table.read(spark).select(*upsert.UPSERT_COLUMNS).collect()))
    table.merge(spark, kept)
    again = sorted(map(tuple, table.read(spark).select(*upsert.UPSERT_COLUMNS).collect()))
    assert first == again == sorted(map(tuple, (got[k] for k in got)))


def test_compacted_output_conflicts(spark, folder, rows):
    from bouncer.plans import upsert

    groups = collections.defaultdict(list)
    for r in rows:
        if r["outcome"] == "kept":
            groups[r["out_key"]].append((brute.as_utc(r["timestamp"]), r["partition"], r["offset"]))
    exp = {k: (len(v), max(v)) for k, v in groups.items() if len(v) > 1}
    got = {
        x.out_key: (x.records, (brute.as_utc(x.winner_timestamp), x.winner_partition, x.winner_offset))
        for x in upsert.compacted_output_conflicts(spark, folder).collect()
    }
    assert got == exp


def test_producer_failure_trend(spark, folder, rows):
    exp = collections.defaultdict(lambda: [0, 0])
    for r in rows:
        e = exp[(brute.header(r["headers"], "producer"), brute.as_utc(r["timestamp"]).date())]
        e[0] += 1
        e[1] += r["outcome"] == "failed"
    got = {(x.producer, x.day): (x.records, x.failed, x.failure_rate) for x in reports.producer_failure_trend(spark, folder).collect()}
    assert {k: v[:2] for k, v in got.items()} == {k: tuple(v) for k, v in exp.items()}
    for k, (n, f, rate) in got.items():
        assert rate == pytest.approx(f / n)
