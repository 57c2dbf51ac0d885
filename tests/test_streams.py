import collections
import os
from datetime import timedelta

import pytest

import brute
from bouncer.plans import delivery, jobs, reports
from bouncer.sources.envelopes import read_envelope_stream
from bouncer.sources.publication import Publication
from bouncer.streaming import streams


@pytest.fixture(scope="module")
def batch_rows(spark, sf001):
    return {(r.topic, r.partition, r.offset): tuple(r)[3:] for r in jobs.routed_delivery_job(spark, sf001).collect()}


def as_map(rows):
    out = {(r.topic, r.partition, r.offset): tuple(r)[3:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_routed_stream_equals_batch(spark, sf001, batch_rows):
    assert as_map(streams.routed_delivery_stream(spark, sf001).collect()) == batch_rows


def test_routed_stream_equals_batch_on_odd_rows(spark, data_dir):
    folder = f"{data_dir}/odd"
    batch = as_map(jobs.routed_delivery_job(spark, folder).collect())
    assert as_map(streams.routed_delivery_stream(spark, folder).collect()) == batch


def test_fixed_and_recoverer_streams_equal_batch(spark, sf001):
    fixed = as_map(jobs.fixed_topic_delivery_job(spark, sf001).collect())
    assert as_map(streams.fixed_topic_delivery_stream(spark, sf001).collect()) == fixed
    recovered = as_map(jobs.recoverer_delivery_job(spark, sf001).collect())
    assert as_map(streams.recoverer_delivery_stream(spark, sf001).collect()) == recovered


def test_restart_between_writes_loses_and_repeats_nothing(spark, sf001, batch_rows):
    rows = streams.delivery_stream_restart(spark, sf001).collect()
    got = {(r.topic, r.partition, r.offset): (r.outcome, r.dlq_topic) for r in rows}
    assert len(got) == len(rows)
    exp = {k: (v[0], v[5]) for k, v in batch_rows.items() if v[0] != "dropped"}
    assert got == exp


def test_dead_letter_folders_after_replay(spark, sf001):
    rows = streams.stream_dead_letter_sink(spark, sf001).collect()
    envelopes = {(r.topic, r.partition, r.offset): (r.dlq_topic, r.dlq_partition, r.key, r.value) for r in reports.dead_letter_envelopes(spark, sf001).collect()}
    got = {(r.topic, r.partition, r.offset): (r.dlq_topic, r.dlq_partition, r.key, r.value) for r in rows}
    assert len(got) == len(rows)
    assert got == envelopes


def test_stream_dedupe_positions(spark, sf001):
    rows = streams.stream_dedupe_positions(spark, sf001).collect()
    exp = {brute.pos(r): r for r in brute.load(sf001, "booking_records")}
    got = {(r.topic, r.partition, r.offset): r for r in rows}
    assert len(got) == len(rows) == len(exp)
    for k, r in got.items():
        assert (r.key, r.value) == (exp[k]["key"], exp[k]["value"])


def test_stream_outcome_counts_equal_summary(spark, sf001):
    summary = {tuple(r) for r in reports.outcome_summary(spark, sf001).collect()}
    assert {tuple(r) for r in streams.stream_outcome_counts(spark, sf001).collect()} == summary


def test_stream_windowed_failures(spark, sf001):
    exp = collections.Counter()
    for r in brute.job_rows(sf001):
        if r["outcome"] == "failed":
            ts = brute.as_utc(r["timestamp"])
            start = ts.replace(minute=ts.minute - ts.minute % 15, second=0, microsecond=0)
            exp[(r["dlq_topic"], start)] += 1
    rows = streams.stream_windowed_failures(spark, sf001).collect()
    got = {(r.dlq_topic, brute.as_utc(r.window_start)): r.failures for r in rows}
    assert got == dict(exp)
    for r in rows:
        assert brute.as_utc(r.window_end) - brute.as_utc(r.window_start) == timedelta(minutes=15)


def test_stream_fail_stop_writes_only_records_before_a_stop(spark, sf001, batch_rows):
    rows = streams.stream_fail_stop(spark, sf001).collect()
    for r in rows:
        k = (r.topic, r.partition, r.offset)
        assert batch_rows[k][0] == "kept" and batch_rows[k][1] == r.out_key


@pytest.mark.parametrize("files_per_batch", [1, 2, 5])
def test_stream_agrees_with_batch_however_it_is_batched(spark, sf001, batch_rows, files_per_batch):
    from bouncer.plans import delivery
    from bouncer.plans.jobs import JobSinks, booking_records, output_limit
    from bouncer.plans.workspace import run_folder
    from bouncer.sources.envelopes import land_as_files

    root = run_folder(spark, f"test-batching-{files_per_batch}")
    source = land_as_files(booking_records(spark, sf001), f"{root}/landing", 5)
    sinks = JobSinks.under(root)
    settings = streams.StreamSettings(f"{root}/checkpoint", f"test_batching_{files_per_batch}", files_per_batch)
    streams.start_delivery_stream(spark, source, delivery.delivery_rules(), output_limit(spark, sf001), sinks, settings)
    got = as_map(sinks.outcomes.read(spark).select(*delivery.RESULT_COLUMNS).collect())
    assert got == batch_rows
    written = sinks.topics.read(spark).collect()
    positions = [(r.source_topic, r.source_partition, r.source_offset) for r in written]
    assert len(positions) == len(set(positions)) == sum(1 for v in batch_rows.values() if v[0] != "dropped")


def test_restart_on_odd_rows(spark, data_dir):
    folder = f"{data_dir}/odd"
    batch = as_map(jobs.routed_delivery_job(spark, folder).collect())
    rows = streams.delivery_stream_restart(spark, folder).collect()
    got = {(r.topic, r.partition, r.offset): (r.outcome, r.dlq_topic) for r in rows}
    assert len(got) == len(rows)
    assert got == {k: (v[0], v[5]) for k, v in batch.items() if v[0] != "dropped"}


def split_input(spark, sf001, tmp_path, files):
    """The input table as a folder of several files, each landed later than the one before."""
    records = spark.read.parquet(f"{sf001}/booking_records.parquet")
    records.repartition(files, "offset").write.parquet(f"{tmp_path}/booking_records.parquet")
    spark.read.parquet(f"{sf001}/topic_configs.parquet").write.parquet(f"{tmp_path}/topic_configs.parquet")
    return str(tmp_path)


def test_restart_resumes_after_committed_batches(spark, sf001, batch_rows, tmp_path, monkeypatch):
    started = []
    start = streams.start_delivery_stream
    monkeypatch.setattr(streams, "start_delivery_stream", lambda *a: (started.append(a[5].checkpoint), start(*a)))
    rows = streams.delivery_stream_restart(spark, split_input(spark, sf001, tmp_path, 8)).collect()
    committed = sorted(f for f in os.listdir(f"{started[0]}/commits") if f.isdigit())
    assert len(started) == 2 and len(committed) >= 4
    assert len(rows) == len({(r.topic, r.partition, r.offset) for r in rows}) == sum(r[0] != "dropped" for r in batch_rows.values())


def test_position_state_grows_with_ranges(spark, sf001, tmp_path):
    folder = split_input(spark, sf001, tmp_path, 5)
    records = spark.read.parquet(f"{folder}/booking_records.parquet")
    stream = streams.new_positions_by_range(read_envelope_stream(spark, f"{folder}/booking_records.parquet", 1))
    found = []
    query = streams.run_stream(stream, streams.StreamSettings(f"{tmp_path}/checkpoint", "ranges"), lambda batch, _: found.extend(batch.collect()))
    assert sorted(map(repr, found)) == sorted(map(repr, records.distinct().select(*stream.columns).collect()))
    ranges = records.selectExpr("topic", "partition", f"offset div {streams.RANGE_OFFSETS}").distinct().count()
    assert sum(s["numRowsTotal"] for s in query.lastProgress["stateOperators"]) == ranges < records.count() / 10


def test_micro_batches_are_published_as_a_whole(spark, sf001, batch_rows, tmp_path):
    publication = Publication(f"{tmp_path}/published", delivery.RESULT_SCHEMA)
    process = streams.published_batches(delivery.delivery_rules(), 2048, publication)
    stream = streams.new_positions(read_envelope_stream(spark, f"{split_input(spark, sf001, tmp_path, 2)}/booking_records.parquet", 1))
    streams.run_stream(stream, streams.StreamSettings(f"{tmp_path}/checkpoint", "published"), process)
    assert publication.read(spark).select("batch").distinct().count() == 2
    assert publication.read_outcomes(spark).count() == len(batch_rows)
