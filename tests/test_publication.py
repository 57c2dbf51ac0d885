"""Batches published as a whole, replaced as a whole, and never half visible."""

from datetime import date

import pytest

import brute
from bouncer.plans import daily, delivery, republish
from bouncer.plans.jobs import JobSinks, booking_records, run_delivery_job
from bouncer.sources.publication import Publication


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def run_dates(rows):
    """The day whose run takes each record: that of the latest timestamp so far in its partition."""
    latest, found = {}, {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        partition = (r["topic"], r["partition"])
        latest[partition] = max(brute.as_utc(r["timestamp"]), latest.get(partition, brute.as_utc(r["timestamp"])))
        found[brute.pos(r)] = latest[partition].date()
    return found


def test_a_rerun_replaces_whole_batches(spark, folder):
    rows = brute.job_rows(folder)
    days, want = run_dates(rows), {}
    for r in rows:
        day = days[brute.pos(r)]
        if r["outcome"] == "failed" and day >= date(2026, 3, 9):
            r["dlq_topic"], r["dlq_partition"] = "default-dlq-topic", None
        if r["outcome"] != "dropped":
            want[brute.pos(r)] = (day, r["outcome"], r["out_key"], r["dlq_topic"], r["dlq_partition"])
    found = republish.republish_delivery_batches(spark, folder).collect()
    assert len(found) == len(want)
    assert {(r.topic, r.partition, r.offset): (r.run_date, r.outcome, r.out_key, r.dlq_topic, r.dlq_partition) for r in found} == want


def test_readers_find_the_old_batch_until_the_new_one_is_whole(spark, sf001, tmp_path):
    publication = Publication(str(tmp_path), delivery.RESULT_SCHEMA)
    assert publication.read(spark).count() == publication.read_outcomes(spark).count() == 0
    records = booking_records(spark, sf001)

    def topics():
        return {r.topic for r in publication.read(spark).select("topic").distinct().collect()}

    for batch in ("1", "2"):
        with publication.publishing(spark, batch) as attempt:
            run_delivery_job(records.where(f"partition % 2 = {int(batch) - 1}"), delivery.delivery_rules(), 2048, JobSinks.of(attempt), batch)
    before, count = topics(), publication.read(spark).count()
    assert delivery.SELECT_KEY_DLQ_TOPIC in before
    with pytest.raises(RuntimeError, match="crash"), publication.publishing(spark, "1") as attempt:
        run_delivery_job(records, delivery.fixed_topic("other"), 2048, JobSinks.of(attempt), "1")
        raise RuntimeError("crash")
    assert (topics(), publication.read(spark).count()) == (before, count)
    for batch in ("1", "2"):
        with publication.publishing(spark, batch) as attempt:
            run_delivery_job(records.where(f"partition % 2 = {int(batch) - 1}"), delivery.fixed_topic("other"), 2048, JobSinks.of(attempt), batch)
    assert (topics(), publication.read(spark).count()) == ({delivery.OUTPUT_TOPIC, "other"}, count)
    with publication.publishing(spark, "2"):
        pass
    assert {r.batch for r in publication.read(spark).select("batch").distinct().collect()} == {"1"}


def test_run_dates_follow_the_latest_record_so_far(spark, folder, tmp_path):
    records = booking_records(spark, folder)
    dated = daily.with_run_date(records, daily.stored_day_ends(records, f"{tmp_path}/ends"))
    assert {(r.topic, r.partition, r.offset): r.run_date for r in dated.collect()} == run_dates(brute.job_rows(folder))


def test_days_written_together_leave_one_small_file_each(spark, sf001, tmp_path):
    records = booking_records(spark, sf001)
    ends = daily.stored_day_ends(records, f"{tmp_path}/ends")
    publication = Publication(f"{tmp_path}/published", delivery.RESULT_SCHEMA)
    dated = daily.with_run_date(records, ends)
    republish.publish_days(publication, dated, ends.select("run_date").distinct(), delivery.delivery_rules(), 2048)
    folders = [f.parent for f in (tmp_path / "published").rglob("batch=*/*.parquet")]
    assert len({f.name for f in folders}) > 2
    assert len(folders) == len(set(folders))


def test_records_after_the_last_day_have_no_run_yet(spark):
    records = spark.createDataFrame([("t", 0, offset) for offset in range(6)], "topic string, partition int, offset long")
    days = [("t", 0, date(2026, 3, 2), 4), ("t", 0, date(2026, 3, 1), 2), ("t", 1, date(2026, 3, 3), 9)]
    ends = spark.createDataFrame(days, "topic string, partition int, run_date date, next_offset long")
    assert sorted((r.offset, r.run_date.day) for r in daily.with_run_date(records, ends).collect()) == [(0, 1), (1, 1), (2, 2), (3, 2)]
