"""The table of current bookings and the changes that each merge publishes."""

from collections import defaultdict

import pytest

import brute
from bouncer.plans import upsert
from test_publication import run_dates

SCHEMA = "out_key string, source_timestamp int, source_partition int, source_offset int"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_changes_rebuild_the_table(spark, folder):
    rows = brute.job_rows(folder)
    days, by_day = run_dates(rows), defaultdict(list)
    for r in rows:
        if r["outcome"] == "kept":
            by_day[days[brute.pos(r)]].append(r)
    table, want = {}, set()
    order = lambda r: (brute.as_utc(r["timestamp"]), r["partition"], r["offset"])
    for day in sorted(by_day):
        before = dict(table)
        for r in by_day[day]:
            key = r["payload"]["deliveryId"]
            table[key] = max(table.get(key, r), r, key=order)
        for key, r in table.items():
            old = before.get(key)
            if r is not old:
                p = r["payload"]
                was = (old["partition"], old["offset"]) if old else (None, None)
                want.add((day, key, "replaced" if old else "inserted", r["partition"], r["offset"], p["truckId"], p["numberOfTires"], p["destination"], *was))
    found = [tuple(r) for r in upsert.daily_booking_changes(spark, folder).collect()]
    assert len(found) == len(want) and set(found) == want


def test_a_merge_rewrites_only_its_buckets_and_happens_once(spark, tmp_path):
    table = upsert.CompactedTable(str(tmp_path), buckets=16)
    rows = lambda *r: spark.createDataFrame(r, SCHEMA)
    table.merge(spark, rows(*[(f"k{i}", 1, 0, i) for i in range(200)], (None, 1, 0, 0)), "a")
    folders = lambda: {b.bucket: b.folder for b in table._buckets(spark)}
    first = folders()
    assert len(first) == 16
    assert table.merge(spark, rows(("k3", 2, 0, 9), ("k3", 1, 5, 5), ("k4", 0, 9, 9)), "b") == 1
    second = folders()
    assert sum(first[b] != second[b] for b in first) <= 2
    assert table.merge(spark, rows(("k5", 9, 9, 9)), "b") == 1
    table.merge(spark, rows(("k3", 2, 0, 9)), "c")
    table.merge(spark, rows(), "d")
    found = {r.out_key: r.source_offset for r in table.read(spark).collect()}
    assert found == {f"k{i}": 9 if i == 3 else i for i in range(200)} | {None: 0}
    changes = [(r.run, r.out_key, r.previous.source_offset) for r in table.changes(spark).where("run != 'a'").collect()]
    assert changes == [("b", "k3", 3)]


def test_a_merge_that_was_not_logged_is_repeated(spark, tmp_path, monkeypatch):
    table = upsert.CompactedTable(str(tmp_path))
    rows = spark.createDataFrame([("k", 1, 0, 1)], SCHEMA)
    table.merge(spark, spark.createDataFrame([("k", 0, 0, 0)], SCHEMA), "a")
    with monkeypatch.context() as broken:
        # The log entry can't be made, so the merge ends after it wrote its rows.
        broken.setattr(upsert, "_LOG_SCHEMA", "version int, missing int")
        with pytest.raises(Exception):
            table.merge(spark, rows, "b")
    assert table.read(spark).first().source_offset == 0
    table.merge(spark, rows, "b")
    assert table.read(spark).first().source_offset == 1
    assert table.changes(spark).count() == 2
