import collections
import random

import pytest

import brute
import model
from bouncer.operators.ordered import prefix_aggregate, with_predecessor
from bouncer.plans import delivery

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, brute.distinct(brute.load(folder, "booking_records"))


def _objects(rows):
    for r in rows:
        if r["value"] is None:
            continue
        try:
            text = r["value"].decode("utf-8")
        except UnicodeDecodeError:
            continue
        ok, obj = model.parse_object(text)
        if ok and isinstance(obj, dict):
            yield r, obj


def _decoded_with_id(rows):
    for r in rows:
        status, _, payload = model.decode(r["value"])
        if status == "decoded" and payload["deliveryId"] is not None:
            yield r, payload


def _by_partition(rows):
    parts = collections.defaultdict(list)
    for r in rows:
        parts[(r["topic"], r["partition"])].append(r)
    for rs in parts.values():
        rs.sort(key=lambda r: r["offset"])
    return parts


def test_ordered_scans_across_small_buckets(spark):
    """Prefix sums, prefix maxima and predecessors agree with a sorted scan
    when partitions span many offset buckets, with gaps and empty buckets."""
    rnd = random.Random(5)
    rows = []
    for p in range(3):
        offset = rnd.randrange(0, 20)
        for _ in range(60):
            offset += rnd.choice([1, 1, 2, 7, 15])
            rows.append(("t", p, offset, rnd.randrange(0, 4), rnd.randrange(-50, 50)))
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, flag int, v int")
    from pyspark.sql import functions as F

    sums = prefix_aggregate(df, F.col("flag"), "before", "sum", bucket_size=5)
    maxes = prefix_aggregate(df, F.col("v"), "high", "max", bucket_size=5)
    prev = with_predecessor(df, ["v"], "prev", bucket_size=5)
    got_sum = {(r.partition, r.offset): r.before for r in sums.collect()}
    got_max = {(r.partition, r.offset): r.high for r in maxes.collect()}
    got_prev = {(r.partition, r.offset): (None if r.prev is None else (r.prev.offset, r.prev.v)) for r in prev.collect()}
    for p in range(3):
        part = sorted((r for r in rows if r[1] == p), key=lambda r: r[2])
        total, high, last = 0, None, None
        for r in part:
            k = (p, r[2])
            assert got_sum[k] == total
            assert got_max[k] == high
            assert got_prev[k] == last
            total += r[3]
            high = r[4] if high is None else max(high, r[4])
            last = (r[2], r[4])
