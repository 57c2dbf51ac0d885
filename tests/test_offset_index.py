"""Slices of an input table are read from the files that hold them, and nothing else changes."""

import pytest

from bouncer.plans import offsets
from bouncer.sources.offset_index import OffsetIndex


@pytest.fixture(scope="module")
def landed(spark, sf001, tmp_path_factory):
    """The input table in files that each hold a short run of offsets, in a folder with a blank and a plus sign in its name."""
    folder = str(tmp_path_factory.mktemp("landed +1"))
    records = spark.read.parquet(f"{sf001}/booking_records.parquet")
    records.repartitionByRange(12, "partition", "offset").write.parquet(f"{folder}/booking_records.parquet")
    spark.read.parquet(f"{sf001}/topic_configs.parquet").write.parquet(f"{folder}/topic_configs.parquet")
    return folder


def test_only_overlapping_files_are_opened(spark, landed, tmp_path):
    index = OffsetIndex(f"{landed}/booking_records.parquet", f"{tmp_path}/index")
    none = spark.createDataFrame([], "topic string, partition int, start_offset long, end_offset long")
    assert index.overlapping(spark, none).count() == 0
    assert (index.refresh(spark), index.refresh(spark)) == (12, 0)
    records = spark.read.parquet(f"{landed}/booking_records.parquet")
    first = records.orderBy("partition", "offset").first()
    bounds = spark.createDataFrame([(first.topic, first.partition, first.offset, first.offset + 20)], none.schema)
    found = index.overlapping(spark, bounds)
    assert len(found.inputFiles()) == 1
    wanted = f"partition = {first.partition} and offset between {first.offset} and {first.offset + 19}"
    assert found.where(wanted).count() == records.where(wanted).count() > 0
    every = bounds.selectExpr("topic", "partition", "null start_offset", "null end_offset")
    assert index.overlapping(spark, every).where(f"partition = {first.partition}").count() == records.where(f"partition = {first.partition}").count()
    records.limit(3).write.mode("append").parquet(f"{landed}/booking_records.parquet")
    assert index.refresh(spark) == 1


@pytest.mark.parametrize("job", [offsets.replay_from_timestamp, offsets.backfill_time_range])
def test_indexed_slices_equal_plain_ones(spark, landed, tmp_path, job):
    want = sorted(map(repr, job(spark, landed).collect()))
    assert want and sorted(map(repr, job(spark, landed, index_root=f"{tmp_path}/index").collect())) == want
