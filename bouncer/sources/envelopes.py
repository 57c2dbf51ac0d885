"""Envelope rows: records of a message topic in the column layout of Spark's
Kafka source, read from Parquet tables, folders of Parquet files or Kafka.

``(topic, partition, offset)`` identifies a record. Landed tables may hold a
record more than once at the same position; the copies are equal.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

POSITION = ["topic", "partition", "offset"]
# Session setting: into how many partitions batch inputs are spread after reading; unset, they stay as read.
INPUT_PARTITIONS = "spark.bouncer.inputPartitions"

HEADER_SCHEMA = StructType([StructField("key", StringType(), True), StructField("value", BinaryType(), True)])

ENVELOPE_SCHEMA = StructType(
    [
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("headers", ArrayType(HEADER_SCHEMA, True), True),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def spread_by_position(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition a batch input by position into as many ``partitions``.

    Decoding is CPU-bound per row, so an input that is read as fewer splits than
    the cluster has cores (a table stored as one row group, say) leaves cores
    idle. Spreading it helps then, and a later de-duplication over columns that
    include the position needs no further shuffle. It shuffles all raw values,
    though, which costs more than it gains on a large table. So it is done only if the
    caller or the session setting :data:`INPUT_PARTITIONS` gives a number.
    """
    partitions = partitions or int(df.sparkSession.conf.get(INPUT_PARTITIONS, "0"))
    return df.repartition(partitions, *[F.col(c) for c in POSITION]) if partitions else df


def read_envelopes(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Envelope rows from Parquet, with the envelope schema enforced, spread over ``partitions`` if asked (see :func:`spread_by_position`)."""
    return spread_by_position(spark.read.schema(ENVELOPE_SCHEMA).parquet(path).select(*ENVELOPE_COLUMNS), partitions)


def read_envelope_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelope rows from a folder of Parquet files, read as a stream."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder).select(*ENVELOPE_COLUMNS)


def kafka_ranges(ranges: DataFrame) -> dict[str, str]:
    """Options that make Spark's Kafka reader read exactly ``ranges``: topic, partition, start_offset and end_offset (not read itself).

    There is one row per topic partition, so the rows may go to the driver."""
    starts: dict[str, dict[str, int]] = {}
    ends: dict[str, dict[str, int]] = {}
    for row in ranges.select("topic", "partition", "start_offset", "end_offset").orderBy("topic", "partition").collect():
        starts.setdefault(row.topic, {})[str(row.partition)] = row.start_offset
        ends.setdefault(row.topic, {})[str(row.partition)] = row.end_offset
    assigned = {topic: [int(partition) for partition in found] for topic, found in starts.items()}
    return {"assign": json.dumps(assigned), "startingOffsets": json.dumps(starts), "endingOffsets": json.dumps(ends)}


def read_kafka(spark: SparkSession, bootstrap: str, topics: str | None = None, stream: bool = True, **options: str) -> DataFrame:
    """Envelope rows from Kafka (needs the Spark Kafka connector on the classpath).

    Give ``topics``, or the options of :func:`kafka_ranges` to read those ranges as a batch."""
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("includeHeaders", "true")
    if topics is not None:
        reader = reader.option("subscribe", topics)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*ENVELOPE_COLUMNS)


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per position.

    Copies at a position are equal, so a plain ``distinct`` over all columns
    gives one row per position; it plans as a hash aggregate with map-side
    partial aggregation, so even a heavily repeated position collapses before
    the shuffle.
    """
    return df.distinct()


def land_as_files(df: DataFrame, folder: str, files: int) -> str:
    """Write ``df`` into ``folder`` as about ``files`` Parquet files.

    Used to replay a table as a file stream source, one or more files per
    micro-batch. Rows are spread round-robin, so copies of a record may land
    in different files and micro-batches.
    """
    (
        df.repartition(int(files))
        .write.mode("errorifexists")
        .parquet(folder)
    )
    return folder
