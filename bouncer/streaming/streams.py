"""The delivery job as Structured Streaming queries.

Input records arrive as a stream (a folder of Parquet files here, Kafka in
production). Positions already seen are dropped with ``dropDuplicates`` on
``(topic, partition, offset)``, whose state lives in the checkpoint, so a
copy landing many micro-batches later is still dropped and a replayed
micro-batch sees exactly the state it saw the first time. Each micro-batch
then goes through :func:`bouncer.plans.jobs.write_batch` in ``foreachBatch``:
dead letters first, then kept records, then the outcome log, each replacing
its ``batch=<id>`` files. A batch that fails between two writes is not
committed; the restart replays it and the replay replaces what it wrote.

Progress is checkpointed under a stable query name. The position state
grows with the number of records, so the default is the RocksDB state store,
which keeps it on local disk and in the checkpoint instead of the JVM heap.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bouncer.functions.python_udf import ship_package_by_value
from bouncer.operators.flight import FAILED, KEPT
from bouncer.operators.ordered import join_small
from bouncer.operators.records import output_records
from bouncer.operators.routing import FailStop, Policy, route
from bouncer.plans import delivery
from bouncer.plans.fail_stop import DeliveryStopped
from bouncer.plans.jobs import (
    JobSinks,
    output_limit,
    recoverer_for,
    run_delivery_job,
    distinct_for_writes,
    write_batch,
    write_failures,
)
from bouncer.plans.reports import GROUP_COLUMNS
from bouncer.plans.workspace import run_folder
from bouncer.sources.envelopes import ENVELOPE_SCHEMA, POSITION, read_envelope_stream, read_envelopes
from bouncer.sources.publication import Publication

# Offsets that share a row of position state.
RANGE_OFFSETS = 1 << 16
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class InterruptedBetweenWrites(RuntimeError):
    """Raised by :class:`InterruptAfterFailures` to stop a run mid-batch."""


@dataclass
class InterruptAfterFailures:
    """Stops the stream right after the failures of ``batch_id`` are written,
    before its kept records; used to rehearse a crash and a restart."""

    batch_id: int

    def __call__(self, batch_id: int) -> None:
        if batch_id == self.batch_id:
            raise InterruptedBetweenWrites(f"interrupted after the dead letters of batch {batch_id}")


@dataclass
class StreamSettings:
    checkpoint: str
    query_name: str
    max_files_per_trigger: int | None = 1000
    available_now: bool = True
    processing_time: str | None = None
    state_store: str | None = "rocksdb"


@contextmanager
def _state_store(spark: SparkSession, state_store: str | None) -> Iterator[None]:
    """The state store of queries that start within; those of other queries stay as they are."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    if state_store == "rocksdb":
        spark.conf.set(key, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def new_positions(stream: DataFrame) -> DataFrame:
    """Records whose position has not been seen before (state in the checkpoint)."""
    return stream.dropDuplicates(POSITION)


def new_positions_by_range(stream: DataFrame) -> DataFrame:
    """:func:`new_positions` with one bit of state a position instead of a row.

    A state row holds the seen offsets of one range of a source partition as a
    compressed bitmap; a range without gaps takes a few bytes. Records pass through
    Python workers, so this suits streams whose state would grow too large otherwise."""
    names = [f.name for f in ENVELOPE_SCHEMA.fields]
    packed = stream.select(
        *POSITION,
        F.floor(F.col("offset") / RANGE_OFFSETS).cast("long").alias("_range"),
        F.unix_micros("timestamp").alias("timestamp"),
        "key",
        "value",
        # Python gets the headers as two plain arrays.
        F.transform("headers", lambda h: h.key).alias("names"),
        F.transform("headers", lambda h: h.value).alias("values"),
    )
    fields = StructType([f for f in packed.schema.fields if f.name != "_range"])
    ship_package_by_value()
    new = packed.groupBy("topic", "partition", "_range").applyInPandasWithState(
        lambda key, rows, state: _unseen(key[2] * RANGE_OFFSETS, rows, state), fields, "seen binary", "append", "NoTimeout"
    )
    pairs = F.zip_with("names", "values", lambda k, v: F.struct(k.alias("key"), v.alias("value")))
    return new.withColumns({"timestamp": F.timestamp_micros("timestamp"), "headers": pairs}).select(*names)


def _unseen(first: int, rows: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """The rows at offsets of a range that aren't marked in its state yet; marks them."""
    packed = zlib.decompress(state.get[0]) if state.exists else bytes(RANGE_OFFSETS // 8)
    seen = np.unpackbits(np.frombuffer(packed, np.uint8))
    for batch in rows:
        at = batch["offset"].to_numpy() - first
        new = (seen[at] == 0) & ~batch["offset"].duplicated().to_numpy()
        seen[at] = 1
        yield batch[new].drop(columns="_range", errors="ignore")
    state.update((zlib.compress(np.packbits(seen).tobytes()),))


def _start(df: DataFrame, settings: StreamSettings, fn: Callable | None = None, mode: str = "append"):
    writer = df.writeStream.queryName(settings.query_name).option("checkpointLocation", settings.checkpoint).outputMode(mode)
    if fn is not None:
        writer = writer.foreachBatch(fn)
    if settings.available_now:
        writer = writer.trigger(availableNow=True)
    elif settings.processing_time:
        writer = writer.trigger(processingTime=settings.processing_time)
    return writer.start()


def run_stream(df: DataFrame, settings: StreamSettings, fn: Callable | None = None, mode: str = "append") -> StreamingQuery:
    """Start a query and, for an ``availableNow`` run, wait for it to finish."""
    with _state_store(df.sparkSession, settings.state_store):
        query = _start(df, settings, fn, mode)
    if settings.available_now:
        query.awaitTermination()
    return query


def delivery_batches(
    policy: Policy,
    max_bytes,
    sinks: JobSinks,
    between_writes: Callable[[int], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of a delivery stream."""

    def process(batch: DataFrame, batch_id: int) -> None:
        routed = route(delivery.classify(batch, max_bytes), policy)
        if between_writes is None:
            write_batch(routed, batch_id, policy, sinks)
            return
        cached = distinct_for_writes(routed).persist()
        try:
            write_failures(cached, batch_id, policy, sinks)
            between_writes(batch_id)
            sinks.topics.write(output_records(cached, sinks.output_topic), batch_id, distinct=False)
            if sinks.outcomes is not None:
                sinks.outcomes.write(delivery.result_columns(cached), batch_id)
        finally:
            cached.unpersist()

    return process


def run_delivery_stream(
    stream: DataFrame,
    policy: Policy,
    max_bytes,
    sinks: JobSinks,
    settings: StreamSettings,
    between_writes: Callable[[int], None] | None = None,
    dedupe: Callable[[DataFrame], DataFrame] = new_positions,
) -> None:
    """Run the delivery job over any streaming DataFrame of envelope rows
    (a file stream, or :func:`bouncer.sources.envelopes.read_kafka`).

    ``dedupe`` drops positions seen before: :func:`new_positions` or :func:`new_positions_by_range`."""
    run_stream(dedupe(stream), settings, delivery_batches(policy, max_bytes, sinks, between_writes))


def published_batches(policy: Policy, max_bytes, publication: Publication) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of a delivery stream whose readers find each micro-batch as a whole or not at all."""

    def process(batch: DataFrame, batch_id: int) -> None:
        with publication.publishing(batch.sparkSession, batch_id) as attempt:
            run_delivery_job(batch, policy, max_bytes, JobSinks.of(attempt), batch_id)

    return process


def start_delivery_stream(
    spark: SparkSession,
    source_folder: str,
    policy: Policy,
    max_bytes,
    sinks: JobSinks,
    settings: StreamSettings,
    between_writes: Callable[[int], None] | None = None,
) -> None:
    """Run the delivery job over a folder of envelope files read as a stream."""
    stream = read_envelope_stream(spark, source_folder, settings.max_files_per_trigger)
    run_delivery_stream(stream, policy, max_bytes, sinks, settings, between_writes)


# ------------------------------------------------------------ named streams

def _input_files(folder: str) -> str:
    """A path pattern for the input table where it lies.

    A stream source takes folders or patterns only; this one matches the
    table whether it is a single file or a folder of files.
    """
    return f"{folder.rstrip('/')}/booking_records.parq*"


def _policy_stream(spark: SparkSession, folder: str, name: str, policy_for: Callable[[str], Policy]) -> DataFrame:
    root = run_folder(spark, name)
    source = _input_files(folder)
    sinks = JobSinks.under(root)
    settings = StreamSettings(f"{root}/checkpoint", name.replace("-", "_"))
    start_delivery_stream(spark, source, policy_for(root), output_limit(spark, folder), sinks, settings)
    return sinks.outcomes.read(spark).select(*delivery.RESULT_COLUMNS)


def routed_delivery_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The routed delivery job over the input read as a stream."""
    return _policy_stream(spark, folder, "routed-delivery-stream", lambda root: delivery.delivery_rules())


def fixed_topic_delivery_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed-topic delivery job over the input read as a stream."""
    return _policy_stream(spark, folder, "fixed-topic-delivery-stream", lambda root: delivery.fixed_topic())


def recoverer_delivery_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The recoverer delivery job over the input read as a stream."""
    return _policy_stream(spark, folder, "recoverer-delivery-stream", recoverer_for)


def _read_destinations(spark: SparkSession, sinks: JobSinks) -> DataFrame:
    """Records read back from the output and dead-letter topic folders."""
    records = sinks.topics.read(spark)
    return records.select(
        F.col("source_topic").alias("topic"),
        F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"),
        F.when(F.col("topic") == F.lit(sinks.output_topic), F.lit(KEPT)).otherwise(F.lit(FAILED)).alias("outcome"),
        F.when(F.col("topic") != F.lit(sinks.output_topic), F.col("topic")).alias("dlq_topic"),
    )


def _interrupted_then_resumed(spark: SparkSession, folder: str, name: str) -> tuple[JobSinks, str]:
    """Run the routed stream, interrupt it between the two writes of a
    micro-batch, then restart it from the checkpoint to the end.

    An input of several files is read in about four micro-batches and
    interrupted in the second, so that the restart resumes after committed progress."""
    root = run_folder(spark, name)
    source = _input_files(folder)
    sinks = JobSinks.under(root)
    files = len(read_envelopes(spark, source).inputFiles())
    settings = StreamSettings(f"{root}/checkpoint", name.replace("-", "_"), max_files_per_trigger=-(-files // 4) or 1)
    policy, limit = delivery.delivery_rules(), output_limit(spark, folder)
    try:
        start_delivery_stream(spark, source, policy, limit, sinks, settings, InterruptAfterFailures(min(1, files - 1)))
    except Exception as exc:
        if "interrupted after the dead letters" not in str(exc):
            raise
    start_delivery_stream(spark, source, policy, limit, sinks, settings)
    return sinks, root


def delivery_stream_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the routed stream between its two writes, restart it from its
    checkpoint, and read back every written record: nothing lost, nothing twice."""
    sinks, _ = _interrupted_then_resumed(spark, folder, "delivery-stream-restart")
    return _read_destinations(spark, sinks)


def stream_dead_letter_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters of the routed stream, one folder per destination topic,
    read back after a stop and a restart that replays a micro-batch."""
    sinks, _ = _interrupted_then_resumed(spark, folder, "stream-dead-letter-sink")
    letters = sinks.topics.read(spark).where(F.col("topic") != F.lit(sinks.output_topic))
    return letters.select(
        F.col("source_topic").alias("topic"),
        F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"),
        F.col("topic").alias("dlq_topic"),
        F.col("partition").alias("dlq_partition"),
        "key",
        "value",
    )


def stream_dedupe_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Drop records landed more than once at a position, as the input streams in."""
    root = run_folder(spark, "stream-dedupe-positions")
    source = _input_files(folder)
    settings = StreamSettings(f"{root}/checkpoint", "stream_dedupe_positions")
    stream = new_positions_by_range(read_envelope_stream(spark, source, settings.max_files_per_trigger))
    target = f"{root}/records"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    run_stream(stream, settings, write)
    schema = ", ".join(f"{c} {t}" for c, t in stream.dtypes) + ", batch int"
    return spark.read.schema(schema).parquet(target).drop("batch")


def _routed_stream(spark: SparkSession, folder: str, root: str, settings: StreamSettings) -> DataFrame:
    source = _input_files(folder)
    stream = new_positions(read_envelope_stream(spark, source, settings.max_files_per_trigger))
    return route(delivery.classify(stream, output_limit(spark, folder)), delivery.delivery_rules())


def _latest_updates(spark: SparkSession, target: str, keys: list[str], emitted: DataFrame) -> DataFrame:
    """Final state of an update-mode aggregation: each key's last emitted row.

    ``emitted`` is the streaming aggregation, whose schema the written
    updates have (plus the batch id)."""
    schema = ", ".join(f"{c} {t}" for c, t in emitted.dtypes) + ", batch int"
    updates = spark.read.schema(schema).parquet(target)
    values = [c for c in updates.columns if c not in keys and c != "batch"]
    latest = updates.groupBy(*[F.col(k) for k in keys]).agg(
        F.max_by(F.struct(*values), F.col("batch")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _update_writer(target: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={int(batch_id)}")

    return write


def stream_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of outcomes per phase, class and destination, kept in
    checkpointed state and emitted after each micro-batch."""
    root = run_folder(spark, "stream-outcome-counts")
    settings = StreamSettings(f"{root}/checkpoint", "stream_outcome_counts")
    routed = _routed_stream(spark, folder, root, settings)
    counts = routed.select(
        "outcome",
        F.col("error.phase").alias("error_phase"),
        F.col("error.stage").alias("error_stage"),
        F.col("error.class").alias("error_class"),
        "dlq_topic",
        "dlq_partition",
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("_size"),
    ).groupBy(*GROUP_COLUMNS).agg(F.count(F.lit(1)).alias("records"), F.sum("_size").cast("long").alias("value_bytes"))
    target = f"{root}/counts"
    run_stream(counts, settings, _update_writer(target), mode="update")
    return _latest_updates(spark, target, GROUP_COLUMNS, counts)


def stream_windowed_failures(spark: SparkSession, folder: str, minutes: int = 15) -> DataFrame:
    """Failures per destination in windows of source record time, kept in
    checkpointed state; a late record still counts in its own window."""
    root = run_folder(spark, "stream-windowed-failures")
    settings = StreamSettings(f"{root}/checkpoint", "stream_windowed_failures")
    routed = _routed_stream(spark, folder, root, settings)
    failures = (
        routed.where(F.col("outcome") == F.lit(FAILED))
        .groupBy("dlq_topic", F.window("timestamp", f"{int(minutes)} minutes").alias("w"))
        .agg(F.count(F.lit(1)).alias("failures"))
        .select("dlq_topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "failures")
    )
    target = f"{root}/windows"
    run_stream(failures, settings, _update_writer(target), mode="update")
    return _latest_updates(spark, target, ["dlq_topic", "window_start"], failures).select(
        "dlq_topic", "window_start", "window_end", "failures"
    )


def fail_stop_batches(max_bytes, sinks: JobSinks) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function of the fail-stop stream: write the kept records
    below each partition's first failure in the batch, then stop the query."""

    def process(batch: DataFrame, batch_id: int) -> None:
        classified = distinct_for_writes(route(delivery.classify(batch, max_bytes), FailStop())).persist()
        try:
            stops = (
                classified.where(F.col("outcome") == F.lit(FAILED))
                .groupBy("topic", "partition")
                .agg(F.min("offset").alias("stop_offset"))
                .persist()
            )
            stop_rows = [(r["topic"], r["partition"], r["stop_offset"]) for r in stops.collect()]
            kept = join_small(
                classified.where(F.col("outcome") == F.lit(KEPT)), stops, ["topic", "partition"], "left", len(stop_rows)
            ).where(F.col("stop_offset").isNull() | (F.col("offset") < F.col("stop_offset")))
            sinks.topics.write(output_records(kept, sinks.output_topic), batch_id, distinct=False)
            stops.unpersist()
        finally:
            classified.unpersist()
        if stop_rows:
            raise DeliveryStopped(stop_rows)

    return process


def stream_fail_stop(spark: SparkSession, folder: str) -> DataFrame:
    """The fail-stop job as a stream: it stops at the first micro-batch holding
    a failure, after writing the kept records that precede each partition's
    first failure. Returns the kept records written before the stop."""
    root = run_folder(spark, "stream-fail-stop")
    source = _input_files(folder)
    sinks = JobSinks.under(root)
    settings = StreamSettings(f"{root}/checkpoint", "stream_fail_stop")
    stream = new_positions(read_envelope_stream(spark, source, settings.max_files_per_trigger))
    try:
        run_stream(stream, settings, fail_stop_batches(output_limit(spark, folder), sinks))
    except Exception as exc:
        if "delivery job stopped at" not in str(exc):
            raise
    try:
        out = sinks.topics.read_topic(spark, sinks.output_topic)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        out = None
    if out is None:
        return spark.createDataFrame([], "topic string, partition int, offset bigint, out_key string")
    return out.select(
        F.col("source_topic").alias("topic"),
        F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"),
        F.col("key").cast("string").alias("out_key"),
    )
