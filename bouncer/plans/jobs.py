"""Running the delivery job: one batch of records through to its sinks.

:func:`write_batch` serves batch jobs and ``foreachBatch`` alike. It persists
the classified batch once and writes, in this order:

1. the failures, as dead letters to the dead-letter topics, or through a
   recoverer's own writer when the policy hands them to one;
2. the kept records, re-keyed and re-encoded, to the output topic;
3. the outcome log: every record's outcome and destination, no payload.

Each write replaces the files of its batch id, so replaying a batch (after a
crash between two writes, say) leaves every destination as one clean run
would have.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bouncer.functions.headers import header_text
from bouncer.operators.flight import FAILED, Fail
from bouncer.operators.records import batch_column, dead_letters, output_records, raw_failures
from bouncer.operators.routing import ColumnRoute, PerPhase, Policy, Recoverer, destination, route
from bouncer.plans import delivery
from bouncer.plans.delivery import (
    DEFAULT_DLQ_TOPIC,
    INVALID_DELIVERY,
    INVALID_DELIVERY_DLQ_TOPIC,
    NULL_TIRES_DLQ_TOPIC,
    SELECT_KEY_DLQ_TOPIC,
    SELECT_KEY_STAGE,
)
from bouncer.plans.workspace import run_folder
from bouncer.sources.envelopes import read_envelopes, read_table, table_path
from bouncer.sources.publication import Attempt
from bouncer.sources.sinks import FileRecordSink, OutcomeLog, RawBytesPublisher

# A producer's dead-letter topic is its name with this ending; topic names have at most this many characters.
PRODUCER_TOPIC_ENDING = "-dlq-topic"
MAX_TOPIC_LENGTH = 249


@dataclass
class JobSinks:
    """Where a run writes: topic folders (outputs and dead letters) and its log."""

    topics: FileRecordSink
    outcomes: OutcomeLog | None = None
    output_topic: str = delivery.OUTPUT_TOPIC

    @classmethod
    def under(cls, root: str) -> "JobSinks":
        return cls(FileRecordSink(f"{root}/topics"), OutcomeLog(f"{root}/outcomes", delivery.RESULT_SCHEMA))

    @classmethod
    def of(cls, attempt: Attempt) -> "JobSinks":
        """Sinks of a batch that is published as a whole, see :mod:`bouncer.sources.publication`."""
        return cls(attempt.topics, attempt.outcomes)


def _recoverer_groups(policy: Policy) -> list[tuple[Callable, list[str] | None]]:
    """(publish, phases) for every recoverer in the policy; phases None = all."""
    if isinstance(policy, Recoverer):
        return [(policy.publish, None)]
    if isinstance(policy, PerPhase):
        groups: dict[int, tuple[Callable, list[str]]] = {}
        for phase in ("deserialization", "processing", "production"):
            pol = policy.policy_for(phase)
            if isinstance(pol, Recoverer):
                groups.setdefault(id(pol.publish), (pol.publish, []))[1].append(phase)
        return list(groups.values())
    return []


def write_failures(routed: DataFrame, batch_id, policy: Policy, sinks: JobSinks) -> None:
    """Write every failed row where the policy sends it; ``routed`` holds one
    row per position (see :func:`distinct_for_writes`)."""
    failed = routed.where(F.col("outcome") == F.lit(FAILED))
    recovered_phases: list[str] = []
    everything_recovered = False
    for publish, phases in _recoverer_groups(policy):
        if publish is None:
            raise ValueError("a recoverer policy needs a publish function")
        if phases is None:
            publish(raw_failures(failed), batch_id)
            everything_recovered = True
        else:
            publish(raw_failures(failed.where(F.col("error.phase").isin(phases))), batch_id)
            recovered_phases.extend(phases)
    if everything_recovered:
        return
    rest = failed.where(~F.col("error.phase").isin(recovered_phases)) if recovered_phases else failed
    sinks.topics.write(dead_letters(rest), batch_id, distinct=False, rebalance=True)


def slim_for_writes(routed: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Only what the writes need: raw bytes for failed rows, the encoded output
    for kept rows, and the narrow outcome columns for every row. Dropped rows
    keep no bytes at all, so persisting a batch costs far less than its input."""
    failed = F.col("outcome") == F.lit(FAILED)
    written = F.col("outcome") != F.lit("dropped")
    return routed.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.when(failed, F.col("key")).alias("key"),
        F.when(failed, F.col("value")).alias("value"),
        F.when(written, F.col("headers")).alias("headers"),
        "outcome",
        "error",
        "out_key",
        "out_value",
        "dlq_topic",
        "dlq_partition",
        *batch_column(routed),
        *carried,
    )


def distinct_for_writes(routed: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """:func:`slim_for_writes` with the ``carried`` columns, one row per position.

    Copies of a record are equal, so their slim rows are equal and ``distinct``
    keeps one. It is done once here, before the batch is persisted, rather
    than once per write: one shuffle of slim rows, or none when the input is
    already hash-partitioned by position."""
    return slim_for_writes(routed, carried).distinct()


class StoppedByPhase(RuntimeError):
    """A batch holds a failure of a phase whose policy is to stop; nothing of it was written."""


def _stop_if_told(batch: DataFrame, policy: Policy) -> None:
    phases = policy.stopping_phases() if isinstance(policy, PerPhase) else []
    if phases:
        found = batch.where((F.col("outcome") == F.lit(FAILED)) & F.col("error.phase").isin(phases)).select(
            "topic", "partition", "offset", "error.phase"
        ).first()
        if found:
            raise StoppedByPhase(f"{found.phase} failure at {found.topic}-{found.partition}@{found.offset}")


def write_batch(routed: DataFrame, batch_id, policy: Policy, sinks: JobSinks) -> None:
    """Write one routed batch: failures first, then kept records, then the log.

    With ``batch_id`` None the rows' column ``batch`` deals them out over several batches."""
    if not policy.routes:
        raise ValueError("fail-stop runs go through bouncer.plans.fail_stop")
    cached = distinct_for_writes(routed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _stop_if_told(cached, policy)
        write_failures(cached, batch_id, policy, sinks)
        sinks.topics.write(output_records(cached, sinks.output_topic), batch_id, distinct=False, rebalance=batch_id is None)
        if sinks.outcomes is not None:
            sinks.outcomes.write(delivery.result_columns(cached), batch_id)
    finally:
        cached.unpersist()


def run_delivery_job(
    records: DataFrame, policy: Policy, max_bytes, sinks: JobSinks, batch_id="0", output_checks: Sequence[Fail] = ()
) -> None:
    """Classify, route and write ``records`` as one batch."""
    routed = route(delivery.classify(records, max_bytes, output_checks), policy)
    write_batch(routed, batch_id, policy, sinks)


# ---------------------------------------------------------------- table inputs


def booking_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_envelopes(spark, table_path(folder, "booking_records"))


def output_limit(spark: SparkSession, folder: str, topic: str = delivery.OUTPUT_TOPIC) -> int:
    """``max_message_bytes`` of ``topic`` in the folder's ``topic_configs`` table.

    ``topic`` is unique in that table, so this reads one value.
    """
    rows = (
        read_table(spark, folder, "topic_configs")
        .where(F.col("topic") == F.lit(topic))
        .select("max_message_bytes")
        .limit(2)
        .collect()
    )
    if len(rows) != 1 or rows[0][0] is None:
        raise ValueError(f"topic_configs must hold exactly one limit for {topic}")
    return int(rows[0][0])


def recoverer_for(root: str) -> Recoverer:
    """The delivery recoverer, publishing raw bytes to its own folder."""
    publisher = RawBytesPublisher(FileRecordSink(f"{root}/recovered", {"compression": "zstd"}))
    return delivery.recoverer(publisher)


def run_and_read_back(spark: SparkSession, records: DataFrame, policy: Policy, max_bytes, root: str) -> DataFrame:
    sinks = JobSinks.under(root)
    run_delivery_job(records, policy, max_bytes, sinks)
    return sinks.outcomes.read(spark).select(*delivery.RESULT_COLUMNS)


# --------------------------------------------------------------- named jobs


def routed_delivery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the delivery job with the ordered routing rules; return each record's outcome."""
    root = run_folder(spark, "routed-delivery-job")
    return run_and_read_back(
        spark, booking_records(spark, folder), delivery.delivery_rules(), output_limit(spark, folder), root
    )


def fixed_topic_delivery_job(spark: SparkSession, folder: str, topic: str = delivery.DEFAULT_DLQ_TOPIC) -> DataFrame:
    """Run the delivery job sending every failure to one topic."""
    root = run_folder(spark, "fixed-topic-delivery-job")
    return run_and_read_back(
        spark, booking_records(spark, folder), delivery.fixed_topic(topic), output_limit(spark, folder), root
    )


def recoverer_delivery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the delivery job handing failures to the raw-bytes recoverer."""
    root = run_folder(spark, "recoverer-delivery-job")
    return run_and_read_back(
        spark, booking_records(spark, folder), recoverer_for(root), output_limit(spark, folder), root
    )


def mixed_policy(root: str) -> PerPhase:
    """Decode failures to a fixed topic, processing failures by the rules,
    production failures to the recoverer."""
    return PerPhase(
        {
            "deserialization": delivery.fixed_topic(delivery.DEFAULT_DLQ_TOPIC),
            "processing": delivery.delivery_rules(),
            "production": recoverer_for(root),
        }
    )


def mixed_phase_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Run the delivery job with a different failure policy for each phase."""
    root = run_folder(spark, "mixed-phase-policies")
    return run_and_read_back(spark, booking_records(spark, folder), mixed_policy(root), output_limit(spark, folder), root)


def producer_topics(header: str = "producer") -> ColumnRoute:
    """Each failure to the dead-letter topic of the producer named in a header.

    Failures without a producer, or whose producer makes no legal topic name,
    go to the default topic."""

    def choose(error: Column, payload: Column, envelope: Column) -> Column:
        topic = F.concat(header_text(envelope.getField("headers"), header), F.lit(PRODUCER_TOPIC_ENDING))
        legal = topic.rlike(rf"^[A-Za-z0-9._-]+{PRODUCER_TOPIC_ENDING}\z") & (F.length(topic) <= MAX_TOPIC_LENGTH)
        return F.when(legal, destination(topic)).otherwise(destination(DEFAULT_DLQ_TOPIC, 0))

    return ColumnRoute(choose)


def producer_dead_letter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the delivery job sending each failure to a topic of the producer that sent the record."""
    root = run_folder(spark, "producer-dead-letter-job")
    return run_and_read_back(spark, booking_records(spark, folder), producer_topics(), output_limit(spark, folder), root)


def delivery_rules_as_function(record: dict) -> tuple:
    """The delivery routing rules written as a plain Python function of a
    failed record; an example of a user-written destination function.

    It refers only to plain constants, so that it pickles small when shipped
    to executors."""
    payload = record.get("payload")
    if payload is not None and payload.get("numberOfTires") is None:
        return NULL_TIRES_DLQ_TOPIC, -1
    if record.get("error_class") == INVALID_DELIVERY:
        return INVALID_DELIVERY_DLQ_TOPIC, -1
    if record.get("stage") == SELECT_KEY_STAGE:
        return SELECT_KEY_DLQ_TOPIC, -1
    return DEFAULT_DLQ_TOPIC, 0


def route_custom_function(spark: SparkSession, folder: str, fn: Callable[[dict], tuple] = delivery_rules_as_function) -> DataFrame:
    """Route failures with a user-written Python destination function."""
    from bouncer.operators.routing import RouteFunction

    return delivery.run_rows(booking_records(spark, folder), RouteFunction(fn), output_limit(spark, folder))
