"""Failure policies: where a failed row goes.

A policy turns each failed row into a destination, ``dlq_topic`` and
``dlq_partition`` (NULL partition means the writer chooses; a partition of
-1 from a rule or function means the same and is stored as NULL). Rows that
did not fail get NULL destinations. Policies are column expressions, so
routing adds no shuffle; only :class:`RouteFunction` runs Python, on Arrow
batches, and only failed rows carry data into it.

Context a rule can use: ``error.phase``, ``error.stage``, ``error.class``,
``error.message``, the decoded ``payload`` (NULL unless decoded) and the
source envelope columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from bouncer.functions.python_udf import ship_package_by_value
from bouncer.operators.flight import DESERIALIZATION, PROCESSING, PRODUCTION

DESTINATION_TYPE = "struct<topic:string,partition:int>"


@dataclass(frozen=True)
class ErrorTypes:
    """A tree of error classes, as (class, parent) pairs.

    A rule on a class then also catches the classes below it, as a handler
    for an exception type catches its subtypes."""

    parents: tuple[tuple[str, str], ...] = ()

    def subtypes(self, name: str) -> list[str]:
        """``name`` and all classes that descend from it, at any depth."""
        found = [name]
        for known in found:
            found += [child for child, parent in self.parents if parent == known and child not in found]
        return found

    def is_a(self, error_class: Column, name: str) -> Column:
        """TRUE when ``error_class`` is ``name`` or descends from it; never NULL."""
        return F.coalesce(error_class.isin(self.subtypes(name)), F.lit(False))


def failed() -> Column:
    return F.col("error").isNotNull()


def _partition(value) -> Column:
    col = value if isinstance(value, Column) else F.lit(value)
    col = col.cast("int")
    return F.when(col != F.lit(-1), col)


def destination(topic, partition=None) -> Column:
    t = topic if isinstance(topic, Column) else F.lit(topic)
    return F.struct(t.cast("string").alias("topic"), _partition(partition).alias("partition"))


class Policy:
    """Base class: ``destination()`` gives the destination struct of a failed row."""

    #: False for a policy that stops the run instead of routing.
    routes = True

    def destination(self) -> Column:
        raise NotImplementedError


@dataclass(frozen=True)
class FixedTopic(Policy):
    """Every failure goes to one topic."""

    topic: str
    partition: int | None = None

    def destination(self) -> Column:
        return destination(self.topic, self.partition)


@dataclass(frozen=True)
class Rule:
    """Send a failure to ``topic``/``partition`` when ``condition`` holds."""

    condition: Column
    topic: str
    partition: int | None = None


@dataclass(frozen=True)
class RoutingRules(Policy):
    """Ordered rules; the first whose condition holds wins, else the default."""

    rules: Sequence[Rule]
    default_topic: str
    default_partition: int | None = None

    def destination(self) -> Column:
        expr = None
        for rule in self.rules:
            dest = destination(rule.topic, rule.partition)
            cond = F.coalesce(rule.condition, F.lit(False))
            expr = F.when(cond, dest) if expr is None else expr.when(cond, dest)
        default = destination(self.default_topic, self.default_partition)
        return default if expr is None else expr.otherwise(default)


@dataclass(frozen=True)
class Recoverer(Policy):
    """Failures are handed to a recoverer that publishes them itself.

    The destination is fixed (by default a topic and partition 0); the rows
    are written by ``publish(failed_rows, batch_id)``, a writer separate from
    the main output. See :mod:`bouncer.sources.sinks` for the raw-bytes
    publisher.
    """

    topic: str
    partition: int | None = 0
    publish: Callable | None = field(default=None, compare=False)

    def destination(self) -> Column:
        return destination(self.topic, self.partition)


@dataclass(frozen=True)
class ColumnRoute(Policy):
    """A user function of the context columns returning a destination struct.

    ``fn(error, payload, envelope)`` receives Columns: the error struct, the
    payload struct and a struct of the envelope columns, and returns a Column
    built with :func:`destination`.
    """

    fn: Callable[[Column, Column, Column], Column]

    def destination(self) -> Column:
        envelope = F.struct("topic", "partition", "offset", "timestamp", "key", "value", "headers")
        return self.fn(F.col("error"), F.col("payload"), envelope)


_DEST_SCHEMA = StructType([StructField("topic", StringType()), StructField("partition", IntegerType())])


@dataclass(frozen=True)
class RouteFunction(Policy):
    """A plain Python function choosing a destination per failed record.

    ``fn(record)`` receives a dict with ``stage``, ``phase``, ``error_class``,
    ``message``, ``topic``, ``partition``, ``offset``, ``timestamp``, ``key``,
    ``value``, ``headers`` and the payload fields (``payload`` is None unless decoded) and returns
    ``(topic, partition)``; partition -1 or None means unspecified. It runs in
    an Arrow-batched UDF; rows that did not fail enter it as NULL and are
    skipped without a call.
    """

    fn: Callable[[dict], tuple]

    def destination(self) -> Column:
        ship_package_by_value()
        fn = self.fn

        arrow_type = to_arrow_type(_DEST_SCHEMA)

        @F.arrow_udf(_DEST_SCHEMA)
        def choose(records: pa.Array) -> pa.Array:
            out = []
            for record in records.to_pylist():
                if record is None:
                    out.append(None)
                    continue
                topic, part = fn(record)
                out.append({"topic": topic, "partition": None if part is None or int(part) == -1 else int(part)})
            return pa.array(out, type=arrow_type)

        ctx = F.struct(
            F.col("error.phase").alias("phase"),
            F.col("error.stage").alias("stage"),
            F.col("error.class").alias("error_class"),
            F.col("error.message").alias("message"),
            "topic",
            "partition",
            "offset",
            "timestamp",
            "key",
            "value",
            "headers",
            F.col("payload").alias("payload"),
        )
        return choose(F.when(failed(), ctx))


@dataclass(frozen=True)
class FailStop(Policy):
    """No destination: the first failure of each source partition stops the run."""

    routes = False

    def destination(self) -> Column:
        return F.lit(None).cast(DESTINATION_TYPE)


@dataclass(frozen=True)
class PerPhase(Policy):
    """A policy for each failure phase; phases without one fall back to ``default``.

    A failure of a phase that has neither, or that has :class:`FailStop`, stops the run.
    """

    policies: Mapping[str, Policy]
    default: Policy | None = None

    def destination(self) -> Column:
        expr = None
        for phase in (DESERIALIZATION, PROCESSING, PRODUCTION):
            pol = self.policies.get(phase, self.default)
            if pol is None:
                continue
            cond = F.col("error.phase") == F.lit(phase)
            expr = F.when(cond, pol.destination()) if expr is None else expr.when(cond, pol.destination())
        if self.default is not None and expr is not None:
            expr = expr.otherwise(self.default.destination())
        return expr if expr is not None else F.lit(None).cast(DESTINATION_TYPE)

    def policy_for(self, phase: str) -> Policy | None:
        return self.policies.get(phase, self.default)

    def stopping_phases(self) -> list[str]:
        found = {p: self.policy_for(p) for p in (DESERIALIZATION, PROCESSING, PRODUCTION)}
        return [phase for phase, policy in found.items() if policy is None or not policy.routes]


def route(df: DataFrame, policy: Policy) -> DataFrame:
    """Add ``dlq_topic`` and ``dlq_partition``; NULL for rows that did not fail."""
    dest = F.when(failed(), policy.destination())
    return (
        df.withColumn("_dest", dest)
        .withColumn("dlq_topic", F.col("_dest.topic"))
        .withColumn("dlq_partition", F.col("_dest.partition"))
        .drop("_dest")
    )
