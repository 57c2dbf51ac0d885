"""Rows in flight through a record pipeline.

A pipeline never drops or reorders rows. It is an ordered list of *steps*:

``Fail(condition, error)``  the row fails with ``error`` when ``condition``
                            holds (a NULL condition fails too)
``Drop(condition)``         the row is discarded when ``condition`` holds

The first step that applies decides the row's fate, exactly as the first
stage to throw decides a record's fate in a record-at-a-time pipeline; later
steps never see it. :func:`settle` folds the steps into one ``CASE``
expression, so the plan grows linearly with the number of steps, and
materialises the result once per row. The columns it adds are:

``error``    STRUCT<phase STRING, stage STRING, class STRING, message STRING>,
             NULL unless the row failed
``dropped``  TRUE when a ``Drop`` step applied
``outcome``  ``kept``, ``dropped`` or ``failed``
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DESERIALIZATION = "deserialization"
PROCESSING = "processing"
PRODUCTION = "production"
PHASES = (DESERIALIZATION, PROCESSING, PRODUCTION)

KEPT = "kept"
DROPPED = "dropped"
FAILED = "failed"

ERROR_TYPE = "struct<phase:string,stage:string,class:string,message:string>"


def error_struct(phase: str, stage: str | None, error_class: str, message) -> Column:
    msg = message if isinstance(message, Column) else F.lit(message)
    return F.struct(
        F.lit(phase).alias("phase"),
        F.lit(stage).cast("string").alias("stage"),
        F.lit(error_class).alias("class"),
        msg.cast("string").alias("message"),
    )


@dataclass(frozen=True)
class Fail:
    """Fail the row with ``error`` when ``condition`` is true or NULL."""

    condition: Column
    error: Column


@dataclass(frozen=True)
class Drop:
    """Discard the row when ``condition`` is true (NULL keeps it)."""

    condition: Column


def fate(steps: Sequence[Fail | Drop]) -> Column:
    """One ``CASE`` over the steps: STRUCT<error, dropped> of the first that applies."""
    none = F.lit(None).cast(ERROR_TYPE)
    expr = None
    for step in steps:
        if isinstance(step, Fail):
            cond = F.coalesce(step.condition, F.lit(True))
            value = F.struct(step.error.cast(ERROR_TYPE).alias("error"), F.lit(False).alias("dropped"))
        else:
            cond = F.coalesce(step.condition, F.lit(False))
            value = F.struct(none.alias("error"), F.lit(True).alias("dropped"))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    healthy = F.struct(none.alias("error"), F.lit(False).alias("dropped"))
    return healthy if expr is None else expr.otherwise(healthy)


def outcome_of(error: Column, dropped: Column) -> Column:
    return F.when(error.isNotNull(), F.lit(FAILED)).when(dropped, F.lit(DROPPED)).otherwise(F.lit(KEPT))


def materialise(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` computed once per row.

    The columns are produced by a one-row generator, so Catalyst neither
    inlines their expressions into each later use nor pushes a filter on them
    below this point, where it would evaluate the expressions a second time.
    """
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def settle(df: DataFrame, steps: Sequence[Fail | Drop]) -> DataFrame:
    """Apply the steps: add ``error``, ``dropped`` and ``outcome``."""
    ex = _settle_expressions(tuple(steps))
    out = materialise(df, {"_fate": ex[0]})
    return out.select(*[c for c in df.columns], *ex[1:])


_SETTLED: dict = {}


def _settle_expressions(steps: tuple) -> tuple:
    key = tuple(id(s) for s in steps)
    if key not in _SETTLED:
        if len(_SETTLED) > 64:
            _SETTLED.clear()
        _SETTLED[key] = (
            steps,
            fate(steps),
            F.col("_fate.error").alias("error"),
            F.col("_fate.dropped").alias("dropped"),
            outcome_of(F.col("_fate.error"), F.col("_fate.dropped")).alias("outcome"),
        )
    return _SETTLED[key][1:]
