"""Named processing stages, as steps of a pipeline.

A stage reads the decoded ``payload``, declares the fields it needs and
fails, with class ``NULL_FIELD``, every row where one of them is NULL; a row
whose value was a tombstone has no payload and fails the first stage that
needs one. Failures carry the stage name and the ``processing`` phase. Each
function returns steps for :func:`bouncer.operators.flight.settle`, in the
order the stage runs them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bouncer.operators.flight import PROCESSING, PRODUCTION, Drop, Fail, error_struct

NULL_FIELD = "NULL_FIELD"
RECORD_TOO_LARGE = "RECORD_TOO_LARGE"


def field(name: str) -> Column:
    return F.col("payload").getField(name)


def require_fields(stage: str, fields: Sequence[str]) -> list[Fail]:
    """Fail rows without a payload, then rows where a required field is NULL."""
    steps = [Fail(F.col("payload").isNull(), error_struct(PROCESSING, stage, NULL_FIELD, "Record value is null"))]
    for name in fields:
        steps.append(Fail(field(name).isNull(), error_struct(PROCESSING, stage, NULL_FIELD, f"Required field {name} is null")))
    return steps


def select_key(stage: str, fields: Sequence[str], separator: str = "") -> tuple[list[Fail], Column]:
    """Re-key: steps that require ``fields``, and the new key, which joins them
    with ``separator``. The key is NULL on rows that fail the stage; the old
    key and the value are left unchanged."""
    parts = [field(n) for n in fields]
    joined = F.concat_ws(separator, *parts) if separator else F.concat(*parts)
    present = F.lit(True)
    for p in parts:
        present = present & p.isNotNull()
    return require_fields(stage, fields), F.when(present, joined)


def validate(stage: str, ok: Column, error_class: str, message: str) -> list[Fail]:
    """Fail rows where ``ok`` is false or NULL."""
    return [Fail(~ok, error_struct(PROCESSING, stage, error_class, message))]


def keep_where(condition: Column) -> list[Drop]:
    """Drop rows where ``condition`` is false."""
    return [Drop(~condition)]


def limit_record_size(max_bytes: Column | int, key_bytes: Column, value_bytes: Column) -> list[Fail]:
    """Fail rows whose output key plus value exceed ``max_bytes``.

    This catches before the write what a broker would refuse, as a
    ``production`` failure with no stage. Put it after every processing step,
    so that it only sees rows that would be written.
    """
    limit = max_bytes if isinstance(max_bytes, Column) else F.lit(int(max_bytes))
    size = F.coalesce(key_bytes, F.lit(0)) + F.coalesce(value_bytes, F.lit(0))
    message = F.concat(F.lit("Record of "), size.cast("string"), F.lit(" bytes exceeds "), limit.cast("string"))
    return [Fail(size > limit, error_struct(PRODUCTION, None, RECORD_TOO_LARGE, message))]


def check_output(ok: Column, error_class: str, message: str) -> list[Fail]:
    """Fail rows whose output record must not be written: those where ``ok``, a
    condition on ``out_key``, ``out_value`` or the payload, is false or NULL.

    Like :func:`limit_record_size` this catches before the write what the
    destination would refuse, as a ``production`` failure."""
    return [Fail(~ok, error_struct(PRODUCTION, None, error_class, message))]
