"""User functions that may throw, as pipeline steps.

When a key mapper or predicate cannot be written as Column expressions, it
runs in Python inside an Arrow-batched UDF. Each call is guarded: a raised
exception becomes data, ``STRUCT<result, error_class, error_message>``, and
fails only its own row, at the stage that called it, with the exception's
class name and message. So does a result of another type than the stage needs, as a ``TypeError``. Rows without a payload (undecodable values,
tombstones) are passed as NULL and skipped without a call.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, DataType, StringType, StructField, StructType

from bouncer.functions.python_udf import ship_package_by_value
from bouncer.operators.flight import PROCESSING, Drop, Fail, error_struct
from bouncer.operators.stages import NULL_FIELD


def _result_schema(result_type: DataType) -> StructType:
    return StructType(
        [
            StructField("result", result_type, True),
            StructField("error_class", StringType(), True),
            StructField("error_message", StringType(), True),
        ]
    )


def _checked(result: object, wanted: pa.DataType) -> object:
    """``result``, if a column of type ``wanted`` can hold it as it is."""
    try:
        pa.scalar(result, wanted)
    except (pa.ArrowException, TypeError, ValueError, OverflowError) as exc:
        raise TypeError(f"returned {type(result).__name__}, not {wanted}") from exc
    return result


def _message(exc: Exception) -> str:
    """The exception's text. Text that isn't valid Unicode is repaired, and an exception that can't be printed gives its type."""
    try:
        return str(exc).encode("utf-8", "replace").decode()
    except Exception:
        return type(exc).__name__


def guarded_call(
    fn: Callable[[dict], object], result_type: DataType, arg: Column, error_classes: Mapping[str, str] | None = None
) -> Column:
    """Apply ``fn`` to each non-NULL struct ``arg`` (as a dict), catching exceptions.

    A struct whose fields are all NULL is a value like any other. Fields arrive
    as exact Python values, whatever the other rows hold. ``error_classes``
    names the error class to record for an exception type and its subtypes; others
    are recorded under the type's own name.
    """
    ship_package_by_value()
    schema, named = _result_schema(result_type), dict(error_classes or {})
    arrow_type = to_arrow_type(schema)
    wanted = to_arrow_type(result_type)

    @F.arrow_udf(schema)
    def call(batch: pa.Array) -> pa.Array:
        out = []
        for value in batch.to_pylist():
            result = error_class = message = None
            if value is not None:
                try:
                    result = _checked(fn(value), wanted)
                except Exception as exc:
                    types = [t.__name__ for t in type(exc).__mro__]
                    error_class, message = next((named[t] for t in types if t in named), types[0]), _message(exc)
            out.append({"result": result, "error_class": error_class, "error_message": message})
        return pa.array(out, type=arrow_type)

    return call(arg)


def _failure(stage: str, guard: Column) -> Fail:
    error = F.struct(
        F.lit(PROCESSING).alias("phase"),
        F.lit(stage).alias("stage"),
        guard.getField("error_class").alias("class"),
        guard.getField("error_message").alias("message"),
    )
    return Fail(guard.getField("error_class").isNotNull(), error)


def _no_payload(stage: str, payload: Column) -> Fail:
    return Fail(payload.isNull(), error_struct(PROCESSING, stage, NULL_FIELD, "Record value is null"))


def guarded_key(
    stage: str, fn: Callable[[dict], str], payload: Column | None = None, error_classes: Mapping[str, str] | None = None
) -> tuple[list[Fail], Column, Column]:
    """Steps, guard column and new key for a user key mapper over the payload.

    Materialise the guard column (for example with ``withColumn``) before
    settling, and use ``guard.result`` as the new key. A row without a
    payload fails the stage with ``NULL_FIELD`` before the function is called.
    """
    arg = payload if payload is not None else F.col("payload")
    guard = guarded_call(fn, StringType(), arg, error_classes)
    col = F.col(guard_column(stage))
    return [_no_payload(stage, arg), _failure(stage, col)], guard, col.getField("result")


def guarded_predicate(
    stage: str, fn: Callable[[dict], bool], payload: Column | None = None, error_classes: Mapping[str, str] | None = None
) -> tuple[list, Column]:
    """Steps and guard column for a user predicate: a row without a payload
    fails, a throw fails the row, a false result drops it. A predicate that
    returns None doesn't tell whether to keep the record, so that fails too."""
    arg = payload if payload is not None else F.col("payload")
    guard = guarded_call(fn, BooleanType(), arg, error_classes)
    col = F.col(guard_column(stage))
    undecided = Fail(col.getField("result").isNull(), error_struct(PROCESSING, stage, NULL_FIELD, "Predicate returned no result"))
    return [_no_payload(stage, arg), _failure(stage, col), undecided, Drop(~col.getField("result"))], guard


def guard_column(stage: str) -> str:
    """Name of the column that holds a stage's guarded results."""
    return f"_guard_{_name(stage)}"


def _name(stage: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in stage)
