"""Decode stage: binary JSON values into a typed ``payload`` column.

A value that cannot be decoded becomes a failed row in the
``deserialization`` phase, with class ``DECODE_ERROR``; it skips every
processing stage.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bouncer.functions import json_decode
from bouncer.functions.expressions import per_context
from bouncer.operators.flight import DESERIALIZATION, Fail, error_struct, materialise

DECODE_ERROR = "DECODE_ERROR"


def decode_records(df: DataFrame, schema: StructType, value_col: str = "value", keep_parse: bool = False) -> DataFrame:
    """Add ``payload``, ``decode_status`` and ``decode_reason`` columns.

    With ``keep_parse``, every row is also parsed into VARIANT fields, and
    ``value_text`` (the value as text) and ``parsed`` (the struct of VARIANT
    fields) are kept for profiling.

    Each parse runs once per row: it is materialised by a one-row generator,
    so Catalyst cannot inline the ``from_json`` call into each later use, for
    example when a filter on the outcome is pushed down.
    """
    ex = _expressions(schema.json(), value_col, keep_parse)
    typed = materialise(df, {"_text": ex["text"], "_typed": ex["typed"]})
    parsed = materialise(typed, {"_parsed": ex["recheck"], "_numbers": ex["numbers"]})
    st = ex["status"]
    extra = []
    if keep_parse:
        extra = [F.col("_text").alias("value_text"), F.col("_parsed").alias("parsed")]
    return parsed.select(
        *[c for c in df.columns],
        st["payload"].alias("payload"),
        st["status"].alias("decode_status"),
        st["reason"].alias("decode_reason"),
        *extra,
    )


@per_context
def _expressions(schema_json: str, value_col: str, keep_parse: bool) -> dict:
    schema = StructType.fromJson(json.loads(schema_json))
    cols = json_decode.decode_columns(F.col(value_col), schema)
    if keep_parse:
        recheck = json_decode.parse_object(F.col("_text"), schema)
    else:
        recheck = json_decode.variant_column(F.col("_text"), F.col("_typed"), schema)
    numbers = json_decode.exact_numbers(F.col("_text"), F.col("_typed"), schema)
    parses = [F.col(c) for c in ("_text", "_typed", "_parsed", "_numbers")]
    status = json_decode.status_columns(F.col(value_col), *parses, schema)
    return {"text": cols["text"], "typed": cols["typed"], "recheck": recheck, "numbers": numbers, "status": status}


@per_context
def decode_failure() -> list[Fail]:
    """The step that fails undecodable values; it comes before every stage."""
    message = F.concat(F.lit("Cannot decode value: "), F.col("decode_reason"))
    return [
        Fail(
            F.col("decode_status") == F.lit(json_decode.FAILED),
            error_struct(DESERIALIZATION, None, DECODE_ERROR, message),
        )
    ]
