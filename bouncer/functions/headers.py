"""Column expressions over record headers, ``ARRAY<STRUCT<key STRING, value BINARY>>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADERS_TYPE = "array<struct<key:string,value:binary>>"


def header_bytes(headers: Column, name: str) -> Column:
    """Value of the last header entry named exactly ``name``.

    NULL when the headers are NULL or empty, lack the name, or the entry's
    value is NULL.
    """
    matches = F.filter(headers, lambda h: h.getField("key") == F.lit(name))
    return F.when(F.size(matches) > 0, F.element_at(matches, -1).getField("value"))


def header_text(headers: Column, name: str) -> Column:
    """:func:`header_bytes` read as UTF-8 text."""
    return header_bytes(headers, name).cast("string")


def header_int(headers: Column, name: str, data_type: str = "bigint") -> Column:
    """:func:`header_text` as an integer; NULL unless it is a decimal integer."""
    text = header_text(headers, name)
    return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast(data_type))


def header_entry(name: str, text: Column) -> Column:
    """One header entry whose value is ``text`` as UTF-8 bytes (NULL stays NULL)."""
    return F.struct(F.lit(name).alias("key"), text.cast("string").cast("binary").alias("value"))


def append_headers(headers: Column, entries: list[Column]) -> Column:
    """``headers`` (NULL read as empty) followed by ``entries``, in order."""
    base = F.coalesce(headers, F.array().cast(HEADERS_TYPE))
    return F.concat(base, F.array(*entries).cast(HEADERS_TYPE))
