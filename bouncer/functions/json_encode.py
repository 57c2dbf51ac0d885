"""Compact JSON encoding of typed payloads as record values.

``to_json`` writes fields in struct order with no white space, keeps
non-ASCII characters as UTF-8 and escapes only the quote, the backslash and
characters below U+0020 (``\\u00XX`` in upper-case hex). With
``ignoreNullFields`` off, a NULL field is written as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPTIONS = {"ignoreNullFields": "false"}


def encode_json(payload: Column) -> Column:
    """UTF-8 bytes of the compact JSON object for a struct column."""
    return F.to_json(payload, _OPTIONS).cast("binary")


def utf8_bytes(text: Column) -> Column:
    """UTF-8 bytes of a string column."""
    return text.cast("binary")
