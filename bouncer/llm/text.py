"""Column expressions and readers shared by the text operators."""

from __future__ import annotations

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space (space, tab to carriage return).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; empty for NULL."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), F.lit(0))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays."""
    return F.translate(text, UPPER, LOWER)


def compressed(text: Column) -> Column:
    """A text as Zstandard bytes, to shuffle whole texts in less space. NULL stays NULL."""

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        compress = zstandard.ZstdCompressor().compress
        return pd.Series([None if t is None else compress(t.encode()) for t in texts], dtype=object)

    return pack(text)


def decompressed(packed: Column) -> Column:
    """The text that ``compressed`` was given."""

    @F.pandas_udf("string")
    def unpack(blocks: pd.Series) -> pd.Series:
        decompress = zstandard.ZstdDecompressor().decompress
        return pd.Series([None if b is None else decompress(b).decode() for b in blocks], dtype=object)

    return unpack(packed)
