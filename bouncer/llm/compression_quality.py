"""Text quality by compression: does a text compress better with good or with bad examples at hand?

Two Zstandard dictionaries are trained, one on labelled good texts and one on
bad ones. A text is compressed with each in small pieces, so that a long text
can't outgrow the dictionary. The difference of the two sizes, divided by
their sum, is the evidence; a logistic curve fitted on labelled texts that
are in neither dictionary turns it into the probability of a good text. The
curve also knows how short a text is, as little text is little evidence.

The model is fitted on a bounded sample of labelled rows
(``SAMPLE_PER_LABEL``). Whole texts stay on the executors: only pieces for the
dictionaries (``PIECES_PER_LABEL``) and two numbers a text reach the driver. The curve is then shifted to the share of good labels
among all, as the sample may hold another. Every text is scored whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bouncer.llm.text import table

# Labelled rows of each label that the model is fitted on: half for its dictionary, half for the curve.
SAMPLE_PER_LABEL = 2000
DICTIONARY_BYTES = 112 * 1024
PIECE_BYTES = 2048
# Pieces of text that a dictionary is trained on, at most: 16 MB.
PIECES_PER_LABEL = 8192
LEVEL = 3
# From this score on, a text counts as good.
GOOD_FROM = 0.7
# A text of so many bytes counts as half short.
SHORT_BYTES = 200


class Compressors:
    """Compressed sizes of a text with the dictionary of bad and of good texts."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        self.pair = [
            zstandard.ZstdCompressor(
                level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False
            )
            for d in dictionaries
        ]

    def evidence(self, text: bytes) -> tuple[float, float]:
        """How much smaller the good dictionary makes the text, and how short it is (0 to 1)."""
        short = 1 / (1 + len(text) / SHORT_BYTES)
        if not text:
            return 0.0, short
        bad, good = (sum(len(c.compress(text[i : i + PIECE_BYTES])) for i in range(0, len(text), PIECE_BYTES)) for c in self.pair)
        return (bad - good) / (bad + good), short


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good texts (None where a label had too few), and the curve's coefficients."""

    dictionaries: tuple[bytes, bytes] | None
    curve: tuple[float, float, float]

    def score(self, text: Column) -> Column:
        """Probability that the text is good. NULL counts as empty."""
        dictionaries, curve = self.dictionaries, np.array(self.curve)
        if dictionaries is None:
            return F.lit(_logistic(curve[:1])[0])

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            compressors = Compressors(dictionaries)
            for batch in batches:
                found = np.array([compressors.evidence(t) for t in batch]).reshape(-1, 2)
                yield pd.Series(_logistic(curve[0] + found @ curve[1:]))

        return scores(F.coalesce(text, F.lit("")).cast("binary"))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_curve(evidence: np.ndarray, good: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with a small ridge, by Newton's method."""
    x = np.column_stack([np.ones(len(good)), evidence])
    ridge, w = np.diag([1e-6, 1e-4, 1e-2]), np.zeros(3)
    for _ in range(50):
        p = _logistic(x @ w)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (good - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(w)


def _pieces(rows: DataFrame) -> list[bytes]:
    """Up to ``PIECES_PER_LABEL`` pieces of the texts, chosen by a hash."""
    count = F.ceil(F.octet_length("text") / PIECE_BYTES).cast("int")
    places = rows.select("doc_id", "text", F.explode(F.sequence(F.lit(0), count - 1)).alias("place"))
    piece = F.substring("text", F.col("place") * PIECE_BYTES + 1, F.lit(PIECE_BYTES)).alias("piece")
    chosen = places.select(piece, F.xxhash64("doc_id", "place").alias("order"), "doc_id", "place").orderBy("order", "doc_id", "place")
    return [bytes(r.piece) for r in chosen.limit(PIECES_PER_LABEL).collect()]


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Learns from the documents that ``labels`` (doc_id, quality) marks 0 or 1.

    Of each label at most ``sample`` rows are used, chosen by a hash of the
    id. With too few labelled texts for a dictionary, every text gets the
    share of good labels as its score.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    order = F.xxhash64("doc_id")
    chosen = known.where("quality = 0").orderBy(order).limit(sample).union(known.where("quality = 1").orderBy(order).limit(sample))
    # At most twice ``sample`` ids; of rows that repeat one, a single text counts.
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where(F.octet_length("text") > 0)
    rows = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.min("text").alias("text"))
    place = F.row_number().over(Window.partitionBy("quality").orderBy(order))
    rows = rows.withColumn("for_curve", place % 2 == 0).checkpoint()
    held = {r.quality: r["count"] for r in rows.groupBy("quality").count().collect()}
    counts = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    unsure = QualityModel(None, (math.log(share / (1 - share)), 0.0, 0.0))
    if min(held.get(0, 0), held.get(1, 0)) < 4:
        return unsure
    try:
        dictionaries = tuple(
            zstandard.train_dictionary(DICTIONARY_BYTES, _pieces(rows.where(~F.col("for_curve") & (F.col("quality") == q)))).as_bytes()
            for q in (0, 1)
        )
    except zstandard.ZstdError:  # not enough text
        return unsure

    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = Compressors(dictionaries)
        for batch in batches:
            yield pd.Series([list(compressors.evidence(t)) for t in batch], dtype=object)

    found = rows.where("for_curve").select("quality", measured("text").alias("evidence")).collect()
    evidence, good = np.array([r.evidence for r in found]), np.array([float(r.quality) for r in found])
    level, *slopes = _fit_curve(evidence, good)
    level += math.log(counts[1] / counts[0]) - math.log(good.sum() / (len(good) - good.sum()))
    return QualityModel(dictionaries, (level, *slopes))


def held_out(doc_id: Column) -> Column:
    """Whether the labels of this document are kept for measuring a model, a quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text scores below ``GOOD_FROM``."""
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(model.score(F.col("text")) >= GOOD_FROM)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that hasn't seen the held-out labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int")
    )
