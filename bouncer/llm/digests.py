"""SHA-256 digests of groups of rows, read in order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType


def ordered_digests(rows: DataFrame, keys: Sequence[str], order: Sequence[str], separator: str = "") -> DataFrame:
    """``keys`` and ``sha256`` (lower-case hex) of each group's ``text`` values, in ``order``, joined by ``separator``.

    A group streams through one task after a sort that can spill, so no group
    is ever held as a whole. Its digest can't be split, since each step of
    SHA-256 needs the one before. NULL texts count as empty.
    """
    ordered = rows.repartition(*keys).sortWithinPartitions(*keys, *order).select(*keys, "text")
    schema = StructType([*(rows.schema[k] for k in keys), StructField("sha256", StringType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def finished(done: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*done, strict=True)) or [()] * len(schema)
            types = [*(field.type for field in fields), pa.string()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=schema.names)

        for batch in batches:
            fields, done = list(batch.schema)[:-1], []
            *key_columns, texts = (column.to_pylist() for column in batch.columns)
            for key, text in zip(zip(*key_columns, strict=True), texts, strict=True):
                if state is None or key != current:
                    if state is not None:
                        done.append((*current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                elif separator:
                    state.update(separator.encode())
                state.update((text or "").encode())
            yield finished(done)
        if state is not None:
            yield finished([(*current, state.hexdigest())])

    return ordered.mapInArrow(digest, schema)
