"""Handing failed records to an outside system that can't take a record back.

Such a system keeps all it gets, so a record sent again after a crash is there
twice. :class:`Handover` keeps a ledger of the source positions that the system
acknowledged. The ledger is written from the executors right after each
acknowledgement, not when the job ends, so a restarted job, and a task that runs
again after its executor was lost, sends only what is missing.

Between an acknowledgement and its ledger entry lies the one moment at which a
crash can still repeat records: at most one chunk a task. Don't use it with
speculative execution, where two copies of a task send at the same time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bouncer.functions.python_udf import ship_package_by_value

POSITION = ("source_topic", "source_partition", "source_offset")
RECEIVED = pa.schema(
    [
        ("source_topic", pa.string()),
        ("source_partition", pa.int32()),
        ("source_offset", pa.int64()),
        ("error_class", pa.string()),
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("run", pa.int32()),
    ]
)


@dataclass
class Handover:
    """A recoverer callback that gives each failed record to ``send`` once.

    ``send(records)`` gets a few records as dicts and returns when the system
    has acknowledged them all. ``ledger`` is a folder that all executors share, by path or URI.
    Records are dealt over ``slots`` by a hash of their position; the positions of one
    slot and batch have to fit in a task's memory.
    """

    send: Callable[[list[dict]], None]
    ledger: str
    slots: int = 64
    chunk: int = 500

    def __call__(self, failed_records: DataFrame, batch_id) -> None:
        ship_package_by_value()
        send, chunk, ledger = self.send, self.chunk, f"{self.ledger}/batch={batch_id}"
        slot = F.pmod(F.xxhash64(*POSITION), F.lit(self.slots))
        dealt = failed_records.withColumn("_slot", slot).repartition(self.slots, "_slot").sortWithinPartitions("_slot", *POSITION)

        def hand_over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for number, records in groupby(rows, key=lambda row: row.pop("_slot")):
                acknowledged, waiting, sent = read_slot(f"{ledger}/slot={number}"), [], 0

                def flush() -> int:
                    if waiting:
                        send(waiting)
                        add_to_slot(f"{ledger}/slot={number}", [tuple(r[c] for c in POSITION) for r in waiting])
                    return len(waiting)

                for record in records:
                    if tuple(record[c] for c in POSITION) not in acknowledged:
                        waiting.append(record)
                    if len(waiting) == chunk:
                        sent += flush()
                        waiting = []
                sent += flush()
                yield pa.RecordBatch.from_pylist([{"sent": sent}])

        dealt.mapInArrow(hand_over, "sent long").agg(F.sum("sent")).collect()


def read_slot(folder: str) -> set[tuple]:
    """The acknowledged positions of a slot."""
    store, place = fs.FileSystem.from_uri(folder)
    found = set()
    for file in store.get_file_info(fs.FileSelector(place, allow_not_found=True)):
        if file.path.endswith(".json"):
            with store.open_input_stream(file.path) as stream:
                found |= {tuple(position) for position in json.loads(stream.read())}
    return found


def add_to_slot(folder: str, positions: list[tuple]) -> None:
    """Write acknowledged positions as one file, which is there as a whole or not at all."""
    store, place = fs.FileSystem.from_uri(folder)
    store.create_dir(place, recursive=True)
    name = f"{place}/{uuid.uuid4().hex}"
    with store.open_output_stream(f"{name}.part") as stream:
        stream.write(json.dumps(positions).encode())
    store.move(f"{name}.part", f"{name}.json")


@dataclass
class AppendOnlyStore:
    """A receiver for :class:`Handover`: a folder that only ever gains Parquet files.

    ``run`` is noted beside each record."""

    folder: str
    run: int

    def __call__(self, records: list[dict]) -> None:
        store, place = fs.FileSystem.from_uri(self.folder)
        store.create_dir(place, recursive=True)
        table = pa.Table.from_pylist([{**record, "run": self.run} for record in records], RECEIVED)
        pq.write_table(table, f"{place}/{uuid.uuid4().hex}.parquet", filesystem=store)

    def read(self, spark: SparkSession) -> DataFrame:
        """All that was received in any run."""
        # A folder that nothing was sent to doesn't exist.
        store, place = fs.FileSystem.from_uri(self.folder)
        store.create_dir(place, recursive=True)
        return spark.read.schema(from_arrow_schema(RECEIVED)).parquet(self.folder)
