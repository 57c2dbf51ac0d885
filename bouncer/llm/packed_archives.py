"""Web archives (WARC) in ZIP packages, written and read without unpacking them.

A package holds ``archive/*.warc.gz``, in which every record is compressed on
its own, and an index of the records' places, ``indexes/*.cdxj``. Both are
stored in the ZIP file as they are, so a record's place in the package is
known from the ZIP directories and the index alone. The reader parses the
directories (ZIP64 ones too), cuts each archive into ranges of whole records at
indexed places, and deals the ranges out over tasks, which read only those bytes.

Files are opened with ``pyarrow.fs``, so packages may lie in any store that it
knows by URI.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bouncer.llm.text import table
from bouncer.plans.workspace import run_folder

# A package is closed once its archive is this large. A range is read by one task at a time.
PACKAGE_BYTES = 1 << 30
RANGE_BYTES = 16 << 20
MOST_TASKS = 20_000
BATCH_BYTES = 8 << 20
# Shorter payloads aren't worth a reference.
LEAST_SHARED_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

RECORD_FIELDS = "record_id string, record_type string, uri string, refers_to string, payload binary, payload_digest string"
_RECORD = pa.schema([(n, pa.binary() if n == "payload" else pa.string()) for n in re.findall(r"(\w+) \w+", RECORD_FIELDS)])


# ------------------------------------------------------------------ writing


def with_references(records: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """``records`` (id, uri, payload) with refers_to: of equal payloads, the largest id, on all rows but its own.

    Payloads under ``least_bytes`` and NULL ones refer to nothing. Rows that repeat the largest id
    all keep their payload. Only digests that occur more than once are joined back.
    """
    digest = F.when(F.octet_length("payload") >= least_bytes, F.sha2("payload", 256))
    shared = records.groupBy(digest.alias("digest")).agg(F.max("id").alias("largest"), F.count("*").alias("copies"))
    shared = shared.where("copies > 1 and digest is not null").drop("copies")
    marked = records.withColumn("digest", digest).join(shared, "digest", "left")
    return marked.withColumn("refers_to", F.when(~F.col("id").eqNullSafe(F.col("largest")), F.col("largest"))).drop("digest", "largest")


def write_packages(records: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write ``records`` as packages below ``folder``; returns the list of packages: path, records.

    ``records`` has id, uri, payload and refers_to (the id of the record with the
    same payload, or NULL). The list is stored when all packages are, so a package left by
    a lost task isn't in it. NULL payloads count as empty; line breaks and blanks in a uri are percent-encoded.
    An empty table gives an empty list.
    """
    named = lambda c: F.concat(F.lit("urn:record:"), F.col(c).cast("string"))
    rows = records.select(named("id").alias("id"), "uri", F.coalesce("payload", F.lit(b"")).alias("payload"), named("refers_to").alias("refers_to"))
    date = datetime.now(timezone.utc)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (dict(zip(batch.schema.names, (v.as_py() for v in row), strict=True)) for batch in batches for row in zip(*batch.columns, strict=True))
        while (first := next(rows, None)) is not None:
            path = f"{folder}/packages/{uuid.uuid4().hex}.wacz"
            count = write_package(path, itertools.chain([first], rows), date, package_bytes)
            yield pa.RecordBatch.from_pylist([{"path": path, "records": count}])

    rows.mapInArrow(write, "path string, records long").write.parquet(f"{folder}/list")
    return records.sparkSession.read.schema("path string, records long").parquet(f"{folder}/list")


def write_package(path: str, records: Iterator[dict], date: datetime, package_bytes: int) -> int:
    """Write records until the archive has ``package_bytes``; returns how many."""
    store, place = fs.FileSystem.from_uri(path)
    store.create_dir(place.rpartition("/")[0], recursive=True)
    lines, offset, name = [], 0, "data.warc.gz"
    with store.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(f"archive/{name}", "w", force_zip64=True) as archive:
            for record in records:
                digest = "sha1:" + base64.b32encode(hashlib.sha1(record["payload"]).digest()).decode()
                packed = gzip.compress(warc_record(record, digest, date), 6, mtime=0)
                archive.write(packed)
                uri = _clean(record["uri"] or "")
                entry = {"url": uri, "digest": digest, "offset": str(offset), "length": str(len(packed)), "filename": name}
                lines.append(f"{uri or '-'} {date:%Y%m%d%H%M%S} {json.dumps(entry)}\n")
                offset += len(packed)
                if offset >= package_bytes:
                    break
        package.writestr("indexes/index.cdxj", "".join(sorted(lines)))
    return len(lines)


def _clean(uri: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri)


def warc_record(record: dict, digest: str, date: datetime) -> bytes:
    """One response record, or a revisit record that stands for the payload of another."""
    head = ["WARC/1.1", f"WARC-Record-ID: <{record['id']}>", f"WARC-Date: {date:%Y-%m-%dT%H:%M:%SZ}", f"WARC-Payload-Digest: {digest}"]
    if record["uri"] is not None:
        head.append(f"WARC-Target-URI: {_clean(record['uri'])}")
    block = HTTP_HEAD % len(record["payload"])
    if record["refers_to"] is None:
        head.append("WARC-Type: response")
        block += record["payload"]
    else:
        head += ["WARC-Type: revisit", f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{record['refers_to']}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


# ------------------------------------------------------------------ reading


class Member(NamedTuple):
    """A file stored in a package, and where its bytes begin."""

    name: str
    start: int
    size: int


def read_members(file: pa.NativeFile) -> list[Member]:
    """The files that a ZIP package stores, from its central directory.

    Raises ValueError if the package is broken, or if a WARC file in it is compressed by ZIP, since no record of it could be read alone.
    """
    length = file.size()
    tail_start = max(0, length - 65_557)
    tail = _read(file, tail_start, length - tail_start)
    # A comment may follow the end record, so the last one that reaches to the end of the file counts.
    end = tail.rfind(b"PK\5\6")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\5\6", 0, end)
    if end < 0:
        raise ValueError("not a ZIP package: it has no end record")
    count, size, start = struct.unpack("<HLL", tail[end + 10 : end + 20])
    if count == 0xFFFF or 0xFFFFFFFF in (size, start):
        mark, _, wide, _ = struct.unpack("<4sLQL", _read(file, tail_start + end - 20, 20))
        if mark == b"PK\6\7":
            count, size, start = struct.unpack("<QQQ", _read(file, wide + 32, 24))
    directory, at, members = _read(file, start, size), 0, []
    for _ in range(count):
        mark, flags, method = struct.unpack("<4s4xHH", directory[at : at + 12])
        if mark != b"PK\1\2":
            raise ValueError("broken ZIP directory")
        packed, plain, name_size, extra_size, comment_size, header = struct.unpack("<LLHHH8xL", directory[at + 20 : at + 46])
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        if 0xFFFFFFFF in (packed, plain, header):
            wide_sizes = _wide_sizes(extra)
            plain, packed, header = (next(wide_sizes) if v == 0xFFFFFFFF else v for v in (plain, packed, header))
        at += 46 + name_size + extra_size + comment_size
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", _read(file, header + 26, 4))
            members.append(Member(name, header + 30 + own_name + own_extra, plain))
        elif _is_archive(name):
            raise ValueError(f"{name} is compressed by ZIP, not stored")
    return members


def _wide_sizes(extra: bytes) -> Iterator[int]:
    """The 64-bit values of a directory entry, in order: size, packed size and place of those that don't fit in 32 bits."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack("<HH", extra[at : at + 4])
        if kind == 1:
            yield from struct.unpack(f"<{size // 8}Q", extra[at + 4 : at + 4 + size // 8 * 8])
        at += 4 + size


def _read(file: pa.NativeFile, start: int, size: int) -> bytes:
    file.seek(start)
    data = file.read(size)
    if len(data) < size:
        raise ValueError("the ZIP package ends too early")
    return data


def _is_archive(name: str) -> bool:
    return name.endswith((".warc", ".warc.gz"))


def package_ranges(file: pa.NativeFile, range_bytes: int = RANGE_BYTES) -> Iterator[tuple[int, int, bool]]:
    """(start, size, compressed) of ranges that hold whole records and together cover all archives of a package.

    Ranges begin at indexed records. An archive that no index names is one range.
    """
    members = read_members(file)
    places: dict[str, list[int]] = {}
    for member in members:
        if re.search(r"\.cdxj?(\.gz)?$", member.name):
            text = io.TextIOWrapper(_plain(file, member.start, member.size, member.name.endswith(".gz")), "utf-8")
            for line in text:
                if (brace := line.find("{")) >= 0:
                    entry = json.loads(line[brace:])
                    places.setdefault(entry["filename"].rpartition("/")[2], []).append(int(entry["offset"]))
    for member in members:
        if _is_archive(member.name):
            begin = 0
            for place in [*sorted(places.get(member.name.rpartition("/")[2], [])), member.size]:
                if place - begin >= range_bytes or place == member.size > begin:
                    yield member.start + begin, place - begin, member.name.endswith(".gz")
                    begin = place


class _Range(io.RawIOBase):
    """Some bytes of a file, as a file of its own."""

    def __init__(self, file: pa.NativeFile, start: int, size: int):
        self.file, self.at, self.end = file, start, start + size

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        self.file.seek(self.at)
        data = self.file.read(min(len(buffer), self.end - self.at))
        buffer[: len(data)] = data
        self.at += len(data)
        return len(data)


def _plain(file: pa.NativeFile, start: int, size: int, compressed: bool) -> io.BufferedIOBase:
    stored = io.BufferedReader(_Range(file, start, size), 1 << 20)
    return gzip.GzipFile(fileobj=stored) if compressed else stored


def warc_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The response, revisit and other records of a WARC stream, one at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        payload = stream.read(int(fields["content-length"]))
        if fields.get("content-type", "").startswith("application/http"):
            payload = payload.partition(b"\r\n\r\n")[2]
        kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "")
        yield {
            "record_id": fields.get("warc-record-id", "").strip("<>") or None,
            "record_type": kind,
            "uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload": None if kind == "revisit" else payload,
            "payload_digest": base64.b32decode(digest[5:]).hex() if re.fullmatch("sha1:[A-Z2-7]{32}", digest) else None,
        }


def read_packages(packages: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the packages whose ``path`` is listed: record_id, record_type, uri, refers_to, payload, payload_digest (SHA-1 in hex).

    Revisit records have no payload. Chunked HTTP payloads are returned as captured. An empty list gives no records.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with _open(path) as file:
                    found = [{"path": path, "start": s, "size": n, "compressed": c} for s, n, c in package_ranges(file, range_bytes)]
                yield pa.RecordBatch.from_pylist(found, _RANGE)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                with _open(part["path"]) as file:
                    held, size = [], 0
                    for record in warc_records(_plain(file, part["start"], part["size"], part["compressed"])):
                        held.append(record)
                        size += len(record["payload"] or b"")
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(held, _RECORD)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, _RECORD)

    ranges = packages.select("path").mapInArrow(find, "path string, start long, size long, compressed boolean").checkpoint()
    # Without a number, adaptive execution would take these few bytes for little work and join them in one task.
    tasks = max(1, min(ranges.count(), MOST_TASKS))
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, RECORD_FIELDS)


_RANGE = pa.schema([("path", pa.string()), ("start", pa.int64()), ("size", pa.int64()), ("compressed", pa.bool_())])


def _open(path: str) -> pa.NativeFile:
    store, place = fs.FileSystem.from_uri(path)
    return store.open_input_file(place)


def resolved(records: DataFrame) -> DataFrame:
    """What ``records`` hold: record_id, record_type, refers_to, and size and digest of the full payload, which a revisit takes from the record it refers to."""
    own = F.when(F.col("record_type") != "revisit", F.sha1("payload"))
    read = records.select("record_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"), F.coalesce(own, "payload_digest").alias("payload_digest")).checkpoint()
    targets = read.where(F.col("refers_to").isNotNull()).select(F.col("refers_to").alias("record_id")).distinct()
    sizes = read.where("record_type = 'response'").join(targets, "record_id", "left_semi")
    sizes = sizes.groupBy(F.col("record_id").alias("refers_to")).agg(F.max("payload_bytes").alias("full_bytes"))
    return read.join(sizes, "refers_to", "left").select(
        "record_id", "record_type", "refers_to", F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"), "payload_digest"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into packages, read the packages back, and return what each page's record holds."""
    pages = table(spark, folder, "pages").select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload"))
    packages = write_packages(with_references(pages), run_folder(spark, "archived-pages"))
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    return resolved(read_packages(packages)).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
