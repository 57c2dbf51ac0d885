"""Web archives in ZIP packages: round trips, and packages that other tools could have written."""

import gzip
import hashlib
import zipfile

import pyarrow as pa
import pytest

from bouncer.llm import packed_archives as archives

# Made-up pages: copies, NULLs, short and empty ones, blanks in an address, and bytes that look like record borders.
LONG = b"<p>" + "é\r\n\r\nWARC/1.1\r\n".encode() * 100
PAGES = [(1, "http://a.example/ b", LONG), (2, None, LONG), (3, "http://c.example", b""), (4, "http://d.example", None), (5, "http://e.example", b"x"), (6, "", b"x"), (9, "http://f.example", LONG), (7, "u", LONG + b".")]


def pages(spark, rows=PAGES):
    return spark.createDataFrame([(*r, "extra") for r in rows], "id long, uri string, payload binary, record_type string")


def record(name, payload=b"x"):
    return archives.warc_record({"id": name, "uri": "u", "payload": payload, "refers_to": None}, "sha1:?", archives.datetime(2026, 1, 1))


@pytest.mark.parametrize("range_bytes", [1, 300, 1 << 20])
def test_pages_come_back(spark, tmp_path, range_bytes):
    packages = archives.write_packages(archives.with_references(pages(spark).repartition(2)), f"file://{tmp_path}/out", 500)
    assert packages.count() > 2
    records = archives.read_packages(packages, range_bytes).collect()
    assert len(records) == len(PAGES)
    by_id = {int(r.record_id.rpartition(":")[2]): r for r in records}
    for page, uri, payload in PAGES:
        found = by_id[page]
        assert found.uri == (uri and uri.replace(" ", "%20"))
        assert found.payload_digest == hashlib.sha1(payload or b"").hexdigest()
        if page in (1, 2):
            assert (found.record_type, found.refers_to, found.payload) == ("revisit", "urn:record:9", None)
        else:
            assert (found.record_type, found.refers_to, found.payload) == ("response", None, payload or b"")
    sizes = {r.record_id: r.payload_bytes for r in archives.resolved(archives.read_packages(packages)).collect()}
    assert sizes == {f"urn:record:{page}": len(payload or b"") for page, _, payload in PAGES}


def test_no_pages(spark, tmp_path):
    packages = archives.write_packages(archives.with_references(pages(spark, [])), f"{tmp_path}/out")
    assert packages.count() == archives.read_packages(packages).count() == 0


def test_package_with_wide_directory_and_archive_without_index(spark, tmp_path):
    path = str(tmp_path / "wide.zip")
    plain = b"".join(record(f"urn:{i}") for i in range(3))
    with zipfile.ZipFile(path, "w") as package:
        for i in range(66_000):
            package.writestr(f"n{i}", b"")
        package.writestr("archive/plain.warc", plain)
        package.writestr("archive/packed.warc.gz", b"".join(gzip.compress(record(f"urn:p{i}")) for i in range(4)))
        package.writestr("notes.txt", "z" * 100, zipfile.ZIP_DEFLATED)
        package.comment = b"a comment with PK\5\6 in it"
        names = [n for n in package.namelist() if n != "notes.txt"]
    with pa.OSFile(path) as file:
        members = archives.read_members(file)
        assert [m.name for m in members] == names
        wanted = next(m for m in members if m.name == "archive/plain.warc")
        assert archives._read(file, wanted.start, wanted.size) == plain
    found = archives.read_packages(spark.createDataFrame([(path,)], "path string")).collect()
    assert sorted(r.record_id for r in found) == ["urn:0", "urn:1", "urn:2", "urn:p0", "urn:p1", "urn:p2", "urn:p3"]


def test_sizes_beyond_32_bits():
    extra = b"\x99\x99\x02\x00ab" + b"\x01\x00\x10\x00" + (5 << 32).to_bytes(8, "little") + (6 << 32).to_bytes(8, "little")
    assert list(archives._wide_sizes(extra)) == [5 << 32, 6 << 32]


def test_broken_packages(tmp_path):
    (tmp_path / "not.zip").write_bytes(b"no package")
    with zipfile.ZipFile(tmp_path / "squeezed.zip", "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("archive/a.warc.gz", record("urn:1"))
    for name, problem in (("not.zip", "no end record"), ("squeezed.zip", "compressed by ZIP")):
        with pa.OSFile(str(tmp_path / name)) as file, pytest.raises(ValueError, match=problem):
            archives.read_members(file)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archived_pages_of_a_table(spark, data_dir, scale):
    rows = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{data_dir}/{scale}/pages.parquet").collect()]
    largest = {}
    for page, payload in rows:
        largest[payload] = max(page, largest.get(payload, page))
    want = []
    for page, payload in rows:
        target = largest[payload] if len(payload) >= 1000 and largest[payload] != page else None
        want.append((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if target is not None else "response", target))
    assert sorted(map(tuple, archives.archived_pages(spark, f"{data_dir}/{scale}").collect()), key=repr) == sorted(want, key=repr)
