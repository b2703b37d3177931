"""Tests for ZIP directory parsing (checked against zipfile) and web archive round trips."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zipfile
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from footfall.llm import warc_reader, zip_directory
from footfall.llm.storage import list_files
from footfall.llm.warc_writer import parse_page_id, write_packages
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

# All pages and URLs in this file are synthetic, and some are intentionally corrupted.
PAGES_SCHEMA = "page_id long, url string, html string"


def compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_third_party_record(payload: bytes, stated: bytes | None = None) -> bytes:
    """Build an uncompressed WARC record with a folded header, as a third-party tool might."""
    block = b"HTTP/1.1 200 OK\r\nServer: test\r\n\r\n" + payload
    header = (
        "WARC/1.0\r\nwarc-type: response\r\n"
        "Content-Type: application/http;\r\n msgtype=response\r\n"
        f"WARC-Payload-Digest: sha1:{compute_payload_digest(stated or payload)}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def build_index(filename: str, records: list[bytes]) -> bytes:
    lines, offset = [b'!meta 0 {"format": "cdxj"}'], 0
    for i, record in enumerate(records):
        entry = {"url": f"{filename}/{i}", "filename": filename, "offset": str(offset)}
        lines.append(
            b"key 20210105 " + json.dumps(entry | {"length": len(record)}).encode()
        )
        offset += len(record)
    return b"\n".join(lines)


@pytest.mark.parametrize("zip64", [False, True])
def test_member_offsets_match_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 8)
    contents = {"empty": b"", "ü/名.warc": b"PK\x05\x06" * 99, "short": b"abc"}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06 a comment that looks like the end of a directory"
        for name, content in contents.items():
            package.writestr(name, content)
    data = buffer.getvalue()
    assert (zip_directory.ZIP64_END.signature in data) == zip64
    members = zip_directory.members(pa.BufferReader(data))
    assert {m.name: data[m.start : m.start + m.size] for m in members} == contents
    for corrupt_data in (b"", data[:-1], data[40:]):
        with pytest.raises(ValueError, match="ZIP"):
            list(zip_directory.members(pa.BufferReader(corrupt_data)))


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    forged_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    htmls = [
        *EDGE_CASE_TEXTS,
        forged_header,
        generate_text(0, 300_000),
        *["<p>hot</p>"] * 30,
    ]
    rows = [
        (n - 5, f"http://example.org/{n} é\r\nWARC-Type: x", h)
        for n, h in enumerate(htmls)
    ]
    rows += [rows[3], rows[12], (None, None, "<p>hot</p>"), (None, "", "nameless")]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA).repartition(3), "payload", "digest"
    )
    assert write_packages(pages, str(tmp_path)) == len(rows)

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        same_payload_ids = {
            other_id for other_id, _, h in rows if (h or "") == (html or "")
        } - {None}
        canonical_id = max(same_payload_ids, default=None)
        record_fields = (
            ("response", None, payload)
            if canonical_id == page_id
            else ("revisit", canonical_id, None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                compute_payload_digest(payload),
                *record_fields,
                None,
            )
        )
    members = warc_reader.list_members(list_files(spark, str(tmp_path)))
    records = warc_reader.read_records(
        warc_reader.read_index(members, 97), block_bytes=1_000
    )
    id_columns = {name: parse_page_id(name) for name in ("record_id", "refers_to")}
    columns = (
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
        "problem",
    )
    assert_rows_equal(
        records.withColumns(id_columns).select("record_id", *columns), expected
    )

    for path in tmp_path.iterdir():
        with zipfile.ZipFile(path) as package:
            for entry in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    entry["hash"][7:]
                    == hashlib.sha256(package.read(entry["path"])).hexdigest()
                )
    with pytest.raises(FileExistsError):
        write_packages(pages, str(tmp_path))


def test_reads_package_with_compressed_indexes_and_corrupt_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 8)
    plain = [
        make_third_party_record(b"a"),
        make_third_party_record(b"b", stated=b"other"),
        b"noise",
        b"WARC/1.0",
    ]
    gzipped = [
        gzip.compress(make_third_party_record(b"c"))[:-9],
        gzip.compress(make_third_party_record(b"d")),
    ]
    second_index = build_index("b.warc.gz", gzipped)
    with zipfile.ZipFile(tmp_path / "crawl.zip", "w") as package:
        package.writestr("archive/a.warc", b"".join(plain))
        package.writestr("b.warc.gz", b"".join(gzipped))
        package.writestr("c.warc", plain[0], zipfile.ZIP_DEFLATED)
        package.writestr(
            "a.cdxj", build_index("a.warc", [*plain, b"beyond"]), zipfile.ZIP_DEFLATED
        )
        package.writestr(
            "b.cdx.gz", b"".join(map(gzip.compress, second_index.partition(b"key")))
        )
        package.writestr("c.cdxj", build_index("c.warc", plain[:1]))
    records = warc_reader.read_packages(spark, str(tmp_path))
    assert_rows_equal(
        records.select("url", "payload", F.substring_index("problem", " ", 3)),
        [
            ("a.warc/0", b"a", None),
            ("a.warc/1", b"b", "the payload does"),
            ("a.warc/2", None, "not a WARC"),
            ("a.warc/3", None, "not a WARC"),
            ("a.warc/4", None, "no stored member"),
            ("b.warc.gz/0", None, "Compressed file ended"),
            ("b.warc.gz/1", b"d", None),
            ("c.warc/0", None, "no stored member"),
        ],
    )


@pytest.mark.parametrize(("listed", "parts"), [(7, 7), (3, 3), (0, 1)])
def test_gzipped_index_is_split_at_summary_block_offsets(
    spark, tmp_path, listed, parts
):
    records = [make_third_party_record(b"%d" % n) for n in range(20)]
    lines = build_index("a.warc", records).splitlines(keepends=True)
    blocks = [
        gzip.compress(b"".join(lines[i : i + 3])) for i in range(0, len(lines), 3)
    ]
    offsets = list(accumulate(map(len, blocks), initial=0))[:listed]
    summary = ['!meta 0 {"format": "cdxj-gzip-1.0", "filename": "index.cdx.gz"}']
    summary += [f"key 20210105 {json.dumps({'offset': offset})}" for offset in offsets]
    with zipfile.ZipFile(tmp_path / "crawl.wacz", "w") as package:
        package.writestr("archive/a.warc", b"".join(records))
        package.writestr("indexes/index.cdx.gz", b"".join(blocks))
        package.writestr("indexes/index.idx", "\n".join(summary), zipfile.ZIP_DEFLATED)
    members = warc_reader.list_members(list_files(spark, str(tmp_path)))
    assert warc_reader.plan_index_splits(members, 1).count() == parts
    actual = warc_reader.read_records(warc_reader.read_index(members, 1))
    assert_rows_equal(
        actual.select("url", "payload"), [(f"a.warc/{n}", b"%d" % n) for n in range(20)]
    )


def test_rejects_truncated_index(spark, tmp_path):
    records = [make_third_party_record(b"a"), make_third_party_record(b"b")]
    *intact_blocks, last_block = map(
        gzip.compress, build_index("a.warc", records).splitlines(keepends=True)
    )
    with zipfile.ZipFile(tmp_path / "crawl.wacz", "w") as package:
        package.writestr("a.warc", b"".join(records))
        package.writestr("a.cdx.gz", b"".join(intact_blocks) + last_block[:10])
    with pytest.raises(PythonException, match="a.cdx.gz is no CDXJ index"):
        warc_reader.read_packages(spark, str(tmp_path)).count()


def test_record_lookup_needs_only_its_byte_range(spark, tmp_path):
    rows = [(n, f"http://example.org/{n}", generate_text(n, 50)) for n in range(20)]
    write_packages(spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1), str(tmp_path))
    files = list_files(spark, str(tmp_path))
    index = warc_reader.read_index(warc_reader.list_members(files.union(files)))
    (entry,) = index.where("url = 'http://example.org/7'").collect()
    (path,) = tmp_path.iterdir()
    path.write_bytes(
        bytes(entry.position) + path.read_bytes()[entry.position :][: entry.length]
    )
    actual = warc_reader.read_records(spark.createDataFrame([entry], index.schema))
    assert_rows_equal(actual.select("payload"), [(generate_text(7, 50).encode(),)])


def test_empty_input(spark, tmp_path):
    assert (
        write_packages(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "new"))
        == 0
    )
    assert warc_reader.read_packages(spark, str(tmp_path / "new")).isEmpty()


def test_unreadable_package_error_includes_filename(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "bare.zip", "w") as package:
        package.writestr("a.warc", make_third_party_record(b"a"))
    with pytest.raises(ValueError, match="bare.zip has no index"):
        warc_reader.read_packages(spark, str(tmp_path))
    (tmp_path / "other.wacz").write_text("no ZIP at all")
    with pytest.raises(PythonException, match="other.wacz"):
        warc_reader.read_packages(spark, str(tmp_path))
