"""Tests for ARC to WARC conversion. All archives, addresses and corruption are synthetic."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimflow.llm.archives import convert_arc_to_warc, list_captures, read_warc_records
from tests.comparison import assert_rows_equal

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
HEADER_LIKE_PAYLOAD = b"\nhttp://no.example/ 192.0.2.9 19990101000000 text/html 3\n\r\n\r\nWARC/1.0\r\n\xff\x00"
LARGE_PAYLOAD = bytes(range(256)) * 12_000


def make_arc_record(header: str, block: bytes) -> bytes:
    return f"{header} {len(block)}\n".encode("latin-1") + block + b"\n"


ARC_V1_RECORDS = [
    make_arc_record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain", b"1 0 Test\nURL ...\n"
    ),
    make_arc_record(
        "http://a.example/x y\xe9 192.0.2.1 19961104142103 text/html",
        HTTP_HEADER + HEADER_LIKE_PAYLOAD,
    ),
    make_arc_record(
        "http://old.example/ 0.0.0.0 199611041422 text/html", b"<p>no head</p>"
    ),
    make_arc_record("ftp://files.example/big - 19961104142300 no-type", LARGE_PAYLOAD),
    make_arc_record(
        "http://empty.example/ 192.0.2.1 19961104142400 text/html", HTTP_HEADER
    ),
]
ARC_V2_RECORDS = [
    make_arc_record(
        "filedesc://two.arc 0.0.0.0 19970101000000 text/plain 200 - - 0 two.arc",
        b"2 0 Test\n",
    ),
    make_arc_record(
        "http://b.example/ 192.0.2.2 19970102030405 text/html 200 - - 9 two.arc",
        HTTP_HEADER + HEADER_LIKE_PAYLOAD,
    ),
    make_arc_record(
        "dns:b.example 192.0.2.53 19970102030406 text/dns 1 - - 99 two.arc",
        b"A 192.0.2.2",
    ),
    *[
        make_arc_record(
            "http://c.example/ 192.0.2.3 19970102030407 text/html 200 - - 0 two.arc",
            HTTP_HEADER,
        )
    ]
    * 2,
]


def digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


@pytest.fixture
def crawl(tmp_path) -> str:
    (tmp_path / "old [crawl]" / "1997").mkdir(parents=True)
    (tmp_path / "old [crawl]" / "one.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    gzip_members = b"".join(map(gzip.compress, ARC_V2_RECORDS))
    (tmp_path / "old [crawl]" / "1997" / "one.arc.gz").write_bytes(gzip_members)
    return str(tmp_path / "old [crawl]")


def test_converts_arc_v1_and_v2_to_readable_warc(spark, crawl, output_dir):
    files_df = convert_arc_to_warc(spark, crawl, output_dir)
    assert_rows_equal(
        files_df.select("records", "revisits", "problems"), [(5, 0, 0), (5, 3, 0)]
    )
    records = read_warc_records(spark, output_dir).orderBy("date").collect()
    assert len({row.record_id for row in records}) == 10 and not any(
        row.problem for row in records
    )
    urls_by_id = {row.record_id: row.url for row in records}
    captures = [row for row in records if row.record_type != "warcinfo"]
    actual = [
        (row.url, row.record_type, row.payload, urls_by_id.get(row.refers_to))
        for row in captures
    ]
    assert actual == [
        ("http://a.example/x%20y%C3%A9", "response", HEADER_LIKE_PAYLOAD, None),
        ("http://old.example/", "response", b"<p>no head</p>", None),
        ("ftp://files.example/big", "resource", LARGE_PAYLOAD, None),
        ("http://empty.example/", "response", b"", None),
        ("http://b.example/", "revisit", b"", "http://a.example/x%20y%C3%A9"),
        ("dns:b.example", "response", b"A 192.0.2.2", None),
        *[("http://c.example/", "revisit", b"", "http://empty.example/")] * 2,
    ]
    original, headerless, large_resource, _, revisit = captures[:5]
    assert (
        original.payload_digest == revisit.payload_digest == digest(HEADER_LIKE_PAYLOAD)
    )
    assert (
        original.headers["warc-block-digest"]
        == f"sha1:{digest(HTTP_HEADER + HEADER_LIKE_PAYLOAD)}"
    )
    assert (original.date, headerless.date) == (
        "1996-11-04T14:21:03Z",
        "1996-11-04T14:22:00Z",
    )
    assert (
        original.headers["warc-ip-address"] == "192.0.2.1"
        and "warc-ip-address" not in headerless.headers
    )
    assert large_resource.headers["content-type"] == "application/octet-stream"
    assert revisit.http_headers == HTTP_HEADER.decode()


def test_conversion_is_deterministic(spark, crawl, tmp_path):
    def convert(folder: Path) -> dict[str, bytes]:
        convert_arc_to_warc(spark, crawl, str(folder))
        return {file.name: file.read_bytes() for file in folder.iterdir()}

    files = convert(tmp_path / "first")
    assert len(files) == 2 and files == convert(tmp_path / "second")
    for content in map(gzip.decompress, files.values()):
        assert content.startswith(b"WARC/1.0\r\nWARC-Type: warcinfo\r\n")


def test_deduplication_respects_precedence_and_min_size(spark, crawl, output_dir):
    convert_arc_to_warc(spark, crawl, output_dir, 1, precedence=-F.col("arc_version"))
    revisits_df = read_warc_records(spark, output_dir).filter("record_type = 'revisit'")
    assert_rows_equal(revisits_df.select("url"), [("http://a.example/x%20y%C3%A9",)])


def test_reports_corruption_and_keeps_readable_records(spark, tmp_path, output_dir):
    folder = tmp_path / "damaged"
    folder.mkdir()
    (folder / "a.arc").write_bytes(
        ARC_V1_RECORDS[0]
        + b"no header\nnor this\n"
        + ARC_V1_RECORDS[2]
        + ARC_V1_RECORDS[1][:-9]
    )
    (folder / "b.arc.gz").write_bytes(
        b"".join(map(gzip.compress, ARC_V2_RECORDS[:2]))[:-30]
    )
    problems_df = list_captures(spark, str(folder)).select("problem").dropna()
    expected = [
        ("unreadable header",),
        ("shorter than declared",),
        ("broken compression",),
    ]
    assert_rows_equal(problems_df, expected)
    files_df = convert_arc_to_warc(spark, str(folder), output_dir)
    assert_rows_equal(files_df.select("records", "problems"), [(3, 2), (1, 1)])
    truncated_df = read_warc_records(spark, output_dir).filter(
        "headers['warc-truncated'] IS NOT NULL"
    )
    assert_rows_equal(truncated_df.select("payload"), [(HEADER_LIKE_PAYLOAD[:-8],)])


def test_flags_block_digest_mismatch(spark, tmp_path):
    header = f"WARC/1.0\r\nWARC-Block-Digest: sha1:{digest(b'right')}\r\nContent-Length: 5\r\n\r\n"
    (tmp_path / "a.warc").write_text(f"{header}wrong\r\n\r\n{header}right\r\n\r\n")
    records_df = read_warc_records(spark, str(tmp_path)).select("payload", "problem")
    assert_rows_equal(records_df, [(b"wrong", "wrong digest"), (b"right", None)])


def test_empty_input_produces_no_files(spark, tmp_path, output_dir):
    (tmp_path / "empty").mkdir()
    assert convert_arc_to_warc(spark, str(tmp_path / "empty"), output_dir).isEmpty()
    assert read_warc_records(spark, output_dir).isEmpty()
