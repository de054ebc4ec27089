"""Tests for chunked reads and writes of WARC archives. All pages are synthetic."""

import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from sluice.llm.warc import (
    pages_to_chunks,
    build_page_index,
    read_archives,
    write_archives,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_dataframe, values

LARGE_TEXT = "é" * 500
WRONG_DIGEST = b"WARC-Payload-Digest: sha1:" + b"A" * 32
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def pages(spark, *rows: tuple):
    records = [dict(zip(("page_id", "url", "html"), row)) for row in rows]
    return with_conflicting_columns(
        make_dataframe(spark, records, "page_id bigint, url string, html string"),
        "record_id",
    )


def sha1(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()


def read_file(spark, directory, name: str, content: bytes):
    (directory / name).write_bytes(content)
    return read_archives(
        spark, str(directory), make_dataframe(spark, [{"file": name}], "file string")
    )


def test_edge_case_pages_round_trip(spark, tmp_path, join_plan):
    rows = [
        (None, "http://a.example/", LARGE_TEXT, "revisit", 9),
        (1, None, None, "response", None),
        (2, "", "", "response", None),
        (
            3,
            "http://a.example/\r\nWARC-Type: x é",
            EMBEDDED_WARC_HEADER,
            "response",
            None,
        ),
        (4, "u", LARGE_TEXT[1:] + "x", "response", None),
        (5, "u", LARGE_TEXT[1:] + "x", "response", None),
        *[(6, "u", LARGE_TEXT, "revisit", 9)] * 2,
        *[(9, "u", LARGE_TEXT, "response", None)] * 2,
        (10, "u", "long " * 600_000, "response", None),
    ]
    write_archives(
        pages_to_chunks(pages(spark, *rows)), str(tmp_path), archive_bytes=500
    )
    index = build_page_index(read_archives(spark, str(tmp_path))).drop("url")
    assert values(index, *index.columns) == [
        (page_id, len((html or "").encode()), sha1(html or ""), record_type, refers_to)
        for page_id, _, html, record_type, refers_to in rows
    ]


def test_chunks_have_running_digests_and_can_be_rearchived(spark, tmp_path):
    html = "0123456789"
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    write_archives(
        pages_to_chunks(pages(spark, (1, "u", html)), chunk_bytes=3), first_dir
    )
    write_archives(read_archives(spark, first_dir, chunk_bytes=5), second_dir)
    chunks = read_archives(spark, second_dir, chunk_bytes=4)
    assert values(chunks, "chunk_no", "data", "n_bytes", "digest", "is_last") == [
        (0, b"0123", 4, sha1("0123"), False),
        (1, b"4567", 8, sha1("01234567"), False),
        (2, b"89", 10, sha1(html), True),
    ]


def test_archive_conforms_to_warc_format(spark, tmp_path):
    captured_at = datetime(2025, 1, 2, tzinfo=UTC)
    chunks = pages_to_chunks(pages(spark, (7, "http://a.example/", "hi")), captured_at)
    (name,) = values(write_archives(chunks, str(tmp_path)), "file")
    header, block = gzip.decompress((tmp_path / name).read_bytes()).split(
        b"\r\n\r\n", 1
    )
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        b"\r\n\r\nhi\r\n\r\n"
    )
    assert {*header.decode().split("\r\n")} > {
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Date: 2025-01-02T00:00:00Z",
        "WARC-Target-URI: http://a.example/",
        "WARC-Payload-Digest: sha1:YIVV7ELYGQTASQUNN5I3FRNPJQF542SC",
        f"Content-Length: {len(block) - 4}",
    }


def test_reads_records_from_third_party_writers(spark, tmp_path):
    warcinfo = b"WARC/1.0\r\nwarc-type: warcinfo\r\nX: a\r\n b\r\n"
    warcinfo += b"content-length: 4\r\n\r\n\r\nab\r\n\r\n"
    chunks = read_file(spark, tmp_path, "other.warc", warcinfo * 2)
    assert values(chunks, "record_type", "data") == [("warcinfo", b"\r\nab")] * 2


# These records are intentionally corrupt.
@pytest.mark.parametrize(
    "rest, complaint",
    [
        (b"Content-Length: 9\r\n\r\nab", "stated length"),
        (WRONG_DIGEST + b"\r\nContent-Length: 1\r\n\r\na\r\n\r\n", "stated digest"),
    ],
)
def test_rejects_corrupt_archive(spark, tmp_path, rest, complaint):
    with pytest.raises(PythonException, match=complaint):
        read_file(spark, tmp_path, "bad.warc", b"WARC/1.1\r\n" + rest).collect()


def test_write_fails_on_missing_chunk(spark, tmp_path):
    chunks = pages_to_chunks(pages(spark, (1, "u", "abcdef")), chunk_bytes=2)
    with pytest.raises(Exception, match="chunk 1 .* is missing"):
        write_archives(chunks.where("chunk_no != 1"), str(tmp_path))


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(pages_to_chunks(pages(spark)), str(tmp_path)).isEmpty()
    assert build_page_index(read_archives(spark, str(tmp_path))).isEmpty()
