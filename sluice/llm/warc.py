"""Read and write WARC archives as DataFrames of payload chunks.

Each record has one row per payload chunk, numbered by ``chunk_no`` and carrying the ``record_id``
and header fields. The reader and writer both stream these rows and compute SHA-1 incrementally, so
they hold at most one batch of chunks in memory regardless of record size. Archives use WARC 1.1
with one gzip member per record.
"""

import base64
import hashlib
import io
import string
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    format_string,
    greatest,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sequence,
    sha1,
    struct,
    substring,
    to_json,
    when,
)

from sluice.llm import storage
from sluice.llm.blocks import resolve_arrow_schema
from sluice.llm.frames import look_up
from sluice.plans.scratch import materialize

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
_BATCH_BYTES = 8 << 20

# ``stated_digest`` comes from the header. ``digest`` and ``n_bytes`` are cumulative per record.
CHUNK_SCHEMA = """record_id string, record_type string, page_id bigint, url string, date string,
    refers_to_id string, content_type string, http_headers binary, stated_digest string,
    stored_bytes bigint, chunk_no bigint, data binary, n_bytes bigint, digest string,
    is_last boolean"""

# Maps column names to WARC header fields. ``Page-ID`` is an extension specific to this library.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "refers_to_id": "WARC-Refers-To",
    "page_id": "Page-ID",
    "content_type": "Content-Type",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert rows of ``page_id``, ``url`` and ``html`` to record chunks for ``write_archives``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record and the others become revisit records that refer to it. All records
    are dated ``captured_at``, which defaults to the current time.

    Null html becomes an empty payload and a null URL becomes ``about:blank``. Null page ids sort
    lowest, and ties are broken by record id. Duplicate rows produce the same record, written once
    per occurrence. Other columns are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    url = coalesce("url", lit("about:blank"))
    records = (
        pages.select("page_id", url.alias("url"), payload.alias("payload"))
        .withColumns(
            {"stated_digest": sha1("payload"), "size": octet_length("payload")}
        )
        .withColumn("record_id", _record_id())
    )
    by_payload = records.where(col("size") >= min_revisit_bytes).groupBy(
        "stated_digest", "size"
    )
    response = F.max(struct("page_id", "record_id")).record_id.alias("response_id")
    duplicates = materialize(
        by_payload.agg(response, F.count("*").alias("uses")).where("uses > 1")
    )

    is_revisit = col("response_id") != col("record_id")
    last_chunk = greatest(ceil(col("stored_bytes") / chunk_bytes) - 1, lit(0))
    chunk = substring(
        "payload", (col("chunk_no") * chunk_bytes + 1).cast("int"), chunk_bytes
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    fields = {
        "record_type": when(is_revisit, "revisit").otherwise("response"),
        "refers_to_id": when(is_revisit, col("response_id")),
        "date": lit(date),
        "content_type": lit("application/http; msgtype=response"),
        "http_headers": format_string(_HTTP_HEADERS, "size").cast("binary"),
        "stored_bytes": when(is_revisit, 0).otherwise(col("size")).cast("bigint"),
    }
    return (
        look_up(records, duplicates, ["stated_digest", "size"], uses="uses")
        .withColumns(fields)
        .withColumn("chunk_no", explode(sequence(lit(0), last_chunk)))
        .withColumn("data", when(is_revisit, lit(b"")).otherwise(chunk))
        .select(
            *_HEADER_FIELDS,
            "http_headers",
            "stated_digest",
            "stored_bytes",
            "chunk_no",
            "data",
        )
    )


def write_archives(
    chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write chunks to archives in a new directory on shared storage and return the manifest.

    A record's chunks must be consecutive within one partition, as produced by ``pages_to_chunks``
    and ``read_archives``. A missing chunk or a digest mismatch fails the job.
    """
    uri = storage.qualify_path(chunks.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_chunk_rows(batches)
        for part_no, first_row in enumerate(
            rows, TaskContext.get().partitionId() * 10**6
        ):
            name = storage.new_part_filename(part_no, ".warc.gz")
            n_records = 0
            with storage.create(uri, name) as archive:
                for record in chain([first_row], rows):
                    _write_record(archive, record, rows)
                    n_records, n_bytes = n_records + 1, archive.tell()
                    if n_bytes >= archive_bytes:
                        break
            yield pa.record_batch(
                {"file": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    files = chunks.mapInArrow(
        write_partition, "file string, n_records bigint, n_bytes bigint"
    )
    return storage.commit_manifest(files, folder)


def read_archives(
    spark: SparkSession,
    folder: str,
    files: DataFrame | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read the archives listed in ``files``, or else in the manifest, as ``CHUNK_SCHEMA`` rows.

    An archive is decompressed if its ``file`` ends in ``.gz``. A record with no payload yields one
    empty chunk. A truncated archive or a SHA-1 mismatch fails the job.
    """
    uri = storage.qualify_path(spark, folder)
    schema = resolve_arrow_schema(CHUNK_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for name in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with storage.open_file(uri, name) as file:
                for chunk in _read_chunks(
                    _open_buffered_reader(file, name), chunk_bytes
                ):
                    buffer.append(chunk)
                    buffered_bytes += len(chunk["data"]) + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    files = storage.read_manifest(spark, folder) if files is None else files
    return storage.repartition_by_file(files.select("file")).mapInArrow(
        read_partition, CHUNK_SCHEMA
    )


def build_page_index(chunks: DataFrame) -> DataFrame:
    """Return the full payload size and SHA-1 of each response and revisit record that was read.

    A revisit inherits both values from the bytes read for its response, and ``refers_to`` holds
    that response's page id. All three are null if the response is missing from ``chunks``.
    """
    last_chunks = chunks.where("is_last AND record_type IN ('response', 'revisit')")
    records = materialize(last_chunks.select(*_HEADER_FIELDS, "n_bytes", "digest"))
    revisits = records.where("record_type = 'revisit'")
    responses = records.where("record_type = 'response'")
    targets = responses.selectExpr(
        "record_id AS refers_to_id", "n_bytes", "digest", "page_id AS refers_to"
    ).dropDuplicates(["refers_to_id"])
    targets = materialize(
        targets.join(revisits.groupBy("refers_to_id").count(), "refers_to_id")
    )
    resolved = look_up(
        revisits.drop("n_bytes", "digest"), targets, ["refers_to_id"], uses="count"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).selectExpr(
        "page_id",
        "n_bytes AS payload_bytes",
        "digest AS payload_digest",
        "record_type",
        "refers_to",
        "url",
    )


def _record_id() -> Column:
    """Build a name-based UUID so record ids are deterministic across passes and retries."""
    digest = md5(to_json(struct("page_id", "url", "stated_digest")))
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _iter_chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row, data in zip(batch.drop_columns("data").to_pylist(), batch["data"]):
            yield row | {"data": data.as_buffer()}


def _write_record(archive: BinaryIO, record: dict, rows: Iterator[dict]) -> None:
    """Write one record, taking its first chunk from ``record`` and the rest from ``rows``."""
    compressor = zlib.compressobj(6, wbits=31)
    digest = hashlib.sha1()
    remaining = record["stored_bytes"]
    archive.write(compressor.compress(_format_header(record) + record["http_headers"]))
    for chunk_no in count():
        chunk = next(rows, {}) if chunk_no else record
        if (chunk.get("record_id"), chunk.get("chunk_no")) != (
            record["record_id"],
            chunk_no,
        ):
            raise ValueError(
                f"chunk {chunk_no} of {record['record_id']} is missing or out of place"
            )
        digest.update(chunk["data"])
        archive.write(compressor.compress(chunk["data"]))
        remaining -= len(chunk["data"])
        if remaining == 0:
            break
    _verify_digest(record, digest.hexdigest())
    archive.write(compressor.compress(_RECORD_END) + compressor.flush())


def _format_header(record: dict) -> bytes:
    values = record | {
        "url": record["url"] and quote(record["url"], safe=string.punctuation)
    }
    fields = {
        field: values[name]
        for name, field in _HEADER_FIELDS.items()
        if values[name] is not None
    }
    if record["stated_digest"]:
        digest = base64.b32encode(bytes.fromhex(record["stated_digest"]))
        fields["WARC-Payload-Digest"] = f"sha1:{digest.decode()}"
    if record["record_type"] == "revisit":
        fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["Content-Length"] = len(record["http_headers"]) + record["stored_bytes"]
    lines = [
        "WARC/1.1",
        *(f"{field}: {value}" for field, value in fields.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _verify_digest(record: dict, digest: str) -> None:
    if record["record_type"] != "revisit" and record["stated_digest"] not in (
        None,
        digest,
    ):
        raise ValueError(
            f"the payload of {record['record_id']} does not have its stated digest"
        )


def _open_buffered_reader(file: BinaryIO, name: str) -> BinaryIO:
    stream = pa.CompressedInputStream(file, "gzip") if name.endswith(".gz") else file
    return io.BufferedReader(stream, 1 << 16)


def _read_chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    while header := _read_header(archive, _MAX_HEADER_BYTES):
        if not header.strip():
            continue
        record, length = _parse_header(header)
        is_http = (record["content_type"] or "").startswith("application/http")
        http_headers = (
            _read_header(archive, min(length, _MAX_HEADER_BYTES)) if is_http else b""
        )
        size = length - len(http_headers)
        digest = hashlib.sha1()
        record |= {"http_headers": http_headers, "stored_bytes": size}
        for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
            end = min(start + chunk_bytes, size)
            data = archive.read(end - start)
            if (
                len(data) < end - start
                or end == size
                and archive.read(4) != _RECORD_END
            ):
                raise ValueError(
                    f"{record['record_id']} does not have its stated length"
                )
            digest.update(data)
            progress = {
                "n_bytes": end,
                "digest": digest.hexdigest(),
                "is_last": end == size,
            }
            yield record | progress | {"chunk_no": chunk_no, "data": data}
        _verify_digest(record, digest.hexdigest())


def _read_header(archive: BinaryIO, limit: int) -> bytes:
    """Read up to and including the next blank line, consuming at most ``limit`` bytes."""
    lines = []
    while line := archive.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_header(header: bytes) -> tuple[dict, int]:
    """Parse a WARC header into column values and the content block length."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
    parts = (line.partition(":") for line in lines)
    fields = {field.lower(): value.strip() for field, _, value in parts}
    record = {name: fields.get(field.lower()) for name, field in _HEADER_FIELDS.items()}
    record["page_id"] = int(record["page_id"]) if record["page_id"] else None
    record["stated_digest"] = _sha1_hex(fields.get("warc-payload-digest", ""))
    return record, int(fields["content-length"])


def _sha1_hex(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return value if len(value) == 40 else base64.b32decode(value, casefold=True).hex()
