"""Write pages to web archives (WARC 1.1, ISO 28500) and read archives that may be corrupt.

Reads and writes use Spark's built-in file sources, so they work on any file system Spark supports, and failed or
re-executed tasks leave no partial or duplicate files.
"""

import gzip
import uuid
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import split_batches_by_bytes
from skyledger.llm.byte_streams import iter_file_streams, read_file_chunks
from skyledger.llm.frames import ddl_to_arrow_schema
from skyledger.llm.warc_salvage import Span, base32_digest, recover_records
from skyledger.operators.joins import Lookup
from skyledger.session import materialize
from skyledger.sources.files import HadoopFileSystem

PAGE_ID_HEADER = "skyledger-page-id"

_SPAN_SCHEMA = (
    "path string, offset long, length long, problem string, record_type string, record_id string, url string, "
    "headers map<string, string>, http_head binary, payload binary, payload_digest string"
)
_BATCH_BYTES = 4 * 2**20
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    records_per_file: int = 10_000,
    compression_level: int = 4,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to ``.warc.gz`` files in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is written as
    a ``response`` and the others as ``revisit`` records that refer to it. Each record is a separate gzip member, dated
    ``captured_at`` (UTC). Only digests are shuffled, as long as the duplicate digests are small enough to broadcast.

    Null HTML becomes an empty payload, payloads are never truncated, and a null URL becomes ``about:blank``. A page
    without an ID is always a response. Duplicate rows are each written as identical records. Other columns are
    ignored. Empty input produces an archive with no records.
    """
    hashed_pages = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    ).withColumn("content", F.expr("unhex(sha2(payload, 256))"))
    originals = (
        hashed_pages.where(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("content")
        .agg(F.max("page_id").alias("original_id"), F.min("page_id").alias("lowest_id"))
        .where("lowest_id < original_id")
        .drop("lowest_id")
    )
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES, "payload"):
            lines = [
                _compress_record_as_line(
                    _serialize_record(date, **page), compression_level
                )
                for page in batch.to_pylist()
            ]
            yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    members = (
        Lookup(originals, "content")
        .attach(hashed_pages, "page_id")
        .mapInArrow(encode, "line binary")
    )
    members.selectExpr("string(line)").write.option(
        "maxRecordsPerFile", records_per_file
    ).text(output_dir, "none", "\0")
    fs = HadoopFileSystem(pages.sparkSession, output_dir)
    for name in fs.names(fs.folder):
        if name.startswith("part-"):
            fs.move(
                f"{fs.folder}/{name}",
                f"{fs.folder}/{name.removesuffix('.txt')}.warc.gz",
            )


def read_archives(
    spark: SparkSession, path: str, max_member_bytes: int = 2**30
) -> DataFrame:
    """Read the valid records and corrupt byte ranges from the ``*.warc`` and ``*.warc.gz`` files at ``path``.

    Each file, regardless of size, is streamed through a single task one record at a time. A gzip member or uncompressed
    record larger than ``max_member_bytes`` is quarantined, so a corrupt length cannot exhaust the task's memory.

    Every row has ``path``, ``offset`` and ``length``. Records that pass gzip, header, length and block digest
    validation also have ``record_type``, ``record_id``, ``url``, ``headers`` (with lowercase names), ``http_head``,
    ``payload`` and ``payload_digest`` (the Base32 SHA-1 of the payload as read). Quarantined byte ranges add only
    ``problem``, the error found at the start of the range. Empty files produce no rows.
    """
    schema = ddl_to_arrow_schema(_SPAN_SCHEMA)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_path, chunks in iter_file_streams(batches):
            for span in recover_records(chunks, max_member_bytes):
                rows.append({"path": file_path} | _span_to_row(span))
                buffered_bytes += len(span.block or b"") + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return read_file_chunks(spark, path, [".warc", ".warc.gz"]).mapInArrow(
        decode, _SPAN_SCHEMA
    )


def build_quarantine_log(spans: DataFrame) -> DataFrame:
    """Return the byte ranges skipped by ``read_archives``, with the reason for each."""
    return spans.where("problem IS NOT NULL").select(
        "path", "offset", "length", "problem"
    )


def build_catalogue(spans: DataFrame) -> DataFrame:
    """List the responses and revisits recovered by ``read_archives``, resolving each revisit to its response.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``. For a
    revisit, the payload columns and ``refers_to`` (a page ID) come from the referenced response, and are null if that
    response was not recovered.
    """
    captures = materialize(
        spans.where("record_type IN ('response', 'revisit')").selectExpr(
            f"try_cast(headers['{PAGE_ID_HEADER}'] AS bigint) AS page_id",
            "struct(bigint(length(payload)) AS payload_bytes, payload_digest) AS content",
            "headers['warc-refers-to'] AS original",
            "record_id",
            "record_type",
            "url",
        )
    )
    referenced_responses = (
        captures.where("record_type = 'response'")
        .selectExpr("record_id AS original", "struct(page_id, content) AS response")
        .join(
            captures.where("record_type = 'revisit'").select("original").distinct(),
            "original",
            "left_semi",
        )
        .groupBy("original")
        .agg(F.max("response").alias("response"))
    )
    return (
        Lookup(
            referenced_responses, "original", extra_bytes="octet_length(original) + 64"
        )
        .attach(captures, "record_id")
        .withColumn(
            "content", F.expr("IF(record_type = 'revisit', response.content, content)")
        )
        .selectExpr(
            "page_id",
            "content.*",
            "record_type",
            "response.page_id AS refers_to",
            "url",
        )
    )


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: bytes,
    original_id: int | None,
) -> bytes:
    is_revisit = None not in (page_id, original_id) and page_id != original_id
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_head.encode() + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, content),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URL_SAFE_CHARS),
        "WARC-Block-Digest": f"sha1:{base32_digest(block)}",
        "WARC-Payload-Digest": f"sha1:{base32_digest(payload)}",
        PAGE_ID_HEADER.title(): page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        headers["WARC-Refers-To"] = _record_id(original_id, content)
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (fields.encode(), block)


def _record_id(page_id: int | None, content: bytes) -> str:
    """Build a deterministic record ID, so a revisit can reference its response without reading it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{content.hex()}').urn}>"


def _compress_record_as_line(record: bytes, level: int) -> bytes:
    """Gzip a record and strip the trailing zero byte, which the text writer restores as the line separator.

    The last byte of a gzip member is the most significant byte of the uncompressed size. It is nonzero for records
    of 16 MB or more, so an empty member is appended in that case.
    """
    member = gzip.compress(record, level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _span_to_row(span: Span) -> dict:
    base_row = {
        "offset": span.start,
        "length": span.end - span.start,
        "problem": span.problem,
    }
    if span.problem:
        return base_row
    http_head, payload = None, span.block
    if span.headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = span.block.partition(b"\r\n\r\n")
    return base_row | {
        "record_type": span.headers["warc-type"],
        "record_id": span.headers["warc-record-id"],
        "url": span.headers.get("warc-target-uri"),
        "headers": span.headers,
        "http_head": http_head,
        "payload": payload,
        "payload_digest": base32_digest(payload),
    }
