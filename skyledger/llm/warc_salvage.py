"""Parse the byte stream of a single web archive, recovering from corrupt data."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from skyledger.llm.byte_streams import LookaheadStream

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PATTERN = rb"WARC/[01]\.\d{1,2}\r\n"
_RESYNC_RE = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_PATTERN)
_RESYNC_MARKER_BYTES = len(b"WARC/0.18\r\n")
_HEADER_RE = re.compile(
    _VERSION_PATTERN + rb"((?:[\w-]+:[^\r\n]*+\r\n(?:[ \t][^\r\n]*+\r\n)*+)*+)"
)
_LINE_FOLDING_RE = re.compile(r"\r\n[ \t]+")
_REQUIRED_HEADERS = frozenset(
    ["warc-type", "warc-record-id", "warc-date", "content-length"]
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_CHUNK_BYTES = 2**14


class Span(NamedTuple):
    """A byte range of an archive: either a valid record, or corrupt data with its first error in ``problem``."""

    start: int
    end: int
    headers: dict[str, str] | None = None
    block: bytes | None = None
    problem: str | None = None


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation. The argument is the error code."""


def base32_digest(content: bytes, algorithm: str = "sha1") -> str:
    """Return the Base32 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.new(algorithm, content).digest()).decode()


def recover_records(chunks: Iterable[bytes], max_bytes: int) -> Iterator[Span]:
    """Yield the valid records and the corrupt ranges between them, which together cover every byte.

    After a validation failure, parsing resumes at the next gzip member or WARC version line that passes all checks.
    Spans inside a valid gzip member use that member's offsets. Only the current record or member is kept in memory,
    and any larger than ``max_bytes`` is rejected. The result does not depend on chunk boundaries.
    """
    return _scan_archive(LookaheadStream(chunks), max_bytes, in_member=False)


def _scan_archive(
    stream: LookaheadStream, max_bytes: int, in_member: bool
) -> Iterator[Span]:
    corrupt_span = None
    while magic := stream.peek(0, len(_GZIP_MAGIC)):
        start = stream.position
        try:
            if magic == _GZIP_MAGIC and not in_member:
                content, end = _decompress_member(stream, max_bytes)
                member_spans = _scan_archive(
                    LookaheadStream([content]), max_bytes, in_member=True
                )
                spans = (span._replace(start=start, end=end) for span in member_spans)
            else:
                record = _parse_record(stream, max_bytes)
                spans, end = [record], record.end
        except _CorruptRecordError as error:
            corrupt_span = corrupt_span or Span(start, start, problem=str(error))
            stream.skip(1)
            stream.skip_to(_RESYNC_RE, _RESYNC_MARKER_BYTES)
            continue
        stream.skip(end - start)
        if corrupt_span:
            yield corrupt_span._replace(end=start)
        yield from spans
        corrupt_span = None
    if corrupt_span:
        yield corrupt_span._replace(end=stream.position)


def _decompress_member(
    stream: LookaheadStream, max_bytes: int
) -> tuple[bytearray, int]:
    """Decompress the next gzip member, verify its CRC and length, and return its content and end offset."""
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    bytes_read = 0
    while not decompressor.eof:
        chunk = stream.peek(bytes_read, _READ_CHUNK_BYTES)
        if not chunk:
            raise _CorruptRecordError("truncated_member")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptRecordError("corrupt_member") from error
        if len(content) > max_bytes:
            raise _CorruptRecordError("oversized_member")
        bytes_read += len(chunk)
    return content, stream.position + bytes_read - len(decompressor.unused_data)


def _parse_record(stream: LookaheadStream, max_bytes: int) -> Span:
    headers, header_length = _parse_header(stream, max_bytes)
    content_length = int(headers["content-length"])
    if content_length > max_bytes:
        raise _CorruptRecordError("oversized_record")
    if stream.peek(header_length + content_length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("bad_length")
    block = stream.peek(header_length, content_length)
    if not _matches_digest(block, headers.get("warc-block-digest", "")):
        raise _CorruptRecordError("bad_digest")
    return Span(
        stream.position,
        stream.position + header_length + content_length + len(_BLANK_LINE),
        headers,
        block,
    )


def _parse_header(
    stream: LookaheadStream, max_bytes: int
) -> tuple[dict[str, str], int]:
    """Parse the next header up to the first non-field line, and return its fields and length in bytes."""
    buffer = stream.peek(0, _READ_CHUNK_BYTES)
    while (match := _HEADER_RE.match(buffer)) and buffer.find(b"\n", match.end()) < 0:
        extended_buffer = stream.peek(0, min(2 * len(buffer), max_bytes))
        if len(extended_buffer) <= len(buffer):
            break
        buffer = extended_buffer
    if not match or not buffer.startswith(b"\r\n", match.end()):
        raise _CorruptRecordError("bad_header")
    fields = (
        line.partition(":")
        for line in _LINE_FOLDING_RE.sub(" ", match[1].decode(errors="replace")).split(
            "\r\n"
        )[:-1]
    )
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if not _REQUIRED_HEADERS <= headers.keys() or not re.fullmatch(
        "[0-9]{1,18}", headers["content-length"]
    ):
        raise _CorruptRecordError("bad_header")
    return headers, match.end() + len(b"\r\n")


def _matches_digest(block: bytes, digest_header: str) -> bool:
    """Check a block against its Base32 or hex digest. A missing digest or unknown algorithm always passes."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
