"""Stream the raw bytes of arbitrarily large files through tasks, from any file system Spark supports.

The ``binaryFile`` source loads each file into a single row and rejects files over 2 GB. The text source streams
instead, and with Hadoop's pass-through codec it neither decompresses a file nor splits it across tasks.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.batches import groups, split_batches_by_bytes
from skyledger.operators.joins import union_by_name

# CRLF terminates header lines in network formats and occurs about every 64 KB in compressed data.
_SEPARATOR = b"\r\n"
_BYTE_ORDER_MARK_BYTES = 3
_CHUNK_BYTES = 2**20


def read_file_chunks(
    spark: SparkSession, path: str, extensions: Sequence[str]
) -> DataFrame:
    """Recursively read files as consecutive (``path``, ``size``, ``piece``) rows for ``iter_file_streams``."""
    # Get the config key from the codec, because it differs between Hadoop's plain and shaded builds.
    codec = spark._jvm.org.apache.hadoop.io.compress.PassthroughCodec

    def read_by_extension(extension: str) -> DataFrame:
        options = {
            "io.compression.codecs": codec.CLASSNAME,
            codec.OPT_EXTENSION: extension[extension.rindex(".") :],
            "lineSep": _SEPARATOR.decode(),
        }
        lines = spark.read.options(**options).text(
            path, pathGlobFilter=f"*{extension}", recursiveFileLookup=True
        )
        return lines.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_size AS size",
            "binary(value) AS piece",
        )

    return union_by_name(map(read_by_extension, extensions))


def iter_file_streams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield each file's path and byte stream from a partition of ``read_file_chunks``, without any leading BOM."""
    for file_batches in groups(
        split_batches_by_bytes(batches, _CHUNK_BYTES, "piece"), ["path"]
    ):
        first = next(file_batches)
        yield first["path"][0].as_py(), _restore_separators(
            chain([first], file_batches), first["size"][0].as_py()
        )


def _restore_separators(
    batches: Iterable[pa.RecordBatch], file_size: int
) -> Iterator[bytes]:
    """Reinsert the line separators. A trailing separator can only be detected from the file size."""
    prefix, remaining_bytes = b"", file_size
    for batch in batches:
        chunk = prefix + _SEPARATOR.join(batch["piece"].to_pylist())
        prefix = _SEPARATOR
        remaining_bytes = remaining_bytes - len(chunk)
        yield chunk
    if remaining_bytes not in (0, _BYTE_ORDER_MARK_BYTES):
        yield _SEPARATOR


class LookaheadStream:
    """A buffered byte stream that supports peeking ahead of ``position`` and discards consumed bytes."""

    def __init__(self, chunks: Iterable[bytes]):
        self.position = 0
        self._chunks = iter(chunks)
        self._held = bytearray()

    def peek(self, offset: int, size: int) -> bytes:
        """Return ``size`` bytes at ``offset`` from the current position without consuming them, or fewer at EOF."""
        while len(self._held) < offset + size and self._extend():
            pass
        return bytes(memoryview(self._held)[offset : offset + size])

    def skip(self, size: int) -> None:
        """Consume ``size`` bytes that have already been buffered by ``peek``."""
        del self._held[:size]
        self.position += size

    def skip_to(self, pattern: re.Pattern, max_match_bytes: int) -> None:
        """Advance to the next match, or to EOF if there is none. Matches must not exceed ``max_match_bytes``."""
        while not (match := pattern.search(self._held)):
            self.skip(max(len(self._held) - max_match_bytes, 0))
            if not self._extend():
                break
        self.skip(match.start() if match else len(self._held))

    def _extend(self) -> bool:
        chunk = next(self._chunks, None)
        self._held += chunk or b""
        return chunk is not None
