"""Test that tasks receive files byte for byte, regardless of content. All file contents are synthetic."""

import codecs
import random
from collections.abc import Iterator

import pytest

from skyledger.llm.byte_streams import iter_file_streams, read_file_chunks
from skyledger.llm.frames import map_batches

SMALL_SPLIT_AND_BATCH_CONF = {
    "spark.sql.files.maxPartitionBytes": "100000",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}


@pytest.fixture
def tiny_splits_and_batches(spark) -> Iterator[None]:
    for key, value in SMALL_SPLIT_AND_BATCH_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in SMALL_SPLIT_AND_BATCH_CONF:
        spark.conf.unset(key)


def test_files_are_not_decompressed_split_or_modified(
    spark, tiny_splits_and_batches, tmp_path
):
    contents = [
        random.Random(1).randbytes(10**6),
        b"\r\n",
        b"\r\n\r\n",
        b"a\r",
        b"a\r\r\n\nb",
        b"\xff\0\r\n",
        b"\n",
    ]
    files = {
        f"{i}{suffix}": content
        for i, content in enumerate(contents)
        for suffix in (".a", ".a.gz")
    }
    bom_files = {"marked.a": b"a", "marked_line.a": b"a\r\n"}
    for name, content in (
        files | bom_files | {"empty.a": b"", "other.gz": b"x"}
    ).items():
        (tmp_path / name).write_bytes(codecs.BOM_UTF8 * (name in bom_files) + content)

    def reassemble_files(batches):
        for path, chunks in iter_file_streams(batches):
            yield {"name": [path.rpartition("/")[2]], "content": [b"".join(chunks)]}

    chunks_df = read_file_chunks(spark, str(tmp_path), [".a", ".a.gz"])
    actual = map_batches(
        chunks_df, reassemble_files, "name string, content binary"
    ).collect()
    assert sorted(map(tuple, actual)) == sorted((files | bom_files).items())
    assert chunks_df.selectExpr("max(length(piece))").first()[0] < 10**6 / 2
