"""Tests for lossless WARC round trips and record recovery from deliberately corrupted files."""

import base64
import gzip
import hashlib
import random
import tracemalloc
from collections import Counter
from datetime import datetime
from itertools import accumulate, chain, pairwise, repeat

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.warc import (
    build_catalogue,
    build_quarantine_log,
    read_archives,
    write_archives,
)
from skyledger.llm.warc_salvage import base32_digest, recover_records
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9)
DATE_HEADER = "WARC-Date: 2024-05-06T07:08:09Z"


def make_warc_record(record_id: int, block: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID:\r\n <urn:x:{record_id}>\r\n{DATE_HEADER}\r\n"
        f"WARC-Block-Digest: sha1:{base32_digest(block)}\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def split_into_chunks(archive: bytes, chunk_size: int) -> list[bytes]:
    return [
        archive[start : start + chunk_size]
        for start in range(0, len(archive), chunk_size)
    ]


BLOCKS = [
    random.Random(seed).randbytes(150).hex().encode() + b"\r\nWARC/1.0\r\n\x1f\x8b\x08"
    for seed in range(6)
]
RECORDS = [make_warc_record(record_id, block) for record_id, block in enumerate(BLOCKS)]
GZIP_MEMBERS = [gzip.compress(content, mtime=0) for content in RECORDS]


def test_round_trip_with_revisits(spark, as_if_large, tmp_path):
    adversarial_html = "é\r\n\r\nWARC/1.1\r\n\0"
    rows = [(n, f"http://a.example/{n}", "copied") for n in range(10, 20)]
    rows += [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/ x\r\nWARC-Type: forged", adversarial_html),
    ]
    rows += [
        (4, "http://a.example", "long " * 3_500_000),
        (None, None, adversarial_html),
        rows[0],
        rows[9],
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA), "payload", "content"
    )
    write_archives(pages_df, f"{tmp_path}/out", CAPTURED_AT, records_per_file=4)

    spans_df = read_archives(spark, f"{tmp_path}/out")
    revisit_targets = {**dict.fromkeys(range(10, 19), 19), 1: 2}
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in revisit_targets else "response"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (page_id, len(payload), digest, record_type, revisit_targets.get(page_id))
        )
    assert_same_rows(build_catalogue(spans_df).drop("url"), expected)
    assert build_quarantine_log(spans_df).isEmpty()
    decompressed = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out").glob("*.warc.gz")
    ]
    assert len(decompressed) > 3 and sum(
        content.count(DATE_HEADER.encode()) for content in decompressed
    ) == len(rows)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (4, None, "abc")],
        PAGE_SCHEMA,
    )
    write_archives(pages_df, f"{tmp_path}/out", CAPTURED_AT, min_revisit_bytes=3)
    catalogue_df = build_catalogue(read_archives(spark, f"{tmp_path}/out")).select(
        "page_id", "refers_to"
    )
    assert_same_rows(catalogue_df, [(1, None), (2, None), (3, 4), (4, None)])


def test_handles_empty_input(spark, tmp_path):
    write_archives(
        spark.createDataFrame([], PAGE_SCHEMA), f"{tmp_path}/out", CAPTURED_AT
    )
    assert build_catalogue(read_archives(spark, f"{tmp_path}/out")).collect() == []


def test_quarantines_corrupt_spans_and_recovers_later_records(spark, tmp_path):
    files = {
        "plain.warc": [
            (b"junk", "bad_header"),
            (RECORDS[0], None),
            (RECORDS[1].replace(BLOCKS[1][:8], b"########"), "bad_digest"),
            (RECORDS[2], None),
            (RECORDS[3][:-40], "bad_length"),
            (RECORDS[4], None),
        ],
        "members.warc.gz": [
            (GZIP_MEMBERS[0][:-8] + bytes(8), "corrupt_member"),
            (GZIP_MEMBERS[1], None),
            (gzip.compress(make_warc_record(9, bytes(50_000))), "oversized_member"),
            (GZIP_MEMBERS[3], None),
            (GZIP_MEMBERS[5][:60], "truncated_member"),
        ],
        "empty.warc": [],
    }
    expected = []
    for name, parts in files.items():
        (tmp_path / name).write_bytes(b"".join(content for content, _ in parts))
        offsets = accumulate((len(content) for content, _ in parts), initial=0)
        corrupt_spans = (
            (offset, len(content), reason)
            for offset, (content, reason) in zip(offsets, parts)
            if reason
        )
        expected += [(f"file:{tmp_path}/{name}", *span) for span in corrupt_spans]
    spans_df = read_archives(spark, str(tmp_path), max_member_bytes=10_000)
    assert_same_rows(build_quarantine_log(spans_df), expected)
    recovered_df = spans_df.where("problem IS NULL").select("record_id", "payload")
    assert_same_rows(
        recovered_df,
        [(f"<urn:x:{record_id}>", BLOCKS[record_id]) for record_id in range(5)],
    )


def test_reads_multiple_records_from_one_gzip_member():
    assert [
        span.block
        for span in recover_records([gzip.compress(b"".join(RECORDS))], 2**20)
    ] == BLOCKS


def test_reads_long_header_and_quarantines_oversized_record():
    long_header_record = RECORDS[0].replace(
        b"WARC-Type", b"WARC-Target-URI: " + b"x" * 100_000 + b"\r\nWARC-Type"
    )
    spans = recover_records(
        split_into_chunks(
            long_header_record + make_warc_record(9, bytes(300_000)) + RECORDS[1], 999
        ),
        200_000,
    )
    assert [span.problem or span.block for span in spans] == [
        BLOCKS[0],
        "oversized_record",
        BLOCKS[1],
    ]


def test_memory_usage_does_not_grow_with_archive_size():
    large_record = make_warc_record(1, bytes(2**18))
    chunks = chain(repeat(large_record, 200), repeat(bytes(2**18), 200), [large_record])
    tracemalloc.start()
    problem_counts = Counter(span.problem for span in recover_records(chunks, 2**20))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert problem_counts == {None: 201, "bad_header": 1} and peak_bytes < 2**22


@pytest.mark.parametrize("parts", [RECORDS, GZIP_MEMBERS], ids=["plain", "members"])
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    share=st.floats(0, 1),
    cut=st.integers(0, 400),
    noise=st.binary(max_size=40),
    chunk=st.integers(1, 700),
)
def test_recovers_all_records_outside_corrupted_range(parts, share, cut, noise, chunk):
    original_archive = b"".join(parts)
    offset = int(share * len(original_archive))
    corrupted_archive = (
        original_archive[:offset] + noise + original_archive[offset + cut :]
    )
    spans = list(recover_records([corrupted_archive], 2**20))
    assert (
        list(recover_records(split_into_chunks(corrupted_archive, chunk), 2**20))
        == spans
    )
    assert [span.start for span in spans] + [len(corrupted_archive)] == [0] + [
        span.end for span in spans
    ]
    byte_ranges = pairwise(accumulate(map(len, parts), initial=0))
    intact_blocks = {
        block
        for block, (start, end) in zip(BLOCKS, byte_ranges)
        if end <= offset or start >= offset + cut
    }
    assert (
        intact_blocks
        <= {span.block for span in spans if not span.problem}
        <= set(BLOCKS)
    )
