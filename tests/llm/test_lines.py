"""Tests for line deduplication against a sequential reference implementation that tracks seen windows in a set."""

import random

import pytest

from skyledger.llm.lines import remove_repeated_lines
from tests.comparing import assert_same_rows
from tests.llm.corpus import texts, with_conflicting_columns


def deduplicate_lines_sequentially(rows: list[tuple], window_size: int) -> list[tuple]:
    seen_windows, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        non_blank_lines = [
            (index, line.strip()) for index, line in enumerate(lines) if line.strip()
        ]
        for start in range(len(non_blank_lines) - window_size + 1):
            indices, window_lines = zip(*non_blank_lines[start : start + window_size])
            if window_lines in seen_windows:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen_windows.add(window_lines)
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results.append((doc_id, deduplicated_text, len(lines), len(removed_indices)))
    return results


@pytest.mark.parametrize("window", [1, 3])
def test_removes_duplicate_windows_after_first_occurrence(spark, as_if_large, window):
    rng = random.Random(1)
    lines = ["a", "b", "c", " c\r", "d", "A", "é", "", " "]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(15))))
        for doc_id in range(100, 0, -1)
    ]
    rows += [(doc_id, "the\nsame\nthree") for doc_id in range(200, 250)]
    rows.append((300, "\n".join(str(rng.randrange(30)) for _ in range(60_000))))
    assert_same_rows(
        remove_repeated_lines(texts(spark, rows), window).drop("removed"),
        deduplicate_lines_sequentially(rows, window),
    )


def test_merges_removed_lines_into_ranges(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "a\nb\n\nc\nd\nx\nb\nc\nd\na\nb\nc\nab\nc\nd")]
    (cleaned_row,) = (
        remove_repeated_lines(texts(spark, rows)).where("doc_id = 2").collect()
    )
    assert cleaned_row.text == "x\nab\nc\nd" and cleaned_row.removed == [
        (0, 4),
        (6, 11),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(None, "a\nb\nc"), (7, "a\nb\nc"), (7, "a\nb\nc"), (8, None), (9, "")]
    cleaned_df = remove_repeated_lines(
        with_conflicting_columns(texts(spark, rows), "lines", "document", "n_removed")
    )
    expected = [
        (None, "", 3, 3),
        (7, "a\nb\nc", 3, 0),
        (7, "a\nb\nc", 3, 0),
        (8, None, 0, 0),
        (9, "", 1, 0),
    ]
    result_df = cleaned_df.select("doc_id", "text", "n_lines", "n_removed", "lines")
    assert_same_rows(result_df, [(*row, "extra") for row in expected])
    assert remove_repeated_lines(texts(spark, [])).collect() == []
