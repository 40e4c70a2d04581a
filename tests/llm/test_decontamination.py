"""Test the positional index and benchmark contamination report against brute-force scans of the tokenized text."""

import random

import pytest

from skyledger.llm.decontamination import find_contamination
from skyledger.llm.positional_index import PositionalIndex
from tests.comparing import assert_same_rows
from tests.llm.corpus import texts, with_conflicting_columns, tokenize_words

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_occurrences(
    words: list[str], phrase: list[str], slop: int
) -> list[tuple[int, int]]:
    spans = []
    for first in (position for position, word in enumerate(words) if word == phrase[0]):
        remaining_terms = list(phrase)
        for position, word in enumerate(
            words[first : first + len(phrase) + slop], first
        ):
            if (
                word == remaining_terms[0]
                and remaining_terms.pop(0)
                and not remaining_terms
            ):
                spans.append((first, position))
                break
    return spans


def expected_contamination_report(
    text: str | None, items: list[tuple], window: int, slop: int
) -> tuple:
    words = tokenize_words(text, TERM_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        terms = tokenize_words(item_text, TERM_PATTERN)
        for start in range(max(len(terms) - window + 1, bool(terms))):
            for first, last in find_occurrences(
                words, terms[start : start + window], slop
            ):
                hit_positions.update(range(first, last + 1))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        bool(hit_positions),
        sorted(matched_ids - {None}),
    )


def generate_text(rng: random.Random, count: int) -> str:
    return "".join(
        rng.choice(["a", "A", "b", "c", "é", "É", "7"]) + rng.choice(" ,\n_")
        for _ in range(count)
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    docs = [(doc_id, generate_text(rng, rng.randrange(60))) for doc_id in range(80)]
    return [
        *docs,
        docs[3],
        (None, docs[4][1]),
        (100, None),
        (101, ""),
        (102, "?!"),
        (103, generate_text(rng, 20_000)),
    ]


@pytest.fixture(scope="module")
def index(spark, rows, tmp_path_factory) -> PositionalIndex:
    index_dir = str(tmp_path_factory.mktemp("corpus") / "index")
    PositionalIndex.build(
        with_conflicting_columns(texts(spark, rows), "segment", "term"),
        index_dir,
        segment_bytes=500,
    )
    return PositionalIndex.open(spark, index_dir)


@pytest.mark.parametrize("slop", [0, 2])
def test_search_finds_every_phrase_and_proximity_match(spark, rows, index, slop):
    phrases = ["a", "a a", "b c é", "7 É a b", "a b a b a", "a unseen"]
    matches_df = index.search(
        spark.createDataFrame(zip([*phrases, "a a", "", None]), "phrase string"), slop
    )
    expected = [
        (doc_id, phrase, *span)
        for doc_id, text in rows
        for phrase in phrases
        for span in find_occurrences(
            tokenize_words(text, TERM_PATTERN), phrase.split(), slop
        )
    ]
    assert_same_rows(matches_df.select("doc_id", "phrase", "first", "last"), expected)


@pytest.mark.parametrize("slop", [0, 1])
def test_contamination_matches_brute_force_scan(spark, as_if_large, rows, index, slop):
    rng = random.Random(2)
    items = [
        (item_id, generate_text(rng, size))
        for item_id, size in enumerate([3, 4, 5, 9, 12])
    ]
    items += [items[0], (10, items[0][1]), (None, "c 7 c"), (11, None), (12, " - ")]
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string"), "phrase", "words"
    )
    report_df = find_contamination(index, benchmark_df, window=4, slop=slop)
    assert_same_rows(
        report_df.drop("spans"),
        [
            (doc_id, *expected_contamination_report(text, items, 4, slop))
            for doc_id, text in rows
        ],
    )


def test_window_does_not_cross_document_boundaries(spark):
    adjacent_docs_df = texts(
        spark, [(1, "x one two"), (2, "three y one two three, one two three")]
    )
    index = PositionalIndex.build(adjacent_docs_df.coalesce(1))
    report_df = find_contamination(
        index,
        spark.createDataFrame([(5, "One two three.")], "item_id long, text string"),
    )
    assert_same_rows(
        report_df.select("doc_id", "spans"), [(1, []), (2, [{"first": 2, "last": 7}])]
    )


def test_empty_tables(spark, rows, index):
    benchmark_df = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert (
        find_contamination(
            PositionalIndex.build(texts(spark, [])), benchmark_df
        ).collect()
        == []
    )
    assert [
        row.n_hit for row in find_contamination(index, benchmark_df.limit(0)).collect()
    ] == [0] * len(rows)
