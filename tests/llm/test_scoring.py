"""Tests for lattice likelihoods and baseline scores against brute-force segmentation and reference token counts."""

import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.lattice import END, Lattice, SubwordModel, Trie, load_vocabulary
from skyledger.llm.scoring import adapt_model, count_tokens, score_documents
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    generate_words,
    texts,
    with_conflicting_columns,
    tokenize_words,
)

# Short byte strings built from values at the trie's 64-bit word boundaries.
EDGE_BYTES = st.lists(st.sampled_from([0, 63, 64, 127, 128, 255]), max_size=5).map(
    bytes
)


def enumerate_segmentations(
    text: bytes, piece_probs: dict[bytes, float]
) -> list[list[bytes]]:
    prefixes = (
        text[:end] for end in range(1, len(text) + 1) if text[:end] in piece_probs
    )
    return (
        [
            [prefix, *tail]
            for prefix in prefixes
            for tail in enumerate_segmentations(text[len(prefix) :], piece_probs)
        ]
        if text
        else [[]]
    )


def marginal_probability(word: str, piece_probs: dict[bytes, float]) -> float:
    return sum(
        math.prod(map(piece_probs.get, pieces))
        for pieces in enumerate_segmentations(f" {word}".encode(), piece_probs)
    )


@pytest.fixture(scope="module")
def vocabulary() -> SubwordModel:
    return load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def chances(vocabulary) -> dict[bytes, float]:
    return dict(zip(vocabulary.pieces, np.exp(vocabulary.log_probabilities)))


def test_vocabulary_is_normalised_and_covers_every_byte(vocabulary, chances):
    assert sum(chances.values()) == pytest.approx(1) and vocabulary.pieces[0] == END
    assert (
        all(bytes([code]) in chances for code in range(256))
        and chances[b" the"] > chances[b" theory"]
    )


@given(st.sets(EDGE_BYTES), EDGE_BYTES)
def test_trie_finds_every_piece_at_every_offset(extra_pieces, text):
    pieces = sorted({END, *extra_pieces})
    starts = np.arange(len(text) + 1)
    arcs = Trie(pieces).arcs(
        np.frombuffer(text + b" ", np.uint8), starts, np.full(len(starts), len(text))
    )
    spans = (
        (start, end)
        for start, end in combinations(starts, 2)
        if text[start:end] in pieces
    )
    assert sorted(zip(*arcs)) == [
        (start, end, pieces.index(text[start:end])) for start, end in spans
    ]


def test_expected_counts_are_weighted_by_segmentation_probability(vocabulary, chances):
    word_counts = {"there": 3, "año": 1, "a": 2}
    expected = Counter()
    for word, freq in word_counts.items():
        for pieces in enumerate_segmentations(f" {word}".encode(), chances):
            for piece in pieces:
                expected[piece] += (
                    freq
                    * math.prod(map(chances.get, pieces))
                    / marginal_probability(word, chances)
                )
    lattice = Lattice(pa.array(list(word_counts)), Trie(vocabulary.pieces))
    piece_counts = lattice.expected_counts(
        vocabulary.log_probabilities, np.array(list(word_counts.values()))
    )
    assert piece_counts == pytest.approx(
        np.array([expected[piece] for piece in vocabulary.pieces])
    )


def test_very_long_word_does_not_underflow():
    lattice = Lattice(pa.array(["a" * 50_000]), Trie([END, b" ", b"a", b"aa"]))
    # P("aa") = P("a") ** 2, so all segmentations are equally likely, and their count is a Fibonacci number.
    golden_ratio = (1 + 5**0.5) / 2
    expected = 50_001 * math.log(0.1 * golden_ratio) - math.log(5**0.5)
    assert lattice.log_likelihoods(np.log([0.1, 0.1, 0.1, 0.01])) == pytest.approx(
        [expected]
    )


@pytest.mark.parametrize(("one_in", "trained"), [(10_000, 40), (10**6, 40), (10**6, 0)])
def test_scores_match_reference_implementation(
    spark, as_if_large, vocabulary, chances, one_in, trained
):
    rng = random.Random(1)
    rows = [
        (0, None),
        (1, ""),
        (None, "É\tthe THE ▁ 😀\n"),
        (2, "long text " * 30_000),
        (3, "twice"),
        (3, "twice"),
    ]
    rows += [
        (doc_id, " ".join(generate_words(rng, doc_id, "a Th e é")))
        for doc_id in range(4, 60)
    ]
    documents_df = with_conflicting_columns(
        texts(spark, rows), "score", "token", "count"
    )
    scores_df = score_documents(
        documents_df,
        vocabulary,
        count_tokens(texts(spark, rows[:trained])),
        0.1,
        one_in,
    )

    train_counts = Counter(
        token for _, text in rows[:trained] for token in [*tokenize_words(text), None]
    )
    smoothed_total = train_counts.total() + 0.1 * (len(train_counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts = Counter([*tokenize_words(text), None])
        n_known = sum(
            freq for token, freq in token_counts.items() if token in train_counts
        )
        baseline_score = sum(
            freq * math.log10((train_counts[token] + 0.1) / smoothed_total)
            for token, freq in token_counts.items()
        )
        score = sum(
            freq * math.log10(marginal_probability(token, chances))
            for token, freq in token_counts.items()
            if token
        )
        expected.append(
            (
                doc_id,
                token_counts.total(),
                n_known,
                baseline_score,
                score + math.log10(chances[END]),
            )
        )
    assert_same_rows(scores_df, expected)


def test_adapted_model_scores_in_domain_text_higher(spark, vocabulary):
    rng = random.Random(1)
    counts_df = count_tokens(
        texts(
            spark,
            [(doc_id, " ".join(generate_words(rng, 100))) for doc_id in range(100)],
        )
    )
    in_domain_text = " ".join(generate_words(rng, 100))
    held_out_df = texts(spark, [(1, in_domain_text), (2, in_domain_text[::-1])])
    adapted_model = adapt_model(vocabulary, counts_df)
    original_scores, adapted_scores = (
        dict(
            score_documents(held_out_df, model, counts_df)
            .select("doc_id", "score")
            .collect()
        )
        for model in (vocabulary, adapted_model)
    )
    assert np.exp(adapted_model.log_probabilities).sum() == pytest.approx(1)
    assert (
        adapted_scores[1] > original_scores[1] and adapted_scores[1] > adapted_scores[2]
    )


def test_empty_table(spark, vocabulary):
    counts_df = count_tokens(texts(spark, []))
    assert adapt_model(vocabulary, counts_df).log_probabilities == pytest.approx(
        vocabulary.log_probabilities
    )
    assert score_documents(texts(spark, []), vocabulary, counts_df).collect() == []
