"""Document scoring with a subword language model and a word-count baseline.

Documents are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token. The model's
probability for a word is the sum over all its segmentations into pieces from a fixed vocabulary.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    numbers,
    lengths_to_offsets,
    chunk_by_cost,
    split_batches_by_bytes,
)
from skyledger.llm.frames import map_batches, stored
from skyledger.llm.lattice import END, Lattice, SubwordModel, Trie
from skyledger.llm.words import split_words

_TEXT_BATCH_BYTES = 2**22
_LATTICE_BATCH_BYTES = 2**16
_COMMON_WORD_BYTES = 64


class TokenCounts(NamedTuple):
    """A ``table`` of each distinct ``token`` and its ``count``, plus corpus totals. The end token is empty."""

    table: DataFrame
    tokens: int
    distinct: int
    documents: int


def count_tokens(documents: DataFrame) -> TokenCounts:
    """Count the tokens in ``text``, pre-aggregating within each task so frequent words do not skew the shuffle."""

    def count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_batches_by_bytes(batches, _TEXT_BATCH_BYTES, "text"):
            words = split_words(batch["text"])
            yield {"token": words.vocabulary, "count": np.bincount(words.ids)}
            yield {"token": [END], "count": [len(batch)]}

    partial_counts = map_batches(
        documents.select("text"), count_batch_tokens, "token binary, count long"
    )
    token_counts = stored(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    totals = token_counts.selectExpr(
        "sum(count)", "count(*)", "sum(IF(length(token) = 0, count, 0))"
    ).first()
    return TokenCounts(token_counts, *(total or 0 for total in totals))


def adapt_model(
    vocabulary: SubwordModel,
    counts: TokenCounts,
    num_iterations: int = 2,
    prior_tokens: float = 1000.0,
) -> SubwordModel:
    """Adapt piece probabilities to a corpus by expectation-maximisation, keeping the set of pieces fixed.

    Each iteration reads every distinct word once and collects only one value per piece to the driver. The
    vocabulary's scores initialize the model and also act as a prior with a total pseudocount of ``prior_tokens``.
    """
    model = vocabulary
    for _ in range(num_iterations):
        piece_counts = prior_tokens * np.exp(
            vocabulary.log_probabilities
        ) + _expected_counts(model, counts)
        model = vocabulary._replace(
            log_probabilities=np.log(piece_counts / piece_counts.sum())
        )
    return model


def score_documents(
    documents: DataFrame,
    model: SubwordModel,
    counts: TokenCounts,
    smoothing: float = 0.1,
    max_broadcast_words: int = 1_000_000,
) -> DataFrame:
    """Score every row (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens present in ``counts``), ``base_score`` (the log10
    probability under the counts with additive ``smoothing``) and ``score`` (the model's marginal log10 probability).

    ``score`` needs no shuffle. Short words with a relative frequency above ``1 / max_broadcast_words`` are scored
    once and broadcast. This bounds the broadcast size and removes the hot keys from the baseline's join on the
    remaining words.

    Null or empty text yields only the end token; long texts and words are not truncated. Every row gets a result,
    including duplicates and rows with a null id. Other columns are ignored. If ``counts`` is empty, no token is known
    and ``base_score`` is 0. Empty input returns an empty result.
    """
    frequent_tokens = counts.table.where(
        f"count > {counts.tokens // max_broadcast_words} AND length(token) <= {_COMMON_WORD_BYTES}"
    )
    trie = Trie(model.pieces)
    log_probabilities = model.log_probabilities
    scored_tokens = _with_likelihoods(frequent_tokens, trie, log_probabilities)
    broadcast_tokens = documents.sparkSession.sparkContext.broadcast(
        scored_tokens.toArrow()
    )
    end_token_count = counts.documents

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        token_lookup = broadcast_tokens.value
        for batch in split_batches_by_bytes(batches, _TEXT_BATCH_BYTES, "text"):
            words = split_words(batch["text"])
            doc_idx = words.owners

            def sum_by_document(values: np.ndarray) -> np.ndarray:
                return np.bincount(doc_idx, values[words.ids], len(batch))

            lookup_idx = pc.index_in(words.vocabulary, token_lookup["token"])
            frequencies = numbers(token_lookup["count"].take(lookup_idx).fill_null(0))
            likelihoods = numbers(
                token_lookup["likelihood"].take(lookup_idx).fill_null(0)
            ).copy()
            likelihoods[frequencies == 0] = _log_likelihoods(
                words.vocabulary.filter(frequencies == 0), trie, log_probabilities
            )
            num_rare = sum_by_document(frequencies == 0).astype(np.int64)
            rare_tokens = words.vocabulary.take(words.ids[frequencies[words.ids] == 0])
            yield {
                "doc_id": batch["doc_id"],
                "n_tokens": words.counts + 1,
                "n_known": words.counts - num_rare + (end_token_count > 0),
                "evidence": sum_by_document(np.log10(1 + frequencies / smoothing))
                + math.log10(1 + end_token_count / smoothing),
                "score": (sum_by_document(likelihoods) + log_probabilities[0])
                / math.log(10),
                "rare": pa.ListArray.from_arrays(
                    lengths_to_offsets(num_rare), rare_tokens
                ),
            }

    schema = "doc_id long, n_tokens long, n_known long, evidence double, score double, rare array<binary>"
    scored_docs = map_batches(
        documents.selectExpr("bigint(doc_id)", "text"), score_batches, schema
    )
    scored_docs = stored(scored_docs.withColumn("row", F.monotonically_increasing_id()))
    # Decimal sums are order-independent, so results are exactly reproducible across runs.
    log_ratio = F.log10(1 + F.col("count") / smoothing).cast("decimal(18, 15)")
    rare_token_stats = (
        scored_docs.select("row", F.explode("rare").alias("token"))
        .join(counts.table, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(log_ratio).cast("double").alias("rare_evidence"),
        )
    )
    oov_log_probability = math.log10(
        smoothing / (counts.tokens + smoothing * (counts.distinct + 1))
    )
    return scored_docs.join(rare_token_stats, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + coalesce(rare_known, 0) AS n_known",
        f"n_tokens * {oov_log_probability!r}D + evidence + coalesce(rare_evidence, 0) AS base_score",
        "score",
    )


def _with_likelihoods(
    token_counts: DataFrame, trie: Trie, log_probabilities: np.ndarray
) -> DataFrame:
    def score_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            likelihoods = _log_likelihoods(batch["token"], trie, log_probabilities)
            yield {
                "token": batch["token"],
                "count": batch["count"],
                "likelihood": likelihoods,
            }

    return map_batches(
        token_counts, score_tokens, "token binary, count long, likelihood double"
    )


def _expected_counts(model: SubwordModel, counts: TokenCounts) -> np.ndarray:
    trie = Trie(model.pieces)
    log_probabilities = model.log_probabilities

    def accumulate_expected_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        piece_counts = np.zeros(len(log_probabilities))
        for batch in batches:
            for chunk, lattice in _iter_lattices(batch["token"], trie):
                piece_counts += lattice.expected_counts(
                    log_probabilities, numbers(batch["count"])[chunk]
                )
        yield {
            "piece": np.flatnonzero(piece_counts),
            "used": piece_counts[piece_counts > 0],
        }

    partial_counts = map_batches(
        counts.table.where("length(token) > 0"),
        accumulate_expected_counts,
        "piece int, used double",
    )
    totals = (
        partial_counts.groupBy("piece")
        .agg(F.expr("double(sum(CAST(used AS decimal(28, 9)))) AS used"))
        .toArrow()
    )
    piece_counts = np.zeros(len(model.pieces))
    piece_counts[numbers(totals["piece"])] = numbers(totals["used"])
    piece_counts[0] = counts.documents
    return piece_counts


def _log_likelihoods(
    words: pa.Array, trie: Trie, log_probabilities: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [
            [],
            *(
                lattice.log_likelihoods(log_probabilities)
                for _, lattice in _iter_lattices(words, trie)
            ),
        ]
    )


def _iter_lattices(words: pa.Array, trie: Trie) -> Iterator[tuple[slice, Lattice]]:
    return (
        (chunk, Lattice(words[chunk], trie))
        for chunk in chunk_by_cost(
            numbers(pc.binary_length(words)), _LATTICE_BATCH_BYTES
        )
    )
