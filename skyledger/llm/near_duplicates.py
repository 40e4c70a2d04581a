"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets, then index each representative by its (coordinate, value) pairs.
2. Apply prefix filtering. A pair with T collisions must share a posting list outside the T - 1 longest of either
   document, so each document skips those and is only compared within the *prefix* of its shortest lists.
3. Within each posting list, count collisions on all other coordinates using a sketch of one byte per coordinate.
   Pairs that reach the match threshold become candidates and are grouped into connected components.
4. Compare texts only within each component, verifying the candidate pairs against their full shingle sets.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    numbers,
    lengths_to_offsets,
    expand_ranges,
    split_batches_by_bytes,
)
from skyledger.llm.components import find_group_components
from skyledger.llm.frames import map_batches, pack_row, stored, unpack_row
from skyledger.llm.signatures import (
    VALUE_BITS,
    match_threshold,
    build_shingle_sets,
    compute_minhash_signatures,
)
from skyledger.operators.joins import Lookup
from skyledger.session import materialize

_TEXT_BATCH_BYTES = 2**22
_BYTES_PER_WEIGHT = 1024


class SimilarityRule(NamedTuple):
    """Two texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    A pair exactly at the threshold is missed with probability at most ``miss_rate``; closer pairs far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-6
    seed: int = 0

    @property
    def collisions(self) -> int:
        """The minimum number of MinHash collisions for a candidate pair."""
        return match_threshold(self.coordinates, self.percent / 100, self.miss_rate)


def find_near_duplicates(
    documents: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    block_size: int = 1024,
) -> DataFrame:
    """Cluster rows (``doc_id``, ``text``) into connected components of near-duplicates.

    Text is split on ASCII whitespace and A-Z is lowercased. Returns ``doc_id``, ``n_shingles``, ``component_id``
    (the lowest id in the component) and ``kept`` (whether that is the row's own id). A task compares at most two
    blocks, each of about ``block_size`` signatures or kilobytes of text.

    Null, empty or blank texts have no shingles and match nothing. A text shorter than one shingle yields a single
    shingle, and long texts are not truncated. Rows with a null id have no matches or component, and are kept. Rows
    with a duplicate id each get a result, but count as one document when matching. Other columns are ignored.
    Empty input returns an empty result.
    """
    texts = documents.selectExpr("bigint(doc_id)", "text")
    signatures = stored(
        _compute_signatures(texts, rule).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    valid_signatures = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_duplicates = Lookup(_find_exact_duplicates(valid_signatures), "row")
    representatives = exact_duplicates.attach(valid_signatures, "row", "left_anti")

    sketches = representatives.select("row", "n_shingles", "sketch")
    postings = _deduplicate_posting_lists(
        _apply_prefix_filter(representatives, rule)
    ).join(representatives.select("row", "doc_id"), "row")
    candidate_components = find_group_components(
        postings.withColumn("weight", F.lit(1)),
        sketches,
        partial(_build_candidate_linker, rule),
        block_size,
    )
    candidate_groups = candidate_components.selectExpr(
        "explode(array(doc_id, component)) AS doc_id", "component AS group"
    )
    candidate_texts = materialize(
        Lookup(candidate_groups.distinct(), "doc_id").attach(texts, "doc_id", "inner")
    )
    weight = F.expr(f"max(octet_length(text)) DIV {_BYTES_PER_WEIGHT} + 1 AS weight")
    members = candidate_texts.groupBy("group", "doc_id").agg(weight)
    components = find_group_components(
        members,
        candidate_texts.drop("group"),
        partial(_build_verification_linker, rule),
        block_size,
    )

    return (
        exact_duplicates.attach(signatures.select("row", "doc_id", "n_shingles"), "row")
        .withColumn("original", F.coalesce("original", "doc_id"))
        .join(components.withColumnRenamed("doc_id", "original"), "original", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component, original) AS component_id"
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates`` with all their columns, deduplicated by id and text."""
    dedup_status = (
        find_near_duplicates(documents, rule)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("times"))
        .where("NOT kept OR times > 1")
    )
    flagged_rows = Lookup(dedup_status, "doc_id").attach(
        pack_row(documents).select("row", "row.doc_id"), "row.text"
    )
    deduplicated_rows = (
        flagged_rows.where("kept")
        .withColumn("text", F.col("row.text"))
        .dropDuplicates(["doc_id", "text"])
    )
    return unpack_row(flagged_rows.where("kept IS NULL")).union(
        unpack_row(deduplicated_rows)
    )


def _compute_signatures(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    def compute_batch_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_batches_by_bytes(batches, _TEXT_BATCH_BYTES, "text"):
            shingle_sets = build_shingle_sets(batch["text"], rule.shingle_words)
            signatures = compute_minhash_signatures(
                shingle_sets, rule.coordinates, rule.seed
            )
            offsets = np.arange(len(shingle_sets) + 1) * rule.coordinates
            yield {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "signature": pa.ListArray.from_arrays(offsets, signatures.ravel()),
                "sketch": to_binary_array(signatures.astype(np.uint8), offsets),
            }

    schema = "doc_id long, n_shingles long, fingerprint binary, signature array<long>, sketch binary"
    return map_batches(texts, compute_batch_signatures, schema)


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return each ``row`` that duplicates an earlier shingle set, with that set's lowest id as ``original``."""
    fingerprints = signatures.select("fingerprint", "doc_id", "row")
    first_rows = fingerprints.groupBy("fingerprint").agg(
        F.expr("min(struct(doc_id, row)) AS first"), F.count("*").alias("times")
    )
    duplicates = Lookup(first_rows.where("times > 1"), "fingerprint").attach(
        fingerprints, "row", "inner"
    )
    return duplicates.where("row != first.row").selectExpr(
        "row", "first.doc_id AS original"
    )


def _apply_prefix_filter(signatures: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return each document's postings, excluding its longest posting lists and any singleton lists."""
    postings = signatures.selectExpr(
        "row", "posexplode(signature) AS (coordinate, value)"
    ).selectExpr("row", f"shiftleft(bigint(coordinate), {VALUE_BITS}) + value AS group")
    # Materialize so that both sides of the join have an exchange, which lets AQE split skewed posting lists.
    list_lengths = materialize(
        postings.groupBy("group").agg(F.count("*").alias("length")).where("length > 1")
    )
    longest_first = Window.partitionBy("row").orderBy(F.desc("length"), "group")
    return materialize(
        postings.join(list_lengths, "group")
        .withColumn("place", F.row_number().over(longest_first))
        .where(f"place >= {rule.collisions}")
        .select("group", "row")
    )


def _deduplicate_posting_lists(postings: DataFrame) -> DataFrame:
    """Drop singleton posting lists and keep one list per member set, since near-duplicates share dozens of lists."""
    list_stats = postings.groupBy("group").agg(
        F.bit_xor(F.xxhash64("row")).alias("members"), F.count("*").alias("length")
    )
    distinct_lists = (
        list_stats.where("length > 1")
        .groupBy("members", "length")
        .agg(F.min("group").alias("group"))
    )
    return Lookup(distinct_lists.select("group"), "group").attach(
        postings, "row", "left_semi"
    )


def _build_sketch_filter(
    rule: SimilarityRule, sizes: np.ndarray, sketches: np.ndarray
) -> Callable:
    """Build a predicate that filters pairs by sketch collisions and shingle set size ratio.

    Equal MinHash values have equal sketch bytes, so using sketches can add false positives but no false negatives.
    """
    threshold = rule.collisions

    def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        smaller = np.minimum(sizes[left], sizes[right])
        larger = np.maximum(sizes[left], sizes[right])
        collisions = np.count_nonzero(sketches[left] == sketches[right], axis=1)
        return (collisions >= threshold) & (100 * smaller >= rule.percent * larger)

    return is_candidate


def _build_candidate_linker(
    rule: SimilarityRule, postings: pa.RecordBatch, tile: np.ndarray
) -> Callable:
    sketches = to_byte_buffer(postings["sketch"])[0].reshape(
        len(tile), rule.coordinates
    )
    return _build_sketch_filter(rule, numbers(postings["n_shingles"]), sketches)


def _build_verification_linker(
    rule: SimilarityRule, suspects: pa.RecordBatch, tile: np.ndarray
) -> Callable:
    shingle_sets = build_shingle_sets(suspects["text"], rule.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    is_candidate = _build_sketch_filter(
        rule,
        sizes,
        compute_minhash_signatures(shingle_sets, rule.coordinates, rule.seed).astype(
            np.uint8
        ),
    )
    # Assign shingle ids per tile so that pivots from all tiles can share one marker array.
    shingle_ids = np.unique(
        np.concatenate(shingle_sets) + np.repeat(tile, sizes).astype(np.uint64),
        return_inverse=True,
    )[1]
    offsets = lengths_to_offsets(sizes)
    pivot_by_shingle = np.full(len(shingle_ids), -1, np.int32)

    def verify_pairs(pivots: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        is_match = is_candidate(pivots, candidates)
        pivots = pivots[is_match]
        candidates = candidates[is_match]
        for pivot in np.unique(pivots):
            pivot_by_shingle[shingle_ids[offsets[pivot] : offsets[pivot + 1]]] = pivot
        pair_idx, shingle_idx = expand_ranges(offsets[candidates], sizes[candidates])
        overlap = np.bincount(
            pair_idx,
            pivot_by_shingle[shingle_ids[shingle_idx]] == pivots[pair_idx],
            len(candidates),
        )
        is_match[is_match] = 100 * overlap >= rule.percent * (
            sizes[pivots] + sizes[candidates] - overlap
        )
        return is_match

    return verify_pairs
