"""A positional inverted index with phrase and proximity search.

Each task indexes its documents in *segments* of a few megabytes. A posting list holds a term's positions within one
segment, so lists stay short, frequent terms do not cause skew, and building the index needs no shuffle.
A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    groups,
    numbers,
    lengths_to_offsets,
    chunk_by_cost,
    expand_ranges,
    split_batches_by_bytes,
)
from skyledger.llm.frames import map_batches, stored
from skyledger.llm.words import WHITESPACE_AND_PUNCTUATION, split_words
from skyledger.operators.joins import Lookup, union_by_name

# A row is a posting list (term, frequency, positions as 32-bit integers) or a document (number, doc_id, n_words).
_INDEX_SCHEMA = "segment long, term binary, frequency int, positions binary, number int, doc_id long, n_words long"
_MATCH_SCHEMA = (
    "segment long, number int, doc_id long, phrase string, first long, last long"
)
_MAX_BATCH_CANDIDATES = 2**20


class PositionalIndex:
    """A persisted index. ``segment`` and ``number`` uniquely identify an indexed row, regardless of ``doc_id``."""

    def __init__(self, entries: DataFrame):
        self.postings = entries.where("frequency IS NOT NULL").select(
            "segment", "term", "frequency", "positions"
        )
        self.documents = entries.where("number IS NOT NULL").select(
            "segment", "number", "doc_id", "n_words"
        )

    @classmethod
    def build(
        cls, documents: DataFrame, folder: str | None = None, segment_bytes: int = 2**23
    ) -> "PositionalIndex":
        """Index every word of every row (``doc_id``, ``text``) into a new folder. Null text is treated as empty."""

        def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            segment_ids = count(TaskContext.get().partitionId() << 32)
            for segment_id, batch in zip(
                segment_ids, split_batches_by_bytes(batches, segment_bytes, "text")
            ):
                yield from _build_postings(segment_id, batch)

        texts = documents.selectExpr("bigint(doc_id)", "text")
        return cls(stored(map_batches(texts, build_segments, _INDEX_SCHEMA), folder))

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PositionalIndex":
        """Load an existing index from ``folder``."""
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(folder))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of each ``phrase``, given as terms separated by single spaces.

        A match contains the terms in order within one document, with at most ``slop`` intervening words in total.
        Returns ``segment``, ``number``, ``doc_id``, ``phrase``, and the zero-based positions of the match's ``first``
        and ``last`` words in the document. Only the shortest match is returned for each start position.
        """
        terms = (
            phrases.select("phrase")
            .distinct()
            .withColumn("term", F.explode(F.split("phrase", " ")))
        )
        terms = terms.withColumn("term", F.col("term").cast("binary"))
        term_lookup = Lookup(
            terms.select("term").distinct(), "term", extra_bytes="length(term)"
        )
        posting_lists = term_lookup.attach(self.postings, "segment", "left_semi")
        frequencies = posting_lists.groupBy("term").agg(
            F.sum("frequency").alias("frequency")
        )
        # Route each phrase only to segments containing its rarest term. Unindexed terms sort first and match none.
        rarest_terms = (
            Lookup(frequencies, "term", extra_bytes="length(term)")
            .attach(terms, "phrase")
            .groupBy("phrase")
            .agg(F.min(F.struct("frequency", "term")).getField("term").alias("term"))
        )
        phrase_lookup = Lookup(
            rarest_terms, "term", extra_bytes="2 * octet_length(phrase)"
        )
        segment_queries = phrase_lookup.attach(
            self.postings.select("segment", "term"), "segment", "inner"
        ).drop("term")

        def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for group_batches in groups(batches, ["segment", "is_question"]):
                first_batch = next(group_batches)
                if not first_batch["is_question"][0].as_py():
                    segment = _Segment(pa.concat_batches([first_batch, *group_batches]))
                    continue
                yield from segment.find(first_batch["phrase"], slop)
                for batch in group_batches:
                    yield from segment.find(batch["phrase"], slop)

        search_input = union_by_name(
            [posting_lists, self.documents, segment_queries]
        ).withColumn("is_question", F.isnotnull("phrase"))
        by_segment = search_input.repartition("segment").sortWithinPartitions(
            "segment", "is_question", "number"
        )
        return map_batches(by_segment, search_segments, _MATCH_SCHEMA)


def _build_postings(segment_id: int, batch: pa.RecordBatch) -> Iterator[dict]:
    words = split_words(batch["text"], WHITESPACE_AND_PUNCTUATION)
    frequencies = np.bincount(words.ids)
    positions = np.sort(
        words.ids.astype(np.int64) << 32 | np.arange(len(words.ids))
    ).astype("<u4")
    posting_lists = to_binary_array(positions, lengths_to_offsets(frequencies))
    yield {
        "segment": segment_id,
        "term": words.vocabulary,
        "frequency": frequencies,
        "positions": posting_lists,
    }
    yield {
        "segment": segment_id,
        "number": np.arange(len(batch)),
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
    }


class _Segment:
    """One segment's documents, plus its query-term postings as a sorted array of ``list_id << 32 | position``."""

    def __init__(self, entries: pa.RecordBatch):
        self._documents = entries.filter(entries["number"].is_valid())
        self._bounds = lengths_to_offsets(numbers(self._documents["n_words"]))
        posting_lists = entries.filter(entries["term"].is_valid())
        self._terms = posting_lists["term"]
        # Append an empty sentinel list for terms that are missing from the segment.
        self._lengths = np.append(numbers(posting_lists["frequency"]), 0)
        self._offsets = lengths_to_offsets(self._lengths)
        list_ids = np.repeat(np.arange(len(self._lengths)), self._lengths)
        self._postings = np.append(
            list_ids << 32 | to_byte_buffer(posting_lists["positions"])[0].view("<u4"),
            2**62,
        )

    def find(self, phrases: pa.Array, slop: int) -> Iterator[dict]:
        phrase_terms = pc.split_pattern(phrases, " ")
        phrase_lengths = numbers(phrase_terms.value_lengths())
        list_ids = numbers(
            pc.index_in(
                phrase_terms.flatten().cast(self._terms.type), self._terms
            ).fill_null(len(self._terms))
        )
        for length in np.unique(phrase_lengths):
            selected_idx = np.flatnonzero(phrase_lengths == length)
            term_ids = list_ids[
                lengths_to_offsets(phrase_lengths)[selected_idx, None]
                + np.arange(length)
            ].astype(np.int64)
            for chunk in chunk_by_cost(
                self._lengths[term_ids].min(axis=1) * (slop + 1), _MAX_BATCH_CANDIDATES
            ):
                phrase_idx, first, last = self._intersect(term_ids[chunk], slop)
                doc_idx = np.searchsorted(self._bounds, first, "right") - 1
                within_doc = last < self._bounds[doc_idx + 1]
                matched_docs, doc_starts = (
                    self._documents.take(doc_idx[within_doc]),
                    self._bounds[doc_idx[within_doc]],
                )
                yield {
                    name: matched_docs[name] for name in ("segment", "number", "doc_id")
                } | {
                    "phrase": phrases.take(selected_idx[chunk][phrase_idx[within_doc]]),
                    "first": first[within_doc] - doc_starts,
                    "last": last[within_doc] - doc_starts,
                }

    def _intersect(
        self, term_ids: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Intersect posting lists and return the phrase index, first position and last position of each match.

        Candidate starts come from the rarest term's positions minus its phrase offset. Each list then filters them.
        """
        rarest_first = np.argsort(self._lengths[term_ids], axis=1)
        rarest_terms = term_ids[np.arange(len(term_ids)), rarest_first[:, 0]]
        phrase_idx, posting_idx = expand_ranges(
            self._offsets[rarest_terms], self._lengths[rarest_terms]
        )
        first = (
            (self._postings[posting_idx] & 0xFFFFFFFF) - rarest_first[phrase_idx, 0]
        )[:, None] - np.arange(slop + 1)
        phrase_idx, first = np.divmod(
            np.unique((phrase_idx[:, None] << 32 | first)[first >= 0]), 2**32
        )
        for offsets in rarest_first.T:
            offset = offsets[phrase_idx]
            within_slop = self._next(
                term_ids[phrase_idx, offset], first + offset
            ) <= first + offset + slop * (offset > 0)
            phrase_idx = phrase_idx[within_slop]
            first = first[within_slop]
        last = first
        for offset in range(1, term_ids.shape[1]):
            last = self._next(term_ids[phrase_idx, offset], last + 1)
            in_order = last <= first + offset + slop
            phrase_idx = phrase_idx[in_order]
            first = first[in_order]
            last = last[in_order]
        return phrase_idx, first, last

    def _next(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each posting list's first position at or after the given one, or at least 2**32 if there is none."""
        return self._postings[
            np.searchsorted(self._postings, list_ids << 32 | positions)
        ] - (list_ids << 32)
