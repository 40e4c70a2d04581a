"""Queries over a folder of ``<table>.parquet`` inputs: ``documents``, ``benchmark``, ``pages`` and ``embeddings``."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import scoring, warc
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.extraction import extract_main_text
from skyledger.llm.language import identify_languages, train_dictionaries
from skyledger.llm.lattice import load_vocabulary
from skyledger.llm.lines import remove_repeated_lines
from skyledger.llm.mixing import mix_sources, assign_cyclic_weights, word_count
from skyledger.llm.near_duplicates import SimilarityRule, find_near_duplicates
from skyledger.llm.neighbours import build_index, find_nearest_neighbours
from skyledger.llm.positional_index import PositionalIndex
from skyledger.session import materialize, new_temp_path


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matched items."""
    index = PositionalIndex.build(_read_table(spark, folder, "documents"))
    return find_contamination(
        index, _read_table(spark, folder, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(array_sort(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    doc_sizes = materialize(
        _read_table(spark, folder, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    pieces = mix_sources(doc_sizes, assign_cyclic_weights(doc_sizes)).pieces
    sampled_counts = pieces.groupBy(
        "source", "place", "doc_id", "size", "source_size", "target"
    ).agg(F.sum("n_words").alias("taken"))
    return sampled_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using an 80% Jaccard similarity threshold on word bigrams."""
    return find_near_duplicates(
        _read_table(spark, folder, "documents"), SimilarityRule(shingle_words=2)
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = _read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training to measure accuracy."""
    documents = _read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (_assign_fold(3) == 1).alias("held_out")
    )
    dictionaries = train_dictionaries(documents.where("NOT held_out"))
    return identify_languages(documents.drop("lang"), dictionaries).drop("text")


def archived_pages(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``output_path``, then read them back and return their catalogue."""
    output_path = output_path or new_temp_path(spark)
    warc.write_archives(
        _read_table(spark, folder, "pages"), output_path, datetime.now(UTC)
    )
    return warc.build_catalogue(warc.read_archives(spark, output_path)).drop("url")


def document_scores(
    spark: SparkSession, folder: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Compute each document's log probability, holding out a tenth of the documents from training.

    ``vocabulary_file`` is a SentencePiece model, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """
    vocabulary = load_vocabulary(
        vocabulary_file
        or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    documents = _read_table(spark, folder, "documents")
    is_held_out = _assign_fold(10) == 0
    counts = scoring.count_tokens(documents.where(~is_held_out))
    scores = scoring.score_documents(
        documents, scoring.adapt_model(vocabulary, counts), counts
    )
    scores = scores.withColumns(
        {"held_out": is_held_out, "train_tokens": F.lit(counts.tokens).cast("long")}
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate three-line spans from the documents, keeping the first occurrence."""
    return remove_repeated_lines(
        _read_table(spark, folder, "documents").select("doc_id", "text")
    ).drop("removed")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of each vector whose id is a multiple of 20."""
    vectors = _read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.where("vec_id % 20 = 0")
    )


def _read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold by the CRC32 of its id. Null ids get fold -1, so they are never held out."""
    return F.expr(f"coalesce(crc32(binary(string(doc_id))) % {num_folds}, -1)")
