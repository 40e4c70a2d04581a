"""Corpus pipeline: language ID, line deduplication, near-deduplication, decontamination and source mixing.

Each stage takes the session, the previous stage's output and the input table directory. Every stage except the last
preserves its input columns, including extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontamination import find_contamination
from skyledger.llm.frames import pack_row, stored, unpack_row
from skyledger.llm.language import identify_languages, train_dictionaries
from skyledger.llm.lines import remove_repeated_lines
from skyledger.llm.mixing import (
    mix_sources,
    extract_piece_text,
    assign_cyclic_weights,
    word_count,
)
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.positional_index import PositionalIndex
from skyledger.operators.joins import Lookup
from skyledger.session import new_temp_path


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language dictionaries on the labelled documents and drop documents without a confident prediction.

    Ties are dropped, as are texts that are null, empty or contain no letters. If there are no labels, every document
    is dropped. A null ``lang`` is filled with the prediction. Long texts are not truncated, and duplicate rows get
    the same result.
    """
    predictions = identify_languages(
        pack_row(docs).select("row", "row.text"), train_dictionaries(docs)
    )
    return unpack_row(
        predictions.where("NOT rejected"), lang=F.coalesce("row.lang", "lang_pred")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans, recompute ``n_chars`` and drop documents that become empty.

    Null, empty and short texts pass through unchanged, and long texts are not truncated. Rows with a null id are
    ordered last. Rows with the same id and text count as one document and get the same result.
    """
    cleaned = remove_repeated_lines(
        pack_row(docs).select("row", "row.doc_id", "row.text")
    )
    retained = cleaned.where(r"n_removed = 0 OR text RLIKE r'\S'")
    return unpack_row(
        retained, "text", n_chars=F.expr("IF(n_removed = 0, row.n_chars, length(text))")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, linking documents that share 80% of their five-word shingles.

    Rows with no words or a null id are kept without clustering. Long texts are compared in full. Duplicate rows are
    reduced to one.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from an item in the ``benchmark`` table, at any position.

    Null and empty texts are kept. Rows that share an id, including null, are all dropped if any is contaminated.
    """
    report = find_contamination(
        PositionalIndex.build(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
    contaminated_ids = Lookup(
        report.where("contaminated").selectExpr("array(doc_id) AS id").distinct(), "id"
    )
    return unpack_row(
        contaminated_ids.attach(
            pack_row(docs).selectExpr("row", "array(bigint(row.doc_id)) AS id"),
            "id",
            "left_anti",
        )
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a training mix with the input's word count, cyclic source weights of 1, 2, 3 and at most three epochs.

    Returns one row for each ``shard`` and ``epoch`` a document is assigned to, with ``text`` sliced to the selected
    ``n_words``. Null and empty texts produce no rows, and a long text may span shards. The null source is ordered
    last. Every row counts as a document, including duplicates and rows with a null id. Existing ``shard``, ``epoch``
    and ``n_words`` columns are overwritten.
    """
    doc_sizes = pack_row(docs).select(
        "row", "row.doc_id", "row.source", word_count("row.text").alias("size")
    )
    pieces = mix_sources(
        doc_sizes, assign_cyclic_weights(docs), tie_break="row.text"
    ).pieces.where("n_words > 0")
    with_text = pieces.withColumn("text", extract_piece_text("row.text"))
    return unpack_row(
        with_text,
        "text",
        "shard",
        "epoch",
        "n_words",
        n_chars=F.length("text").cast("long"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to ``<output_dir>/<stage name>``."""
    output_dir = output_dir or new_temp_path(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
