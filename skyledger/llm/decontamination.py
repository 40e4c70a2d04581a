"""Detect benchmark contamination in a training corpus using its positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.positional_index import PositionalIndex
from skyledger.llm.words import WHITESPACE_AND_PUNCTUATION, word_array
from skyledger.operators.joins import Lookup
from skyledger.session import materialize

_ROW_KEY = ["segment", "number"]


def build_benchmark_ngrams(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Return distinct (``item_id``, ``phrase``) n-grams of ``window`` words. A shorter item yields a single n-gram."""
    ngram_size_sql = f"least(size(words), {window})"
    word_cols = [f"word{offset}" for offset in range(window)]
    slices_sql = ", ".join(
        f"slice(words, {offset + 1}, size(words) - {ngram_size_sql} + 1)"
        for offset in range(window)
    )
    return (
        benchmark.select(
            "item_id", word_array("text", WHITESPACE_AND_PUNCTUATION).alias("words")
        )
        .selectExpr(
            "item_id", f"inline(arrays_zip({slices_sql})) AS ({', '.join(word_cols)})"
        )
        .select("item_id", F.concat_ws(" ", *word_cols).alias("phrase"))
        .distinct()
    )


def find_contamination(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Report which words in each indexed row match an n-gram from a benchmark item (``item_id``, ``text``).

    ``window`` is the n-gram size, and ``slop`` allows up to that many intervening words in a match. Returns
    ``doc_id``, ``n_words``, ``n_hit`` (words inside any match), ``contaminated``, ``item_ids`` (sorted) and
    ``spans``: the matched words as disjoint, zero-based (``first``, ``last``) ranges.

    Null and empty texts have no words or n-grams, and long texts are not truncated. Items with a null id still match
    but are omitted from ``item_ids``, and duplicate items count once. Every document row gets a result, including
    duplicates and rows with a null id. Other columns are ignored. An empty benchmark matches nothing, and an empty
    corpus produces no rows.
    """
    ngrams = Lookup(
        build_benchmark_ngrams(benchmark, window),
        "phrase",
        extra_bytes="octet_length(phrase)",
    )
    matches = materialize(index.search(ngrams.table, slop))
    matched_items = (
        ngrams.attach(
            matches.select(*_ROW_KEY, "phrase").distinct(), ", ".join(_ROW_KEY), "inner"
        )
        .groupBy(*_ROW_KEY)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        index.documents.join(_merge_spans(matches), _ROW_KEY, "left")
        .join(matched_items, _ROW_KEY, "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "n_hit IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(spans, array()) AS spans",
        )
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*_ROW_KEY).orderBy("first", "last")
    prev_max_end = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("opens", F.col("first") > prev_max_end + 1)
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy(*_ROW_KEY, "span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy(*_ROW_KEY)
        .agg(
            F.expr("sum(last - first + 1) AS n_hit"),
            F.expr("sort_array(collect_list(struct(first, last))) AS spans"),
        )
    )
