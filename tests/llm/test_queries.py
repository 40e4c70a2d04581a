"""Tests that run the operators on the sample tables with production parameters."""

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries, statements
from tests.comparing import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP),
        (queries.deduplicated_lines, statements.DEDUPLICATED_LINES),
    ],
    ids=["benchmark_overlap", "deduplicated_lines"],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(statement)
        result_df = query(spark, str(sample))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_every_source_is_within_one_block_of_target(spark, sample):
    mix = queries.source_mix(spark, str(sample)).toPandas()
    source_totals = mix.groupby("source").agg({"taken": "sum", "target": "first"})
    assert (source_totals.taken - source_totals.target).abs().max() <= 32 and (
        mix.taken <= 3 * mix["size"]
    ).all()
    assert (
        source_totals.target.sum() == pytest.approx(mix["size"].sum())
        and mix.doc_id.is_unique
    )


def test_identifies_languages_of_held_out_documents(spark, sample):
    documents_df = spark.read.parquet(f"{sample}/documents.parquet")
    predictions_df = queries.document_languages(spark, str(sample)).join(
        documents_df, "doc_id"
    )
    accuracy, rejection_rate = (
        predictions_df.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "avg(int(rejected))")
        .first()
    )
    assert accuracy > 0.97 and rejection_rate < 0.03


def test_high_quality_documents_score_higher_per_character(spark, sample):
    scores_df = queries.document_scores(spark, str(sample))
    for table_name in ("documents", "labels"):
        scores_df = scores_df.join(
            spark.read.parquet(f"{sample}/{table_name}.parquet"), "doc_id"
        )
    mean_by_quality = dict(
        scores_df.selectExpr("quality", "score / n_chars AS mean")
        .groupBy("quality")
        .avg("mean")
        .collect()
    )
    assert mean_by_quality[0] < mean_by_quality[1] < 0


def test_extracted_text_matches_article_element(spark, sample):
    blocks_expr = (
        "split(regexp_extract(html, '(?s)<article>(.*)</article>'), '</?(h1|p|b|br)>')"
    )
    text_expr = rf"array_join(array_remove(transform({blocks_expr}, b -> trim(regexp_replace(b, r'\s+', ' '))), ''), '\n')"
    decoded_expr = f"""replace(replace({text_expr}, '&quot;', '"'), '&amp;', '&')"""
    expected_df = spark.read.parquet(f"{sample}/pages.parquet").selectExpr(
        "page_id", "url", decoded_expr, f"length({decoded_expr})"
    )
    assert_same_rows(queries.page_texts(spark, str(sample)), expected_df)


def test_nearest_neighbour_recall_on_sample_vectors(spark, sample):
    vectors = np.array(
        pq.read_table(f"{sample}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    scores = vectors @ vectors.T - np.diag(np.full(len(vectors), np.inf))
    expected_pairs = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 20)
        for vec_id in np.argsort(-scores[query_id])[:20]
    }
    actual_pairs = set(
        collect_rows(
            queries.embedding_neighbours(spark, str(sample)).select(
                "query_id", "vec_id"
            )
        )
    )
    assert len(actual_pairs) == len(expected_pairs) and len(
        actual_pairs & expected_pairs
    ) >= 0.95 * len(expected_pairs)
