"""Tests for the corpus pipeline on synthetic documents with injected data quality issues."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_words, with_conflicting_columns

(
    FOREIGN,
    BLANK,
    NULL,
    EXACT_COPY,
    SHARED_LINES,
    NEAR_COPY,
    LEAK,
    LONG,
    UNLABELLED,
    REPEATED,
) = range(100, 110)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    rng = random.Random(1)

    def generate_text(n_lines: int, syllables: str = "ka lo mi nu pe ri") -> str:
        return "\n".join(
            " ".join(generate_words(rng, 60, syllables)) for _ in range(n_lines)
        )

    clean_texts = {doc_id: generate_text(4) for doc_id in range(30)}
    benchmark_text = generate_text(1)
    injected_texts = {
        FOREIGN: "12 34 !!",
        BLANK: "",
        NULL: None,
        EXACT_COPY: clean_texts[0],
        SHARED_LINES: f"{clean_texts[1]}\n{generate_text(1)}",
        NEAR_COPY: clean_texts[2].replace("\n", " lo\n"),
        LEAK: f"{generate_text(2)} {benchmark_text[:120].upper()}",
        LONG: generate_text(500),
        REPEATED: generate_text(2),
        None: generate_text(2),
    }
    rows = [
        (doc_id, text, "aa", rng.choice("xyz"))
        for doc_id, text in (clean_texts | injected_texts).items()
    ]
    rows += [
        (doc_id, generate_text(4, "sch ung ei ch ö ter"), "bb", "x")
        for doc_id in range(30, 60)
    ]
    rows += [
        (UNLABELLED, generate_text(2), None, None),
        *(row for row in rows if row[0] == REPEATED),
    ]
    documents_df = spark.createDataFrame(
        [(*row, row[1] and len(row[1]) or None) for row in rows], DOCUMENT_SCHEMA
    )
    input_dir = tmp_path_factory.mktemp("corpus")
    conflicting_columns = [
        "score",
        "rejected",
        "removed",
        "n_removed",
        "kept",
        "id",
        "size",
        "target",
        "shard",
    ]
    with_conflicting_columns(documents_df, *conflicting_columns).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_drops_or_modifies_only_expected_documents(spark, tables, tmp_path):
    mixed_rows = corpus_pipeline.run(spark, tables, str(tmp_path)).collect()
    input_df = spark.read.parquet(f"{tables}/documents.parquet")
    dropped_ids_by_stage = [
        [FOREIGN, BLANK, NULL],
        [EXACT_COPY],
        [NEAR_COPY, REPEATED],
        [LEAK],
    ]
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage
    ):
        output_df = spark.read.parquet(f"{tmp_path}/{stage_name}")
        assert output_df.schema == input_df.schema
        assert (
            sorted(
                row.doc_id
                for row in input_df.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            )
            == dropped_ids
        )
        modified_ids = {"language_id": [UNLABELLED], "line_dedup": [SHARED_LINES]}.get(
            stage_name, []
        )
        assert [
            row.doc_id for row in output_df.subtract(input_df).collect()
        ] == modified_ids
        input_df = output_df

    docs_by_id = {row.doc_id: row for row in input_df.collect()}
    assert docs_by_id[UNLABELLED].lang == "aa" and docs_by_id[
        SHARED_LINES
    ].n_chars == len(docs_by_id[SHARED_LINES].text.split("\n")[0])
    assert all(
        chunk.text in docs_by_id[chunk.doc_id].text
        and chunk.n_words == len(chunk.text.split())
        for chunk in mixed_rows
    )
    assert (
        abs(
            sum(chunk.n_words for chunk in mixed_rows)
            - sum(len(row.text.split()) for row in docs_by_id.values())
        )
        <= 64
    )
    assert {chunk.epoch for chunk in mixed_rows if chunk.source is None} == {
        0,
        1,
        2,
    } and mixed_rows[0].size == "extra"


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_empty_input_and_null_rows(spark, tables, stage):
    assert (
        stage(spark, spark.createDataFrame([], DOCUMENT_SCHEMA), tables).collect() == []
    )
    null_rows = [(None,) * 5, (None,) * 5, (1, "", None, None, None)]
    drops_empty_docs = stage in (
        corpus_pipeline.keep_identified_languages,
        corpus_pipeline.mix_to_weights,
    )
    assert len(
        stage(
            spark, spark.createDataFrame(null_rows, DOCUMENT_SCHEMA), tables
        ).collect()
    ) == (0 if drops_empty_docs else 3)
