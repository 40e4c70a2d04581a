"""Tests for language identification, using held-out accuracy on synthetic languages."""

import random

import pytest

from skyledger.llm.language import identify_languages, train_dictionaries
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_words, texts, with_conflicting_columns

SYLLABLES = {
    "aa": "ka lo mi nu pe ri",
    "bb": "sch ung ei ch ö ter",
    "cc": "жа ло ни ст ва ю",
}
LABELLED_SCHEMA = "lang string, text string"


def generate_sentence(rng: random.Random, lang: str, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [
        (lang, generate_sentence(rng, lang, 80))
        for lang in rng.choices(list(SYLLABLES), [6, 1, 1], k=400)
    ]
    return spark.createDataFrame(
        [*rows, (None, "unlabelled"), ("dd", None), ("ee", "123 !")], LABELLED_SCHEMA
    )


@pytest.fixture(scope="module")
def dictionaries(labelled) -> dict[str, bytes]:
    return train_dictionaries(
        with_conflicting_columns(labelled, "draw"),
        sample_texts=30,
        dictionary_bytes=8192,
    )


def test_identifies_held_out_texts_of_any_length(spark, dictionaries):
    rng = random.Random(2)
    rows = [
        (lang, generate_sentence(rng, lang, n_words))
        for lang in SYLLABLES
        for n_words in [*range(15, 40), 50_000]
    ]
    rows.append(
        (
            "bb",
            generate_sentence(rng, "aa", 2_000)
            + " "
            + generate_sentence(rng, "bb", 20_000),
        )
    )
    rows.append(("cc", generate_sentence(rng, "cc", 40).upper().replace(" ", "!!1 ")))
    predictions = (
        identify_languages(spark.createDataFrame(rows, LABELLED_SCHEMA), dictionaries)
        .drop("text")
        .collect()
    )
    assert all(
        row.lang_pred == row.lang and 0 < row.score < 1 and not row.rejected
        for row in predictions
    )


def test_training_sample_is_bounded_and_ignores_duplicates_and_partitioning(
    as_if_large, labelled, dictionaries
):
    assert {
        lang: len(content) for lang, content in dictionaries.items()
    } == dict.fromkeys(SYLLABLES, 8192)
    assert next(iter(dictionaries)) == "aa"
    assert (
        train_dictionaries(labelled.union(labelled).repartition(5), 30, 8192)
        == dictionaries
    )
    with pytest.raises(ValueError, match="Too many languages"):
        train_dictionaries(labelled, dictionary_bytes=2**25)


def test_rejects_texts_without_letters_or_in_unknown_languages(spark, dictionaries):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 15"),
        *[(None, "ξένη γλώσσα που κανείς δεν έμαθε")] * 2,
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(texts(spark, rows), "score", "verdict"), dictionaries
    )
    assert all(
        row.rejected and row.score < 0.02 and row.verdict == "extra"
        for row in predictions_df.collect()
    )
    assert_same_rows(
        predictions_df.where("lang_pred = 'und'").select("doc_id"), [(1,), (2,), (3,)]
    )


@pytest.mark.parametrize(
    ("languages", "expected"),
    [
        ([], ("und", 0.0, True)),
        (["y"], ("y", 1.0, False)),
        (["y", "x"], ("y", 0.0, True)),
    ],
)
def test_handles_zero_one_or_tied_candidate_languages(
    spark, dictionaries, languages, expected
):
    predictions_df = identify_languages(
        texts(spark, [(1, "kalo mi")]), dict.fromkeys(languages, dictionaries["aa"])
    )
    assert_same_rows(predictions_df.drop("doc_id", "text"), [expected])


def test_downstream_filter_does_not_evaluate_udf_twice(labelled, dictionaries, capsys):
    identify_languages(labelled, dictionaries).where("NOT rejected").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_and_tiny_tables(spark, labelled, dictionaries):
    assert train_dictionaries(labelled.limit(0)) == {}
    assert identify_languages(texts(spark, []), dictionaries).collect() == []
    tiny_df = spark.createDataFrame([("aa", "k"), ("bb", "s")], LABELLED_SCHEMA)
    assert (
        identify_languages(tiny_df, train_dictionaries(tiny_df))
        .where("lang_pred = 'aa'")
        .count()
        == 2
    )
