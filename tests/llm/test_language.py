"""Tests for language identification on synthetic languages and held-out documents."""

import pytest
from pyspark.sql import functions as F

from fieldsky.llm import queries
from fieldsky.llm.language import fit_dictionaries, identify_language
from fieldsky.llm.sources import Corpus
from tests.builders import values
from tests.llm.corpora import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("lang_pred", "margin", "rejected")


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (n, generate_text(n, 60, language), language)
        for language in LANGUAGES
        for n in range(60)
    ]
    invalid_rows = [
        (None, None, "null text"),
        (1, "12 34", "no letter"),
        (2, generate_text(2), None),
    ]
    return fit_dictionaries(
        with_conflicting_columns(
            make_documents(spark, [*rows, *rows, *invalid_rows]), "label", "value"
        )
    )


def predict_languages(spark, texts, dictionaries):
    docs_df = with_conflicting_columns(documents(spark, texts), *RESULT_COLUMNS)
    return values(
        identify_language(docs_df, dictionaries), *RESULT_COLUMNS, by=["doc_id"]
    )


def test_fit_uses_only_labelled_texts_with_letters(dictionaries):
    assert tuple(dictionaries) == LANGUAGES


def test_identifies_unseen_texts_regardless_of_length_and_case(spark, dictionaries):
    cases = [
        (language, n_words) for language in LANGUAGES for n_words in (15, 200, 40_000)
    ]
    predictions = predict_languages(
        spark,
        [generate_text(900, n_words, language).upper() for language, n_words in cases],
        dictionaries,
    )
    assert [(language, rejected) for language, _, rejected in predictions] == [
        (language, False) for language, _ in cases
    ]


def test_prediction_uses_full_text_not_prefix(spark, dictionaries):
    assert (
        predict_languages(
            spark,
            [generate_text(901, 2_000, "xa") + generate_text(902, 9_000, "xb")],
            dictionaries,
        )[0][0]
        == "xb"
    )


def test_texts_without_letters_are_undetermined_and_unknown_languages_are_rejected(
    spark, dictionaries
):
    *edge_case_preds, unknown_pred = predict_languages(
        spark,
        [*EDGE_CASE_TEXTS, "これは どの じしょ にも ない ことば です"],
        dictionaries,
    )
    assert [edge_case_preds[n] for n in (0, 1, 2, 9)] == [("und", 0.0, True)] * 4
    assert edge_case_preds[4] == edge_case_preds[5] and all(
        0 <= margin <= 1 for _, margin, _ in edge_case_preds
    )
    assert unknown_pred[0] in LANGUAGES and unknown_pred[2]


def test_handles_ties_single_language_and_empty_inputs(spark, dictionaries):
    texts = [generate_text(903)]
    dictionary = dictionaries["xa"]
    assert predict_languages(spark, texts, {"b": dictionary, "a": dictionary}) == [
        ("a", 0.0, True)
    ]
    assert predict_languages(spark, texts, {"a": dictionary})[0][::2] == ("a", False)
    assert predict_languages(spark, texts, fit_dictionaries(documents(spark, []))) == [
        ("und", 0.0, True)
    ]
    assert predict_languages(spark, [], dictionaries) == []


def test_identifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    docs_df = Corpus(spark, str(data_root / "sf0.01")).documents()
    masked_lang = F.when(F.expr("crc32(string(doc_id)) % 3 = 1"), "leaked").otherwise(
        F.col("lang")
    )
    docs_df.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    held_out = (
        queries.language_id(spark, str(tmp_path))
        .filter("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(held_out) > 300
    assert sum(row.lang_pred == row.lang for row in held_out) > 0.97 * len(held_out)
    assert sum(row.rejected for row in held_out) < 0.02 * len(held_out)
