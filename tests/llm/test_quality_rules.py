"""Tests for quality rules: base counts against a pure-Python reference, and distances on synthetic low-quality text."""

import random
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from fieldsky.llm import queries
from fieldsky.llm.quality_rules import (
    apply_quality_rules,
    fit_language_profiles,
    jensen_shannon_distance,
)
from fieldsky.llm.sources import Corpus
from tests.builders import values
from tests.llm import brute_force
from tests.llm.corpora import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

BASE_RULE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
TRAINING_DOCS = [
    (n, generate_text(n, 200, language), language)
    for language in LANGUAGES
    for n in range(30)
]


@pytest.fixture(scope="module")
def references(spark):
    unusable_rows = [
        (None, None, "xa"),
        (1, "too few words", "rare"),
        (2, generate_text(2, 900), None),
    ]
    return fit_language_profiles(
        with_conflicting_columns(
            make_documents(spark, TRAINING_DOCS + unusable_rows), "feature", "n"
        ),
        common_words=6,
    )


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[3, 0], [0, 5], [1, 1]]), np.array([1.0, 0.0])
    )
    assert distances == approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_language_profiles_match_exact_word_frequencies(references):
    word_counts = Counter(
        word.strip(".,")
        for _, text, language in TRAINING_DOCS
        if language == "xb"
        for word in text.split()
    )
    assert tuple(references) == LANGUAGES
    assert dict(zip(references["xb"].common_words, references["xb"].word_shares)) == {
        word: approx(count / word_counts.total())
        for word, count in word_counts.most_common(6)
    }


def test_base_rules_match_brute_force_and_determine_result_without_profiles(spark):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "é😀",
        "#<",
        " ",
        " ",
        "\n",
        "\r\n",
        " ",
        "a b a b a ",
    ]
    boundary_texts = [
        f"a b c d e {' '.join(map(str, range(n_filler_words)))} a b c d e"
        for n_filler_words in (39, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *("".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(400)),
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(documents(spark, texts), *BASE_RULE_COLUMNS, "kept"),
        {},
    )
    expected = [
        (*metrics, not metrics[-1], None)
        for metrics in map(brute_force.base_quality, texts)
    ]
    assert (
        values(result_df, *BASE_RULE_COLUMNS, "kept", "char_distance", by=["doc_id"])
        == expected
    )


def test_clean_text_of_any_length_matches_its_language_and_is_kept(spark, references):
    cases = [
        (language, n_words)
        for language in LANGUAGES
        for n_words in (20, 40, 300, 5_000)
    ]
    docs_df = documents(
        spark, [generate_text(99, n_words, language) for language, n_words in cases]
    )
    result_df = apply_quality_rules(docs_df, references)
    assert values(result_df, "reference_lang", "kept", by=["doc_id"]) == [
        (language, True) for language, _ in cases
    ]


def test_char_or_word_distance_rejects_low_quality_text_unless_too_short(
    spark, references
):
    words = generate_text(98, 600).split()
    low_quality_texts = [
        " ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(word for word in words if len(word) > 4),
    ]
    result_df = apply_quality_rules(
        documents(spark, [*low_quality_texts, "A B C D E F G H I J", *EDGE_CASE_TEXTS]),
        references,
    )
    rows = values(
        result_df,
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
        by=["doc_id"],
    )
    assert [row[:2] for row in rows[:3]] == [(False, False)] * 3
    assert rows[3:5] == [(False, True, None, None), (True, False, None, None)]


def test_empty_input_yields_no_profiles_and_too_many_languages_raises(
    spark, references
):
    empty_df = documents(spark, [])
    assert (
        fit_language_profiles(empty_df),
        apply_quality_rules(empty_df, references).count(),
    ) == ({}, 0)
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_profiles(make_documents(spark, TRAINING_DOCS), max_languages=2)


def test_query_agrees_with_unseen_quality_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labelled_pdf = (
        queries.quality_rules(spark, data_dir)
        .join(Corpus(spark, data_dir).labels(), "doc_id")
        .toArrow()
        .to_pandas()
    )
    keep_rate = (
        labelled_pdf[~labelled_pdf["base_failed"]].groupby("quality")["kept"].mean()
    )
    assert (
        keep_rate[1] > 0.99
        and keep_rate[0] < 0.15
        and not labelled_pdf[labelled_pdf["base_failed"]]["kept"].any()
    )
