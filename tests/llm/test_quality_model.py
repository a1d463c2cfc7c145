"""Tests for the ordinal quality model, using synthetic grades and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from fieldsky.llm import queries
from fieldsky.llm.quality_model import OrdinalModel, fit_quality_model, grade_quality
from fieldsky.llm.sources import Corpus
from tests.builders import table, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

GRADES = (1, 2, 4, 5)
RESULT_COLUMNS = ("expected_grade", "tail_probability", "kept")


def graded_text(seed):
    """Generate text for grade ``GRADES[seed % 4]``. Lower grades contain more spam."""
    rng = random.Random(seed)
    spam_ratio = (0.5, 0.25, 0.08, 0.0)[seed % 4]
    return " ".join(
        "BUY$$$" if rng.random() < spam_ratio else word
        for word in generate_text(seed, 150).split()
    )


def make_ratings(spark, rows):
    return table(
        spark,
        "doc_id bigint, grade int",
        ({"doc_id": doc_id, "grade": grade} for doc_id, grade in rows),
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, GRADES[n % 4]) for n in range(600)]
    docs_df = with_conflicting_columns(
        documents(spark, map(graded_text, range(600))), "grade", "features", "values"
    )
    return fit_quality_model(
        docs_df,
        make_ratings(spark, [*rows, *rows[:9], (None, 9), (3, None), (7_000, 9)]),
    )


def test_model_has_ordered_thresholds_and_predicts_grades_of_unseen_texts(model):
    assert tuple(model.grades) == GRADES and (np.diff(model.thresholds) > 0).all()
    probabilities = model.probabilities(pa.array(map(graded_text, range(1_000, 1_200))))
    assert (probabilities >= 0).all() and probabilities.sum(axis=1) == approx(1)
    assert (probabilities.argmax(axis=1) == np.arange(200) % 4).mean() > 0.9


def test_scores_are_derived_from_thresholds_and_cutoff_is_inclusive(spark):
    model = OrdinalModel(np.array([1, 2, 5]), np.array([0.0, np.log(3)]), np.zeros(16))
    assert values(
        grade_quality(documents(spark, [None]), model, min_grade=2), *RESULT_COLUMNS
    ) == [(approx(2.25), 0.5, True)]


def test_edge_case_texts_score_within_grade_range(spark, model):
    graded_df = grade_quality(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), *RESULT_COLUMNS),
        model,
        min_grade=4,
    )
    rows = values(graded_df, *RESULT_COLUMNS, by=["doc_id"])
    assert rows[0] == rows[1] == rows[2] and rows[4] == rows[5]
    assert all(
        1 <= grade <= 5 + 1e-9 and is_kept == (tail_probability >= 0.5)
        for grade, tail_probability, is_kept in rows
    )


def test_untrained_model_keeps_all_rows_and_max_examples_caps_sample(spark):
    docs_df = documents(spark, ["a", None, "c"])
    untrained_model = fit_quality_model(documents(spark, []), make_ratings(spark, []))
    assert (
        values(grade_quality(docs_df, untrained_model, 1), *RESULT_COLUMNS)
        == [(None, None, True)] * 3
    )
    assert grade_quality(documents(spark, []), untrained_model, 1).count() == 0
    single_example_model = fit_quality_model(
        docs_df, make_ratings(spark, [(0, 1), (1, 2), (2, 3)]), max_examples=1
    )
    assert (
        values(grade_quality(docs_df, single_example_model, 1), *RESULT_COLUMNS)
        == [(single_example_model.grades.item(), 1.0, True)] * 3
    )


def test_query_rejects_only_low_quality_and_toxic_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labelled_df = (
        queries.quality_grades(spark, data_dir)
        .where("held_out")
        .join(Corpus(spark, data_dir).labels(), "doc_id")
    )
    keep_rate = (
        labelled_df.toArrow().to_pandas().groupby(["quality", "toxic"])["kept"].mean()
    )
    assert keep_rate[1, 0] > 0.98 and keep_rate[0, 0] < 0.03 and keep_rate[1, 1] < 0.15
