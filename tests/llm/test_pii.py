"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest
from pytest import approx

from fieldsky.llm import queries
from fieldsky.llm.pii import find_pii, fit_pii_model
from fieldsky.llm.weak_supervision import fit_label_model, fit_soft_logistic
from tests.builders import values
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

EXTRA_PII_CASES = {
    "😀 Please call (603) 555-0191 today.": [("local_phone", "(603) 555-0191")],
    "SSN: 123-45-6789.": [("national_id", "123-45-6789")],
    "Dear Maria Exemplo, hello": [("name", "Maria Exemplo")],
    "seen by Dr. Quillon Vantwerp today": [("name", "Quillon Vantwerp")],
    "write to ana [at] example [dot] org now": [
        ("spelled_email", "ana [at] example [dot] org")
    ],
    "who lives at 12 Invented Street, upstairs": [("address", "12 Invented Street")],
    "paid by amex card 3782 822463 10005.": [("card", "3782 822463 10005")],
    "order 1234 5678 9012 3456 of 2024 went to New York": [],
    "version 300.1.2.3 and serial 900-45-6789": [],
    "the card game has 52 cards": [],
    generate_text(1, 2_000): [],
}


@pytest.fixture(scope="module")
def scanned(spark):
    """Return (text, PII spans) pairs, using a model fitted on the same texts."""
    rng = random.Random(0)
    fragments = [
        "a@b.co",
        "@",
        ".",
        "-",
        " ",
        "+",
        "x",
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        "(",
        ")",
        "😀",
        "\n",
    ]
    fragments += ["4111111111111111", "4111 1111-1111 1111", "+49 30 1234567"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EXTRA_PII_CASES,
        *("".join(rng.choices(fragments, k=14)) for _ in range(400)),
        "é 10.0.0.1 " * 3_000,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "pii", "kind", "votes", "count"
    )
    return list(
        zip(
            texts,
            values(find_pii(docs_df, fit_pii_model(docs_df)), "pii", by=["doc_id"]),
            strict=True,
        )
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.92, 0.6, 0.8, 0.7])
    true_labels = np.where(rng.random(40_000) < 0.3, 1, -1)[:, None]
    votes = np.where(
        rng.random((40_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((40_000, 4)) < 0.8)
    model = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), np.full(4, 0.75)
    )
    assert (model.prevalence, model.accuracies) == (
        approx(0.3, abs=0.02),
        approx(accuracies, abs=0.02),
    )
    is_correct = (model.posterior(votes) > 0.5) == (true_labels[:, 0] > 0)
    assert (
        is_correct.mean()
        > ((votes.sum(axis=1) > 0) == (true_labels[:, 0] > 0)).mean() + 0.03
    )


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.random.default_rng(1).normal(size=(300, 3))
    weights = np.array([2.0, -1.0, 0.5])
    targets = 1 / (1 + np.exp(-features @ weights))
    assert fit_soft_logistic(
        features, targets, np.full(300, 1e6), np.zeros(3)
    ) == approx(weights, abs=1e-3)


def test_base_spans_match_brute_force(scanned):
    assert {span.kind for _, spans in scanned for span in spans if span.base} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    for text, spans in scanned:
        assert [span[:3] for span in spans if span.base] == brute_force.find_pii_spans(
            text
        )


def test_weak_supervision_detects_extra_pii_without_false_positives(scanned):
    spans_by_text = {
        text: [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in scanned
    }
    assert {text: spans_by_text[text] for text in EXTRA_PII_CASES} == EXTRA_PII_CASES


def test_empty_input_keeps_prior_accuracies(spark):
    model = fit_pii_model(documents(spark, []))
    assert model["email"].labelers.accuracies == approx([0.9, 0.75, 0.75, 0.9])
    assert find_pii(documents(spark, []), model).count() == 0


def test_query_reports_base_spans_without_python_udfs_or_shuffle(
    spark, folder, corpus_texts, capsys
):
    def build_expected_row(spans):
        counts = [
            sum(kind == target_kind for kind, _, _ in spans)
            for target_kind in ("email", "ip", "card", "phone")
        ]
        return (*counts, brute_force.sha256(brute_force.listed(spans)))

    result_df = queries.personal_data(spark, folder)
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)
    assert values(result_df, *result_df.columns[1:6], by=["doc_id"]) == [
        build_expected_row(brute_force.find_pii_spans(text)) for text in corpus_texts
    ]
