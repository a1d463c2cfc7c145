"""Tests for secret scanning. All credentials are synthetic."""

import math
import random
import string

import pytest

from fieldsky.llm import queries
from fieldsky.llm.automata import infer_automaton
from fieldsky.llm.secret_scan import (
    fit_formats,
    extract_labelled_credentials,
    generate_synthetic_credentials,
    scan_secrets,
)
from tests.builders import table, values
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def tokens(seed, count, prefix, alphabet, length):
    rng = random.Random(seed)
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def collect_secret_spans(scanned_df):
    return [
        [span[:3] for span in spans]
        for spans in values(scanned_df, "secrets", by=["doc_id"])
    ]


@pytest.fixture(scope="module")
def public_formats(spark):
    return fit_formats(
        table(spark, "label string, value string", [{"label": "none"}]),
        generate_synthetic_credentials(),
    )


def test_state_merging_preserves_fixed_prefix_and_generalizes_random_suffix():
    automaton = infer_automaton(tokens(0, 400, "zq-", "0123456789abcdef", 30))
    assert len(automaton.states) <= 6
    for unseen_token in tokens(1, 20, "zq-", "0123456789abcdef", 30):
        assert automaton.log_likelihood(unseen_token) == pytest.approx(
            -30 * math.log(16), abs=7
        )
        assert (
            automaton.log_likelihood("qz" + unseen_token[2:])
            < automaton.log_likelihood(unseen_token) - 10
        )
        assert automaton.log_likelihood(unseen_token + "G") == -math.inf


def test_transition_probabilities_sum_to_one_per_state():
    for examples in [
        *generate_synthetic_credentials(60).values(),
        ["a"],
        ["", "aaaa", "a.b"],
    ]:
        for state in infer_automaton(examples).states:
            assert sum(
                math.exp(log_prob) for log_prob, _ in state.values()
            ) == pytest.approx(1)


def test_base_spans_match_brute_force(spark):
    rng = random.Random(3)
    fragments = [
        "PassWord",
        "token",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        "abc",
        "AKIA",
        "😀",
        " ",
        "\n",
    ]
    fragments += ["0123456789ab", "QWERTY12"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
        "token=token=abcdef",
    ]
    expected = list(map(brute_force.secret_spans, texts))
    assert {kind for spans in expected for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert (
        collect_secret_spans(
            scan_secrets(
                with_conflicting_columns(documents(spark, texts), "secrets", "found"),
                {},
            )
        )
        == expected
    )


def test_format_learned_from_labelled_credentials_detects_unlabelled_token(spark):
    *labelled_tokens, unlabelled_token = tokens(
        5, 81, "acme-", string.ascii_uppercase + string.digits, 22
    )
    docs_df = documents(
        spark,
        [
            f"😀 {unlabelled_token} left here",
            generate_text(0, 3_000),
            *(f'api_key = "{token}"' for token in labelled_tokens),
        ],
    )
    actual = collect_secret_spans(
        scan_secrets(docs_df, fit_formats(extract_labelled_credentials(docs_df)))
    )
    assert actual == [[("inferred", 2, 29)], [], *[[("assign", 0, 38)]] * 80]


def test_public_formats_detect_unseen_secrets_and_ignore_benign_tokens(
    spark, public_formats
):
    alphanumeric = string.ascii_letters + string.digits
    secret_tokens = [
        *tokens(7, 30, "ghp_", alphanumeric, 36),
        *tokens(8, 30, "", alphanumeric, 40),
    ]
    benign_tokens = [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBeanImpl2",
        "/usr/local/lib/python3/site-packages/numpy",
        "2024-01-15_station_report_final_v2",
        "550e8400-e29b-41d4-a716-446655440000",
        "12345678901234567890",
    ]
    docs_df = documents(
        spark, [f"see {token} here" for token in secret_tokens + benign_tokens]
    )
    actual = collect_secret_spans(scan_secrets(docs_df, public_formats))
    assert actual == [[("inferred", 4, 44)]] * len(secret_tokens) + [[]] * len(
        benign_tokens
    )


def test_empty_input_yields_no_formats_or_rows(spark):
    docs_df = documents(spark, [])
    assert (
        fit_formats(extract_labelled_credentials(docs_df)),
        scan_secrets(docs_df, {}).count(),
    ) == ({}, 0)


def test_query_reports_base_spans(spark, folder, corpus_texts):
    def build_expected_row(spans):
        counts = [
            sum(kind == target_kind for kind, _, _ in spans)
            for target_kind in ("assign", "access", "hex")
        ]
        return (
            *counts,
            brute_force.sha256(brute_force.listed(spans)),
            brute_force.listed(spans),
        )

    result_df = queries.secrets(spark, folder)
    assert values(result_df, *result_df.columns[1:], by=["doc_id"]) == [
        build_expected_row(brute_force.secret_spans(text)) for text in corpus_texts
    ]
