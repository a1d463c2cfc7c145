"""Tests for license detection against a brute-force comparison of every passage with every template."""

import random
import re
from itertools import pairwise

import pytest
from pytest import approx

from fieldsky.llm import queries
from fieldsky.llm.license_templates import TEMPLATES, LicenseTemplate
from fieldsky.llm.licenses import scan_licenses
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def bigrams(text):
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


def brute_force_best_matches(texts, min_percent):
    template_bigrams = [
        ((template.license, template.also_part_of), bigrams(template.text))
        for template in TEMPLATES
    ]
    for text in (text or "" for text in texts):
        split_patterns = (r"\n[^\w\n]*\n", r"\n", r"[.!?]\s|\n", r"[.!?]\s")
        passages = map(
            bigrams,
            {
                text,
                *(
                    part
                    for pattern in split_patterns
                    for part in re.split(pattern, text)
                ),
            },
        )
        candidates = [
            min(
                (-2 * len(passage & reference) / (len(passage) + len(reference)), key)
                for key, reference in template_bigrams
            )
            for passage in passages
        ]
        matches = sorted(
            (neg_dice, *key)
            for neg_dice, key in candidates
            if -neg_dice >= min_percent / 100
        )
        best_scores = {}
        matched_licenses = {name for _, name, _ in matches}
        for neg_dice, name, also_part_of in matches:
            if matched_licenses.isdisjoint(also_part_of):
                best_scores.setdefault(name, approx(-neg_dice))
        yield list(best_scores.items())


@pytest.mark.parametrize("percent", [45, 75])
def test_pruning_preserves_all_matches(spark, percent):
    rng = random.Random(percent)

    def make_noisy_template():
        """Return a random template's text with some words dropped or replaced."""
        words = rng.choice(TEMPLATES).text.split()
        return " ".join(
            rng.choices([word, "", "other"], [12, 1, 1])[0] for word in words
        )

    separators = ["\n", ". ", "\n\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            rng.choice(separators).join(
                [make_noisy_template(), generate_text(n, 20), make_noisy_template()]
            )
            for n in range(150)
        ),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(
            documents(spark, texts), "licenses", "license", "dice"
        ),
        min_percent=percent,
    )
    actual = [
        list(map(tuple, matches))
        for matches in values(result_df, "licenses", by=["doc_id"])
    ]
    assert sum(map(len, actual)) > 100
    assert actual == list(brute_force_best_matches(texts, percent))


def test_detects_wrapped_comment_after_long_text_and_ignores_mentions(spark):
    header = "# Copyright 2020 Nobody\n#\n# LICENCED under the Apache\n# Licence, Version 2.0\n#\nimport os"
    texts = [
        f"{generate_text(1, 20_000)}\n\n{header}",
        "we talked about the MIT License and about much else that day",
        None,
    ]
    result_df = scan_licenses(documents(spark, texts))
    assert values(result_df, "license", "dice", by=["doc_id"]) == [
        ("Apache-2.0", 1.0),
        (None, None),
        (None, None),
    ]


def test_suppresses_licenses_contained_in_another_matched_license(spark):
    two_clauses = (
        "Copyright 2020 Nobody. All rights reserved.\n\nRedistribution and use in source and binary forms, with or "
        "without\nmodification, are permitted provided that the following conditions are met:\n\n"
    )
    third_clause = (
        "3. Neither the name of Nobody nor the names of its contributors may be used to endorse\nor promote "
        "products derived from this software without specific prior written permission."
    )
    result_df = scan_licenses(
        documents(
            spark, [two_clauses, two_clauses + third_clause, "All rights reserved."]
        )
    )
    detected_licenses = [
        [match.license for match in matches]
        for matches in values(result_df, "licenses", by=["doc_id"])
    ]
    assert detected_licenses == [
        ["BSD-2-Clause"],
        ["BSD-3-Clause"],
        ["LicenseRef-All-Rights-Reserved"],
    ]


def test_custom_templates_break_ties_by_name_and_threshold_is_inclusive(spark):
    templates = [
        LicenseTemplate("B", "a b c d e"),
        LicenseTemplate("A", "a b c d e"),
        LicenseTemplate("wordless", "!"),
    ]
    result_df = scan_licenses(documents(spark, ["a b c d x", "a b c x y"]), templates)
    assert values(result_df, "license", "dice", by=["doc_id"]) == [
        ("A", 0.75),
        (None, None),
    ]


def test_matches_max_size_and_long_repetitive_passages(spark):
    texts = ["a b c d x y", "a b c d x y z", "a " * 5_000 + "b c d"]
    result_df = scan_licenses(
        documents(spark, texts), [LicenseTemplate("A", "a b c d")]
    )
    assert values(result_df, "dice", by=["doc_id"]) == [0.75, None, approx(6 / 7)]


def test_handles_empty_templates_or_documents(spark):
    assert values(
        scan_licenses(documents(spark, ["All rights reserved."]), []), "licenses"
    ) == [[]]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_query_detects_licenses_without_python_udfs_or_shuffle(
    spark, folder, corpus_texts, capsys
):
    result_df = queries.licenses(spark, folder)
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)
    expected = [
        ",".join(name for name, _ in matches)
        for matches in brute_force_best_matches(corpus_texts, 75)
    ]
    assert any(expected) and values(result_df, "licenses", by=["doc_id"]) == expected
