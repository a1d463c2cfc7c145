"""Licence detection using the Dice coefficient over word bigrams, with built-in Spark functions only."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fieldsky.llm.expressions import let, whole_text, with_struct_fields
from fieldsky.llm.license_templates import TEMPLATES, LicenseTemplate

MAX_TEMPLATE_CHARS = 4_000_000

# A licence statement may be the whole text, a paragraph, a line, or a sentence within a line or across lines.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"[.!?]\s|\n", r"[.!?]\s")
_MAX_CHARS_PER_WORD = 16
_RAW_TEMPLATES_TYPE = (
    "array<struct<license: string, also_part_of: array<string>, text: string>>"
)
_COMPILED_TEMPLATES_TYPE = "array<struct<license: string, also_part_of: array<string>, bigrams: array<string>>>"


def _normalise_text(text: Column) -> Column:
    """Lowercase the text and normalise the spelling "licence" to "license"."""
    return F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))


def _tokenize(text: Column) -> Column:
    """Split the text into words, dropping punctuation and comment markers."""
    return F.array_remove(F.split(text, r"[^\p{L}\p{N}]+"), "")


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.array_distinct(
        F.transform(
            next_words, lambda word, index: F.concat_ws(" ", words[index], word)
        )
    )


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON in a single call rather than one call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _compile_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[Row]:
    """Compute each template's bigrams with the same Spark expressions that are applied to the documents."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Every task holds the templates, so they may have {MAX_TEMPLATE_CHARS} characters at most"
        )
    templates_col = _nested_literal(
        [template._asdict() for template in templates], _RAW_TEMPLATES_TYPE
    )
    templates_df = spark.range(1, numPartitions=1).select(F.inline(templates_col))
    bigrams = let(_tokenize(_normalise_text(F.col("text"))), _bigrams)
    compiled = templates_df.select(
        "license", "also_part_of", bigrams.alias("bigrams")
    ).collect()
    return [template for template in compiled if template.bigrams]


def _select_anchor_words(templates: Sequence[Row], min_percent: int) -> list[str]:
    """Select prefilter words: a passage with none of them shares too few bigrams with any template to match."""
    anchors: set[str] = set()
    for template in templates:
        pairs = [bigram.split() for bigram in template.bigrams]
        min_overlap = min_percent * len(pairs) / (200 - min_percent)
        while (
            len(pairs := [pair for pair in pairs if anchors.isdisjoint(pair)])
            >= min_overlap
        ):
            anchors.add(max((word for pair in pairs for word in pair), key=len))
    return sorted(anchors)


def _candidate_passages(text: Column, anchors: Column, max_bigrams: int) -> Column:
    """Return distinct passages that contain one of the text's anchor words and are not clearly too long to match."""

    def within_size_limit(passage: Column) -> Column:
        # Each distinct word in the prefix starts a distinct bigram, except the last, which may be truncated.
        prefix_words = _tokenize(
            F.left(passage, F.lit(_MAX_CHARS_PER_WORD * max_bigrams))
        )
        return F.size(F.array_distinct(prefix_words)) - 1 <= max_bigrams

    def select_passages(found_anchors: Column) -> Column:
        passages = F.concat(
            F.array(text), *[F.split(text, pattern) for pattern in _PASSAGE_DELIMITERS]
        )
        anchored = F.filter(
            passages,
            lambda passage: F.exists(
                found_anchors, lambda anchor: passage.contains(anchor)
            ),
        )
        return F.when(
            F.size(found_anchors) > 0,
            F.filter(F.array_distinct(anchored), within_size_limit),
        ).otherwise(F.array())

    return let(F.array_intersect(_tokenize(text), anchors), select_passages)


def _best_match(bigrams: Column, templates: Column, min_percent: int) -> Column:
    """Return the most similar template as ``(minus_dice, license, also_part_of)``, or null if below the threshold."""

    def passes_size_filter(template: Column) -> Column:
        passage_size = F.size(bigrams)
        template_size = F.size(template.bigrams)
        return 200 * F.least(passage_size, template_size).cast(
            "long"
        ) >= min_percent * (passage_size + template_size).cast("long")

    def score_template(template: Column) -> Column:
        dice = (
            2
            * F.size(F.array_intersect(bigrams, template.bigrams))
            / (F.size(bigrams) + F.size(template.bigrams))
        )
        license_fields = [
            template[field].alias(field) for field in ("license", "also_part_of")
        ]
        return F.struct((-dice).alias("minus_dice"), *license_fields)

    best_match = F.array_min(
        F.transform(F.filter(templates, passes_size_filter), score_template)
    )
    return let(
        best_match, lambda match: F.when(-match.minus_dice >= min_percent / 100, match)
    )


def _drop_superseded_matches(matches: Column) -> Column:
    return F.filter(
        matches, lambda match: ~F.arrays_overlap(match.also_part_of, matches.license)
    )


def _best_match_per_license(matches: Column) -> Column:
    def get_top_match(license_id: Column) -> Column:
        dice = -F.filter(matches, lambda match: match.license == license_id)[
            0
        ].minus_dice
        return F.struct(license_id.alias("license"), dice.alias("dice"))

    return F.transform(F.array_distinct(matches.license), get_top_match)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_percent: int = 75,
) -> DataFrame:
    """Add ``licenses``, an array of ``(license, dice)`` matches, and the top match as ``license`` and ``dice``.

    The whole text and each paragraph, line and sentence are scored against the templates with the Dice coefficient
    (twice the shared bigrams divided by the total bigrams of both). A passage matches its most similar template if
    the score reaches ``min_percent``, unless that template is part of another licence detected in the same text.
    Licences are sorted by descending score, then by name.

    Two lossless prefilters prune nearly all comparisons. A template or passage is skipped if its size alone puts
    the threshold out of reach, and a text or passage is skipped if it contains no anchor word.

    Null, empty and unmatched texts get an empty ``licenses`` array and null ``license`` and ``dice``. Duplicate
    rows, extra columns and empty DataFrames follow the package conventions.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("The threshold must be above 0 and at most 100 percent")
    compiled = _compile_templates(docs.sparkSession, templates)
    templates_col = _nested_literal(
        [template.asDict() for template in compiled], _COMPILED_TEMPLATES_TYPE
    )
    anchors = _nested_literal(
        _select_anchor_words(compiled, min_percent), "array<string>"
    )
    max_bigrams = (
        max((len(template.bigrams) for template in compiled), default=0)
        * (200 - min_percent)
        // min_percent
    )

    def match_passage(words: Column) -> Column:
        best_match = let(
            _bigrams(words),
            lambda bigrams: _best_match(bigrams, templates_col, min_percent),
        )
        return F.when(F.arrays_overlap(words, anchors), best_match)

    def find_matches(text: Column) -> Column:
        passages = _candidate_passages(text, anchors, max_bigrams)
        matches = F.transform(
            passages, lambda passage: let(_tokenize(passage), match_passage)
        )
        sorted_matches = F.sort_array(F.array_distinct(F.array_compact(matches)))
        return let(
            let(sorted_matches, _drop_superseded_matches), _best_match_per_license
        )

    top_match = F.get("licenses", 0)
    scanned_df = with_struct_fields(
        docs,
        F.struct(let(_normalise_text(whole_text()), find_matches).alias("licenses")),
    )
    return scanned_df.withColumns(
        {"license": top_match.license, "dice": top_match.dice}
    )
