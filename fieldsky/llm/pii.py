"""PII detection using weak supervision, with built-in Spark functions only.

Labelers vote on every candidate span, and the vote patterns are counted across the corpus. Expectation-maximisation
estimates labeler accuracies and soft labels from the counts, and these are used to train the final span classifier.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fieldsky.functions.numeric import total
from fieldsky.llm.expressions import let, array_cumsum, whole_text, with_struct_fields
from fieldsky.llm.pii_labelers import PII_KINDS, LABELERS, PiiKind, votes
from fieldsky.llm.weak_supervision import LabelModel, fit_label_model, fit_soft_logistic

BASE_KINDS = tuple(kind.name for kind in PII_KINDS if kind.check)

_CONTEXT_CHARS = 48
_PRIOR_ACCURACIES = {"check": 0.9, "regex": 0.75, "gazetteer": 0.75, "context": 0.9}
# Categorical features not used by any labeler: the end of the left context, the start of the right, and span length.
_LEFT_CONTEXT_PATTERNS = (r"[:=] *$", r"(?:^|\n) *$", r"[\p{L}\p{N}]$", r"\p{L} $")
_RIGHT_CONTEXT_PATTERNS = (r"^[\p{L}\p{N}]", r"^(?:[.,;!?\n]|$)")
_LENGTH_BOUNDARIES = (8, 12, 16, 24)
_FEATURE_CARDINALITIES = (
    len(_LEFT_CONTEXT_PATTERNS) + 1,
    len(_RIGHT_CONTEXT_PATTERNS) + 1,
    len(_LENGTH_BOUNDARIES) + 1,
)
MAX_PATTERNS = len(PII_KINDS) * 3 ** len(LABELERS) * math.prod(_FEATURE_CARDINALITIES)


@dataclass(frozen=True)
class SpanModel:
    """Label model and classifier for one PII kind. ``weights`` is ordered as intercept, votes, one-hot features."""

    labelers: LabelModel
    weights: np.ndarray

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate span is PII."""
        split_indices = np.cumsum([1, len(LABELERS), *_FEATURE_CARDINALITIES])[:-1]
        (intercept,), vote_weights, *feature_weights = (
            part.tolist() for part in np.split(self.weights, split_indices)
        )
        terms = [
            candidate.votes[index] * weight for index, weight in enumerate(vote_weights)
        ]
        terms += [
            F.lit(weights)[candidate.traits[index]]
            for index, weights in enumerate(feature_weights)
        ]
        return 1 / (1 + F.exp(-intercept - total(terms)))


def _first_true_index(conditions: Sequence[Column]) -> Column:
    return F.array_position(F.array(*conditions, F.lit(True)), True).cast("int") - 1


def _extract_span_features(
    span: Column, left_context: Column, right_context: Column
) -> Column:
    return F.array(
        _first_true_index(
            [left_context.rlike(pattern) for pattern in _LEFT_CONTEXT_PATTERNS]
        ),
        _first_true_index(
            [right_context.rlike(pattern) for pattern in _RIGHT_CONTEXT_PATTERNS]
        ),
        _first_true_index([F.length(span) < length for length in _LENGTH_BOUNDARIES]),
    )


def _find_candidate_spans(document: Column, kind: PiiKind) -> Column:
    """Return the regex matches for a PII kind as ``(start, end, votes, traits)``, or null if there are none.

    Offsets are computed from the lengths of the matches and the gaps between them to avoid rescanning the text.
    """

    def build_candidates(spans: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, index: Column) -> Column:
            span = spans[index]
            right_context = F.left(gaps[index + 1], F.lit(1))
            return let(
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)),
                lambda left_context: F.struct(
                    (end - F.length(span)).alias("start"),
                    end.alias("end"),
                    votes(kind, span, left_context).alias("votes"),
                    _extract_span_features(span, left_context, right_context).alias(
                        "traits"
                    ),
                ),
            )

        offset_deltas = F.transform(
            spans, lambda span, index: F.length(gaps[index]) + F.length(span)
        )
        return F.transform(array_cumsum(offset_deltas), build_candidate)

    def build_if_matched(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0,
            let(
                F.split(document.text, kind.pattern),
                lambda gaps: build_candidates(spans, gaps),
            ),
        )

    passes_prefilter = (
        document.has_digit if kind.numeric else F.lit(True)
    ) & document.text.contains(kind.sign)
    return F.when(
        passes_prefilter,
        let(
            F.regexp_extract_all(document.text, F.lit(kind.pattern), 0),
            build_if_matched,
        ),
    )


def _build_document_struct() -> Column:
    return let(
        whole_text(),
        lambda text: F.struct(
            text.alias("text"), text.rlike("[0-9]").alias("has_digit")
        ),
    )


def _fit_span_model(pattern_counts: Sequence[Row]) -> SpanModel:
    vote_matrix = np.array([row.votes for row in pattern_counts], float).reshape(
        -1, len(LABELERS)
    )
    span_features = np.array([row.traits for row in pattern_counts], int).reshape(
        -1, len(_FEATURE_CARDINALITIES)
    )
    counts = np.array([row["count"] for row in pattern_counts], float)
    label_model = fit_label_model(
        vote_matrix, counts, np.array([_PRIOR_ACCURACIES[name] for name in LABELERS])
    )

    # Augment each pattern by masking one labeler at a time, so the span features can compensate for a missing vote.
    one_hot = [
        np.eye(size)[span_features[:, index]]
        for index, size in enumerate(_FEATURE_CARDINALITIES)
    ]
    vote_masks = [np.ones(len(LABELERS)), *(1 - np.eye(len(LABELERS)))]
    features = np.vstack(
        [
            np.column_stack([np.ones(len(vote_matrix)), vote_matrix * mask, *one_hot])
            for mask in vote_masks
        ]
    )
    mask_weights = np.array([0.8, *[0.2 / len(LABELERS)] * len(LABELERS)])
    initial_weights = np.concatenate(
        [label_model.log_odds(), np.zeros(sum(_FEATURE_CARDINALITIES))]
    )
    targets = np.tile(label_model.posterior(vote_matrix), len(vote_masks))
    return SpanModel(
        label_model,
        fit_soft_logistic(
            features, targets, np.outer(mask_weights, counts).ravel(), initial_weights
        ),
    )


def fit_pii_model(docs: DataFrame) -> dict[str, SpanModel]:
    """Fit one model per PII kind from the labeler votes on every candidate span in the corpus.

    Only the counts of distinct vote and feature patterns are collected to the driver, at most ``MAX_PATTERNS``
    rows. A kind with no candidates (for example, on empty input) keeps its prior accuracies.
    """
    candidates_by_kind = let(
        _build_document_struct(),
        lambda document: F.array(
            *[_find_candidate_spans(document, kind) for kind in PII_KINDS]
        ),
    )
    pattern_counts = sorted(
        docs.select(F.posexplode(candidates_by_kind).alias("kind", "candidates"))
        .select("kind", F.inline("candidates"))
        .groupBy("kind", "votes", "traits")
        .count()
        .collect()
    )
    return {
        kind.name: _fit_span_model([row for row in pattern_counts if row.kind == index])
        for index, kind in enumerate(PII_KINDS)
    }


def find_pii(
    docs: DataFrame, model: Mapping[str, SpanModel], min_probability: float = 0.5
) -> DataFrame:
    """Add ``pii``, an array of ``(kind, start, end, base, probability)`` spans in ``PII_KINDS`` order, then by start.

    ``base`` spans pass their kind's validation check and are always reported: email addresses, IPv4 addresses, card
    numbers of 16 to 19 digits with a valid Luhn checksum, and international phone numbers of 8 to 15 digits. Other
    candidates are reported if they score at least ``min_probability``. Spans of different kinds may overlap.

    Null and empty texts have no spans. Duplicate rows, extra columns and empty DataFrames follow the package
    conventions.
    """

    def detect_spans(document: Column, kind: PiiKind) -> Column:
        def score_candidate(candidate: Column) -> Column:
            return F.struct(
                F.lit(kind.name).alias("kind"),
                candidate.start.alias("start"),
                candidate.end.alias("end"),
                (candidate.votes[LABELERS.index("check")] > 0).alias("base"),
                model[kind.name].probability(candidate).alias("probability"),
            )

        scored_spans = F.transform(
            _find_candidate_spans(document, kind), score_candidate
        )
        return F.filter(
            scored_spans, lambda span: span.base | (span.probability >= min_probability)
        )

    spans_by_kind = let(
        _build_document_struct(),
        lambda document: F.array(*[detect_spans(document, kind) for kind in PII_KINDS]),
    )
    return with_struct_fields(
        docs, F.struct(F.flatten(F.array_compact(spans_by_kind)).alias("pii"))
    )
