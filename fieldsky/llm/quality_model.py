"""Text quality classifier for ordinal ratings: cumulative-link (proportional odds) regression on hashed features.

All grades share one weight vector. With ordered thresholds, ``P(grade >= g) = sigmoid(score - threshold[g])``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsky.llm.batches import add_derived_columns
from fieldsky.llm.expressions import whole_text
from fieldsky.llm.words import normalise_words, hash_strings, to_list_array, split_words

_STEM_CHARS = 4
_REPEAT_NGRAM_SIZE = 4
_WORD_SHAPE_RULES = (
    (r"\p{Ll}+", "a"),
    (r"\p{Lu}{2,}", "U"),
    (r"[^\PL aU]", "C"),
    (r"\p{N}+", "0"),
)
_MIN_FEATURE_EXAMPLES = 5
_BATCH_SIZE = 64
_WEIGHT_LEARNING_RATE = 30.0
_THRESHOLD_LEARNING_RATE = 0.3
_DAMPING = 1.0
_EPSILON = 1e-9


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _build_word_features(vocabulary: pa.Array) -> list[pa.Array]:
    """Return each word's normalised form, prefix and word shape (pattern of case, digits and punctuation)."""
    normalised = normalise_words(vocabulary)
    shapes = vocabulary
    for pattern, replacement in _WORD_SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    return [normalised, pc.utf8_slice_codeunits(normalised, 0, _STEM_CHARS), shapes]


def _extract_hashed_features(
    texts: pa.Array, hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse matrix in COO format as (text index, feature index, value) arrays, sorted by text index.

    Each value is the square root of the feature count divided by the text's word count. Feature 0 also counts the
    words in repeated n-grams.
    """
    words = split_words(texts)
    features = [
        ((hash_strings(tokens) + seed) % (1 << hash_bits)).astype(np.int64)
        for seed, tokens in enumerate(_build_word_features(words.vocabulary))
    ]
    packed_keys = [
        words.owners << hash_bits | feature[words.codes] for feature in features
    ]
    packed_keys.append(words.owners[words.repeated(_REPEAT_NGRAM_SIZE)] << hash_bits)
    packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    text_indices = packed_keys >> hash_bits
    return (
        text_indices,
        packed_keys & ((1 << hash_bits) - 1),
        np.sqrt(counts / words.counts[text_indices]),
    )


def _tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade >= g)`` for each score and grade, starting at 1 for the lowest grade and with a trailing 0."""
    return _sigmoid(scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]]))


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal regression model: sorted ``grades``, the ``thresholds`` between them, and a weight per hashed feature."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text."""
        text_indices, features, values = _extract_hashed_features(
            texts, len(self.weights).bit_length() - 1
        )
        scores = np.bincount(
            text_indices, self.weights[features] * values, minlength=len(texts)
        )
        return -np.diff(_tail_probabilities(scores, self.thresholds))


@dataclass(frozen=True)
class _Featuriser:
    hash_bits: int

    def __call__(self, texts: pa.Array) -> list:
        text_indices, features, values = _extract_hashed_features(texts, self.hash_bits)
        counts = np.bincount(text_indices, minlength=len(texts))
        return [
            to_list_array(features.astype(np.int32), counts),
            to_list_array(values.astype(np.float32), counts),
        ]


class _FtrlTrainer:
    """Mini-batch maximum-likelihood trainer.

    Weights are updated with FTRL-Proximal (McMahan 2011), whose L1 penalty keeps uninformative features at zero.
    Thresholds are updated with AdaGrad, and are parameterised as the first threshold plus log gaps to stay ordered.
    """

    def __init__(self, grade_counts: np.ndarray, num_features: int, l1: float) -> None:
        cdf = np.cumsum(grade_counts)[:-1] / grade_counts.sum()
        self.l1 = l1
        self.thresholds = np.log(cdf / (1 - cdf))
        self.cuts = np.concatenate(
            [self.thresholds[:1], np.log(np.diff(self.thresholds))]
        )
        self.cut_squares = np.zeros_like(self.cuts)
        self.weights, self.pulls, self.squares = np.zeros((3, num_features))

    def learn(
        self, features: pa.ListArray, values: pa.ListArray, labels: np.ndarray
    ) -> None:
        text_indices = features.value_parent_indices().to_numpy()
        rows = np.arange(len(labels))
        features = features.flatten().to_numpy()
        values = values.flatten().to_numpy()
        tail_probs = _tail_probabilities(
            np.bincount(
                text_indices, self.weights[features] * values, minlength=len(labels)
            ),
            self.thresholds,
        )
        likelihoods = np.maximum(
            tail_probs[rows, labels] - tail_probs[rows, labels + 1], _EPSILON
        )

        # Gradients of the loss with respect to the thresholds on either side of each example's grade, and its score.
        signs = np.zeros_like(tail_probs)
        signs[rows, labels], signs[rows, labels + 1] = 1, -1
        threshold_gradient = (
            signs * tail_probs * (1 - tail_probs) / likelihoods[:, None]
        )[:, 1:-1].sum(axis=0)
        score_gradient = tail_probs[rows, labels] + tail_probs[rows, labels + 1] - 1
        self._move_weights(
            np.bincount(
                features,
                score_gradient[text_indices] * values,
                minlength=len(self.weights),
            )
        )
        self._move_thresholds(threshold_gradient)

    def _move_weights(self, gradient: np.ndarray) -> None:
        old_norm = np.sqrt(self.squares)
        self.squares += gradient**2
        new_norm = np.sqrt(self.squares)
        self.pulls += (
            gradient - (new_norm - old_norm) / _WEIGHT_LEARNING_RATE * self.weights
        )
        self.weights = (
            (np.clip(self.pulls, -self.l1, self.l1) - self.pulls)
            * _WEIGHT_LEARNING_RATE
            / (_DAMPING + new_norm)
        )

    def _move_thresholds(self, threshold_gradient: np.ndarray) -> None:
        gradient = np.cumsum(threshold_gradient[::-1])[::-1]
        gradient[1:] *= np.exp(self.cuts[1:])
        self.cut_squares += gradient**2
        self.cuts -= (
            _THRESHOLD_LEARNING_RATE * gradient / (_DAMPING + np.sqrt(self.cut_squares))
        )
        self.thresholds = np.cumsum(
            np.concatenate([self.cuts[:1], np.exp(self.cuts[1:])])
        )


def _drop_rare_features(
    examples: pa.Table,
) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
    """Drop rare features and return the retained feature IDs, plus each example's remapped indices and values."""
    features, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("features", "values")
    )
    is_frequent = np.bincount(features) >= _MIN_FEATURE_EXAMPLES
    keep_mask = is_frequent[features]
    index_map = np.cumsum(is_frequent, dtype=np.int32) - 1
    end_offsets = np.cumsum(pc.list_value_length(examples["features"]).to_numpy())
    counts = np.array(
        [row_mask.sum() for row_mask in np.split(keep_mask, end_offsets[:-1])]
    )
    return (
        np.flatnonzero(is_frequent),
        to_list_array(index_map[features[keep_mask]], counts),
        to_list_array(values[keep_mask], counts),
    )


def _fit(examples: pa.Table, hash_bits: int, steps: int, l1: float) -> OrdinalModel:
    """Train the model, averaging the parameters over the second half of the steps to reduce mini-batch noise."""
    grades, labels, grade_counts = np.unique(
        examples["grade"].to_numpy(), return_inverse=True, return_counts=True
    )
    weights = np.zeros(1 << hash_bits, np.float32)
    thresholds = np.zeros(len(grades[1:]))
    if len(grades) > 1:
        feature_ids, features, values = _drop_rare_features(examples)
        trainer = _FtrlTrainer(grade_counts, len(feature_ids), l1)
        rng = np.random.default_rng(0)
        mean_weights = np.zeros(len(feature_ids))
        averaging_steps = range(steps // 2, steps)
        for step in range(steps):
            batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
            trainer.learn(
                features.take(batch_indices),
                values.take(batch_indices),
                labels[batch_indices],
            )
            if step in averaging_steps:
                mean_weights += trainer.weights / len(averaging_steps)
                thresholds += trainer.thresholds / len(averaging_steps)
        weights[feature_ids] = mean_weights
    return OrdinalModel(grades, thresholds, weights)


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 12_000,
    hash_bits: int = 20,
    steps: int = 1_200,
    l1: float = 7.0,
) -> OrdinalModel:
    """Fit an ordinal model to ``ratings`` of ``(doc_id, grade)``, where a higher integer grade is better.

    At most ``max_examples`` ratings are sampled by a hash of ID and grade; their features, not their texts, are
    collected to the driver. Ratings with nulls or no matching document are ignored. Duplicate rows count once, and
    each distinct grade for a ``doc_id`` is a separate example. If a ``doc_id`` has several texts, the
    lexicographically smallest is used. With no ratings, the model has no grades.
    """
    sort_keys = [F.xxhash64("doc_id", "grade"), "doc_id", "grade"]
    sampled_df = (
        ratings.select("doc_id", "grade")
        .dropna()
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    rated_df = docs.select("doc_id", whole_text().alias("text")).join(
        F.broadcast(sampled_df), "doc_id"
    )
    deduplicated_df = rated_df.groupBy("doc_id", "grade").agg(
        F.min("text").alias("text")
    )
    features_df = add_derived_columns(
        deduplicated_df,
        _Featuriser(hash_bits),
        "features array<int>, values array<float>",
    )
    examples_df = features_df.select(
        F.xxhash64("doc_id", "grade", "text").alias("ticket"),
        "grade",
        "features",
        "values",
    )
    return _fit(examples_df.toArrow().sort_by("ticket"), hash_bits, steps, l1)


@dataclass(frozen=True)
class _QualityScorer:
    model: OrdinalModel
    min_grade: int

    def __call__(self, texts: pa.Array) -> list:
        if not len(self.model.grades):
            return [[None] * len(texts)] * 2
        probabilities = self.model.probabilities(texts)
        tail_probs = probabilities[:, self.model.grades >= self.min_grade].sum(axis=1)
        return [probabilities @ self.model.grades, np.clip(tail_probs, 0, 1)]


def grade_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and ``kept`` columns.

    ``kept`` is true if ``tail_probability`` is at least ``min_probability``. Null texts and texts with no words have
    no features and are scored from the thresholds alone. A model with no grades returns null scores and keeps every
    text. Duplicate rows, extra columns and empty DataFrames follow the package conventions.
    """
    graded_df = add_derived_columns(
        docs,
        _QualityScorer(model, min_grade),
        "expected_grade double, tail_probability double",
    )
    return graded_df.withColumn(
        "kept", F.coalesce(F.col("tail_probability") >= min_probability, F.lit(True))
    )
