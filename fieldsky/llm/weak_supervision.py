"""Weak supervision from noisy votes without ground truth. Rows are distinct patterns, weighted by frequency."""

from dataclasses import dataclass

import numpy as np

_PRIOR_PREVALENCE = 0.4
_PRIOR_WEIGHT = 20
# Clip the estimates so that many easy examples cannot make the class prior or one labeler dominate the other votes.
_PREVALENCE_RANGE = (0.2, 0.8)
_ACCURACY_RANGE = (0.55, 0.95)
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class LabelModel:
    """Positive-class prevalence and each labeler's accuracy when it does not abstain."""

    prevalence: float
    accuracies: np.ndarray

    def log_odds(self) -> np.ndarray:
        """Return the intercept and per-labeler weights, assuming labeler errors are independent."""
        return _logit(np.array([self.prevalence, *self.accuracies]))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of votes (+1, -1, or 0 to abstain)."""
        weights = self.log_odds()
        return _sigmoid(weights[0] + votes @ weights[1:])


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, prior_accuracies: np.ndarray
) -> LabelModel:
    """Estimate labeler accuracies from their agreement using expectation-maximisation (Dawid and Skene 1979).

    The prior accuracies count as a few pseudo-observations and are the fallback for labelers with no votes.
    """
    model = LabelModel(_PRIOR_PREVALENCE, prior_accuracies)
    for _ in range(_MAX_ITERATIONS):
        positives = counts * model.posterior(votes)
        correct_votes = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
        accuracies = (correct_votes + _PRIOR_WEIGHT * prior_accuracies) / (
            counts @ (votes != 0) + _PRIOR_WEIGHT
        )
        prevalence = (positives.sum() + _PRIOR_WEIGHT * _PRIOR_PREVALENCE) / (
            counts.sum() + _PRIOR_WEIGHT
        )
        previous = model
        model = LabelModel(
            float(np.clip(prevalence, *_PREVALENCE_RANGE)),
            np.clip(accuracies, *_ACCURACY_RANGE),
        )
        if np.abs(model.log_odds() - previous.log_odds()).max() < _TOLERANCE:
            break
    return model


def fit_soft_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
    penalty: float = 5.0,
) -> np.ndarray:
    """Fit logistic regression to soft labels by Newton's method, with an L2 penalty towards ``prior_weights``."""
    weights = prior_weights.copy()
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + penalty * (
            weights - prior_weights
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
