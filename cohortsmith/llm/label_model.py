"""Weak supervision: estimate labeler accuracies from noisy votes, then fit a span classifier.

Both steps treat spans with identical features as interchangeable, so they use a table of feature
patterns and counts, whose size is bounded by the number of labelers rather than by the corpus.
"""

from __future__ import annotations

import numpy as np

from cohortsmith.llm.learning import sigmoid

PRIOR_ACCURACY = 0.7

_PRIOR_PSEUDOCOUNT = 20
_ACCURACY_RANGE = (0.5, 0.99)
_NO_VOTE_POSITIVE_RATE = 0.02
_L2_PENALTY = 1.0
_MAX_ITERATIONS = 1000
_CONVERGENCE_TOLERANCE = 1e-7


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy on the spans it votes on, by expectation-maximisation.

    ``votes`` has one row per pattern and holds 1, -1, or 0 for an abstention. Labeler errors are
    assumed independent, so agreement raises accuracies and conflict lowers them. A labeler that
    never overlaps with another keeps the prior.
    """
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    smoothed_totals = counts @ np.abs(votes) + _PRIOR_PSEUDOCOUNT
    for _ in range(_MAX_ITERATIONS):
        posterior = sigmoid(votes @ _logit(accuracies))
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        previous = accuracies
        accuracies = np.clip(
            (n_correct + _PRIOR_PSEUDOCOUNT * PRIOR_ACCURACY) / smoothed_totals,
            *_ACCURACY_RANGE,
        )
        if np.abs(accuracies - previous).max() < _CONVERGENCE_TOLERANCE:
            break
    return accuracies


def fit_classifier(
    features: np.ndarray, counts: np.ndarray, accuracies: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to soft labels derived from the votes, and return its weights.

    The columns of ``features`` are the votes, a no-vote indicator, and any extra features. A span
    with no votes is treated as almost certainly negative. The weights are regularised towards those
    of the plain weighted vote, which therefore dominates where the corpus has few examples.
    """
    prior_weights = np.zeros(features.shape[1])
    prior_weights[: len(accuracies) + 1] = _logit(
        np.append(accuracies, _NO_VOTE_POSITIVE_RATE)
    )
    soft_labels = np.clip(
        sigmoid(features @ prior_weights),
        _NO_VOTE_POSITIVE_RATE,
        1 - _NO_VOTE_POSITIVE_RATE,
    )
    # This is an upper bound on the Hessian of the loss, so every step improves the fit.
    hessian_bound = (features.T * counts) @ features / 4 + _L2_PENALTY * np.eye(
        len(prior_weights)
    )
    weights = prior_weights
    inverse_bound = np.linalg.inv(hessian_bound)
    for _ in range(_MAX_ITERATIONS):
        residuals = counts * (sigmoid(features @ weights) - soft_labels)
        step = inverse_bound @ (
            residuals @ features + _L2_PENALTY * (weights - prior_weights)
        )
        weights = weights - step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return weights


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
