"""Estimate labeler accuracy from agreement, without ground truth (Dawid and Skene, 1979)."""

import numpy as np

from reportflow.llm.logistic import sigmoid

# Pseudo-count for a labeler's prior accuracy. The prior dominates when the votes are inconclusive.
PRIOR_VOTES = 20.0

_TOLERANCE = 1e-7


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, by expectation-maximisation.

    Each row of ``votes`` holds 1, -1 or 0 (abstain) per labeler, and ``counts`` is its frequency.
    A single vote carries no information about accuracy, so only rows with two or more are used.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies, total = prior, counts @ (votes != 0)
    while True:
        p_positive = posterior(votes, accuracies)[:, None]
        correct = counts @ (p_positive * (votes > 0) + (1 - p_positive) * (votes < 0))
        previous = accuracies
        accuracies = (correct + PRIOR_VOTES * prior) / (total + PRIOR_VOTES)
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            return accuracies


def posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability that each row is positive, assuming independent labeler errors."""
    return sigmoid(votes @ log_odds(accuracies))
