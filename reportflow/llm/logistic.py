"""Logistic regression on a small dense feature matrix."""

import numpy as np

_NEWTON_STEPS = 100


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Fit coefficients to weighted samples with targets in [0, 1], using Newton's method.

    ``pull`` is the strength of the L2 regularization towards ``prior``.
    """

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        log_loss = weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + pull / 2 * np.sum((coefficients - prior) ** 2)

    coefficients = prior.astype(float)
    for _ in range(_NEWTON_STEPS):
        fitted = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (fitted - targets)) + pull * (
            coefficients - prior
        )
        hessian = features.T * (weights * fitted * (1 - fitted)) @ features
        step = np.linalg.solve(hessian + pull * np.eye(len(prior)), gradient)
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-8:
            break
    return coefficients
