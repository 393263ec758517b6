"""Dense logistic regression for small samples of bounded size."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MAX_STEPS, _TOLERANCE = 50, 1e-6


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class LinearModel(NamedTuple):
    """The weights and bias of a linear model."""

    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row."""
        return features @ self.weights + self.bias


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    ridge: float,
    sample_weights: np.ndarray | float = 1.0,
) -> LinearModel:
    """Minimize L2-regularized log loss with damped Newton steps. Labels may be soft; an empty sample predicts 0.5."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], ridge), 0.01)

    def loss(candidate: np.ndarray) -> float:
        margins = design @ candidate
        return (
            np.sum(sample_weights * (np.logaddexp(0, margins) - targets * margins))
            + penalty @ candidate**2 / 2
        )

    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        probabilities = sigmoid(design @ coefficients)
        gradient = (
            design.T @ (sample_weights * (probabilities - targets))
            + penalty * coefficients
        )
        weighted_design = (
            design
            * np.sqrt(sample_weights * probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty), gradient
        )
        if gradient @ step < _TOLERANCE:
            break
        current_loss = loss(coefficients)
        while loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step
    return LinearModel(coefficients[:-1], float(coefficients[-1]))
