"""Logistic regression on a bounded sample with sparse features, fitted with Newton conjugate gradient (Newton-CG)."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

NEWTON_STEPS, GRADIENT_STEPS = 12, 15


@dataclass(frozen=True)
class SparseMatrix:
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: SparseMatrix, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights that minimise the log loss on 0/1 labels plus the L2 term `penalty / 2 * ||weights||^2`."""

    def compute_loss(weights: np.ndarray) -> float:
        margins = features.times(weights)
        return (
            np.logaddexp(0, margins) - labels * margins
        ).sum() + penalty / 2 * weights @ weights

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        probabilities = sigmoid(features.times(weights))
        gradient = features.transposed_times(probabilities - labels) + penalty * weights
        variances = probabilities * (1 - probabilities)
        return _solve_linear_system(
            lambda v: features.transposed_times(variances * features.times(v))
            + penalty * v,
            gradient,
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        step = compute_newton_step(weights)
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _solve_linear_system(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve matvec(x) = rhs by conjugate gradient. The operator must be positive definite."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(GRADIENT_STEPS):
        if (residual_norm_sq := residual @ residual) <= 1e-3 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution
