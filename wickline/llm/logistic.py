"""Logistic regression with soft labels, on a bounded sparse matrix."""

from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-5
_MAX_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Return the weights that minimize sample-weighted cross-entropy plus a ridge penalty.

    Uses Newton-CG with a backtracking line search. Stops when the gradient is within tolerance,
    and raises `ArithmeticError` if the fit does not converge.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        penalty = ridge * weights @ weights / 2
        return sample_weights @ (np.logaddexp(0, logits) - targets * logits) + penalty

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features.times(weights))
        gradient = (
            features.transposed_times(sample_weights * (probs - targets))
            + ridge * weights
        )
        if np.abs(gradient).max(initial=0) <= _TOLERANCE * max(sample_weights.sum(), 1):
            return weights
        step = _solve_newton_step(
            features, sample_weights * probs * (1 - probs), ridge, -gradient
        )
        current_loss = loss(weights)
        while loss(weights + step) > current_loss:
            step /= 2
        weights += step
    raise ArithmeticError(f"logistic regression did not converge in {_MAX_STEPS} steps")


def _solve_newton_step(
    features: SparseMatrix, curvature: np.ndarray, ridge: float, rhs: np.ndarray
):
    """Solve Hessian * step = rhs by conjugate gradients, to a relative residual of 0.1."""
    step = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs.copy()
    norm_sq = initial_norm_sq = residual @ residual
    while norm_sq > initial_norm_sq / 100:
        hessian_product = (
            features.transposed_times(curvature * features.times(direction))
            + ridge * direction
        )
        step_size = norm_sq / (direction @ hessian_product)
        step += step_size * direction
        residual -= step_size * hessian_product
        norm_sq, prev_norm_sq = residual @ residual, norm_sq
        direction = residual + norm_sq / prev_norm_sq * direction
    return step
