"""Logistic regression on a bounded sample, for dense or sparse features."""

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 40
_CONJUGATE_STEPS = 60


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in coordinate (COO) format that supports matrix-vector multiplication."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    # Make NumPy defer ``vector @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def emptying(self, column_mask: np.ndarray) -> "SparseRows":
        """Return a copy with the columns selected by ``column_mask`` set to zero."""
        keep_mask = ~column_mask[self.columns]
        return SparseRows(
            self.rows[keep_mask],
            self.columns[keep_mask],
            self.values[keep_mask],
            self.shape,
        )

    def with_column(self, values: np.ndarray) -> "SparseRows":
        """Return a copy with ``values`` appended as a new column."""
        n_rows, n_cols = self.shape
        return SparseRows(
            np.append(self.rows, np.arange(n_rows)),
            np.append(self.columns, np.full(n_rows, n_cols)),
            np.append(self.values, values),
            (n_rows, n_cols + 1),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray | SparseRows,
    labels: np.ndarray,
    penalty: float | np.ndarray,
    row_weights: float | np.ndarray = 1.0,
) -> np.ndarray:
    """Fit coefficients that minimise the logistic loss plus the L2 term ``sum(penalty * coefficients**2) / 2``.

    Uses Newton's method, solving each step by conjugate gradient (Newton-CG). Returns zeros for empty input.
    """

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            np.sum(row_weights * (np.logaddexp(0, logits) - labels * logits))
            + np.sum(penalty * coefficients**2) / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefficients)
        gradient = (row_weights * (probs - labels)) @ features + penalty * coefficients
        step = _newton_step(
            features, row_weights * probs * (1 - probs), penalty, gradient
        )
        if gradient @ step < 1e-6:
            break
        current_loss = loss(coefficients)
        while loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step
    return coefficients


def _newton_step(
    features: np.ndarray | SparseRows,
    curvature: np.ndarray,
    penalty: float | np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    for _ in range(_CONJUGATE_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-4 * (gradient @ gradient):
            break
        hessian_product = (
            curvature * (features @ direction)
        ) @ features + penalty * direction
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step
