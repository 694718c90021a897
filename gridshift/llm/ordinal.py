"""Fit a proportional-odds model (McCullagh, 1980) to a small sparse matrix."""

from dataclasses import dataclass

import numpy as np

_N_ITERATIONS = 400
_RIDGE = 0.05
_MIN_THRESHOLD_GAP = 0.01


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(
            self.row, self.value * vector[self.column], self.shape[0]
        ).astype(float)

    def transposed_dot(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(
            self.column, self.value * vector[self.row], self.shape[1]
        ).astype(float)


def fit_cumulative_logit(
    features: SparseMatrix, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds for P(label >= k) = sigmoid(x . weights - thresholds[k - 1]).

    Maximizes the log-likelihood minus an elastic-net ``penalty`` using resilient propagation
    (Rprop). Weights are constrained to be non-negative, so adding a word cannot lower a score.
    """
    n_weights = features.shape[1]
    n_thresholds = labels.max(initial=0)
    params = np.concatenate([np.zeros(n_weights), np.arange(1.0, n_thresholds + 1)])
    weights = params[:n_weights]
    thresholds = params[n_weights:]
    step = np.full(len(params), 0.1)
    prev_sign = np.zeros(len(params))
    gaps = _MIN_THRESHOLD_GAP * np.arange(n_thresholds)
    for _ in range(_N_ITERATIONS):
        weight_grad, threshold_grad = gradients(features, labels, weights, thresholds)
        weight_grad += penalty * (1 + _RIDGE * weights)
        weight_grad[(weights == 0) & (weight_grad > 0)] = 0
        sign = np.sign(
            np.concatenate(
                [weight_grad, threshold_grad + penalty * _RIDGE * thresholds]
            )
        )
        sign_product = sign * prev_sign
        step = np.clip(
            step * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            1e-6,
            1,
        )
        prev_sign = np.where(sign_product < 0, 0, sign)
        params -= prev_sign * step
        weights[:] = np.maximum(weights, 0)
        thresholds[:] = np.maximum.accumulate(thresholds - gaps) + gaps
    return weights, thresholds


def gradients(
    features: SparseMatrix,
    labels: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the weights and thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    scores = features.dot(weights)
    lower = cutpoints[labels]
    upper = cutpoints[labels + 1]
    p_below = _sigmoid(lower - scores)
    p_above = _sigmoid(scores - upper)
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    cutpoint_grad = np.bincount(labels, p_below + gap_term, len(cutpoints))
    cutpoint_grad = cutpoint_grad - np.bincount(
        labels + 1, p_above + gap_term, len(cutpoints)
    )
    return features.transposed_dot(p_above - p_below), cutpoint_grad[1:-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
