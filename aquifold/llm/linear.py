"""Sparse feature matrices and linear model training on in-memory samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

import numpy as np

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``count`` rows, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @staticmethod
    def tally(count: int, rows: np.ndarray, columns: np.ndarray) -> SparseRows:
        """Count the occurrences of each (row, column) pair, sorted by row. Column indices must be below 2**32."""
        packed_coords, counts = np.unique((rows << 32) | columns, return_counts=True)
        return SparseRows(
            count,
            packed_coords >> 32,
            packed_coords & 0xFFFFFFFF,
            counts.astype(np.float32),
        )

    @staticmethod
    def stack(blocks: Iterable[SparseRows]) -> SparseRows:
        blocks = list(blocks)
        offsets = np.cumsum([0, *(block.count for block in blocks)])
        return SparseRows(
            int(offsets[-1]),
            np.concatenate(
                [block.rows + offset for block, offset in zip(blocks, offsets)]
            ),
            np.concatenate([block.columns for block in blocks]),
            np.concatenate([block.values for block in blocks]),
        )

    def __add__(self, other: SparseRows) -> SparseRows:
        packed_coords = np.concatenate(
            [(matrix.rows << 32) | matrix.columns for matrix in (self, other)]
        )
        packed_coords, inverse = np.unique(packed_coords, return_inverse=True)
        values = np.bincount(inverse, np.concatenate([self.values, other.values]))
        return SparseRows(
            self.count, packed_coords >> 32, packed_coords & 0xFFFFFFFF, values
        )

    def where(self, mask: np.ndarray) -> SparseRows:
        """Return the rows selected by the boolean ``mask``, reindexed from 0."""
        entry_mask = mask[self.rows]
        new_indices = np.cumsum(mask) - 1
        return SparseRows(
            int(mask.sum()),
            new_indices[self.rows[entry_mask]],
            self.columns[entry_mask],
            self.values[entry_mask],
        )

    def scale_rows(self, factors: np.ndarray) -> SparseRows:
        return replace(self, values=self.values * factors[self.rows])

    def scale_columns(self, factors: np.ndarray) -> SparseRows:
        return replace(self, values=self.values * factors[self.columns])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product. For 2-D ``weights``, return one result per weight vector."""
        if weights.ndim > 1:
            return np.array([self.dot(vector) for vector in weights]).reshape(
                len(weights), self.count
            )
        return np.bincount(self.rows, weights[self.columns] * self.values, self.count)

    def column_sums(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Compute the weighted sum of all rows. For 2-D ``row_weights``, return one result per weight vector."""
        if row_weights.ndim > 1:
            return np.array(
                [self.column_sums(vector, num_columns) for vector in row_weights]
            )
        return np.bincount(
            self.columns, row_weights[self.rows] * self.values, num_columns
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits of shape (classes, rows) to log-probabilities."""
    shifted = logits - logits.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))


def squared_hinge_loss(positive: np.ndarray) -> Loss:
    """Return the squared hinge loss function for a support vector machine."""
    signs = np.where(positive, 1.0, -1.0)

    def loss(margins: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(0, 1 - signs * margins)
        return np.square(slack).sum(), -2 * signs * slack

    return loss


def logistic_loss(positive: np.ndarray) -> Loss:
    """Return the loss function for binary logistic regression."""
    return lambda margins: (
        (np.logaddexp(0, margins) - positive * margins).sum(),
        sigmoid(margins) - positive,
    )


def cross_entropy_loss(classes: np.ndarray) -> Loss:
    """Return the loss function for multinomial logistic regression, given each row's class index."""

    def loss(logits: np.ndarray) -> tuple[float, np.ndarray]:
        log_probabilities = log_softmax(logits)
        one_hot = np.arange(len(logits))[:, None] == classes
        return -log_probabilities[one_hot].sum(), np.exp(log_probabilities) - one_hot

    return loss


def fit_linear(
    features: SparseRows,
    loss: Loss,
    shape: tuple[int, ...],
    penalty: float,
    steps: int = 100,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights of ``shape``, (features,) or (classes, features), and intercepts by minimizing the L2-regularized loss.

    Only columns present in ``features`` are optimized; all other weights are zero.
    """
    is_active = np.bincount(features.columns, minlength=shape[-1]) > 0
    features, num_active = replace(
        features, columns=(np.cumsum(is_active) - 1)[features.columns]
    ), int(is_active.sum())

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[..., :-1]
        value, logit_grads = loss(features.dot(weights) + params[..., -1:])
        gradient = [
            features.column_sums(logit_grads, num_active) + penalty * weights,
            logit_grads.sum(axis=-1, keepdims=True),
        ]
        return value + penalty / 2 * np.square(weights).sum(), np.concatenate(
            gradient, axis=-1
        )

    solution = minimize(objective, np.zeros((*shape[:-1], num_active + 1)), steps)
    weights = np.zeros(shape)
    weights[..., is_active] = solution[..., :-1]
    return weights, solution[..., -1]


def minimize(
    objective: Loss,
    initial_params: np.ndarray,
    steps: int = 100,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimize a convex ``objective`` returning (value, gradient), using L-BFGS with a backtracking line search."""
    params, history = initial_params, deque(maxlen=8)
    value, gradient = objective(params)
    for _ in range(steps):
        step = -_compute_lbfgs_step(gradient, history)
        while (trial := objective(params + step))[0] > value + 1e-4 * _inner_product(
            gradient, step
        ):
            step /= 2
        improvement = value - trial[0]
        grad_delta = trial[1] - gradient
        params, (value, gradient) = params + step, trial
        if improvement <= tolerance * max(value, 1e-3):
            break
        if (curvature := _inner_product(step, grad_delta)) > 0:
            history.append((step, grad_delta, curvature))
    return params


def _compute_lbfgs_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.sqrt(_inner_product(gradient, gradient)), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(_inner_product(step, direction) / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / _inner_product(grad_delta, grad_delta)
    for (step, grad_delta, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - _inner_product(grad_delta, direction) / curvature) * step
    return direction


def _inner_product(left: np.ndarray, right: np.ndarray) -> float:
    return float((left * right).sum())
