"""Logistic regression on sparse hashed word features and a few dense features."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from millwatch.llm.blocks import lengths_to_offsets, spans_to_indices

_PRIOR_COUNT = 1.0
_LBFGS_HISTORY_SIZE = 8
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-4


class SparseFeatures(NamedTuple):
    """A binary CSR matrix: row i holds the distinct ``features`` between ``offsets[i]`` and ``offsets[i + 1]``."""

    features: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, row_indices: np.ndarray) -> SparseFeatures:
        sizes = self.sizes[row_indices]
        return SparseFeatures(
            self.features[spans_to_indices(self.offsets[row_indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each L2-normalized row with ``weights``."""
        sums = np.zeros(len(self.sizes))
        is_nonempty = self.sizes > 0
        sums[is_nonempty] = np.add.reduceat(
            weights.take(self.features), self.offsets[:-1][is_nonempty]
        )
        return sums * self._scales

    def gradient(self, residuals: np.ndarray, n_features: int) -> np.ndarray:
        """Apply the transpose of :meth:`times` to ``residuals``."""
        return self.totals(residuals * self._scales, n_features)

    def totals(self, row_values: np.ndarray, n_features: int) -> np.ndarray:
        """Sum ``row_values`` per feature over the rows containing that feature."""
        return np.bincount(self.features, np.repeat(row_values, self.sizes), n_features)

    @property
    def _scales(self) -> np.ndarray:
        return np.maximum(self.sizes, 1) ** -0.5


class LinearModel(NamedTuple):
    word_weights: np.ndarray
    input_weights: np.ndarray
    bias: float

    def probabilities(
        self, word_features: SparseFeatures, dense_features: np.ndarray
    ) -> np.ndarray:
        return _sigmoid(
            word_features.times(self.word_weights)
            + dense_features @ self.input_weights
            + self.bias
        )


def fit_logistic(
    word_features: SparseFeatures,
    dense_features: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    l2: float,
) -> LinearModel:
    """Fit a logistic regression model by minimizing L2-regularized log loss.

    With a single class, the model always predicts that class. With no training rows, it predicts 0.

    Word features are scaled by their naive Bayes log-count ratio (Wang and Manning, 2012), which lets a few
    discriminative words outweigh thousands of neutral ones even on small training sets.
    """
    if labels.all() or not labels.any():
        return LinearModel(
            np.zeros(n_features),
            np.zeros(dense_features.shape[1]),
            np.inf if labels.any() else -np.inf,
        )
    positive_counts = word_features.totals(labels, n_features)
    negative_counts = word_features.totals(1 - labels, n_features)
    class_balance = (positive_counts.sum() + 1) / (negative_counts.sum() + 1)
    log_ratios = np.log(
        (positive_counts + _PRIOR_COUNT)
        / (negative_counts * class_balance + _PRIOR_COUNT)
    )
    penalties = np.append(np.full(n_features + dense_features.shape[1], l2), 0)

    def build_model(params: np.ndarray) -> LinearModel:
        return LinearModel(
            params[:n_features] * log_ratios, params[n_features:-1], float(params[-1])
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        logits = (
            word_features.times(model.word_weights)
            + dense_features @ model.input_weights
            + model.bias
        )
        residuals = _sigmoid(logits) - labels
        loss = (np.logaddexp(0, logits) - labels * logits).sum() + _dot(
            penalties, params**2
        ) / 2
        gradient = np.concatenate(
            [
                word_features.gradient(residuals, n_features) * log_ratios,
                residuals @ dense_features,
                [residuals.sum()],
            ]
        )
        return loss, gradient + penalties * params

    return build_model(_minimize(loss_and_gradient, np.zeros(len(penalties))))


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threads stall under CPU contention with Spark."""
    return np.einsum("i,i", left, right)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
) -> np.ndarray:
    """Minimize a convex loss using L-BFGS with a backtracking line search."""
    loss, gradient = loss_and_gradient(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_and_gradient(params + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
        params = params + step
        loss_decrease = loss - trial[0]
        grad_delta = trial[1] - gradient
        loss, gradient = trial
        if _dot(step, grad_delta) <= 0 or (
            len(history) == _LBFGS_HISTORY_SIZE
            and loss_decrease <= _CONVERGENCE_TOLERANCE * loss
        ):
            break
        history.append((step, grad_delta))
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(_dot(gradient, gradient) ** 0.5, 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - _dot(grad_delta, direction) / _dot(step, grad_delta)
        ) * step
    return direction
