"""Logistic regression on a bounded sample, with sparse binary features and a few dense ones."""

from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 200


class Inputs(NamedTuple):
    """Sparse binary features in coordinate (COO) format, plus a dense feature matrix.

    Example `rows[i]` has the binary feature `features[i]`. `dense` has one row per example.
    """

    rows: np.ndarray
    features: np.ndarray
    dense: np.ndarray

    def with_column(self, values: np.ndarray) -> "Inputs":
        """Return a copy with `values` appended as a dense column."""
        return self._replace(dense=np.column_stack([self.dense, values]))


class LinearModel(NamedTuple):
    """Weights for the sparse binary features and the dense features."""

    sparse: np.ndarray
    dense: np.ndarray

    def probabilities(self, inputs: Inputs) -> np.ndarray:
        """Return the positive-class probability for each example."""
        sparse_logits = np.bincount(
            inputs.rows, self.sparse[inputs.features], len(inputs.dense)
        )
        return 0.5 + 0.5 * np.tanh(
            0.5 * (sparse_logits + (inputs.dense * self.dense).sum(axis=1))
        )


def fit_logistic(
    inputs: Inputs, targets: np.ndarray, feature_mask: np.ndarray, penalty: float
) -> LinearModel:
    """Fit an L2-regularised model, minimising log loss plus `penalty` times half the squared weights.

    Examples with a NaN target and sparse features not in `feature_mask` are ignored. Uses resilient
    backpropagation (Rprop), whose per-weight step sizes suit both rare and frequent features.
    """
    is_labelled = ~np.isnan(targets)
    entry_mask = is_labelled[inputs.rows] & feature_mask[inputs.features]
    inputs = Inputs(inputs.rows[entry_mask], inputs.features[entry_mask], inputs.dense)
    weights = np.zeros(len(feature_mask) + inputs.dense.shape[1])
    model = LinearModel(*np.split(weights, [len(feature_mask)]))
    step_sizes = np.full(len(weights), 0.1)
    prev_grad_sign = np.zeros(len(weights))
    for _ in range(_MAX_ITERATIONS):
        errors = np.where(is_labelled, model.probabilities(inputs) - targets, 0)
        sparse_grad = np.bincount(
            inputs.features, errors[inputs.rows], len(feature_mask)
        )
        dense_grad = [(errors * column).sum() for column in inputs.dense.T]
        grad_sign = np.sign(
            np.concatenate([sparse_grad, dense_grad]) + penalty * weights
        )
        sign_product = grad_sign * prev_grad_sign
        step_sizes = np.minimum(
            step_sizes * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            1,
        )
        prev_grad_sign = np.where(sign_product < 0, 0, grad_sign)
        weights -= prev_grad_sign * step_sizes
    return model
