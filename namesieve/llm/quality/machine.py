"""A second-order factorisation machine (Rendle, 2010) for sparse features and binary labels."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from namesieve.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format. Every row is non-empty and has unique feature indices."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        lengths = np.diff(self.offsets)[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch AdaGrad on the logistic loss.

    The number of steps is independent of the training set size.
    """

    rank: int = 8
    n_steps: int = 400
    batch_rows: int = 48
    learning_rate: float = 0.2
    l2: float = 0.01
    seed: int = 0


class FactorisationMachine(NamedTuple):
    """A model with one linear weight and one latent vector per feature.

    The weight of a pairwise interaction is the dot product of the two latent vectors.
    """

    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return _sigmoid(self.logits(rows)[0])

    def logits(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit and the sum of its latent vectors scaled by feature value.

        The interaction term is half the difference between the squared sum and the sum of squares,
        so the cost is linear in the number of features in a row.
        """
        starts = rows.offsets[:-1]
        scaled_factors = self.factors[rows.features] * rows.values[:, None]
        factor_sums = np.add.reduceat(scaled_factors, starts)
        feature_terms = (
            self.weights[rows.features] * rows.values
            - np.square(scaled_factors).sum(axis=1) / 2
        )
        return (
            np.add.reduceat(feature_terms, starts)
            + np.square(factor_sums).sum(axis=1) / 2,
            factor_sums,
        )


def train(
    rows: SparseRows, labels: np.ndarray, n_features: int, config: TrainingConfig
) -> FactorisationMachine:
    """Fit a factorisation machine. Unseen features keep a zero weight and latent vector."""
    rng = np.random.default_rng(config.seed)
    parameters = np.zeros((n_features, 1 + config.rank))
    seen_features = np.unique(rows.features)
    parameters[seen_features, 1:] = rng.normal(
        scale=0.02, size=(len(seen_features), config.rank)
    )
    model = FactorisationMachine(parameters[:, 0], parameters[:, 1:])
    # Start the AdaGrad accumulator at one, not zero, so a word seen once doesn't take a full step.
    accumulator = np.ones_like(parameters)
    for _ in range(config.n_steps if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=config.batch_rows)
        active_features, gradient = _gradient(
            model, rows.take(batch_indices), labels[batch_indices]
        )
        gradient += config.l2 * parameters[active_features]
        accumulator[active_features] += np.square(gradient)
        parameters[active_features] -= (
            config.learning_rate * gradient / np.sqrt(accumulator[active_features])
        )
    return FactorisationMachine(*(array.astype(np.float32) for array in model))


def _gradient(
    model: FactorisationMachine, rows: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's active features and the loss gradient for their weights and factors."""
    logits, factor_sums = model.logits(rows)
    row_indices = offsets_to_row_indices(rows.offsets)
    weight_gradients = (_sigmoid(logits) - labels)[row_indices] * rows.values
    other_factor_sums = (
        factor_sums[row_indices] - model.factors[rows.features] * rows.values[:, None]
    )
    active_features, inverse_indices = np.unique(rows.features, return_inverse=True)
    terms = [
        weight_gradients,
        *(weight_gradients * column for column in other_factor_sums.T),
    ]
    return active_features, np.column_stack(
        [np.bincount(inverse_indices, term) for term in terms]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
