"""Train a linear classifier with non-negative positive-unlabelled (PU) learning.

Unlabelled examples mix both classes, with a known fraction of positives (the class prior). The
risk on true negatives is estimated as the unlabelled examples' loss as negatives minus the
prior-weighted loss of the positives as negatives. Overfitting the positives drives this estimate
below zero, which is impossible for a true loss, so training then takes a gradient ascent step on
it (Kiryo et al., 2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Adam's decay rates for the first and second moments of the gradient.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class Examples:
    """A sparse COO feature matrix with one row per example, plus a mask of labelled positives."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    positive: np.ndarray
    n_features: int

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the log odds of each example. The last weight is the bias."""
        products = self.values * weights[self.columns]
        return np.bincount(self.rows, products, len(self.positive)) + weights[-1]

    def gradient(self, margin_grads: np.ndarray) -> np.ndarray:
        """Backpropagate the loss gradient from the margins to the weights."""
        products = self.values * margin_grads[self.rows]
        return np.r_[
            np.bincount(self.columns, products, self.n_features), margin_grads.sum()
        ]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def compute_risks(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> tuple[float, float]:
    """Return the positive risk and the estimated negative risk under logistic loss."""
    positive_loss = np.logaddexp(0, -margins)
    negative_loss = np.logaddexp(0, margins)
    negative_risk = (
        negative_loss[~is_positive].mean() - prior * negative_loss[is_positive].mean()
    )
    return prior * positive_loss[is_positive].mean(), negative_risk


def fit_weights(
    examples: Examples,
    prior: float,
    sparsity: float,
    steps: int = 300,
    learning_rate: float = 0.2,
) -> np.ndarray:
    """Minimise the non-negative PU risk and return the feature weights followed by the bias.

    Feature weights are constrained to be non-negative, and ``sparsity`` is their L1 penalty.
    This favours a small set of features that explain many positives.
    """
    is_positive = examples.positive
    positive_coefs = prior * is_positive / is_positive.sum()
    negative_coefs = ~is_positive / (~is_positive).sum() - positive_coefs
    weights = np.r_[np.zeros(examples.n_features), np.log(prior / (1 - prior))]
    exp_avg = np.zeros_like(weights)
    exp_avg_sq = np.zeros_like(weights)
    for step in range(1, steps + 1):
        margins = examples.margins(weights)
        scores = sigmoid(margins)
        if compute_risks(margins, is_positive, prior)[1] >= 0:
            gradient = examples.gradient(
                positive_coefs * (scores - 1) + negative_coefs * scores
            )
        else:
            gradient = -examples.gradient(negative_coefs * scores)
        gradient[:-1] += sparsity
        exp_avg += (1 - _MEAN_DECAY) * (gradient - exp_avg)
        exp_avg_sq += (1 - _SQUARE_DECAY) * (gradient**2 - exp_avg_sq)
        scale = np.sqrt(exp_avg_sq / (1 - _SQUARE_DECAY**step)) + 1e-12
        weights -= (
            learning_rate
            * min(1, 2 - 2 * step / steps)
            * exp_avg
            / (1 - _MEAN_DECAY**step)
            / scale
        )
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights
