"""Naive Bayes support vector machine (NBSVM) for sparse binary features.

Follows Wang and Manning, "Baselines and bigrams" (ACL 2012): each indicator is scaled by its class
log-count ratio. The hinge loss is minimised by dual coordinate descent (Hsieh et al., ICML 2008),
and margins are calibrated to probabilities by Platt scaling, fitted on out-of-fold margins.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_CALIBRATION_FOLDS = 3
_MAX_SWEEPS = 50
_TOLERANCE = 0.05
# Constant feature that models the bias term alongside the L2-normalised feature vectors.
_BIAS_FEATURE = 0.3


class NbSvm(NamedTuple):
    """A fitted model: per-feature log-count ``ratios`` and ``weights``, plus a ``bias`` term."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each L2-normalised row's margin, given flat ``features`` and per-row ``sizes``."""
        row_indices = np.repeat(np.arange(len(sizes)), sizes)
        values = self.ratios[features]
        dot_products = np.bincount(
            row_indices, values * self.weights[features], len(sizes)
        )
        norms = np.sqrt(np.bincount(row_indices, values * values, len(sizes)))
        return dot_products / np.where(norms > 0, norms, 1) + self.bias


def fit_calibrated(
    rows: Sequence[np.ndarray], labels: np.ndarray, num_features: int, cost: float
) -> NbSvm:
    """Fit a model whose margins are calibrated log odds of the positive class."""
    # Stratify by assigning folds round-robin within each class, so a rare class is in every fold.
    folds = np.argsort(np.argsort(labels, kind="stable")) % _CALIBRATION_FOLDS
    margins = np.zeros(len(rows))
    for fold in range(_CALIBRATION_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        model = fit(
            [rows[i] for i in train_indices], labels[train_indices], num_features, cost
        )
        for i in np.flatnonzero(folds == fold):
            margins[i] = model.margins(rows[i], [len(rows[i])])[0]
    slope, intercept = _fit_platt_scaling(margins, labels)
    model = fit(rows, labels, num_features, cost)
    return NbSvm(model.ratios, model.weights * slope, model.bias * slope + intercept)


def fit(
    rows: Sequence[np.ndarray], labels: np.ndarray, num_features: int, cost: float
) -> NbSvm:
    """Fit the SVM on ``rows``, each an array of distinct feature indices below ``num_features``."""
    ratios = log_count_ratios(rows, labels, num_features)
    norms = [float(np.linalg.norm(ratios[row])) or 1.0 for row in rows]
    weights = np.zeros(num_features, np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_SWEEPS):
        largest_step = 0.0
        for i in rng.permutation(len(rows)):
            row, sign = rows[i], 1 if labels[i] else -1
            values = ratios.take(row)
            gradient = sign * (float(values @ weights.take(row)) / norms[i] + bias) - 1
            step = (
                min(max(duals[i] - gradient / (1 + _BIAS_FEATURE**2), 0), cost)
                - duals[i]
            )
            if step:
                duals[i] += step
                weights[row] += step * sign / norms[i] * values
                bias += step * sign * _BIAS_FEATURE**2
                largest_step = max(largest_step, abs(step))
        if largest_step < _TOLERANCE:
            break
    return NbSvm(ratios, weights, bias)


def log_count_ratios(
    rows: Sequence[np.ndarray], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's smoothed positive-to-negative log-count ratio, or 0 if unseen."""
    counts = np.zeros((2, num_features), np.float32)
    for row, label in zip(rows, labels):
        counts[int(label)][row] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    likelihoods = (counts[:, seen] + 1) / (counts[:, seen] + 1).sum(
        axis=1, keepdims=True
    )
    ratios = np.zeros(num_features, np.float32)
    ratios[seen] = np.log(likelihoods[1] / likelihoods[0])
    return ratios


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds, using damped Newton steps.

    A weak prior at slope 1 and intercept 0 regularises the fit for small or single-class samples.
    """
    num_positive = np.count_nonzero(labels)
    num_negative = np.count_nonzero(~labels)
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    prior = np.array([1.0, 0.0])
    prior_weight = 0.01
    for _ in range(100):
        probs = sigmoid(inputs @ coefs)
        gradient = inputs.T @ (probs - targets) + prior_weight * (coefs - prior)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + prior_weight * np.eye(2)
        coefs -= np.linalg.solve(hessian, gradient) / 2
    return float(coefs[0]), float(coefs[1])
