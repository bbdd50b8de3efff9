"""Ridge logistic regression on a bounded training set."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_MAX_STEPS = 50
_TOLERANCE = 1e-3


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class LinearModel:
    """A linear log-odds model with features clipped to the range [`low`, `high`]."""

    weights: np.ndarray
    bias: float
    low: np.ndarray | float = -np.inf
    high: np.ndarray | float = np.inf

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return np.clip(features, self.low, self.high) @ self.weights + self.bias

    def rescaled(self, scaling: LinearModel) -> LinearModel:
        """Compose this model with `scaling`, a single-feature model applied to its output."""
        (slope,) = scaling.weights
        return replace(
            self, weights=slope * self.weights, bias=slope * self.bias + scaling.bias
        )


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, ridge: float | np.ndarray = 1.0
) -> LinearModel:
    """Fit a logistic regression to targets in [0, 1] using damped Newton steps.

    `ridge` is the L2 penalty on the weight of each standardised feature. An empty training set
    produces a model that always predicts log odds of 0.
    """
    num_rows, num_features = features.shape
    if not num_rows:
        return LinearModel(np.zeros(num_features), 0.0)
    mean = features.mean(axis=0, dtype=np.float64)
    std = np.maximum(features.std(axis=0, dtype=np.float64), 1e-3)
    design = np.ones((num_rows, num_features + 1))
    design[:, :num_features] = features
    design[:, :num_features] -= mean
    design[:, :num_features] /= std
    penalty = np.append(np.broadcast_to(ridge, num_features), 0.01)

    def compute_loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + penalty @ weights**2 / 2

    weights = np.zeros(num_features + 1)
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(design @ weights)
        gradient = design.T @ (predicted - targets) + penalty * weights
        weighted_design = design * np.sqrt(predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty), gradient
        )
        if gradient @ step < _TOLERANCE:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    coefficients = weights[:num_features] / std
    return LinearModel(coefficients, float(weights[num_features] - coefficients @ mean))


def fit_calibration(log_odds: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Calibrate held-out outputs of one or more models (one per column) against binary labels.

    Uses Platt scaling: targets are smoothed away from 0 and 1, more strongly for smaller samples.
    """
    num_pos = labels.sum()
    num_neg = (1 - labels).sum()
    targets = np.where(labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    return fit_logistic(log_odds, targets, ridge=0.1)
