"""Calibrate a model's log-odds to probabilities using temperature scaling on held-out data."""

from __future__ import annotations

import numpy as np

TEMPERATURES = np.geomspace(0.25, 16, 121)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_temperature(log_odds: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if there are no labels.

    Labels are smoothed as in Platt (1999) to avoid overconfidence on small samples.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def log_loss(temperature: float) -> float:
        scaled = log_odds / temperature
        return np.mean(np.logaddexp(0, scaled) - targets * scaled)

    return float(min(TEMPERATURES, key=log_loss))
