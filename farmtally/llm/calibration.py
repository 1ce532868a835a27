"""Platt scaling: calibrate a classifier's raw margins into probabilities (Platt, 1999)."""

from dataclasses import dataclass

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class Calibration:
    """A logistic function that maps a margin to the probability of label 1."""

    slope: float
    intercept: float

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit Platt scaling to the classifier's margins on held-out rows.

    Targets are smoothed away from 0 and 1, so a solution exists even for perfectly separable or single-class data.
    Empty input gives a calibration that maps every margin to 0.5.
    """
    if len(margins) == 0:
        return Calibration(0.0, 0.0)
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    mean = margins.mean()
    scale = max(margins.std(), 1e-9)
    design_matrix = np.stack([(margins - mean) / scale, np.ones(len(margins))], axis=1)

    def log_loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (np.logaddexp(0, logits) - targets * logits).sum()

    weights = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(design_matrix @ weights)
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + 1e-6 * np.eye(2)
        newton_step = np.linalg.solve(
            hessian, design_matrix.T @ (targets - probabilities)
        )
        weights = min(
            (weights + newton_step * step_size for step_size in (1, 0.5, 0.1, 0)),
            key=log_loss,
        )
    return Calibration(
        float(weights[0] / scale), float(weights[1] - weights[0] * mean / scale)
    )
