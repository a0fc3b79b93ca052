"""Probability calibration and decision threshold selection."""

import math
from dataclasses import dataclass

import numpy as np

from noonhouse.llm.learning.layers import sigmoid


@dataclass(frozen=True)
class Calibration:
    """A logistic mapping from raw scores to probabilities."""

    slope: float = 1.0
    intercept: float = 0.0

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores.astype(float) + self.intercept)

    def before_sampling(
        self, positive_rate: float, negative_rate: float
    ) -> "Calibration":
        """Return the full-population calibration, correcting for per-class sampling rates."""
        return Calibration(
            self.slope, self.intercept + math.log(negative_rate / positive_rate)
        )


def calibrate(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit Platt scaling. Smoothed targets keep the slope finite when the classes are separable."""
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    design = np.column_stack([scores, np.ones(len(scores))])

    def loss(coefs: np.ndarray) -> float:
        return (np.logaddexp(0, design @ coefs) - targets * (design @ coefs)).sum()

    coefs = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(design @ coefs)
        hessian = (
            design.T * (probabilities * (1 - probabilities))
        ) @ design + 1e-6 * np.eye(2)
        newton_step = np.linalg.solve(hessian, design.T @ (targets - probabilities))
        coefs = min(
            (coefs + step_size * newton_step for step_size in (1, 0.5, 0.1, 0)),
            key=loss,
        )
    return Calibration(*coefs.tolist())


def threshold_for_recall(
    probabilities: np.ndarray, labels: np.ndarray, recall: float
) -> float:
    """Return a threshold of 0.5, or lower if needed to reach the target ``recall``."""
    if not labels.any():
        return 0.5
    return min(
        0.5, float(np.quantile(probabilities[labels], 1 - recall, method="lower"))
    )


def threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return a threshold of 0.5, or higher if needed to reach ``precision``; 1 if unreachable."""
    for threshold in np.unique(np.append(probabilities[probabilities > 0.5], 0.5)):
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            return float(threshold)
    return 1.0
