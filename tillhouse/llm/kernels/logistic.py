"""Logistic regression with soft labels, for training sets of bounded size."""

from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 30


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model."""

    weights: np.ndarray
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict one probability per row. Each result is bitwise identical regardless of the rest of the batch."""
        return sigmoid((features * self.weights).sum(axis=1) + self.bias)

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, penalty: float
    ) -> "Logistic":
        """Fit by Newton's method, minimising cross-entropy plus the L2 term ``penalty * ||weights||^2 / 2``."""
        design_matrix = np.column_stack([features, np.ones(len(features))])
        weights = np.zeros(design_matrix.shape[1])
        for _ in range(_MAX_STEPS):
            predicted = sigmoid(design_matrix @ weights)
            gradient = design_matrix.T @ (predicted - targets) + penalty * weights
            scaled = design_matrix * np.sqrt(predicted * (1 - predicted))[:, None]
            step = np.linalg.solve(
                scaled.T @ scaled + penalty * np.eye(len(weights)), gradient
            )
            weights -= step
            if gradient @ step < 1e-2:
                break
        return cls(weights[:-1], float(weights[-1]))
