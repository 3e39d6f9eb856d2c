"""A small logistic model, fitted on the driver and applied in tasks."""

from __future__ import annotations

import numpy as np


class Logistic:
    """Ridge logistic regression on standardised features."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3):
        """``labels`` may be probabilities. With labels of one kind, that kind is predicted."""
        self.mean, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-6
        rows = self._rows(features)
        self.weights = np.zeros(rows.shape[1])
        penalty = ridge * len(rows) * np.eye(rows.shape[1])
        for _ in range(30):
            p = self._sigmoid(rows @ self.weights)
            slope = (p * (1 - p) + 1e-6)[:, None]
            step = np.linalg.solve(rows.T @ (rows * slope) + penalty,
                                   rows.T @ (labels - p) - penalty @ self.weights)
            self.weights += step
            if np.abs(step).max() < 1e-6:
                break

    def _rows(self, features: np.ndarray) -> np.ndarray:
        return np.c_[(features - self.mean) / self.spread, np.ones(len(features))]

    @staticmethod
    def _sigmoid(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return self._sigmoid(self._rows(features) @ self.weights)
