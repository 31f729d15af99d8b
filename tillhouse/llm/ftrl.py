"""FTRL-Proximal for logistic regression on sparse examples.

See McMahan et al., "Ad click prediction: a view from the trenches", KDD 2013.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


def sigmoid(logit: float) -> float:
    return float(0.5 + 0.5 * np.tanh(logit / 2))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-coordinate learning rate ``alpha / (beta + sqrt(n))``.

    The state has two rows: each coordinate's adjusted gradient sum ``z`` and its sum of squared gradients ``n``,
    following the paper's notation. A weight is exactly zero while ``abs(z) <= l1``.
    """

    alpha: float = 0.7
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.1

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self,
        state: np.ndarray,
        examples: Iterable[tuple[np.ndarray, np.ndarray, float]],
    ) -> None:
        """Update ``state`` in place for each example of (unique feature indices, values, label in [0, 1]), in order."""
        for indices, values, label in examples:
            z, n = active_state = state[:, indices]
            weights = self.weights(active_state)
            gradient = (sigmoid(weights @ values) - label) * values
            new_n = n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
            state[:, indices] = z + gradient - sigma * weights, new_n
