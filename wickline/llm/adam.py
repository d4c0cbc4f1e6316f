"""The Adam optimiser (Kingma and Ba, 2015)."""

from __future__ import annotations

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Optimiser that updates the `weights` vector in place."""

    def __init__(self, weights: np.ndarray) -> None:
        self._weights = weights
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray, rate: float) -> None:
        self._steps += 1
        self._mean += (1 - _MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - _SQUARE_DECAY) * (gradient * gradient - self._square)
        bias_correction = (1 - _SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - _MEAN_DECAY**self._steps
        )
        self._weights -= (
            rate * bias_correction * self._mean / (np.sqrt(self._square) + 1e-6)
        )
