"""The Adam optimizer (Kingma and Ba, 2015), for models trained in NumPy."""

from __future__ import annotations

import numpy as np

BETA1 = 0.9
BETA2 = 0.99


class Adam:
    """Updates `weights` in place. `floor` is Adam's epsilon: it damps small gradients to stabilize rare features."""

    def __init__(self, weights: np.ndarray, floor: float):
        self.weights = weights
        self.floor = floor
        self.steps = 0
        self._sum = np.zeros_like(weights)
        self._sum_of_squares = np.zeros_like(weights)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one optimization step. `gradient` is reused as a scratch buffer and overwritten."""
        self.steps += 1
        # The offset keeps the accumulators of inactive weights from decaying into denormals, which are very slow.
        gradient += 1e-15
        self._sum *= BETA1
        self._sum += gradient
        self._sum_of_squares *= BETA2
        self._sum_of_squares += np.square(gradient, out=gradient)

        bias_correction1, bias_correction2 = (
            (1 - decay**self.steps) / (1 - decay) for decay in (BETA1, BETA2)
        )
        update = np.sqrt(self._sum_of_squares, out=gradient)
        update += self.floor * bias_correction2**0.5
        np.divide(self._sum, update, out=update)
        update *= learning_rate * bias_correction2**0.5 / bias_correction1
        self.weights -= update
