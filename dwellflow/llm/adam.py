"""The Adam optimizer (Kingma and Ba, 2015) for models whose weights are named NumPy arrays."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8
# Added to every gradient so the moment estimates of unused weights do not decay into slow subnormal floats.
_GRADIENT_FLOOR = 1e-15


class Adam:
    """Adam optimizer that updates ``weights`` in place."""

    def __init__(self, weights: Weights, learning_rate: float) -> None:
        self.weights = weights
        self.learning_rate = learning_rate
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }
        self._steps = 0

    def descend(self, gradients: Weights) -> None:
        """Perform one optimization step using the loss ``gradients``."""
        self._steps += 1
        step_size = (
            self.learning_rate
            * (1 - _SQUARE_DECAY**self._steps) ** 0.5
            / (1 - _MEAN_DECAY**self._steps)
        )
        for name, (first_moment, second_moment) in self._moments.items():
            gradient = (
                gradients[name].astype(first_moment.dtype, copy=False) + _GRADIENT_FLOOR
            )
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            self.weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
            )
