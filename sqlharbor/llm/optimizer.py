"""Adam updates for small numpy models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Adam:
    """Updates parameter arrays in place from their gradients."""

    def __init__(self, params: Sequence[np.ndarray], rate: float):
        self.params, self.rate, self.steps = list(params), rate, 0
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.params]

    def update(self, grads: Sequence[np.ndarray]) -> None:
        self.steps += 1
        for p, g, (m, v) in zip(self.params, grads, self.moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= self.rate * (m / (1 - 0.9 ** self.steps)) / (
                np.sqrt(v / (1 - 0.99 ** self.steps)) + 1e-8)
