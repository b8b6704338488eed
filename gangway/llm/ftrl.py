"""FTRL-proximal logistic regression on sparse examples.

See McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013, algorithm 1.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A sparse training example: distinct feature indices, feature values and a label (0 or 1).
Example = tuple[np.ndarray, np.ndarray, int]


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-proximal optimizer with per-feature learning rates and input dropout.

    A feature's learning rate is ``alpha / (beta + sqrt(sum of its squared gradients))``. Its weight
    stays exactly zero until its accumulated gradient exceeds ``l1`` in magnitude. The defaults suit
    examples with roughly unit norm. ``dropout`` is the fraction of an example's features dropped in
    each step; the first feature, the bias, is always kept. Without dropout, the model would learn
    only the few features that happen to separate the training examples.
    """

    alpha: float = 15.0
    beta: float = 0.01
    l1: float = 0.5
    l2: float = 1e-4
    epochs: int = 10
    dropout: float = 0.25

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        numerator = z.clip(-self.l1, self.l1) - z
        return numerator / ((self.beta + sqrt_n) / self.alpha + self.l2)

    def fit(self, examples: Sequence[Example], size: int, seed: int) -> np.ndarray:
        """Train on ``examples`` and return a weight vector of length ``size``."""
        z, sqrt_n = np.zeros((2, size), np.float32)
        rng = np.random.default_rng(seed)
        for _ in range(self.epochs):
            for example_idx in rng.permutation(len(examples)):
                indices, values, label = examples[example_idx]
                keep_mask = rng.random(len(values)) >= self.dropout
                keep_mask[0] = True
                active = indices.compress(keep_mask).astype(np.intp)
                x = values.compress(keep_mask)
                old_z, old_sqrt_n = z[active], sqrt_n[active]
                weights = self._weights(old_z, old_sqrt_n)
                gradient = (float(sigmoid(weights @ x)) - label) * x
                new_sqrt_n = np.sqrt(old_sqrt_n * old_sqrt_n + gradient * gradient)
                z[active] = (
                    old_z + gradient - (new_sqrt_n - old_sqrt_n) / self.alpha * weights
                )
                sqrt_n[active] = new_sqrt_n
        return self._weights(z, sqrt_n)
