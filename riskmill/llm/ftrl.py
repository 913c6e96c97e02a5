"""Sparse multinomial logistic regression using follow-the-regularised-leader, with calibration."""

from dataclasses import dataclass

import numpy as np

from riskmill.llm.ngrams import SparseRows

_TEMPERATURES = np.geomspace(0.02, 50, 400)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal (McMahan et al., 2013) with an elastic-net penalty of ``l1`` and ``l2``.

    The per-coordinate learning rate is ``rate / (damping + sqrt(sum of squared gradients))``.
    Training runs full, shuffled epochs until at least ``updates`` updates have been made.
    """

    l1: float = 0.05
    l2: float = 0.01
    rate: float = 0.5
    damping: float = 0.1
    updates: int = 8000

    def fit(
        self,
        features: SparseRows,
        labels: np.ndarray,
        train_indices: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Train on the rows in ``train_indices`` and return a feature-by-class weight matrix."""
        z, grad_sq_sum = np.zeros(shape), np.zeros(shape)
        rng = np.random.default_rng(0)
        for _ in range(-(-self.updates // len(train_indices))):
            for row_index in rng.permutation(train_indices):
                columns, values = features.row(row_index)
                prev_z = z.take(columns, axis=0)
                prev_sq_sum = grad_sq_sum.take(columns, axis=0)
                weights = self._weights(prev_z, prev_sq_sum)
                errors = softmax(values @ weights)
                errors[labels[row_index]] -= 1
                gradient = np.outer(values, errors)
                new_sq_sum = prev_sq_sum + gradient**2
                sigma = (np.sqrt(new_sq_sum) - np.sqrt(prev_sq_sum)) / self.rate
                z[columns], grad_sq_sum[columns] = (
                    prev_z + gradient - sigma * weights,
                    new_sq_sum,
                )
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.damping + np.sqrt(grad_sq_sum)) / self.rate + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out rows, or 1 if there are none.

    As in Platt scaling, labels are smoothed as if one additional row had been misclassified.
    Otherwise, perfectly classified data would drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 1)
    targets = (1 - smoothing) * np.eye(logits.shape[1])[
        labels
    ] + smoothing / logits.shape[1]

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()

    return float(min(_TEMPERATURES, key=loss))
