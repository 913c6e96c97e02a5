"""Positive-unlabeled (PU) learning of a linear classifier.

Unlabeled data is a mixture in which a fraction ``prior`` is positive. The risk on negatives can
therefore be estimated without negative labels: it is the loss of classifying the unlabeled examples
as negative, minus ``prior`` times the loss of classifying the positives as negative. A flexible
model can push that estimate below zero by overfitting the positives, in which case the optimizer
takes a gradient ascent step on it instead (Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator", 2017).
"""

from dataclasses import dataclass

import numpy as np

from riskmill.llm.ngrams import SparseRows


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def non_negative_risk(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative risk under the sigmoid loss and the per-logit gradient to descend."""
    pos_weights = prior * is_positive / is_positive.sum()
    neg_weights = ~is_positive / (~is_positive).sum() - pos_weights
    scores = sigmoid(logits)
    positive_risk = pos_weights @ (1 - scores)
    negative_risk = neg_weights @ scores
    score_grad = -neg_weights if negative_risk < 0 else neg_weights - pos_weights
    return positive_risk + max(negative_risk, 0), score_grad * scores * (1 - scores)


@dataclass(frozen=True)
class NonNegativePu:
    """Full-batch Adam on the non-negative risk with an ``l1`` penalty.

    Weights are constrained to be non-negative, so a feature can only be evidence for the positive
    class and a text cannot evade detection by adding benign padding.
    """

    steps: int = 300
    rate: float = 0.1
    l1: float = 1e-4

    def fit(
        self, rows: SparseRows, is_positive: np.ndarray, prior: float, n_features: int
    ) -> tuple[np.ndarray, float]:
        """Fit and return the weights and bias. Non-positive rows are treated as unlabeled."""
        parameters = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
        moment1, moment2 = np.zeros((2, n_features + 1))
        for step in range(1, self.steps + 1):
            logits = (
                rows.row_sums(parameters[rows.columns] * rows.values) + parameters[-1]
            )
            _, logit_grad = non_negative_risk(logits, is_positive, prior)
            weight_grad = np.bincount(
                rows.columns, rows.per_entry(logit_grad) * rows.values, n_features
            )
            gradient = np.append(weight_grad + self.l1, logit_grad.sum())
            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.01 * (gradient**2 - moment2)
            direction = (
                moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
            )
            parameters -= self.rate * (1 - step / (self.steps + 1)) * direction
            np.maximum(parameters[:-1], 0, out=parameters[:-1])
        return parameters[:-1], float(parameters[-1])
