"""Candidate classifiers and their hyperparameters for model selection."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    ProbabilisticClassifier,
    RandomForestClassifier,
)

from riskmill.operators.splitting import SEED


@dataclass(frozen=True)
class Candidate:
    """An MLlib probabilistic classifier and its settings. ``balanced`` weights classes equally."""

    name: str
    classifier: type[ProbabilisticClassifier]
    settings: Mapping[str, Any]
    balanced: bool = False

    def with_settings(self, **overrides: Any) -> "Candidate":
        """Return a copy of this candidate with the given MLlib parameters overridden."""
        return replace(self, settings={**self.settings, **overrides})


# A minimum of 10 rows per leaf means a node needs 20 to split. Caching node IDs avoids traversing
# deep trees from the root for every row at every level.
RANDOM_FOREST = Candidate(
    "Random Forest",
    RandomForestClassifier,
    {
        "numTrees": 200,
        "maxDepth": 12,
        "minInstancesPerNode": 10,
        "featureSubsetStrategy": "sqrt",
        "cacheNodeIds": True,
        "seed": SEED,
    },
    balanced=True,
)

GRADIENT_BOOSTING = Candidate(
    "Gradient Boosting",
    GBTClassifier,
    {
        "maxIter": 200,
        "maxDepth": 5,
        "stepSize": 0.05,
        "subsamplingRate": 0.8,
        "seed": SEED,
    },
)

COLUMN_SAMPLED_BOOSTING = Candidate(
    "Column-Sampled Boosting",
    GBTClassifier,
    {**GRADIENT_BOOSTING.settings, "maxDepth": 6, "featureSubsetStrategy": "0.8"},
)

# MLlib standardizes the features during fitting. Light regularization keeps the coefficients finite
# on linearly separable data.
LOGISTIC_REGRESSION = Candidate(
    "Logistic Regression",
    LogisticRegression,
    {"maxIter": 100, "regParam": 1e-4},
    balanced=True,
)

# Ties go to the candidate listed first.
CANDIDATES = (RANDOM_FOREST, GRADIENT_BOOSTING, COLUMN_SAMPLED_BOOSTING)
LINEAR_AND_TREE_CANDIDATES = (LOGISTIC_REGRESSION, RANDOM_FOREST, GRADIENT_BOOSTING)
