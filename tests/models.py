"""Small candidate models for pipeline tests. Accuracy is tested with full-size models."""

from riskmill.models.candidates import (
    COLUMN_SAMPLED_BOOSTING,
    GRADIENT_BOOSTING,
    RANDOM_FOREST,
)

SMALL_FOREST = RANDOM_FOREST.with_settings(numTrees=8, maxDepth=4)
SMALL_BOOSTING = COLUMN_SAMPLED_BOOSTING.with_settings(maxIter=4, maxDepth=3)
SMALL_CANDIDATES = (
    SMALL_FOREST,
    GRADIENT_BOOSTING.with_settings(maxIter=3, maxDepth=2),
    SMALL_BOOSTING,
)
