"""Model selection using a holdout set or k-fold cross-validation.

Boosting runs as a long sequence of short stages, so candidates are always fitted concurrently.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskmill.models.bundle import ModelBundle
from riskmill.models.candidates import Candidate
from riskmill.models.fitting import (
    TrainingExamples,
    fit_all,
    prepare_examples,
    predict,
    require_learnable,
)
from riskmill.models.recipe import (
    STANDARD_FEATURES,
    FeatureSpec,
    FeatureRecipe,
    TrainingData,
    checkpoint_master_with_draws,
    prepare_training,
)
from riskmill.operators.master import is_labeled
from riskmill.operators.metrics import best_model, classification_metrics, mark_best
from riskmill.operators.scaling import Scaler
from riskmill.operators.splitting import assign_folds
from riskmill.runtime import checkpoint, run_concurrently
from riskmill.schema import CUSTOMER, LABEL, MODEL
from riskmill.sources.exports import write_csv, write_table


class SelectionResult(NamedTuple):
    """The best model's bundle, each candidate's test scores and model, and the training data."""

    bundle: ModelBundle
    test_scores: DataFrame
    data: TrainingData
    models: Mapping[str, PipelineModel]

    def save(self, folder: str) -> None:
        """Write ``test_scores`` and ``metrics`` first, then a new version of ``bundle``."""
        write_table(self.test_scores, f"{folder}/test_scores")
        write_csv(self.bundle.metrics, f"{folder}/metrics")
        self.bundle.save(f"{folder}/bundle")


def select_model(
    master: DataFrame,
    candidates: Sequence[Candidate],
    choice: FeatureSpec = STANDARD_FEATURES,
) -> SelectionResult:
    """Fit all candidates on one split and select the best by test ROC-AUC, without refitting."""
    data = prepare_training(master, choice)
    features = data.recipe.features
    data.require_learnable()
    examples = prepare_examples(data.train, features)
    scaler, typical_values, trials = run_concurrently(
        master.sparkSession,
        partial(Scaler.fit, data.train, features),
        data.typical_features,
        partial(_fit_and_score_candidates, candidates, examples, data.test),
    )
    test_scores_df = reduce(DataFrame.union, (scores_df for _, scores_df in trials))
    metrics_df = checkpoint(
        classification_metrics(test_scores_df).selectExpr(
            MODEL,
            f"{examples.rows.count()}L AS train_rows",
            "row_count AS test_rows",
            "defaults AS test_defaults",
            f"* EXCEPT ({MODEL}, row_count, defaults)",
        )
    )
    names = [candidate.name for candidate in candidates]
    best_name = best_model(metrics_df, "roc_auc", names) or names[0]
    models = {name: model for name, (model, _) in zip(names, trials)}
    metrics_df = mark_best(metrics_df, best_name)
    bundle = ModelBundle(
        best_name, models[best_name], data.recipe, scaler, typical_values, metrics_df
    )
    return SelectionResult(bundle, test_scores_df, data, models)


def out_of_fold_scores(
    master: DataFrame, candidates: Sequence[Candidate], num_folds: int
) -> DataFrame:
    """Score every labeled row with each candidate, using a model not trained on that customer."""
    checkpointed_df = checkpoint_master_with_draws(master)
    recipe = FeatureRecipe.fit(checkpointed_df)
    features_df = checkpoint(
        recipe.apply(assign_folds(checkpointed_df.filter(is_labeled()), num_folds))
    )
    require_learnable(features_df, recipe.features)

    def fit_and_score_fold(fold: int) -> list[tuple[PipelineModel, DataFrame]]:
        is_held_out = col("fold") == fold
        examples = prepare_examples(features_df.filter(~is_held_out), recipe.features)
        return _fit_and_score_candidates(
            candidates, examples, features_df.filter(is_held_out), "fold"
        )

    fold_results = run_concurrently(
        master.sparkSession,
        *(partial(fit_and_score_fold, n + 1) for n in range(num_folds)),
    )
    return reduce(
        DataFrame.union,
        (scores_df for trials in fold_results for _, scores_df in trials),
    )


def _fit_and_score_candidates(
    candidates: Sequence[Candidate],
    examples: TrainingExamples,
    held_out: DataFrame,
    *keep: str,
) -> list[tuple[PipelineModel, DataFrame]]:
    """Return each candidate's fitted model and scores, scoring ``held_out`` in a single pass."""
    models = fit_all(candidates, examples)
    prob_cols = [f"_prob_{index}" for index in range(len(models))]
    for model, prob_col in zip(models, prob_cols):
        held_out = predict(model, held_out, prob_col)
    key_cols = [*keep, CUSTOMER, LABEL]
    scored_df = checkpoint(held_out.select(*key_cols, *prob_cols))
    return [
        (
            model,
            scored_df.select(
                lit(candidate.name).alias(MODEL), *key_cols, col(prob_col).alias("prob")
            ),
        )
        for candidate, model, prob_col in zip(candidates, models, prob_cols)
    ]
