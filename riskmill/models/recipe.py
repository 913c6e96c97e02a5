"""Feature preprocessing that turns master rows into model inputs for training and scoring."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, max_by, struct

from riskmill.models.fitting import raise_on_all_null_features, require_learnable
from riskmill.operators.columns import fill_missing, existing_columns, stack_columns
from riskmill.operators.encoding import (
    MISSING_CATEGORY,
    VOCABULARY_SCHEMA,
    encode,
    encoded_name,
    fit_vocabulary,
)
from riskmill.operators.master import is_labeled
from riskmill.operators.quantiles import median_values
from riskmill.operators.scaling import AFFORDABILITY_RATIOS, with_ratios
from riskmill.operators.splitting import (
    SPLIT,
    TEST_SPLIT,
    TRAIN_SPLIT,
    assign_stratified_split,
    with_draws,
)
from riskmill.runtime import checkpoint, run_concurrently
from riskmill.schema import CUSTOMER, FEATURES, LABEL, literal, quoted, require_columns
from riskmill.sources.exports import read_json, write_json, write_table

Ratios = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class FeatureSpec:
    """The feature ``names`` to train on: master columns or ``ratios`` of two master columns.

    String columns are categorical. Unless ``strict``, names missing from the master are skipped.
    """

    names: Sequence[str]
    ratios: Ratios = field(default_factory=AFFORDABILITY_RATIOS.copy)
    strict: bool = True

    def __post_init__(self) -> None:
        forbidden_cols = [
            name for name in (LABEL, CUSTOMER) if name in (*self.names, *self.inputs)
        ]
        if forbidden_cols:
            raise ValueError(
                f"A model must not learn from: {', '.join(forbidden_cols)}"
            )

    @property
    def used_ratios(self) -> Ratios:
        """The ratios listed in ``names``."""
        return {
            name: list(pair) for name, pair in self.ratios.items() if name in self.names
        }

    @property
    def inputs(self) -> list[str]:
        """The master columns needed to compute the features."""
        columns = (
            column for name in self.names for column in self.ratios.get(name, [name])
        )
        return list(dict.fromkeys(columns))


STANDARD_FEATURES = FeatureSpec(FEATURES, strict=False)
EXTENDED_FEATURES = FeatureSpec(
    (
        *FEATURES,
        *AFFORDABILITY_RATIOS,
        "total_credit_limit",
        "num_login_sessions",
        "account_diversity_index",
        "avg_account_age",
    )
)


@dataclass(frozen=True)
class FeatureRecipe:
    """Fitted preprocessing state: numeric imputation values and categorical encodings."""

    medians: Mapping[str, float | None]
    categories: tuple[str, ...]
    vocabulary: DataFrame
    ratios: Ratios = field(default_factory=dict)

    @classmethod
    def fit(
        cls, master_df: DataFrame, spec: FeatureSpec = STANDARD_FEATURES
    ) -> "FeatureRecipe":
        """Fit medians on labeled rows and the vocabulary on all rows of a materialized master."""
        master_df = with_ratios(master_df, spec.used_ratios)
        dtypes = dict(master_df.dtypes)
        feature_cols = existing_columns(master_df, dict.fromkeys(spec.names))
        categorical_cols = tuple(
            name for name in feature_cols if dtypes[name] == "string"
        )
        numeric_cols = [name for name in feature_cols if name not in categorical_cols]
        medians, vocabulary_df = run_concurrently(
            master_df.sparkSession,
            lambda: median_values(master_df.filter(is_labeled()), numeric_cols),
            lambda: checkpoint(fit_vocabulary(master_df, categorical_cols)),
        )
        return cls(medians, categorical_cols, vocabulary_df, spec.used_ratios)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureRecipe":
        """Load a recipe written by ``save``."""
        metadata = read_json(spark, f"{folder}/features")
        vocabulary_df = spark.read.schema(VOCABULARY_SCHEMA).parquet(
            f"{folder}/vocabulary"
        )
        return cls(
            metadata["medians"],
            tuple(metadata["categories"]),
            vocabulary_df,
            metadata["ratios"],
        )

    @property
    def inputs(self) -> list[str]:
        """The master columns needed to compute the features."""
        return FeatureSpec([*self.medians, *self.categories], self.ratios).inputs

    @property
    def features(self) -> list[str]:
        """The model's input columns, in order."""
        return [*self.medians, *map(encoded_name, self.categories)]

    def save(self, folder: str) -> None:
        """Write the feature order, ratios, medians and vocabulary to ``folder``."""
        metadata = {
            "order": self.features,
            "ratios": self.ratios,
            "medians": self.medians,
            "categories": self.categories,
        }
        write_table(self.vocabulary, f"{folder}/vocabulary")
        write_json(self.vocabulary.sparkSession, metadata, f"{folder}/features")

    def with_ratios(self, master_df: DataFrame) -> DataFrame:
        """Validate that all input columns exist and add any missing ratio columns."""
        require_columns(master_df, self.inputs, "The model")
        missing_ratios = {
            name: pair
            for name, pair in self.ratios.items()
            if name not in master_df.columns
        }
        return with_ratios(master_df, missing_ratios)

    def apply(self, master_df: DataFrame) -> DataFrame:
        """Derive, impute and encode the features, placing them in order after the other columns."""
        passthrough_cols = [
            name
            for name in master_df.columns
            if name not in (*self.inputs, *self.ratios)
        ]
        fill_values = {name: literal(value) for name, value in self.medians.items()}
        imputed_df = fill_missing(self.with_ratios(master_df), fill_values)
        encoded_df = encode(imputed_df, self.vocabulary, self.categories)
        return encoded_df.selectExpr(*map(quoted, [*passthrough_cols, *self.features]))


class TrainingData(NamedTuple):
    """The labeled feature matrix, including the ``DRAW`` and ``SPLIT`` columns, and its recipe."""

    matrix: DataFrame
    recipe: FeatureRecipe

    @property
    def train(self) -> DataFrame:
        return self.matrix.filter(f"{SPLIT} = '{TRAIN_SPLIT}'")

    @property
    def test(self) -> DataFrame:
        return self.matrix.filter(f"{SPLIT} = '{TEST_SPLIT}'")

    def require_learnable(self) -> None:
        """Raise ``ValueError`` if either class is absent or any feature is entirely null."""
        require_learnable(self.train, self.recipe.features)
        non_missing_df = self.recipe.vocabulary.filter(
            col("category") != MISSING_CATEGORY
        )
        populated_cols = non_missing_df.agg(collect_set("column_name")).first()[0]
        raise_on_all_null_features(
            [name for name in self.recipe.categories if name not in populated_cols]
        )

    def typical_features(self) -> dict[str, float]:
        """Return the median of each numeric feature and the mode of each encoded feature."""
        encoded_cols = [encoded_name(name) for name in self.recipe.categories]
        if not encoded_cols:
            return dict(self.recipe.medians)
        modes_df = (
            stack_columns(self.matrix, encoded_cols)
            .groupBy("column_name", "value")
            .count()
            .groupBy("column_name")
            .agg(max_by("value", struct("count", "value")))
        )
        return {**self.recipe.medians, **dict(modes_df.collect())}


def checkpoint_master_with_draws(
    master_df: DataFrame,
    spec: FeatureSpec = STANDARD_FEATURES,
    with_features: bool = True,
) -> DataFrame:
    """Checkpoint the customer, label and optionally the features, with a random draw per row.

    The draw depends only on the customer, label and features, so all jobs produce the same split.
    """
    require_columns(
        master_df, [LABEL, *(spec.inputs if spec.strict else [])], "Training"
    )
    features = existing_columns(master_df, spec.inputs)
    selected_df = master_df.selectExpr(CUSTOMER, LABEL, *map(quoted, features))
    return with_draws(
        selected_df, keep=[CUSTOMER, LABEL, *(features if with_features else [])]
    )


def prepare_training(
    master_df: DataFrame, spec: FeatureSpec = STANDARD_FEATURES
) -> TrainingData:
    """Fit the recipe on a training master and split its labeled rows into train and test sets."""
    checkpointed_df = checkpoint_master_with_draws(master_df, spec)
    recipe, split_df = run_concurrently(
        master_df.sparkSession,
        lambda: FeatureRecipe.fit(checkpointed_df, spec),
        lambda: assign_stratified_split(checkpointed_df.filter(is_labeled())),
    )
    return TrainingData(recipe.apply(split_df), recipe)
