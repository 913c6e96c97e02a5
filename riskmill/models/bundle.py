"""Versioned storage for a trained model and the artifacts needed for scoring."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskmill.models.fitting import predict
from riskmill.models.flat import flatten
from riskmill.models.recipe import FeatureRecipe
from riskmill.operators.quantiles import fill_with_medians
from riskmill.operators.scaling import Scaler
from riskmill.runtime import (
    file_sizes,
    glob_paths,
    list_folder,
    run_concurrently,
    stage,
)
from riskmill.sources.exports import read_json, write_json, write_table

_VERSION_GLOB = "v" + "[0-9]" * 6


class IncompleteBundleError(RuntimeError):
    """Raised when no committed bundle exists, or the latest has missing or truncated files."""


@dataclass(frozen=True)
class ModelBundle:
    """The selected model, its feature recipe and the ``metrics`` used for model selection.

    The scaler is kept for linear challenger models, and ``typical`` holds the baseline feature
    values for explaining scores.
    """

    model_name: str
    model: PipelineModel
    recipe: FeatureRecipe
    scaler: Scaler
    typical: Mapping[str, float]
    metrics: DataFrame

    @staticmethod
    def finished_versions(spark: SparkSession, folder: str) -> list[str]:
        """Return the paths of all committed versions, oldest first."""
        marker_suffix = "/manifest/_SUCCESS"
        marker_paths = glob_paths(spark, f"{folder}/{_VERSION_GLOB}{marker_suffix}")
        return [path.removesuffix(marker_suffix) for path in marker_paths]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ModelBundle":
        """Load the latest committed version. No training data is needed."""
        versions = cls.finished_versions(spark, folder)
        if not versions:
            raise IncompleteBundleError(f"No finished model bundle in {folder}")
        latest = versions[-1]
        sizes = file_sizes(spark, latest)
        if not any(
            size for name, size in sizes.items() if name.startswith("manifest/part-")
        ):
            raise IncompleteBundleError(f"The model bundle {latest} lacks its manifest")
        manifest = read_json(spark, f"{latest}/manifest")
        invalid = [
            name
            for name, size in manifest.pop("files").items()
            if sizes.get(name) != size
        ]
        if invalid:
            raise IncompleteBundleError(
                f"The model bundle {latest} lacks: {', '.join(invalid)}"
            )
        model = PipelineModel.load(f"{latest}/model")
        stages_path = f"{latest}/model/stages"
        flatten(
            spark,
            model.stages[-1],
            f"{stages_path}/{list_folder(spark, stages_path)[-1]}",
        )
        return cls(
            **manifest,
            model=model,
            recipe=FeatureRecipe.load(spark, latest),
            scaler=Scaler(**read_json(spark, f"{latest}/scaler")),
            metrics=spark.read.parquet(f"{latest}/metrics"),
        )

    def save(self, folder: str) -> None:
        """Save the bundle as a new version.

        The manifest is written last, so an interrupted save leaves the previous version active.
        """
        spark = self.metrics.sparkSession
        versions = glob_paths(spark, f"{folder}/{_VERSION_GLOB}")
        version_path = f"{folder}/v{int(versions[-1][-6:]) + 1 if versions else 1:06d}"
        run_concurrently(
            spark,
            lambda: self.model.save(f"{version_path}/model"),
            lambda: self.recipe.save(version_path),
            lambda: write_json(spark, asdict(self.scaler), f"{version_path}/scaler"),
            lambda: write_table(self.metrics, f"{version_path}/metrics"),
        )
        files = {
            name: size for name, size in file_sizes(spark, version_path).items() if size
        }
        manifest = {
            "model_name": self.model_name,
            "typical": self.typical,
            "files": files,
        }
        write_json(spark, manifest, f"{version_path}/manifest")

    def score(self, master_df: DataFrame) -> DataFrame:
        """Apply the feature recipe to ``master_df`` and add the predicted probability as ``prob``.

        Missing values are imputed with the training medians, so applicants are scored
        independently of one another.
        """
        return predict(self.model, self.recipe.apply(master_df))

    def score_batch(self, master_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Like ``score``, but impute with the medians of each ``by`` group where available."""
        features_df = stage(self.recipe.with_ratios(master_df))
        return self.score(fill_with_medians(features_df, list(self.recipe.medians), by))
