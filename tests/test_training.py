"""Tests for model training, comparison and persistence."""

import math
import shutil
from collections import Counter
from dataclasses import replace
from functools import partial
from statistics import fmean

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from riskmill.models.bundle import IncompleteBundleError, ModelBundle
from riskmill.models.fitting import fit, prepare_examples, predict, task_count
from riskmill.models.recipe import FeatureRecipe
from riskmill.plans import features, training
from riskmill.runtime import run_concurrently
from tests import lender
from tests.models import SMALL_BOOSTING, SMALL_CANDIDATES, SMALL_FOREST
from tests.support import assert_same_rows, pairwise_auc, read_csv_parts, settings


def log_loss(scores):
    return fmean(
        -math.log(row.prob if row.defaulted else 1 - row.prob) for row in scores
    )


@pytest.mark.slow
def test_full_size_candidates_predict_held_out_defaults(spark, sample_dir, tmp_path):
    report = training.train_and_select(spark, sample_dir, tmp_path).collect()
    assert len(report) == 3 and all(row.roc_auc > 0.7 for row in report)
    mean_scores = (
        pq.read_table(tmp_path / "test_scores").to_pandas().groupby("model_name").mean()
    )
    bias = mean_scores.prob - mean_scores.defaulted
    assert bias["Random Forest"] > 0
    assert bias.drop("Random Forest").abs().max() < 0.03


@pytest.mark.slow
def test_single_model_jobs_train_expected_full_size_models(spark, sample_dir, tmp_path):
    base_gbt_params = {
        "maxIter": 200,
        "stepSize": 0.05,
        "subsamplingRate": 0.8,
        "seed": 42,
    }
    forest_params = {
        "numTrees": 200,
        "maxDepth": 12,
        "minInstancesPerNode": 10,
        "seed": 42,
    }
    gbt_params = base_gbt_params | {"maxDepth": 5, "featureSubsetStrategy": "all"}
    sampled_gbt_params = base_gbt_params | {
        "maxDepth": 6,
        "featureSubsetStrategy": "0.8",
    }
    params_by_job = {
        training.train_random_forest: forest_params,
        training.train_gradient_boosting: gbt_params,
        training.train_column_sampled_boosting: sampled_gbt_params,
    }
    runs = (
        partial(job, spark, sample_dir, tmp_path / job.__name__)
        for job in params_by_job
    )
    split_rows = features.stratified_split(spark, sample_dir).collect()
    for (job, params), scores_df in zip(
        params_by_job.items(), run_concurrently(spark, *runs)
    ):
        scores = scores_df.collect()
        assert_same_rows((row[:3] for row in scores), split_rows)
        assert all(row.predicted_default == (row.prob > 0.5) for row in scores)
        assert (
            pairwise_auc(
                (row.defaulted, row.prob) for row in scores if row.side == "test"
            )
            > 0.7
        )
        bias = fmean(row.prob - row.defaulted for row in scores if row.side == "train")
        assert bias > 0.03 if params is forest_params else abs(bias) < 0.03

        assembler, model = PipelineModel.load(f"{tmp_path}/{job.__name__}/model").stages
        assert {name: model.getOrDefault(name) for name in params} == params
        assert model.isSet("weightCol") == (params is forest_params)
        assert (len(model.treeWeights), len(assembler.getInputCols())) == (200, 25)


def test_metrics_match_saved_test_scores(trained):
    selection, model_dir = trained
    report = selection.bundle.metrics.collect()
    saved = pq.read_table(model_dir / "test_scores").to_pylist()
    for row in report:
        scores = [
            (s["defaulted"], s["prob"])
            for s in saved
            if s["model_name"] == row.model_name
        ]
        assert (row.test_rows, row.test_defaults) == (
            len(scores),
            sum(y for y, _ in scores),
        )
        assert row.test_rows == math.ceil((row.train_rows + row.test_rows) / 5)
        assert row.roc_auc == pytest.approx(pairwise_auc(scores))
        assert row.accuracy == pytest.approx(
            fmean(y == (prob > 0.5) for y, prob in scores)
        )
    (best,) = (row for row in report if row.is_best)
    assert best == max(report, key=lambda row: row.roc_auc)
    assert best.model_name == selection.bundle.model_name
    assert len(read_csv_parts(model_dir / "metrics")) == 3


def test_fit_is_independent_of_partitioning(trained):
    selection, _ = trained
    data = selection.data
    model = fit(
        SMALL_BOOSTING,
        prepare_examples(data.train.repartition(7), data.recipe.features),
    )
    expected_df = selection.test_scores.where(f"model_name = '{SMALL_BOOSTING.name}'")
    assert_same_rows(
        predict(model, data.test).select("customer_ref", "prob").collect(),
        expected_df.select("customer_ref", "prob").collect(),
    )


def test_task_count_scales_with_row_count_and_limits_rows_per_task():
    assert [task_count(num_rows) for num_rows in (0, 3_000, 40_000, 4_000_000)] == [
        2,
        2,
        4,
        32,
    ]
    assert 10**11 / task_count(10**11) <= 500_000


def test_fit_task_count_and_max_rows_are_configurable(spark, trained):
    data = trained[0].data
    with settings(
        spark, {"spark.riskmill.fit.tasks": 5, "spark.riskmill.fit.maxRows": 1000}
    ):
        examples_df = prepare_examples(data.train, data.recipe.features).rows
    assert (examples_df.rdd.getNumPartitions(), examples_df.count()) == (5, 1000)


def test_bundle_save_load_round_trip(spark, sample_dir, trained):
    selection, model_dir = trained
    saved = selection.bundle
    loaded = ModelBundle.load(spark, f"{model_dir}/bundle")
    for attr in ("model_name", "scaler", "typical"):
        assert getattr(loaded, attr) == getattr(saved, attr)
    assert sorted(loaded.metrics.collect()) == sorted(saved.metrics.collect())
    master_df = features.scoring_master(spark, sample_dir)
    assert sorted(loaded.score(master_df).collect()) == sorted(
        saved.score(master_df).collect()
    )


def test_interrupted_save_keeps_previous_bundle_active(
    spark, trained, tmp_path, monkeypatch
):
    selection, model_dir = trained
    bundle_dir = str(shutil.copytree(model_dir / "bundle", tmp_path / "bundle"))

    def interrupt_save(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FeatureRecipe, "save", interrupt_save)
        selection.bundle.save(bundle_dir)
    assert (
        ModelBundle.load(spark, bundle_dir).recipe.medians
        == selection.bundle.recipe.medians
    )
    selection.bundle.save(bundle_dir)
    assert [path[-7:] for path in ModelBundle.finished_versions(spark, bundle_dir)] == [
        "v000001",
        "v000003",
    ]


@pytest.mark.parametrize(
    "part", ["manifest", "vocabulary", "scaler", "features", "metrics", "stages"]
)
def test_load_rejects_incomplete_bundle(spark, trained, tmp_path, part):
    shutil.copytree(
        trained[1] / "bundle", tmp_path / "bundle", ignore=shutil.ignore_patterns(part)
    )
    with pytest.raises(IncompleteBundleError):
        ModelBundle.load(spark, f"{tmp_path}/bundle")


def test_load_rejects_bundle_with_missing_or_truncated_part_file(
    spark, trained, tmp_path
):
    bundle = trained[0].bundle
    partitioned_recipe = replace(
        bundle.recipe, vocabulary=bundle.recipe.vocabulary.repartition(4)
    )
    replace(bundle, recipe=partitioned_recipe).save(f"{tmp_path}/whole")
    ModelBundle.load(spark, f"{tmp_path}/whole")
    (part,) = tmp_path.glob("whole/*/vocabulary/part-00002-*")
    shutil.copytree(
        tmp_path / "whole", tmp_path / "copy", ignore=shutil.ignore_patterns(part.name)
    )
    part.write_bytes(part.read_bytes()[:-1])
    for corrupt_dir in ("copy", "whole"):
        with pytest.raises(IncompleteBundleError, match="vocabulary/part-00002"):
            ModelBundle.load(spark, f"{tmp_path}/{corrupt_dir}")


def test_training_rejects_single_class_labels(spark, tiny_dir, tmp_path):
    tables = lender.read_tables(tiny_dir)
    tables["application_metadata"] = tables["application_metadata"].filter(
        pc.field("defaulted") == 0
    )
    with pytest.raises(ValueError, match="single class"):
        training.train_and_select(spark, lender.write_tables(tmp_path, tables))


def test_training_rejects_all_null_feature(spark, tiny_dir, tmp_path):
    tables = lender.read_tables(tiny_dir)
    table = tables["demographics"]
    tables["demographics"] = table.set_column(
        1, "age", pa.nulls(table.num_rows, pa.int32())
    )
    with pytest.raises(ValueError, match="wholly missing feature.*age"):
        training.train_and_select(spark, lender.write_tables(tmp_path, tables))


def test_logistic_regression_scores_match_exported_coefficients(
    spark, sample_dir, tmp_path
):
    scores = training.train_logistic_regression(spark, sample_dir, tmp_path).collect()
    assert (
        pairwise_auc((row.defaulted, row.prob) for row in scores if row.side == "test")
        > 0.7
    )
    coefficients = {
        row["term"]: float(row["coefficient"])
        for row in read_csv_parts(tmp_path / "coefficients")
    }
    intercept = coefficients.pop("intercept")
    expected = []
    for row in features.standard_scaling(spark, sample_dir).collect():
        log_odds = intercept + sum(
            row[name] * weight for name, weight in coefficients.items()
        )
        expected.append((*row[:3], 1 / (1 + math.exp(-log_odds)), int(log_odds > 0)))
    assert_same_rows(scores, expected)


def test_loss_curve_ends_at_final_model_loss(spark, awkward_dir, tmp_path):
    scores = training.train_candidate(
        spark, awkward_dir, tmp_path, SMALL_BOOSTING
    ).collect()
    curve = training.boosting_loss_curve(spark, awkward_dir, SMALL_BOOSTING).collect()
    assert [row.boosting_round for row in curve] == [1, 2, 3, 4]
    assert curve[-1][1:3] == pytest.approx(
        [
            log_loss(row for row in scores if row.side == side)
            for side in ("train", "test")
        ]
    )
    assert [row for row in curve if row.is_best] == [
        min(curve, key=lambda row: row.test_loss)
    ]
    input_cols = PipelineModel.load(f"{tmp_path}/model").stages[0].getInputCols()
    assert input_cols == FeatureRecipe.load(spark, str(tmp_path)).features


def test_top_feature_importances(spark, sample_dir, tmp_path):
    top_features = training.top_feature_importances(
        spark, sample_dir, tmp_path, None, [SMALL_FOREST]
    ).collect()
    exported_rows = read_csv_parts(tmp_path / "importances")
    assert len(exported_rows) == 25 and sum(
        float(row["importance"]) for row in exported_rows
    ) == pytest.approx(1)
    assert [row.place for row in top_features] == list(range(1, 16))
    assert top_features == sorted(
        top_features, key=lambda row: (-row.importance, row.feature)
    )
    assert "credit_score" in [row.feature for row in top_features[:5]]

    (nodes_path,) = tmp_path.glob("bundle/*/model/stages/*Forest*/data")
    names = ModelBundle.load(spark, f"{tmp_path}/bundle").recipe.features
    gains = Counter()
    for node in pq.read_table(nodes_path)["nodeData"].to_pylist():
        if node["leftChild"] >= 0:
            gains[names[node["split"]["featureIndex"]]] += node["gain"] * sum(
                node["impurityStats"]
            )
    assert [row.importance for row in top_features] == pytest.approx(
        [gains[row.feature] / gains.total() for row in top_features]
    )


def test_cross_validation_scores_every_row_once_per_model(spark, awkward_dir, tmp_path):
    report = training.cross_validated_comparison(
        spark, awkward_dir, tmp_path, SMALL_CANDIDATES
    ).collect()
    scores = spark.read.parquet(f"{tmp_path}/out_of_fold_scores").collect()
    labeled = (
        features.training_matrix(spark, awkward_dir)
        .select("customer_ref", "defaulted")
        .collect()
    )
    assert Counter((row.customer_ref, row.defaulted) for row in scores) == Counter(
        labeled * 3
    )
    assert len(report) == 9
    for row in report:
        fold = [
            (s.defaulted, s.prob) for s in scores if (s.model_name, s.fold) == row[:2]
        ]
        assert row[2:5] == pytest.approx(
            (len(fold), sum(y for y, _ in fold), pairwise_auc(fold))
        )
        assert row.mean_auc == pytest.approx(
            fmean(r.roc_auc for r in report if r[0] == row[0])
        )
        assert row.is_best == (row.mean_auc == max(r.mean_auc for r in report))
