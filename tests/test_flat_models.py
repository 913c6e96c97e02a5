"""Tests for block scoring of large tree models stored as flat arrays."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml.functions import vector_to_array

from riskmill.models import explain
from riskmill.models.bundle import ModelBundle
from riskmill.models.candidates import COLUMN_SAMPLED_BOOSTING, RANDOM_FOREST
from riskmill.models.fitting import BLOCKS_SETTING, fit_all, prepare_examples, predict
from riskmill.models.recipe import TrainingData
from riskmill.operators.scaling import Scaler
from tests.support import settings
from tests.test_ensembles import FEATURES, create_applicants_df

CANDIDATES_BY_KIND = {
    "forest": RANDOM_FOREST.with_settings(
        numTrees=3, maxDepth=11, minInstancesPerNode=1
    ),
    "boosting": COLUMN_SAMPLED_BOOSTING.with_settings(maxIter=4, maxDepth=4),
}


@pytest.fixture(scope="module", autouse=True)
def every_model_counts_as_large():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("riskmill.models.flat._NODES_WORTH_ARRAYS", 1)
        yield


@pytest.fixture(scope="module")
def rows(spark):
    return create_applicants_df(spark, 6000)


@pytest.fixture(scope="module")
def models(spark, rows):
    with settings(spark, {BLOCKS_SETTING: 1}):
        return dict(
            zip(
                CANDIDATES_BY_KIND,
                fit_all(
                    list(CANDIDATES_BY_KIND.values()), prepare_examples(rows, FEATURES)
                ),
            )
        )


def fail_on_call(monkeypatch, model, method):
    monkeypatch.setattr(
        type(model.stages[-1]), method, lambda *_: pytest.fail(f"used {method}")
    )


def collect_sorted_probabilities(scored_df):
    return scored_df.select("draw", "prob").toArrow().sort_by("draw")["prob"].to_numpy()


def score_with_mllib(model, rows):
    scored_df = model.transform(rows)
    class_probs = vector_to_array(scored_df[model.stages[-1].getProbabilityCol()])
    return collect_sorted_probabilities(scored_df.withColumn("prob", class_probs[1]))


@pytest.mark.parametrize("kind", CANDIDATES_BY_KIND)
def test_block_scoring_matches_mllib_probabilities(spark, models, kind, monkeypatch):
    # Span multiple blocks, with values on, between and outside the split thresholds.
    feature_exprs = (
        f"(pmod(hash(id, '{name}'), 50) - 5) / 40 AS {name}" for name in FEATURES
    )
    unseen_df = spark.range(70_001, numPartitions=1).selectExpr(
        "id AS draw", *feature_exprs
    )
    expected = score_with_mllib(models[kind], unseen_df)
    fail_on_call(monkeypatch, models[kind], "transform")
    scored_df = predict(models[kind], unseen_df)
    assert scored_df.columns == [*unseen_df.columns, "prob"]
    np.testing.assert_allclose(
        collect_sorted_probabilities(scored_df), expected, rtol=0, atol=1e-14
    )
    assert predict(models[kind], unseen_df.filter("draw < 0")).collect() == []


@pytest.mark.parametrize("gap", ["NULL", "'nan'"])
def test_scoring_fails_on_missing_feature_value(rows, models, gap):
    invalid_df = rows.limit(1).selectExpr("* EXCEPT (a)", f"double({gap}) AS a")
    with pytest.raises(PythonException, match="missing feature"):
        predict(models["forest"], invalid_df).collect()


@pytest.mark.parametrize("kind", CANDIDATES_BY_KIND)
def test_loaded_bundle_uses_block_scoring(
    spark, trained, rows, models, kind, tmp_path, monkeypatch
):
    replace(trained[0].bundle, model=models[kind]).save(str(tmp_path))
    expected = score_with_mllib(models[kind], rows)
    fail_on_call(monkeypatch, models[kind], "transform")
    loaded_model = ModelBundle.load(spark, str(tmp_path)).model
    np.testing.assert_allclose(
        collect_sorted_probabilities(predict(loaded_model, rows)),
        expected,
        rtol=0,
        atol=1e-14,
    )


def test_large_forest_importances_do_not_resave_model(models, monkeypatch):
    expected = dict(explain.rank_importances(models["forest"].copy(), Scaler({}, {})))
    fail_on_call(monkeypatch, models["forest"], "save")
    actual = dict(explain.rank_importances(models["forest"], Scaler({}, {})))
    assert list(actual) == list(expected) and actual == pytest.approx(
        expected, abs=1e-12
    )


def test_block_scoring_matches_mllib_loss_curve(rows, models, monkeypatch):
    data = TrainingData(
        rows.selectExpr("*", "IF(draw < 2000, 'test', 'train') AS side"), None
    )
    expected = explain.loss_curve(models["boosting"].copy(), data).collect()
    fail_on_call(monkeypatch, models["boosting"], "evaluateEachIteration")
    actual = explain.loss_curve(models["boosting"], data).collect()
    assert len(actual) == 4
    np.testing.assert_allclose(np.array(actual), np.array(expected), rtol=0, atol=1e-12)
