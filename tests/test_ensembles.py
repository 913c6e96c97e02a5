"""Tests for random forests and gradient-boosted trees trained on binned blocks."""

import weakref
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)

from riskmill.models import boosting, ensembles, forest
from riskmill.models.blocks import Block
from riskmill.models.candidates import (
    COLUMN_SAMPLED_BOOSTING,
    GRADIENT_BOOSTING,
    RANDOM_FOREST,
)
from riskmill.models.ensembles import fits_on_blocks
from riskmill.models.fitting import (
    BLOCKS_SETTING,
    TASKS_SETTING,
    fit,
    fit_all,
    prepare_examples,
    predict,
)
from riskmill.models.trees import Tree
from riskmill.models.walking import TreeTraversal
from riskmill.runtime import exists
from tests.models import SMALL_CANDIDATES, SMALL_FOREST
from tests.support import settings

FEATURES = ["a", "b", "c", "d", "e"]
STUMP = Tree(
    np.zeros(3, np.int32), np.array([9, 255, 255], np.uint8), np.array([1, 1, 2]), 1
)


def create_applicants_df(spark, num_rows, levels=20):
    """Create synthetic applicants whose default risk rises with ``a`` and falls with ``b``."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.integers(levels, size=(num_rows, 5)) / levels, columns=FEATURES
    )
    pdf["defaulted"] = (rng.random(num_rows) < 0.3 + 0.4 * pdf.a - 0.25 * pdf.b).astype(
        "int32"
    )
    return spark.createDataFrame(pdf.assign(draw=np.arange(num_rows)))


def predict_probabilities(model, df):
    return [
        prob for _, prob in sorted(predict(model, df).select("draw", "prob").collect())
    ]


@pytest.mark.parametrize(
    "candidate",
    [
        GRADIENT_BOOSTING.with_settings(
            maxIter=22, maxDepth=3, subsamplingRate=1.0, minInstancesPerNode=50
        ),
        RANDOM_FOREST.with_settings(
            numTrees=2,
            maxDepth=9,
            bootstrap=False,
            featureSubsetStrategy="all",
            minInstancesPerNode=40,
        ),
    ],
    ids=["boosting", "forest"],
)
def test_block_training_matches_mllib_without_sampling(spark, candidate, tmp_path):
    df = create_applicants_df(spark, 6000)
    examples = prepare_examples(df, FEATURES)
    mllib_model = fit(candidate, examples)
    with settings(spark, {BLOCKS_SETTING: 1}):
        fit(candidate, examples).save(f"{tmp_path}/model")
    model = PipelineModel.load(f"{tmp_path}/model")
    assert predict_probabilities(model, df) == pytest.approx(
        predict_probabilities(mllib_model, df), abs=1e-5
    )
    trees = model.stages[-1]
    expected_trees = mllib_model.stages[-1]
    assert trees.totalNumNodes == expected_trees.totalNumNodes
    assert trees.featureImportances.toArray() == pytest.approx(
        expected_trees.featureImportances.toArray(), abs=1e-5
    )
    assert {
        name: trees.getOrDefault(name) for name in candidate.settings
    } == candidate.settings
    assert trees.isSet("weightCol") == candidate.balanced


@pytest.mark.parametrize(
    "candidate, share",
    [(SMALL_FOREST, 1), (COLUMN_SAMPLED_BOOSTING.with_settings(maxIter=2), 0.8)],
    ids=["forest", "boosting"],
)
def test_large_fit_uses_blocks_and_samples_from_all_rows(
    spark, candidate, share, tmp_path, monkeypatch
):
    df = spark.range(130_000).selectExpr(
        "id AS draw",
        "id / 7 AS a",
        "hash(id) AS b",
        "int(id > 99000 OR id % 50 = 0) AS defaulted",
    )
    monkeypatch.setattr(
        candidate.classifier, "fit", lambda *_: pytest.fail("fitted row by row")
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with settings(spark, {TASKS_SETTING: 2}):
        model = fit(candidate, prepare_examples(df, ["a", "b"]))
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    model.stages[-1].save(f"{tmp_path}/trees")
    roots_df = (
        spark.read.parquet(f"{tmp_path}/trees/data")
        .select("nodeData.*")
        .where("id = 0")
    )
    sample_sizes = [root.rawCount for root in roots_df.collect()]
    assert len(set(sample_sizes)) > 1 and sample_sizes == pytest.approx(
        [130_000 * share] * len(sample_sizes), rel=0.01
    )
    assert (
        predict(model, df).where("int(prob > 0.5) != defaulted").count()
        < 0.04 * 130_000
    )


def test_model_is_independent_of_parallelism_passes_and_other_candidates(
    spark, monkeypatch
):
    examples = prepare_examples(create_applicants_df(spark, 3000, levels=500), FEATURES)
    with settings(spark, {BLOCKS_SETTING: 1}):
        fitted_separately = [fit(candidate, examples) for candidate in SMALL_CANDIDATES]
        monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
        for classifier_cls in (GBTClassifier, RandomForestClassifier):
            monkeypatch.setitem(ensembles._MIN_ROWS_PER_TASK, classifier_cls, 1)
        monkeypatch.setattr(boosting, "_MOST_DIRECT_RESULTS", 1)
        monkeypatch.setattr(forest, "_CELLS_PER_PASS", 2000)
        fitted_together = fit_all(SMALL_CANDIDATES, examples)
    for pair in zip(fitted_separately, fitted_together, strict=True):
        expected, actual = (
            model.stages[-1].toDebugString.splitlines()[1:] for model in pair
        )
        assert len(expected) > 10 and expected == actual


def test_unsupported_estimators_and_params_fall_back_to_mllib(spark):
    assert fits_on_blocks(GBTClassifier()) and fits_on_blocks(
        RandomForestClassifier(weightCol="w")
    )
    unsupported = [
        LogisticRegression(),
        GBTClassifier(weightCol="w"),
        GBTClassifier(minInfoGain=0.1),
        RandomForestClassifier(impurity="entropy"),
        RandomForestClassifier(maxBins=300),
        RandomForestClassifier(maxDepth=25),
    ]
    assert not any(map(fits_on_blocks, unsupported))


@pytest.mark.parametrize(
    "width, bins, scans", [(1, 32, 1), (4, 32, 2), (25, 32, 13), (3, 256, 3)]
)
def test_boosting_histograms_scan_features_with_few_bins_in_pairs(
    width, bins, scans, monkeypatch
):
    rng = np.random.default_rng(2)
    feature_bins = rng.integers(bins, size=(width, 999), dtype=np.uint8)
    labels = rng.integers(2, size=999, dtype=np.uint8)
    sample_mask = rng.random(999) < 0.8
    margins = rng.normal(size=999).astype(np.float32)
    state = boosting._BlockState(
        Block(0, feature_bins, labels), {0: margins}, {0: sample_mask}
    )
    calls, bincount = [], np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(1) or bincount(*args)
    )
    (histograms,) = boosting._build_histograms(
        {0: (TreeTraversal(STUMP), np.array([2, 1]))}, bins, False, iter([state])
    )
    residuals = (
        2 * (2.0 * labels - 1 - np.tanh(margins, dtype=float)) / boosting.RESIDUAL_UNIT
    )
    expected = np.zeros((2, width, bins, 2), np.int64)
    for row in np.flatnonzero(sample_mask):
        expected[
            int(feature_bins[0, row] <= 9), range(width), feature_bins[:, row]
        ] += (1, round(residuals[row]))
    assert np.array_equal(histograms[0], expected) and len(calls) == scans


def test_forest_task_builds_histograms_without_retaining_all_blocks():
    block_refs = []
    expected = np.zeros((1, 2, 2, 32), np.int64)

    def generate_blocks():
        for block_id in range(6):
            assert sum(ref() is not None for ref in block_refs) <= 2
            feature_bins = np.random.default_rng(block_id).integers(
                32, size=(2, 501), dtype=np.uint8
            )
            block_refs.append(weakref.ref(feature_bins))
            np.add.at(
                expected[0],
                (1 * (feature_bins[0] > 9), feature_bins[0] % 2, feature_bins[1]),
                1,
            )
            yield Block(block_id, feature_bins, feature_bins[0] % 2)

    level = forest._Level(STUMP, np.array([1, 2]), np.array([[1], [1]]))
    levels = SimpleNamespace(value={0: level, 1: level})
    sample_count_lookup = forest._build_sample_count_lookup(1.0, False)
    histograms = dict(
        forest._count(levels, 32, 0, sample_count_lookup, generate_blocks())
    )
    assert np.array_equal(histograms[0], expected) and np.array_equal(
        histograms[1], expected
    )


def test_forest_uses_reliable_checkpoint_and_cleans_it_up(spark, monkeypatch):
    checkpoint_dirs = []

    def grow_forest_spy(blocks, *args):
        assert blocks.isCheckpointed() and not blocks.getStorageLevel().useMemory
        checkpoint_dirs.append(blocks.getCheckpointFile())
        return forest.grow_forest(blocks, *args)

    monkeypatch.setattr(ensembles, "grow_forest", grow_forest_spy)
    with settings(spark, {BLOCKS_SETTING: 1}):
        fit(SMALL_FOREST, prepare_examples(create_applicants_df(spark, 500), FEATURES))
    assert [exists(spark, path) for path in checkpoint_dirs] == [False]
