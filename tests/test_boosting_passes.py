"""Test serialization and caching across boosting passes with synthetic data."""

import pickle

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier

from riskmill.models import boosting
from riskmill.models.blocks import Block
from riskmill.models.trees import Tree
from riskmill.models.walking import TreeTraversal
from riskmill.runtime import ship_library


def test_deep_level_histograms_fit_in_worker_buffer(spark, monkeypatch):
    rng = np.random.default_rng(3)
    counts = rng.poisson(1000, (16, 25, 32))
    residual_sums = rng.normal(0, counts**0.5 / boosting.RESIDUAL_UNIT).astype(np.int64)
    histogram = np.stack([counts, residual_sums], -1)
    collected = []
    original_collect = RDD.collect
    ship_library(spark)
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: collected.extend(original_collect(rdd)) or collected
    )
    total = boosting._total(
        spark.sparkContext.parallelize([{1: histogram}, {}, {1: histogram}], 3)
    )
    assert list(total) == [1] and np.array_equal(total[1], 2 * histogram)
    assert max(len(pickle.dumps(task_result)) for task_result in collected) < 64_000


@pytest.mark.parametrize("bound", [0, 127, 128, 2**15, 2**31, 2**60])
def test_histogram_packing_is_lossless(bound):
    histogram = np.array([[bound, 0, bound // 3], [-bound, bound, 0]]).T.reshape(
        1, 1, 3, 2
    )
    assert np.array_equal(boosting._Packed.of(histogram).unpack(), histogram)


def test_blocks_are_redistributed_after_each_checkpoint(spark, monkeypatch):
    sc = spark.sparkContext
    bins = np.arange(32, dtype=np.uint8).reshape(1, 32)
    existing_rdd_ids = set(sc._jsc.getPersistentRDDs())
    cached_rdd_counts = []
    original_total = boosting._total

    def spy_on_total(histograms):
        cached_rdd_counts.append(
            len(set(sc._jsc.getPersistentRDDs()) - existing_rdd_ids)
        )
        return original_total(histograms)

    ship_library(spark)
    monkeypatch.setattr(boosting, "_total", spy_on_total)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    blocks_rdd = sc.parallelize([Block(0, bins, bins[0] // 16)], 1)
    boosting.fit_boosted_trees(
        spark, blocks_rdd, [GBTClassifier(maxIter=6, maxDepth=1)], [1]
    )
    assert cached_rdd_counts == [1, 2, 2, 1, 2, 1]


def test_models_with_same_seed_and_fraction_share_sample_mask(monkeypatch):
    monkeypatch.setattr(boosting, "settle_worker", lambda: None)
    bins = np.zeros((1, 999), np.uint8)
    state = boosting._BlockState(Block(7, bins, bins[0]), {}, {})
    sampling_params = dict(
        enumerate([((42, 3), 0.8), ((42, 3), 0.8), ((42, 3), 0.5), ((1, 3), 0.8)])
    )
    rounds = {
        model_id: boosting._Round(
            TreeTraversal(Tree()), np.zeros(1), *sampling_params[model_id]
        )
        for model_id in sampling_params
    }
    sample_masks = pickle.loads(
        pickle.dumps(boosting._advance_state(rounds, state))
    ).drawn
    assert sample_masks[0] is sample_masks[1]
    for model_id, (seed, fraction) in sampling_params.items():
        expected_mask = (
            np.random.default_rng([*seed, 7, 1]).random(999, np.float32) < fraction
        )
        assert np.array_equal(sample_masks[model_id], expected_mask)
