"""Test per-task gradient boosting histograms with synthetic data."""

import tracemalloc

import numpy as np
import pytest

from riskmill.models import boosting
from riskmill.models.blocks import Block
from riskmill.models.walking import TreeTraversal
from tests.test_walking import find_leaf, make_random_growth


@pytest.mark.parametrize("depth", [0, 1, 5, 6, 7])
def test_level_histograms_are_exact_with_bounded_peak_memory(depth, monkeypatch):
    rng = np.random.default_rng(depth)
    growth = make_random_growth(rng, depth)
    bins = rng.integers(32, size=(25, 999), dtype=np.uint8)
    nodes = growth.open_nodes[::2]
    labels = rng.integers(2, size=999, dtype=np.uint8)
    sample_mask = rng.random(999) < 0.8
    margins = rng.normal(size=999).astype(np.float32)
    residuals = (
        2 * (2.0 * labels - 1 - np.tanh(margins, dtype=float)) / boosting.RESIDUAL_UNIT
    )
    expected = np.zeros((len(growth.gain), 25, 32, 2), np.int64)
    for row, residual in zip(bins.T[sample_mask], residuals[sample_mask]):
        expected[find_leaf(growth.tree, row), range(25), row] += (1, round(residual))
    state = boosting._BlockState(Block(0, bins, labels), {0: margins}, {0: sample_mask})
    monkeypatch.setattr(boosting, "settle_worker", lambda: None)
    tracemalloc.start()
    try:
        (histograms,) = boosting._build_histograms(
            {0: (TreeTraversal(growth.tree), nodes)}, 32, False, iter([state])
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(histograms[0], expected[nodes])
    all_pair_tables_bytes = 13 * len(nodes) * 32**2 * 8
    assert peak_bytes < all_pair_tables_bytes + 4 * bins.nbytes
