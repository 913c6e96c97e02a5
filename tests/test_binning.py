"""Test feature binning with synthetic data."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from riskmill.models import blocks


@pytest.mark.parametrize("count", [0, 1, 31, 255])
def test_binning_matches_searchsorted_without_calling_it(count, monkeypatch):
    bin_edges = np.linspace(0, 9, count)
    adjacent_values = [
        np.nextafter(bin_edges, direction) for direction in (-np.inf, np.inf)
    ]
    values = np.concatenate(
        [bin_edges, *adjacent_values, [-np.inf, -0.0, np.inf, np.nan]]
    )
    expected = [
        np.searchsorted(bin_edges, column).tolist() for column in (values, -values)
    ]
    data = {"values": [[value, -value] for value in values], "label": [1] * len(values)}
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    monkeypatch.setattr(
        np, "searchsorted", lambda *_: pytest.fail("searched value by value")
    )
    (packed,) = blocks._pack_blocks(
        [bin_edges, bin_edges], 1, iter([pa.record_batch(data)])
    )
    assert (
        blocks._unpack_block(SimpleNamespace(**packed.to_pylist()[0])).bins.tolist()
        == expected
    )
