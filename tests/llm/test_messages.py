"""Serialization round-trip tests for the number and word runs exchanged between tasks."""

import numpy as np
import pyarrow as pa
import pytest

from riskmill.llm import messages
from riskmill.llm.messages import MIN_COMPRESSION_SIZE

SIZES = [
    [],
    [1] * 50,
    [5000],
    [3, MIN_COMPRESSION_SIZE, 1, MIN_COMPRESSION_SIZE - 1, 900, 2],
]


@pytest.mark.parametrize("sizes", SIZES)
def test_number_runs_round_trip_with_mixed_integer_widths(sizes):
    sizes, rng = np.array(sizes, np.int64), np.random.default_rng(0)
    arrays = [
        rng.integers(limit, size=sizes.sum()) for limit in (2**20, 1, 2**63 - 1, 256)
    ]
    tables = (
        pa.table({"run": messages.encode_number_runs(values, sizes), "size": sizes})
        for values in arrays
    )
    assert np.array_equal(
        messages.decode_number_runs(pa.concat_tables(tables), "run"),
        np.concatenate(arrays),
    )


@pytest.mark.parametrize("sizes", SIZES)
def test_words_round_trip(sizes):
    sizes = np.array(sizes, np.int64)
    words = [f"wö\0{number}".encode() for number in range(sizes.sum())]
    encoded = pa.table({"run": messages.encode_word_runs(words, sizes), "size": sizes})
    assert messages.decode_word_runs(encoded, "run").to_pylist() == words
    assert messages.unpack_words(pa.scalar(messages.pack_words(words))) == words
