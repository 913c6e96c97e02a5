"""Vectorized word tokenization for batches of text."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskmill.llm.batches import byte_view, from_bytes, lengths_to_offsets


def byte_lookup_table(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that marks the ASCII ``characters``."""
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    return table


IS_SPACE = byte_lookup_table(string.whitespace)
IS_PUNCTUATION = byte_lookup_table(string.punctuation)


class Words(NamedTuple):
    """Flattened words of a batch of texts; text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    values: pa.StringArray
    offsets: np.ndarray


def split_words(texts: pa.Array, split_punctuation: bool = False) -> Words:
    """Split texts on ASCII whitespace, optionally treating punctuation runs as separate words."""
    data, text_offsets = byte_view(texts)
    class_by_byte = (~IS_SPACE).astype(np.uint8) + (IS_PUNCTUATION & split_punctuation)
    classes = class_by_byte[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text_offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(classes[run_offsets[:-1]])
    values = from_bytes(
        data[classes > 0],
        lengths_to_offsets(np.diff(run_offsets)[word_runs]),
        pa.string(),
    )
    return Words(values, np.searchsorted(run_offsets[word_runs], text_offsets))


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, with one code per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Apply ``factorize`` to pairs of integers below 2**31."""
    return factorize(first << 32 | second)
