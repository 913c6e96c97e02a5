"""Lightweight text fingerprints that let models count duplicate texts once.

A family hash combines the minimum and maximum hashes of a text's five-word shingles. Exact
duplicates always match; near duplicates match unless an edit changes the minimum or maximum.
This keeps heavily duplicated texts from dominating a corpus, but is too coarse for deduplication.
"""

import numpy as np

from riskmill.llm.batches import byte_view, offsets_to_parent_indices
from riskmill.llm.words import Words

NO_FAMILY = 0

_SHINGLE_WORDS = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_family_hashes(words: Words) -> np.ndarray:
    """Return each text's family hash, or ``NO_FAMILY`` if the text is shorter than one shingle."""
    data, word_offsets = byte_view(words.values)
    byte_sums = np.add.reduceat(data, word_offsets[:-1], dtype=np.uint64)
    text_indices = offsets_to_parent_indices(words.offsets)
    max_shift = _SHINGLE_WORDS - 1
    shingle_starts = np.flatnonzero(
        text_indices[:-max_shift] == text_indices[max_shift:]
    )
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for shift in range(_SHINGLE_WORDS):
        hashes = (
            (hashes ^ hashes >> 32) + byte_sums[shingle_starts + shift]
        ) * _HASH_MULTIPLIER
    text_starts = np.flatnonzero(np.diff(text_indices[shingle_starts], prepend=-1))
    fingerprints = (
        np.minimum.reduceat(hashes, text_starts)
        ^ np.maximum.reduceat(hashes, text_starts) >> 1
    )
    family_hashes = np.full(len(words.offsets) - 1, NO_FAMILY, np.int64)
    family_hashes[text_indices[shingle_starts[text_starts]]] = fingerprints.view(
        np.int64
    )
    return family_hashes
