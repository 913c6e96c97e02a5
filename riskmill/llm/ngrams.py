"""Hashed character n-gram features of full texts, as sparse matrices for linear models."""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.llm.batches import (
    ROW_BYTES,
    byte_view,
    map_batches,
    lengths_to_offsets,
    to_record_batch,
    slice_by_size,
    iter_text_chunks,
)
from riskmill.llm.words import byte_lookup_table

# Small chunks keep the sort in cache and let a row index and a feature index share a 32-bit key.
NGRAM_CHUNK_BYTES = 1 << 18
MAX_HASH_BITS = 32 - (NGRAM_CHUNK_BYTES // ROW_BYTES - 1).bit_length()

_IS_SEPARATOR = byte_lookup_table(
    string.whitespace + string.punctuation + string.digits
)
_SEPARATOR_TO_SPACE = bytes(np.where(_IS_SEPARATOR, ord(" "), np.arange(256)).tolist())
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TOTALS_SCHEMA = pa.schema({"feature": pa.int64(), "total": pa.int64()})


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format; row ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def stacked(cls, parts: Sequence["SparseRows"]) -> "SparseRows":
        """Stack one or more matrices vertically."""
        offsets = lengths_to_offsets(
            np.concatenate([np.diff(part.offsets) for part in parts])
        )
        _, columns, values = zip(*parts)
        return cls(offsets, np.concatenate(columns), np.concatenate(values))

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices and values of one row."""
        entries = slice(self.offsets[index], self.offsets[index + 1])
        return self.columns[entries], self.values[entries]

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once for every stored entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets))

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry scalars or vectors by row."""
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        sums = np.zeros((len(self.offsets) - 1, *entry_values.shape[1:]))
        sums[nonempty_rows] = np.add.reduceat(
            entry_values, self.offsets[nonempty_rows], axis=0
        )
        return sums

    def renumbered(self, column_mapping: np.ndarray) -> "SparseRows":
        """Remap column indices, dropping columns that map to a negative index."""
        columns = column_mapping[self.columns]
        valid_entries = np.flatnonzero(columns >= 0)
        return SparseRows(
            np.searchsorted(valid_entries, self.offsets),
            columns[valid_entries],
            self.values[valid_entries],
        )


@dataclass(frozen=True)
class CharacterNgrams:
    """Extracts character n-grams from lowercased, space-padded words, hashed to ``bits`` bits.

    Words are delimited by ASCII whitespace, digits and punctuation.
    """

    sizes: tuple[int, ...]
    bits: int

    def __post_init__(self) -> None:
        if not 0 < self.bits <= MAX_HASH_BITS:
            raise ValueError(
                f"Features can be hashed to between 1 and {MAX_HASH_BITS} bits"
            )

    def in_chunks(self, texts: pa.Array) -> Iterator[SparseRows]:
        """Split any number of texts into chunks and yield the ``counts`` of each chunk."""
        sizes = np.diff(byte_view(texts)[1])
        return (
            self.counts(texts[span]) for span in slice_by_size(sizes, NGRAM_CHUNK_BYTES)
        )

    def counts(self, texts: pa.Array) -> SparseRows:
        """Count the occurrences of each feature in each text of a single chunk."""
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts.cast(pa.string())), "", " "
        )
        joined = byte_view(padded)[0].tobytes().translate(_SEPARATOR_TO_SPACE).decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        row_prefixes = np.arange(len(texts), dtype=np.uint32) << self.bits
        key_prefixes = np.repeat(row_prefixes, pc.utf8_length(padded).to_numpy())

        in_word = code_points != ord(" ")
        keys = []
        hashes = code_points * _HASH_MULTIPLIER
        is_valid = in_word
        for size in range(1, max(self.sizes) + 1):
            if size > 1:
                hashes = (
                    (hashes ^ hashes >> 15)[:-1] + code_points[size - 1 :]
                ) * _HASH_MULTIPLIER
                is_valid = _within_word_mask(in_word, size)
            if size in self.sizes:
                keys.append(
                    (key_prefixes[: len(hashes)] | hashes >> 32 - self.bits)[is_valid]
                )
        keys = np.sort(np.concatenate(keys))

        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        boundaries = np.flatnonzero(is_boundary)
        unique_keys = keys[boundaries[:-1]]
        offsets = np.append(
            np.searchsorted(unique_keys, row_prefixes), len(unique_keys)
        )
        features = unique_keys & (1 << self.bits) - 1
        return SparseRows(offsets, features, np.diff(boundaries).astype(np.float32))

    def text_frequencies(self, texts: DataFrame) -> np.ndarray:
        """Return each feature's document frequency. The ``text`` column must not contain nulls."""
        return self.totals(texts, lambda counts: 1)

    def totals(
        self, texts: DataFrame, weight_func: Callable[[SparseRows], np.ndarray | int]
    ) -> np.ndarray:
        """Sum the integer weights returned by ``weight_func`` per feature across all rows."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(1 << self.bits, np.int64)
            for chunk in iter_text_chunks(
                batches, "text", chunk_bytes=NGRAM_CHUNK_BYTES
            ):
                counts = self.counts(chunk["text"])
                np.add.at(sums, counts.columns, weight_func(counts))
            nonzero_features = np.flatnonzero(sums)
            yield to_record_batch(
                [nonzero_features, sums[nonzero_features]], _TOTALS_SCHEMA
            )

        partial_sums = map_batches(texts.select("text"), sum_partition, _TOTALS_SCHEMA)
        merged = (
            partial_sums.groupBy("feature").agg(F.sum("total").alias("total")).toArrow()
        )
        totals = np.zeros(1 << self.bits, np.int64)
        totals[merged["feature"].to_numpy()] = merged["total"].to_numpy()
        return totals

    def numbering(self, features: np.ndarray) -> np.ndarray:
        """Build a column mapping for ``SparseRows.renumbered`` that selects only ``features``."""
        column_mapping = np.full(1 << self.bits, -1, np.int32)
        column_mapping[features] = np.arange(len(features))
        return column_mapping


def _within_word_mask(in_word: np.ndarray, size: int) -> np.ndarray:
    """Flag the start positions of n-grams that overlap a word and have no interior spaces."""
    if size == 2:
        return in_word[:-1] | in_word[1:]
    count = max(len(in_word) - size + 1, 0)
    return np.logical_and.reduce(
        [in_word[shift : shift + count] for shift in range(1, size - 1)]
    )
