"""Exact top-k search by inner product, with branch and bound over a vertical layout.

Queries and candidates are hash-partitioned into groups of bounded size. Each task searches a tile,
one query group against one candidate group; nothing is broadcast. The task stores candidates by
dimension and accumulates scores one block of dimensions at a time. By Cauchy-Schwarz, the remaining
blocks add at most the product of the two remaining norms, so after each block the pairs that cannot
reach a query's k-th best score are pruned and the rest are compacted (based on de Vries et al.,
"Efficient k-NN Search on Vertically Decomposed Data", 2002).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from riskmill.llm.batches import list_view
from riskmill.runtime import ship_library

QUERIES_PER_TASK = 8192
CANDIDATES_PER_TASK = 8192
BLOCKS = 8

_QUERIES_PER_STRIP = 32
# Below this fraction of unpruned pairs, gathering them is cheaper than multiplying whole blocks.
_SPARSE_THRESHOLD = 1 / 32
# Keeps scores and their bounds well within the 64-bit integer range.
_SQUARED_NORM_LIMIT = 2.0**61
_SCORE_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))


def quantize(vector: str, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if it does not fit in an int64."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "vector",
    exclude_own_key: bool = True,
    queries_per_task: int = QUERIES_PER_TASK,
    candidates_per_task: int = CANDIDATES_PER_TASK,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Vectors are integer arrays, scores are exact, and ties go to the smaller key. A row is skipped
    if its key, its vector or any component is null, or if its norm is too large for 64-bit scores.
    Shorter vectors are zero-padded. Rows that share a key are merged, keeping the highest score.
    Other columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(queries.sparkSession)
    query_groups = queries.count() // queries_per_task + 1
    candidate_groups = candidates.count() // candidates_per_task + 1
    tile_cols = ["query_group", "candidate_group"]
    query_tiles = _replicate_to_tiles(
        queries, key, vector, query_groups, candidate_groups, *tile_cols
    )
    candidate_tiles = _replicate_to_tiles(
        candidates, key, vector, candidate_groups, query_groups, *reversed(tile_cols)
    )

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_tile(
            _as_matrix(query_rows), _as_matrix(candidate_rows), k, exclude_own_key
        )

    # Tiles are small but compute-heavy, so partitions must not be coalesced by size.
    n_partitions = 2 * query_groups * candidate_groups
    query_tiles, candidate_tiles = (
        df.repartition(n_partitions, *tile_cols).groupBy(*tile_cols)
        for df in (query_tiles, candidate_tiles)
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        query_tiles.cogroup(candidate_tiles)
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


class VerticalIndex:
    """Candidate vectors stored by dimension, with their remaining norms after each block."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._columns = np.ascontiguousarray(vectors.T)
        self._block = vectors.shape[1] // BLOCKS
        self._left = _remaining_norms(vectors)

    def contenders(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, candidate indices and exact scores for a superset of each top k."""
        query_norms = _remaining_norms(queries)
        scores = np.zeros((len(queries), self._columns.shape[1]), queries.dtype)
        threshold = self._bar(queries, scores, 0, k)
        for block in range(BLOCKS):
            dimensions = slice(block * self._block, (block + 1) * self._block)
            scores += queries[:, dimensions] @ self._columns[dimensions]
            threshold = np.maximum(
                threshold, self._bar(queries, scores, dimensions.stop, k)
            )
            active = (
                scores + np.outer(query_norms[block], self._left[block])
                >= threshold[:, None]
            )
            if np.count_nonzero(active) < _SPARSE_THRESHOLD * active.size:
                break

        rows, cols = np.nonzero(active)
        scores = scores[rows, cols]
        for sparse_block in range(block + 1, BLOCKS):
            for dimension in range(
                sparse_block * self._block, (sparse_block + 1) * self._block
            ):
                scores += queries[rows, dimension] * self._columns[dimension, cols]
            active = (
                scores
                + query_norms[sparse_block, rows] * self._left[sparse_block, cols]
                >= threshold[rows]
            )
            rows = rows[active]
            cols = cols[active]
            scores = scores[active]
        return rows, cols, scores

    def _bar(
        self, queries: np.ndarray, scores: np.ndarray, next_dim: int, k: int
    ) -> np.ndarray:
        """Lower-bound the k-th best score by fully scoring the top candidate in each segment."""
        n_candidates = scores.shape[1]
        if n_candidates < k:
            return np.full(len(queries), -2 * _SQUARED_NORM_LIMIT, scores.dtype)
        n_segments = min(8 * k, n_candidates)
        length = n_candidates // n_segments
        top_indices = (
            scores[:, : n_segments * length]
            .reshape(len(queries), n_segments, length)
            .argmax(2)
        )
        top_indices += np.arange(n_segments) * length
        remaining = np.einsum(
            "qd,dqs->qs", queries[:, next_dim:], self._columns[next_dim:, top_indices]
        )
        return np.sort(np.take_along_axis(scores, top_indices, axis=1) + remaining)[
            :, -k
        ]


def _replicate_to_tiles(
    df: DataFrame,
    key: str,
    vector: str,
    n_groups: int,
    n_replicas: int,
    group_col: str,
    replica_col: str,
) -> DataFrame:
    """Hash valid rows into ``n_groups`` and replicate each to every group of the other side."""
    return (
        df.select(col(key).cast("long"), col(vector).cast("array<long>"))
        .toDF("id", "v")
        .filter("id IS NOT NULL AND forall(v, x -> x IS NOT NULL)")
        .distinct()
        .withColumn(group_col, pmod(xxhash64("id", "v"), lit(n_groups)))
        .withColumn(replica_col, expr(f"explode(sequence(0L, {n_replicas - 1}L))"))
    )


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and zero-padded vectors of rows whose norm is within the limit."""
    values, offsets = list_view(table["v"].combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(table), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    is_valid = _squared_norms(matrix) < _SQUARED_NORM_LIMIT
    return table["id"].to_numpy()[is_valid], matrix[is_valid]


def _search_tile(
    query_data: tuple[np.ndarray, np.ndarray],
    candidate_data: tuple[np.ndarray, np.ndarray],
    k: int,
    exclude_own_key: bool,
) -> pa.Table:
    (query_ids, queries), (candidate_ids, candidates) = query_data, candidate_data
    if not (len(query_ids) and len(candidate_ids)):
        return _SCORE_SCHEMA.empty_table()
    queries, candidates = _align_matrices(queries, candidates)
    index = VerticalIndex(candidates)
    # Over-fetch enough rows for k distinct keys besides the query's own, even with duplicate keys.
    depth = (
        int(np.sort(np.unique_counts(candidate_ids).counts - 1)[-k - 1 :].sum()) + k + 1
    )
    results = []
    for start in range(0, len(queries), _QUERIES_PER_STRIP):
        rows, cols, scores = index.contenders(
            queries[start : start + _QUERIES_PER_STRIP], depth
        )
        pairs = np.stack(
            [query_ids[start + rows], candidate_ids[cols], scores.astype(np.int64)]
        )
        results.append(
            _select_top_k(
                pairs[:, pairs[0] != pairs[1]] if exclude_own_key else pairs, k
            )
        )
    return pa.table(list(np.hstack(results)), schema=_SCORE_SCHEMA)


def _align_matrices(*matrices: np.ndarray) -> list[np.ndarray]:
    """Pad matrices to a common width divisible by ``BLOCKS``, using doubles if scores stay exact."""
    width = BLOCKS * max(-(-matrix.shape[1] // BLOCKS) or 1 for matrix in matrices)
    fits_double = all(_squared_norms(matrix).max() < 2.0**50 for matrix in matrices)
    return [
        np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])]).astype(
            float if fits_double else np.int64
        )
        for matrix in matrices
    ]


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix, dtype=float).sum(axis=-1)


def _remaining_norms(vectors: np.ndarray) -> np.ndarray:
    """Return an integer upper bound on the norm of all later blocks, per block and vector."""
    by_block = _squared_norms(vectors.reshape(len(vectors), BLOCKS, -1)).T
    remaining = np.zeros(by_block.shape)
    remaining[:-1] = np.cumsum(by_block[:0:-1], axis=0)[::-1]
    return np.ceil(np.sqrt(remaining) * (1 + 1e-12)).astype(vectors.dtype)


def _select_top_k(pairs: np.ndarray, k: int) -> np.ndarray:
    """Select each query's top ``k`` distinct candidates from (query, candidate, score) columns."""
    pairs = pairs[:, np.lexsort([-pairs[2], pairs[1], pairs[0]])]
    is_first_occurrence = np.ones(pairs.shape[1], bool)
    is_first_occurrence[1:] = (pairs[:2, 1:] != pairs[:2, :-1]).any(axis=0)
    pairs = pairs[:, is_first_occurrence]
    pairs = pairs[:, np.lexsort([-pairs[2], pairs[0]])]
    return pairs[:, np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0]) < k]
