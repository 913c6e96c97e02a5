"""Cached blocks of binned training rows, one byte per feature, for multi-pass tree training."""

import gc
import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, Row, SparkSession

from riskmill.runtime import discard_checkpoint, get_shared_folder, ship_library

BLOCK_ROWS = 60_000
STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

_MAX_ROWS_PER_TASK = 2_000_000
_BINNING_SAMPLE_ROWS = 10_000
_REUSED_BYTES = 30 * 1024 * 1024


class Block(NamedTuple):
    """A block of rows with feature-major ``bins`` and labels. ``number`` seeds row sampling."""

    number: int
    bins: np.ndarray
    labels: np.ndarray


def find_bin_edges(df: DataFrame, n_rows: int, max_bins: int) -> list[np.ndarray]:
    """Compute the edges of up to ``max_bins`` bins of roughly equal weight for each feature.

    ``df`` has ``n_rows`` rows with ``values`` and ``weight`` columns. As in MLlib, the edges are
    estimated from a sample of bounded size; all rows are then binned and used for training.
    """
    fraction = min(max(_BINNING_SAMPLE_ROWS, max_bins**2) / n_rows, 1.0)
    sample = df.sample(fraction=fraction, seed=0).select("values", "weight").toArrow()
    vectors = sample["values"].combine_chunks()
    weights = sample["weight"].to_numpy()
    return [
        _compute_bin_edges(values, weights, max_bins)
        for values in _to_feature_major(vectors)
    ]


def find_bins(cuts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's uint8 bin index: the number of ``cuts`` (at most 255) below it.

    Comparing against every bin edge is faster than binary search, which mispredicts branches.
    """
    at_or_below_edge = np.ascontiguousarray(values) <= cuts[:, None]
    return len(cuts) - at_or_below_edge.view(np.uint8).sum(0, np.uint8)


def build_binned_blocks(
    df: DataFrame, n_rows: int, cuts: list[np.ndarray], min_rows_per_task: int
) -> RDD:
    """Pack binned ``values`` and ``label`` into blocks distributed evenly across partitions.

    Block contents depend only on the layout of ``df``, not on the number of tasks.
    """
    spark = df.sparkSession
    ship_library(spark)
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / (n_cores * _MAX_ROWS_PER_TASK))
    n_tasks = min(n_cores * n_waves, math.ceil(n_rows / min_rows_per_task))
    pack = partial(_pack_blocks, cuts, df.rdd.getNumPartitions())
    schema = "number int, bins binary, labels binary"
    packed_df = df.select("values", "label").mapInArrow(pack, schema)
    return packed_df.repartitionById(n_tasks, "number").rdd.map(_unpack_block)


@contextmanager
def in_shared_storage(spark: SparkSession, blocks: RDD) -> Iterator[None]:
    """Checkpoint unmaterialized ``blocks`` to shared storage for the duration of the context.

    Intended for passes whose compute time far exceeds their read time. Caching would pin every pass
    to the executors that happened to be available during the first one.
    """
    get_shared_folder(spark)
    try:
        blocks.persist(STORAGE_LEVEL).checkpoint()
        blocks.count()
    finally:
        blocks.unpersist()
    try:
        yield
    finally:
        discard_checkpoint(spark, blocks)


@cache
def settle_worker() -> None:
    """Tune garbage collection and allocation for many short tasks, once per Python worker."""
    # A full garbage collection follows every task. Freezing avoids rescanning the loaded modules.
    gc.collect()
    gc.freeze()
    # Freeing a buffer this large raises glibc's mmap threshold, so smaller buffers are reused.
    np.empty(_REUSED_BYTES, np.uint8)


def _to_feature_major(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).T


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= max_bins:
        return midpoints
    counts = np.bincount(inverse, weights)
    ranks = np.arange(1, max_bins)
    nearest = np.searchsorted(
        counts.cumsum()[:-1] + counts[1:] / 2, ranks * counts.sum() / max_bins
    )
    # When several edges fall on one frequent value, shift the duplicates to subsequent values.
    edge_indices = np.maximum.accumulate(nearest - ranks) + ranks
    return midpoints[edge_indices[edge_indices < len(midpoints)]]


def _pack_blocks(
    cuts: list[np.ndarray], partitions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    binned_batches = [
        np.array(
            [*map(find_bins, cuts, _to_feature_major(values)), labels.to_numpy()],
            np.uint8,
        )
        for values, labels in (batch.columns for batch in batches if batch.num_rows)
    ]
    if not binned_batches:
        return
    binned = np.concatenate(binned_batches, axis=1)
    for index, block in enumerate(
        np.array_split(binned, math.ceil(binned.shape[1] / BLOCK_ROWS), 1)
    ):
        block_id = pa.array(
            [index * partitions + TaskContext.get().partitionId()], pa.int32()
        )
        columns = {"bins": [block[:-1].tobytes()], "labels": [block[-1].tobytes()]}
        yield pa.record_batch({"number": block_id, **columns})


def _unpack_block(row: Row) -> Block:
    labels = np.frombuffer(row.labels, np.uint8)
    return Block(
        row.number, np.frombuffer(row.bins, np.uint8).reshape(-1, len(labels)), labels
    )
