"""Connected components of a graph with 64-bit node ids, using iterative contraction.

Each node is merged into the lowest-hash node among itself and its neighbours. In expectation, this
shrinks any graph by a constant factor (Lacki et al., "Connected Components at Scale via Local
Contractions", 2018). High-degree nodes are cheap because the minimum is partially aggregated.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from riskmill.llm.batches import map_batches, to_record_batch
from riskmill.runtime import checkpoint

EDGES_PER_TASK = 1_000_000

_LABEL_SCHEMA = pa.schema({"node": pa.int64(), "label": pa.int64()})


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign a component ``label`` to each ``node`` in an edge list with columns ``a`` and ``b``.

    Each label is the id of a node in that component. The graph is contracted until at most
    ``edges_per_task`` edges remain, and the remaining graph is labelled in a single task.
    """
    contractions = []
    edges = checkpoint(_deduplicate_edges(edges))
    for salt in count():
        if edges.count() <= edges_per_task:
            break
        contractions.append(parents := checkpoint(_find_min_neighbours(edges, salt)))
        for endpoint in ("a", "b"):
            edges = edges.join(parents.toDF(endpoint, "parent"), endpoint)
            edges = edges.withColumn(endpoint, col("parent")).drop("parent")
        edges = checkpoint(_deduplicate_edges(edges))

    labels = checkpoint(
        map_batches(edges.repartition(1), _label_partition, _LABEL_SCHEMA)
    )
    for parents in reversed(contractions):
        joined_df = parents.join(labels.toDF("parent", "label"), "parent", "left")
        labels = checkpoint(
            joined_df.select("node", coalesce("label", "parent").alias("label"))
        )
    return labels


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each node from 0 to ``num_nodes - 1`` to the smallest node id in its component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    endpoints = (
        struct(xxhash64(name, lit(salt)), col(name).alias("end")) for name in "ab"
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("least")
        )
        .groupBy("node")
        .agg(F.min("least")["end"].alias("parent"))
    )


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if edge_arrays:
        nodes, edge_index = np.unique(np.hstack(edge_arrays), return_inverse=True)
        yield to_record_batch(
            [nodes, nodes[local_connected_components(len(nodes), *edge_index)]],
            _LABEL_SCHEMA,
        )
