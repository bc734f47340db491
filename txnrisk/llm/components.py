"""Computes the connected components of a graph from its edge list."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from txnrisk.llm.frames import MaterializedTable

_FOREST_SCHEMA = "node long, component long"


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> MaterializedTable:
    """Return ``(node, component)`` rows, where ``component`` is the smallest node ID in the node's component.

    The smallest node itself is omitted. ``edges`` must have two integer columns.

    Each task first contracts its edges into stars. Until convergence, each iteration then applies pointer jumping,
    repartitions the edges by node and contracts them again, which at least halves every path. Each task holds at
    most about ``links_per_task`` edges at a time.
    """
    contract = partial(_contract_partition, links_per_task)
    edge_table = MaterializedTable.store(edges.toDF("node", "component"))
    num_tasks = max(1, math.ceil(edge_table.count / links_per_task))
    forest = MaterializedTable.store(
        edge_table.rows.coalesce(num_tasks).mapInArrow(contract, _FOREST_SCHEMA)
    )
    while num_tasks > 1 and not _has_converged(forest.rows):
        parents = MaterializedTable.store(
            forest.rows.groupBy("node").agg(F.min("component").alias("parent"))
        )
        compressed = parents.add_to(forest.rows, "component").select(
            "node", coalesce("parent", "component")
        )
        partitioned = (
            compressed.toDF("node", "component")
            .repartition(num_tasks, "node")
            .distinct()
            .sortWithinPartitions("node")
        )
        forest = MaterializedTable.store(
            partitioned.mapInArrow(contract, _FOREST_SCHEMA)
        )
    return forest


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph with nodes 0 to ``num_nodes`` - 1."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root


def _contract_partition(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns], axis=1))
        if sum(map(len, buffer)) >= limit:
            yield _contract_to_stars(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(np.concatenate(buffer))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(edges.astype(np.int64), return_inverse=True)
    roots = nodes[
        local_connected_components(len(nodes), *node_indices.reshape(-1, 2).T)
    ]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "component": roots[nodes != roots]}
    )


def _has_converged(forest: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = forest.selectExpr(
        "stack(2, node, 1, 0, component, 0, 1) AS (node, parents, children)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("parents").alias("parents"), F.sum("children").alias("children")
    )
    return degrees.filter("parents > 1 OR parents > 0 AND children > 0").isEmpty()
