"""Distributed connected components over an edge list, using alternating star operations (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from reelrank.operators.joins import join_by_id
from reelrank.sources.scratch import stage

EDGE_SCHEMA = "node bigint, root bigint"

_MAX_EDGES_IN_MEMORY = 1 << 19
_MAX_ROUNDS = 200


def merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components joined by each edge. Input and output labels are each component's smallest node index."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
    return labels


def build_star_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set that preserves the components: one edge from each non-root node to its root."""
    non_root_idx = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.record_batch(
        {"node": nodes[non_root_idx], "root": nodes[labels[non_root_idx]]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer edges in bounded chunks and contract each chunk into a star forest."""

    def contract(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        ]
        nodes, node_idx = np.unique(np.concatenate(endpoints), return_inverse=True)
        return build_star_edges(
            nodes, merge(np.arange(len(nodes)), *np.split(node_idx, 2))
        )

    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _MAX_EDGES_IN_MEMORY:
            yield contract(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield contract(buffer)


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Apply pointer jumping: replace each edge's root with that root's smallest parent, if it has one."""
    parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "parent")
    return join_by_id(edges, parents, "root", "left").select(
        "node", coalesce("parent", "root").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        bool_or(col("side") == 0).alias("points"), count("*").alias("n_links")
    )
    return degrees.filter(col("points") & (col("n_links") > 1)).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest id in its component.

    Root nodes have no output row. The number of rounds is logarithmic in the longest path, and each round is
    staged to shared storage. A node's edges never need to fit in a single task.
    """
    src, dst = map(col, ("one", "other"))
    edges = (
        edges.toDF("one", "other")
        .filter(src != dst)
        .select(greatest(src, dst), least(src, dst))
    )
    for _ in range(_MAX_ROUNDS):
        edges_by_node = (
            edges.toDF("node", "root")
            .hint("rebalance", "node")
            .sortWithinPartitions("node")
        )
        edges = stage(edges_by_node.mapInArrow(_contract_edges, EDGE_SCHEMA))
        if _is_star_forest(edges):
            return edges
        edges = _shortcut_edges(edges)
    raise RuntimeError(f"the components did not settle in {_MAX_ROUNDS} rounds")
