"""Distributed connected components for graphs too large for a single machine.

Each iteration redirects every edge to its parent's smallest parent, then merges the edges within
each partition. These are the large-star and small-star steps of Kiveris et al. (2014). The latter
is extended from one node's edges to a whole partition, so shallow graphs need few iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from chaincrew.operators.skew import join_summary
from chaincrew.sources.workspace import materialize

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_MERGE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id`` given edges between ``node`` and ``parent``.

    The component id is the smallest node in the component; that node is omitted from the result.
    Edges are undirected, may be duplicated, and must not contain nulls.
    """
    forest = _merge_edges(edges)
    while not _is_star_forest(forest):
        forest = _merge_edges(_compress_paths(forest))
    # Deduplicate: a node with children in several partitions gets an edge to the root from each.
    return forest.distinct().withColumnRenamed("parent", "component_id")


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return ``roots`` (each index's smallest connected index) after adding the given edges."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def find_component_min_nodes(nodes: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return each node's component minimum. Edges to any other hub would skew one partition."""
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    return min_nodes[roots]


def _merge_edges(edges: DataFrame) -> DataFrame:
    """Merge edges, partitioning by the larger endpoint so a component's root is not a hot key."""
    oriented_edges = edges.select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    edges_by_node = oriented_edges.repartition("node").sortWithinPartitions("node")
    return materialize(
        edges_by_node.mapInArrow(_merge_partition_edges, EDGE_SCHEMA), "components"
    )


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_MERGE:
            yield _to_star_edges(pa.concat_batches(buffer))
            # Carry over the last edge in case its node has more edges in the next batch.
            buffer = [batch[-1:]]
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoint_idx = np.unique(np.concatenate(edges.columns), return_inverse=True)
    parents = nodes[
        union_components(np.arange(len(nodes)), *endpoint_idx.reshape(2, -1))
    ]
    return pa.record_batch({"node": nodes, "parent": parents}).filter(nodes != parents)


def _compress_paths(forest: DataFrame) -> DataFrame:
    grandparents = (
        forest.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = join_summary(forest, grandparents, ["parent"], "left")
    return joined.select("node", coalesce("grandparent", "parent").alias("parent"))


def _is_star_forest(forest: DataFrame) -> bool:
    """Return whether every node has one parent, counting a node with children as its own parent."""
    return (
        forest.union(forest.select("parent", "parent"))
        .groupBy("node")
        .agg((F.min("parent") < F.max("parent")).alias("is_torn"))
        .filter("is_torn")
        .count()
        == 0
    )
