"""Distributed connected components for graphs of any size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from legwork.llm.documents import build_skew_safe_lookup
from legwork.workspace import materialize

EDGE_SCHEMA = "node long, other long"
EDGES_PER_TASK = 250_000


def label_components(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``root`` and ``component_id`` to ``nodes``, which must have ``node`` and ``first_id``.

    ``edges`` holds undirected ``node, other`` pairs. ``root`` is the minimum node in the component
    and ``component_id`` its minimum ``first_id``. An isolated node forms its own component.
    """
    roots = _converge_to_stars(edges, links_per_task).withColumnRenamed("other", "root")
    nodes_with_root = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_ids = build_skew_safe_lookup(
        nodes_with_root, "root", F.min("first_id").alias("component_id")
    )
    return nodes_with_root.join(component_ids, "root")


def union_sets(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each ``left, right`` pair in place. A label is its set's minimum index."""
    while (is_disjoint := labels[left] != labels[right]).any():
        left = labels[left[is_disjoint]]
        right = labels[right[is_disjoint]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def build_spanning_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to its set's minimum. ``nodes`` must be sorted."""
    non_roots = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.record_batch(
        {"node": nodes[non_roots], "other": nodes[labels[non_roots]]}
    )


def _converge_to_stars(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Rewrite the edges until each points directly to the minimum node of its component.

    This alternates the large-star and small-star steps of Kiveris et al. (2014). Each is an
    aggregation and a join, so no task has to collect a high-degree node's neighbours.
    """
    edges = _contract_locally(edges, links_per_task)
    while not _is_star_forest(edges):
        edges = _contract_locally(_small_star(_large_star(edges)), links_per_task)
    return edges


def _contract_locally(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Contract components within evenly sized partitions to reduce the number of iterations.

    Every output edge points from the larger node to the smaller.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition := list(batches):
            endpoints = np.concatenate(
                [column.to_numpy() for column in pa.concat_batches(partition).columns]
            )
            nodes, positions = np.unique(endpoints, return_inverse=True)
            labels = np.arange(len(nodes))
            union_sets(labels, *positions.reshape(2, -1))
            yield build_spanning_edges(nodes, labels)

    edges = materialize(edges.select("node", "other").distinct())
    partitioned_edges = edges.repartition(edges.count() // links_per_task + 1)
    return materialize(
        partitioned_edges.mapInArrow(contract_partition, EDGE_SCHEMA).distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = build_skew_safe_lookup(edges, "node", F.min("other")).toDF(
        "other", "lowest"
    )
    joined = edges.join(min_neighbours, "other", "left")
    return joined.select("node", coalesce("lowest", "other").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = build_skew_safe_lookup(
        edges, "node", F.min("other").alias("lowest")
    )
    neighbour_edges = edges.join(min_neighbours, "node").select("other", "lowest")
    return min_neighbours.union(neighbour_edges).toDF("node", "other")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(
        posexplode(array("node", "other")).alias("is_lower", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("is_lower").alias("is_root"), count("*").alias("n")
    )
    return degrees.filter("is_root = 0 AND n > 1").count() == 0
