"""Similarity edge counts for vectors with too many neighbours to enumerate.

A cluster of near-duplicates has a quadratic number of edges, so they are never materialised. Each
high-degree (``crowded``) vector is compared with its whole component, in tiles that return only
per-vector counts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from legwork.operators.joins import broadcast_if_small
from legwork.workspace import materialize


def count_dense_edges(
    members: DataFrame, embeddings: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Compute partial counts of the edges within each component that have a ``crowded`` endpoint.

    ``members`` has ``node, crowded`` and the component's ``root``, and ``embeddings`` has ``node,
    embedding, copies``. The result has ``node, links, linked`` and must be summed by node.
    ``links`` counts the distinct neighbours with cosine similarity of at least ``threshold``, and
    ``linked`` sums their ``copies``. No task holds more than two blocks at once.
    """

    def count_tile_edges(tile: pa.Table) -> pa.Table:
        blocks = tile["block"].to_numpy()
        copies = tile["copies"].to_numpy()
        _, left_block, right_block = tile["tile"][0].as_py().values()
        left = blocks == left_block
        right = blocks == right_block
        unit_vectors = normalize_vectors(tile["embedding"].combine_chunks())
        adjacency = unit_vectors[left] @ unit_vectors[right].T >= threshold
        if left_block == right_block:
            adjacency = np.triu(adjacency, 1)
        weights = np.column_stack((np.ones_like(copies), copies))
        sums = np.zeros_like(weights)
        sums[left] += adjacency @ weights[right]
        sums[right] += adjacency.T @ weights[left]
        return pa.table(
            {"node": tile["node"], "links": sums[:, 0], "linked": sums[:, 1]}
        )

    vectors = embeddings.select("node", "embedding", "copies")
    tiled_vectors = _build_block_pairs(members, block_rows).join(vectors, "node")
    return tiled_vectors.groupBy("tile").applyInArrow(
        count_tile_edges, "node long, links long, linked long"
    )


def normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalise vectors of equal dimension, scaling first to avoid overflow and underflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_block_pairs(members: DataFrame, block_rows: int) -> DataFrame:
    """Pair each block of ``crowded`` vectors with every block in its component exactly once."""
    is_dense = col("crowded")
    block_counts = members.groupBy("root").agg(
        ceil(count_if(is_dense) / block_rows).alias("inner"),
        ceil(count_if(~is_dense) / block_rows).alias("outer"),
    )
    dense_blocks = col("inner")
    sparse_blocks = col("outer")
    node_hash = xxhash64("node")
    block_counts = materialize(block_counts.filter(dense_blocks > 0))

    block = when(is_dense, pmod(node_hash, dense_blocks)).otherwise(
        dense_blocks + pmod(node_hash, sparse_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(is_dense, dense_blocks + sparse_blocks).otherwise(dense_blocks) - 1
    )
    pair = least(block, "partner").alias("first"), greatest(block, "partner").alias(
        "second"
    )
    # Use a struct key: with root as a separate key, Spark would run a whole component in one task.
    tile = struct("root", *pair).alias("tile")
    return (
        members.join(broadcast_if_small(block_counts, block_counts.count()), "root")
        .withColumn("partner", explode(paired_blocks))
        .select(tile, block.alias("block"), "node")
    )
