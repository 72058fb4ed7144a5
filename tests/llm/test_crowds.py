import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from legwork.llm.crowds import count_dense_edges
from legwork.session import create_literal_df, session_settings

NODE_SCHEMA = (
    "node long, root long, crowded boolean, copies long, embedding array<double>"
)


@pytest.fixture(scope="module")
def arc(spark):
    """Build unit vectors along an arc in three components; the last has no ``crowded`` nodes."""
    rng = np.random.default_rng(0)
    angles = rng.uniform(0, 0.6, 300)
    roots = np.arange(300) % 3
    is_dense = (rng.random(300) < 0.6) & (roots < 2)
    copies = rng.integers(1, 4, 300)
    vectors = np.column_stack((np.cos(angles), np.sin(angles)))
    rows = zip(
        range(300), *(column.tolist() for column in (roots, is_dense, copies, vectors))
    )
    is_similar = (vectors @ vectors.T >= 0.98) & ~np.eye(300, dtype=bool)
    adjacency = is_similar & (roots[:, None] == roots) & (is_dense[:, None] | is_dense)
    return create_literal_df(spark, rows, NODE_SCHEMA), adjacency, copies


@pytest.mark.parametrize("block_rows", [5, 1000])
def test_counts_edges_of_dense_nodes_once_per_endpoint(arc, block_rows):
    nodes, adjacency, copies = arc
    sums = (
        count_dense_edges(nodes, nodes, 0.98, block_rows)
        .groupBy("node")
        .sum("links", "linked")
    )
    expected = zip(range(300), adjacency.sum(axis=1), adjacency @ copies)
    assert sorted(map(tuple, sums.collect())) == [
        row for row in expected if row[0] % 3 < 2
    ]


def test_distributes_component_tiles_across_partitions(spark, arc):
    nodes = arc[0].filter("root = 0")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = (
            count_dense_edges(nodes, nodes, 0.98, 10)
            .select(spark_partition_id())
            .distinct()
        )
        assert partition_ids.count() > 4
