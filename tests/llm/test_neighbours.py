import logging

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from legwork.llm import neighbours, queries
from legwork.llm.neighbours import NNDescentConfig, find_near_duplicates
from legwork.session import create_literal_df
from tests.llm import corpus

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.fixture(scope="module")
def planted():
    """Return synthetic embedding rows and their exact adjacency matrix.

    Includes random vectors, pairs just above and below the similarity threshold,
    a dense cluster and a chain.
    """
    rng = np.random.default_rng(0)

    def rotate_vector(vector: np.ndarray, cosine: float) -> np.ndarray:
        unit = vector / np.linalg.norm(vector)
        orthogonal = rng.normal(size=len(vector))
        orthogonal -= orthogonal @ unit * unit
        return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
            orthogonal
        )

    vectors = list(rng.normal(size=(1200, 32)))
    vectors += [
        rotate_vector(vectors[n], 0.98001 if n < 150 else 0.97999) for n in range(200)
    ]
    vectors += [rotate_vector(vectors[300], 0.9905) for _ in range(150)] + [
        vectors[300]
    ] * 20
    for _ in range(30):
        vectors.append(rotate_vector(vectors[-1], 0.985))
    normalized = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.98) & ~np.eye(
        len(normalized), dtype=bool
    )
    return [
        (vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)
    ], adjacency


def search(spark, rows: list, **config_overrides) -> list:
    df = create_literal_df(spark, rows, EMBEDDING_SCHEMA)
    return (
        find_near_duplicates(df, NNDescentConfig(**config_overrides))
        .orderBy("vec_id")
        .collect()
    )


@pytest.mark.parametrize("crowd_links", [128, 16], ids=["listed", "counted"])
def test_links_and_components_match_brute_force(spark, planted, crowd_links):
    rows, adjacency = planted
    results = search(spark, rows, tile_rows=100, crowd_links=crowd_links)
    expected_components = corpus.brute_force_components(
        range(len(rows)), lambda a, b: adjacency[a, b]
    )
    assert [row.n_links for row in results] == adjacency.sum(axis=1).tolist()
    assert [row.component_id for row in results] == expected_components
    assert all(row.kept == (row.vec_id == row.component_id) for row in results)
    assert results[0].audited_recall == 1 and adjacency.sum(axis=1).max() > 100


def test_bridge_edge_connects_dense_clusters_without_emitting_all_pairs():
    # The first vectors of the two clusters form the only cross-cluster pair above the threshold.
    cluster_offsets = np.linspace(0, 0.01, 299)
    angles = np.concatenate(([0.01], -cluster_offsets, [0.205], 0.22 + cluster_offsets))
    members = pa.record_batch(
        {
            "node": np.arange(600),
            "cohort": np.zeros(600, np.int64),
            "floor": np.full(600, -1.0),
            "embedding": np.column_stack((np.cos(angles), np.sin(angles))).tolist(),
        }
    )
    assert (np.cos(angles[:300, None] - angles[300:]) >= 0.98).sum() == 1
    edges = pa.Table.from_batches(
        neighbours._propose_neighbours(members, np.array([0, 600]), NNDescentConfig())
    )
    assert edges["node"].to_pylist() == list(range(600))
    assert edges["other"].to_pylist() == [0] * 600


def test_nn_descent_improves_low_recall_and_audit_estimates_it(spark, planted, caplog):
    rows, adjacency = planted
    degrees = adjacency.sum(axis=1)
    cluster_miss_rates = []
    for passes in (0, 3):
        with caplog.at_level(logging.WARNING):
            results = search(
                spark,
                rows,
                first_trees=2,
                further_trees=0,
                leaf_size=8,
                max_passes=passes,
            )
        recalls = [
            row.n_links / degree for row, degree in zip(results, degrees) if degree
        ]
        assert max(recalls) <= 1 and results[0].audited_recall == pytest.approx(
            np.mean(recalls), 0.05
        )
        missed_links = degrees - [row.n_links for row in results]
        cluster_miss_rates.append(
            missed_links[degrees > 100].sum() / degrees[degrees > 100].sum()
        )
    assert cluster_miss_rates[0] > 0.05 and cluster_miss_rates[1] == 0
    assert "recall is only" in caplog.text


def test_recall_is_null_when_no_audited_vector_has_links(spark, planted):
    results = search(spark, planted[0][:50], max_passes=0)
    assert {(row.n_links, row.audited_recall) for row in results} == {(0, None)}


def test_dense_cluster_does_not_inflate_recall_estimate(spark):
    # A fully connected cluster, one detected pair and one missed pair.
    node_specs = [(0, True, 499)] * 500 + [(1, False, 1)] * 2 + [(2, False, 0)] * 2
    rows = [
        (node, 0, np.eye(3)[axis].tolist(), *rest)
        for node, (axis, *rest) in enumerate(node_specs)
    ]
    schema = (
        "node long, cohort long, embedding array<double>, crowded boolean, links long"
    )
    df = create_literal_df(spark, rows, schema)
    points_df = df.select("node", "cohort", "embedding", xxhash64("node").alias("draw"))
    link_counts_df = df.select("node", "crowded", "links")
    assert (
        neighbours._estimate_recall(
            link_counts_df, points_df, NNDescentConfig(audit_size=10)
        )
        == 0.5
    )


def test_projection_leaves_stay_small_for_anisotropic_vectors(spark):
    vectors = np.random.default_rng(1).normal(4, 1, (2000, 32))
    rows = [
        (node, 0, len(vectors), vector.tolist()) for node, vector in enumerate(vectors)
    ]
    schema = "node long, cohort long, count long, embedding array<double>"
    points_df = create_literal_df(spark, rows, schema)
    sample = neighbours._group_by_cohort(points_df.limit(200).toArrow())
    leaf_sizes_df = (
        neighbours._assign_projection_leaves(
            points_df, sample, range(3), NNDescentConfig()
        )
        .groupBy("group")
        .count()
    )
    assert leaf_sizes_df.agg(F.max("count")).first()[0] < 200


def test_does_not_link_invalid_vectors_or_across_labels(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 2.0], None), (31, [1.0, 2.0], None), (32, [1.0, 2.0], 2)]
    rows += [(33, [1.0, 2.0, 0.0], 1), (34, [-1.0, -2.0], 1), (None, [2.0, -1.0], 1)]
    expected = [(row[0], 0, row[0], True) for row in rows]
    parallel_vectors = [
        (1, [1e-200, 2e-200]),
        (2, [1e200, 2e200]),
        (3, [1.0, 2.0]),
        (3, [1.0, 2.0]),
    ]
    rows += [
        (vec_id, vector, 1)
        for vec_id, vector in [*parallel_vectors, (None, [1.0, 2.0])]
    ]
    expected += [(vec_id, 4, 1, vec_id == 1) for vec_id in (1, 2, 3, 3, None)]
    df = create_literal_df(spark, rows, EMBEDDING_SCHEMA).withColumns(
        {"node": lit(1), "kept": lit(2)}
    )
    result_df = queries.embedding_duplicates(
        spark, corpus.write_dataset(df, tmp_path, "embeddings")
    )
    assert corpus.sorted_rows(
        row[:4] for row in result_df.collect()
    ) == corpus.sorted_rows(expected)


def test_empty_input_returns_no_links(spark):
    assert search(spark, []) == []
