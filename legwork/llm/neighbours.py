"""Near-duplicate embedding detection with NN-descent (Dong, Charikar and Li, 2011).

Each vector keeps a list of its nearest known neighbours, initialized from random projections. Each
pass runs a local join that compares a vector's neighbours and reverse neighbours with each other
and keeps the best candidates. A link is an edge whose cosine reaches the threshold. A list that
fills up with links doubles in size, so no link is evicted. The search stops when passes no longer
find new links and a brute-force audit confirms the recall.

A vector with too many links to list is dense (the ``crowded`` column). From then on it records only
its connectivity to other dense vectors, and ``crowds`` counts its links exactly at the end.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    forall,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from legwork.llm import components, tiles
from legwork.llm.crowds import count_dense_edges, normalize_vectors
from legwork.llm.documents import sample_bottom_k
from legwork.operators.joins import broadcast_if_small
from legwork.session import create_literal_df
from legwork.workspace import Materializer, materialize, scratch_tables

_log = logging.getLogger(__name__)

_KNN_EDGE_SCHEMA = "node long, other long, cosine double"
# Sentinel cosine: ``node`` is dense and is connected to ``other`` by some path of links.
_CONNECTED_SENTINEL = float("inf")
_NUM_HYPERPLANES = 48
_COSINES_PER_BATCH = 2**20
# The search has converged when a pass grows links and linked vectors by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.001

# Maps each cohort to its node ids and unit vectors.
_Cohorts = dict[int, tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for the NN-descent search.

    ``neighbours`` is the initial neighbour list size, and ``introduced`` is the number sampled per
    pass. Lists are initialized from ``first_trees`` random projection trees with leaves of about
    ``leaf_size``, and each pass adds ``further_trees``. A vector with ``crowd_links`` links in one
    tile is dense: its links are counted instead of listed. The recall audit compares ``audit_size``
    dense vectors, and as many non-dense ones, with all other vectors.
    """

    threshold: float = 0.98
    neighbours: int = 8
    introduced: int = 3
    first_trees: int = 6
    further_trees: int = 2
    leaf_size: int = 32
    tile_rows: int = 1024
    crowd_links: int = 128
    audit_size: int = 2000
    min_recall: float = 0.99
    max_passes: int = 20


def find_near_duplicates(
    vectors: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Link the rows of ``vec_id, embedding, label`` whose cosine similarity reaches the threshold.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the smallest id in its connected component), ``kept`` (whether the two ids are
    equal) and ``audited_recall``. Cosines are exact in double precision, so there are no false
    positives. The recall is the lower of the estimates for dense and non-dense vectors, or null if
    no audited vector has a link. A warning is logged if it is still too low after the last pass.

    Only vectors with the same label and dimension are compared. A vector has no links if its label
    is null, or if it is null, empty, zero or has a null or non-finite element. Identical vectors,
    including duplicate rows, are searched once and linked to each other. A null id is kept only if
    its component has no other id. Other columns are ignored, and empty input produces no rows.
    """
    rows = vectors.select(col("vec_id").cast("long"), "label", "embedding")
    valid_rows = rows.filter(_is_valid_vector())
    with scratch_tables(vectors.sparkSession, "neighbours") as store:
        points = store(_deduplicate_vectors(valid_rows))
        assignments, recall = _run_nn_descent(points, descent, store)
        n_links = (col("copies") - 1 + col("linked")).alias("n_links")
        results = materialize(
            points.join(assignments, "node").select(
                "label", "embedding", n_links, "component_id"
            )
        )

    valid_results = valid_rows.join(results, ["label", "embedding"]).drop(
        "label", "embedding"
    )
    invalid_results = rows.filter(~_is_valid_vector()).select(
        "vec_id", lit(0).cast("long"), "vec_id"
    )
    is_kept = col("vec_id").eqNullSafe(col("component_id"))
    audited_recall = lit(recall).cast("double")
    return valid_results.union(invalid_results).withColumns(
        {"kept": is_kept, "audited_recall": audited_recall}
    )


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return coalesce(col("label").isNotNull() & is_finite & is_nonzero, lit(False))


def _deduplicate_vectors(valid_rows: DataFrame) -> DataFrame:
    """Assign a node id to each distinct vector. Comparable vectors share a ``cohort``."""
    return (
        valid_rows.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .sortWithinPartitions("first_id", "label", "embedding")
        .withColumn("node", monotonically_increasing_id())
        .withColumn("cohort", xxhash64("label", F.size("embedding")))
    )


def _run_nn_descent(
    points: DataFrame, descent: NNDescentConfig, store: Materializer
) -> tuple[DataFrame, float | None]:
    """Return the result of ``_assign_components`` for the final graph, and its audited recall."""
    vectors = points.select("node", "cohort", "embedding")
    hashed = vectors.withColumn("draw", xxhash64("cohort", "embedding"))
    sample = _group_by_cohort(
        sample_bottom_k(hashed, descent.audit_size, vectors.count()).toArrow()
    )
    cohort_sizes = materialize(vectors.groupBy("cohort").count())
    with_sizes = vectors.join(
        broadcast_if_small(cohort_sizes, cohort_sizes.count()), "cohort"
    )

    graph = create_literal_df(points.sparkSession, [], _KNN_EDGE_SCHEMA)
    candidate_groups = _assign_random_groups(with_sizes, descent)
    trees = range(descent.first_trees)
    prev_counts = None
    for passes_left in range(descent.max_passes, -1, -1):
        groups = candidate_groups.union(
            _assign_projection_leaves(with_sizes, sample, trees, descent)
        )
        graph = store(_update_graph(graph, vectors, store(groups), descent))
        counts = _measure_progress(graph, descent.threshold)
        converged = prev_counts is not None and all(
            counts <= prev_counts * (1 + _CONVERGENCE_TOLERANCE)
        )
        if converged or not passes_left:
            assignments = _assign_components(graph, points, descent, store)
            recall = _estimate_recall(assignments, hashed, descent)
            if recall is None or recall >= descent.min_recall:
                return assignments, recall
        prev_counts = counts
        candidate_groups = _sample_neighbour_groups(
            _get_neighbour_lists(graph), trees.stop, descent
        )
        trees = range(trees.stop, trees.stop + descent.further_trees)
    _log.warning("recall is only %.3f after %d passes", recall, descent.max_passes)
    return assignments, recall


def _get_neighbour_lists(graph: DataFrame) -> DataFrame:
    """Return the edges of non-dense nodes."""
    max_cosine = F.max("cosine").over(Window.partitionBy("node"))
    return (
        graph.withColumn("best", max_cosine)
        .filter(col("best") < _CONNECTED_SENTINEL)
        .drop("best")
    )


def _measure_progress(graph: DataFrame, threshold: float) -> np.ndarray:
    """Return the number of links in neighbour lists and the number of linked nodes."""
    link_count = when(F.max("cosine") < _CONNECTED_SENTINEL, count("*")).alias("listed")
    linked_nodes = (
        graph.filter(col("cosine") >= threshold).groupBy("node").agg(link_count)
    )
    return np.array(linked_nodes.agg(zeroifnull(F.sum("listed")), count("*")).first())


def _assign_components(
    graph: DataFrame, points: DataFrame, descent: NNDescentConfig, store: Materializer
) -> DataFrame:
    """Return ``node, component_id, crowded``, with counts of ``links`` and ``linked`` rows."""
    links = graph.filter(col("cosine") >= descent.threshold)
    edges = links.select(greatest("node", "other"), least("node", "other")).toDF(
        "node", "other"
    )
    labelled = components.label_components(
        points.select("node", "first_id", "copies"), edges.filter("node > other")
    )
    dense_flags = links.groupBy("node").agg(
        (F.max("cosine") == _CONNECTED_SENTINEL).alias("crowded")
    )
    nodes = store(labelled.join(dense_flags, "node", "left").fillna(False, "crowded"))

    counts = _count_sparse_edges(links, nodes).union(
        count_dense_edges(nodes, points, descent.threshold, descent.tile_rows)
    )
    totals = counts.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("links", "linked"))
    )
    assignments = nodes.select("node", "component_id", "crowded").join(
        totals, "node", "left"
    )
    return store(assignments.fillna(0, ["links", "linked"]))


def _count_sparse_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count the links with no dense endpoint, in the same schema as ``count_dense_edges``."""
    sparse_nodes = nodes.filter("NOT crowded")
    return (
        links.join(sparse_nodes, "node", "left_semi")
        .join(sparse_nodes.selectExpr("node AS other", "copies"), "other")
        .selectExpr("node", "1 AS links", "copies AS linked")
    )


def _assign_random_groups(points: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return random ``group, node`` rows, so vectors in singleton leaves get initial neighbours."""
    bucket = pmod(xxhash64("node"), ceil(col("count") / descent.leaf_size))
    return points.select(xxhash64("cohort", bucket).alias("group"), "node")


def _assign_projection_leaves(
    points: DataFrame, sample: _Cohorts, trees: range, descent: NNDescentConfig
) -> DataFrame:
    """Return ``group, node``, splitting each cohort by enough random hyperplanes for its size.

    Embeddings often lie in a narrow cone, which a hyperplane through the origin would miss. The
    hyperplanes therefore pass near the cohort's sample mean, and closer to it for larger samples.
    """
    centroids = {
        cohort: sum(unit_vectors) / (len(unit_vectors) + 1)
        for cohort, (_, unit_vectors) in sample.items()
    }

    def hash_embeddings(embeddings: pa.Array, cohorts: pa.Array) -> pa.Array:
        codes = np.zeros((len(embeddings), len(trees)), np.int64)
        dims = embeddings.value_lengths().to_numpy()
        for dim in np.unique(dims):
            rows, origin = np.flatnonzero(dims == dim), np.zeros(dim)
            vectors = normalize_vectors(embeddings.take(rows))
            vectors -= [
                centroids.get(cohort, origin)
                for cohort in cohorts.take(rows).to_pylist()
            ]
            for column, tree in enumerate(trees):
                planes = np.random.default_rng(tree).normal(
                    size=(dim, _NUM_HYPERPLANES)
                )
                codes[rows, column] = (vectors @ planes > 0) @ (
                    1 << np.arange(_NUM_HYPERPLANES)
                )
        offsets = np.arange(len(codes) + 1, dtype=np.int32) * len(trees)
        return pa.ListArray.from_arrays(offsets, codes.ravel())

    codes = arrow_udf(hash_embeddings, "array<long>")("embedding", "cohort")
    tree_codes = posexplode(codes).alias("tree", "code")
    depth = greatest(ceil(log2(col("count") / descent.leaf_size)), lit(0))
    leaf = xxhash64("cohort", "tree", col("code") % F.pow(2, depth).cast("long"))
    return points.select("node", "cohort", "count", tree_codes).select(
        leaf.alias("group"), "node"
    )


def _sample_neighbour_groups(
    graph: DataFrame, seed: int, descent: NNDescentConfig
) -> DataFrame:
    """Return ``group, node``, grouping each node with its sampled forward and reverse neighbours.

    All nodes sample in the same random order, links first. Each also joins the group of the
    first-ranked node two links away. Members of a dense cluster thus pick the same few pivots and
    are compared in those groups, instead of again in every member's group.
    """
    is_link = col("cosine") >= descent.threshold
    sample_key = xxhash64("other", lit(seed))
    rank = row_number().over(Window.partitionBy("node").orderBy(~is_link, sample_key))
    sampled = graph.withColumn("rank", rank).filter(col("rank") <= descent.introduced)
    memberships = stack(lit(3), "node", "node", "node", "other", "other", "node")

    # Links are symmetric, so a node can propagate its first-ranked link to all its linked nodes.
    first_link = F.min(struct(sample_key, "other")).over(Window.partitionBy("node"))
    propagated = graph.filter(is_link).select(
        col("other").alias("node"), first_link.alias("host")
    )
    pivots = propagated.groupBy("node").agg(F.min("host")["other"].alias("group"))
    return (
        sampled.select(memberships.alias("group", "node"))
        .unionByName(pivots)
        .distinct()
    )


def _update_graph(
    graph: DataFrame, points: DataFrame, groups: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Compare the members of each group and merge the candidates into their neighbour lists."""
    min_cosine = least(F.min("cosine"), lit(descent.threshold))
    is_full = count("*") >= descent.neighbours
    floor = when(F.max("cosine") == _CONNECTED_SENTINEL, _CONNECTED_SENTINEL).when(
        is_full, min_cosine
    )
    floors = graph.groupBy("node").agg(floor.alias("floor"))
    members = tiles.assign_tiles(groups, descent.tile_rows).join(
        points.join(floors, "node", "left").fillna(-1.0, "floor"), "node"
    )
    candidates = tiles.map_tiles(
        members, partial(_propose_neighbours, descent=descent), _KNN_EDGE_SCHEMA
    )

    node_window = Window.partitionBy("node")
    link_count = count_if(col("cosine") >= descent.threshold).over(node_window)
    doublings = greatest(ceil(log2((link_count + 1) / descent.neighbours)), lit(0))
    rank = row_number().over(node_window.orderBy(desc("cosine"), "other"))
    return (
        graph.union(candidates)
        .groupBy("node", "other")
        .agg(F.max("cosine").alias("cosine"))
        .withColumn("listed", rank <= descent.neighbours * F.pow(2, doublings))
        .filter("listed")
        .drop("listed")
    )


def _propose_neighbours(
    members: pa.RecordBatch, offsets: np.ndarray, descent: NNDescentConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each member's links in its tile, plus its nearest neighbours that reach its ``floor``.

    A dense member gets a single connectivity edge instead, regardless of its link count.
    """
    nodes, cohorts, floors = (
        members[name].to_numpy() for name in ("node", "cohort", "floor")
    )
    starts, sizes = offsets[:-1], np.diff(offsets)
    dims = members["embedding"].value_lengths().to_numpy()[starts]
    # Batch together tiles of the same shape.
    for size, dim in set(zip(sizes.tolist(), dims.tolist())):
        tile_starts = starts[(sizes == size) & (dims == dim)]
        step = max(_COSINES_PER_BATCH // size**2, 1)
        for first in range(0, len(tile_starts), step):
            rows = tile_starts[first : first + step, None] + np.arange(size)
            unit_vectors = normalize_vectors(
                members["embedding"].take(rows.ravel())
            ).reshape(-1, size, dim)
            cosines = unit_vectors @ unit_vectors.mT
            # Enforce symmetry so that rounding cannot link a pair in one direction only.
            cosines = np.minimum(cosines, cosines.mT)
            is_cross_cohort = cohorts[rows][:, :, None] != cohorts[rows][:, None, :]
            cosines[is_cross_cohort | np.eye(size, dtype=bool)] = -np.inf
            kth = max(size - descent.neighbours, 0)
            cutoff = np.minimum(
                np.partition(cosines, kth)[:, :, kth], descent.threshold
            )
            is_link = cosines >= descent.threshold
            cutoff[is_link.sum(axis=2) >= descent.crowd_links] = _CONNECTED_SENTINEL
            cutoff = np.maximum(cutoff, floors[rows])
            tile, src, dst = np.nonzero(cosines >= cutoff[:, :, None])
            edges = (
                nodes[rows[tile, src]],
                nodes[rows[tile, dst]],
                cosines[tile, src, dst],
            )
            yield pa.record_batch(list(edges), names=["node", "other", "cosine"])
            if (is_dense := cutoff == _CONNECTED_SENTINEL).any():
                yield _build_connectivity_edges(nodes[rows], is_dense, is_link)


def _build_connectivity_edges(
    nodes: np.ndarray, is_dense: np.ndarray, is_link: np.ndarray
) -> pa.RecordBatch:
    """Return an edge from each dense node to the smallest dense node reachable in these tiles."""
    dense_nodes = np.unique(nodes[is_dense])
    positions = np.searchsorted(dense_nodes, nodes)
    labels = np.arange(len(dense_nodes))
    tile, src, dst = np.nonzero(
        np.triu(is_link & is_dense[:, :, None] & is_dense[:, None, :])
    )
    components.union_sets(labels, positions[tile, src], positions[tile, dst])
    sentinels = np.full(len(dense_nodes), _CONNECTED_SENTINEL)
    return pa.record_batch(
        {"node": dense_nodes, "other": dense_nodes[labels], "cosine": sentinels}
    )


def _compute_exact_degrees(
    points: DataFrame, sample: _Cohorts, threshold: float
) -> DataFrame:
    """Return ``node, expected``, the brute-force link count of each sampled node that has links."""
    broadcast_sample = points.sparkSession.sparkContext.broadcast(sample)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cohort, (nodes, unit_vectors) in _group_by_cohort(
                pa.table(batch)
            ).items():
                if cohort not in broadcast_sample.value:
                    continue
                query_nodes, queries = broadcast_sample.value[cohort]
                degrees = np.zeros(len(query_nodes), np.int64)
                step = max(_COSINES_PER_BATCH // len(query_nodes), 1)
                for block in (
                    slice(first, first + step) for first in range(0, len(nodes), step)
                ):
                    is_link = queries @ unit_vectors[block].T >= threshold
                    degrees += (is_link & (query_nodes[:, None] != nodes[block])).sum(
                        axis=1
                    )
                yield pa.record_batch(
                    {"node": query_nodes[degrees > 0], "found": degrees[degrees > 0]}
                )

    counts = points.mapInArrow(count_partition, "node long, found long")
    return counts.groupBy("node").agg(F.sum("found").alias("expected"))


def _estimate_recall(
    assignments: DataFrame, vectors: DataFrame, descent: NNDescentConfig
) -> float | None:
    """Return the lower mean recall of dense and non-dense nodes, or None if no sample has links.

    Sampling is stratified so that the exact counts of dense nodes cannot hide missed pairs.
    """
    sizes = dict(assignments.groupBy("crowded").count().collect())
    sample_keys = vectors.select("node", "draw").join(
        assignments.select("node", "crowded"), "node"
    )
    dense_sample, sparse_sample = (
        sample_bottom_k(
            sample_keys.filter(col("crowded") == is_dense),
            descent.audit_size,
            sizes.get(is_dense, 0),
        )
        for is_dense in (True, False)
    )
    sampled = vectors.join(
        broadcast(dense_sample.union(sparse_sample)), "node", "left_semi"
    )
    expected = _compute_exact_degrees(
        vectors, _group_by_cohort(sampled.toArrow()), descent.threshold
    )
    recall = avg(col("links") / col("expected")).alias("recall")
    recalls = assignments.join(expected, "node").groupBy("crowded").agg(recall)
    return recalls.agg(F.min("recall")).first()[0]


def _group_by_cohort(points: pa.Table) -> _Cohorts:
    points = points.sort_by("cohort")
    nodes = points["node"].to_numpy()
    embeddings = points["embedding"].combine_chunks()
    cohorts, starts = np.unique(points["cohort"].to_numpy(), return_index=True)
    return {
        cohort: (nodes[start:end], normalize_vectors(embeddings[start:end]))
        for cohort, start, end in zip(
            cohorts.tolist(), starts, [*starts[1:], len(points)]
        )
    }
