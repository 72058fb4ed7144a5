from collections import defaultdict
from itertools import combinations
from random import Random

from pyspark.sql.functions import expr, spark_partition_id

from legwork.llm.components import EDGE_SCHEMA, label_components
from legwork.llm.documents import explode_copies
from legwork.llm.tiles import assign_tiles
from legwork.session import create_literal_df, session_settings
from tests.llm.corpus import brute_force_components


def test_components_match_brute_force_for_chain_star_and_random_edges(spark):
    rng = Random(1)
    chain = rng.sample(range(100), 100)
    edges = {
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
    }
    edges |= {(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)}
    ids = [None if node % 7 == 0 else 1000 - node for node in range(310)]
    nodes = create_literal_df(spark, enumerate(ids), "node long, first_id long")
    # With so few edges per task, no task sees a whole component, which forces multiple iterations.
    labelled = label_components(
        nodes, create_literal_df(spark, edges, EDGE_SCHEMA), links_per_task=30
    )
    expected = brute_force_components(
        ids, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert [row.component_id for row in labelled.orderBy("node").collect()] == expected


def test_splits_skewed_group_into_small_tiles_covering_all_pairs(spark):
    members = spark.range(330).select(
        expr("if(id < 300, 0, id % 3 + 1) AS group"), "id"
    )
    tiles = defaultdict(list)
    for tile, node in assign_tiles(
        members.withColumnRenamed("id", "node"), 40
    ).collect():
        tiles[tile].append(node)
    covered_pairs = {
        pair for nodes in tiles.values() for pair in combinations(sorted(nodes), 2)
    }
    small_group_pairs = {
        (a, b) for a, b in combinations(range(300, 330), 2) if a % 3 == b % 3
    }
    assert covered_pairs == set(combinations(range(300), 2)) | small_group_pairs
    assert max(map(len, tiles.values())) <= 60


def test_explode_copies_spreads_skewed_row_across_partitions(spark):
    copy_counts = {"none": 0, "two": 2, "hot": 9001}
    df = create_literal_df(spark, copy_counts.items(), "name string, copies long")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        exploded = explode_copies(df).withColumn("task", spark_partition_id()).collect()
    assert sorted(row.copy for row in exploded if row.name == "hot") == list(
        range(9001)
    )
    assert sorted(row[:2] for row in exploded if row.name != "hot") == [
        ("two", 0),
        ("two", 1),
    ]
    assert len({row.task for row in exploded if row.name == "hot"}) > 2
