"""Test iterative and approximate algorithms against exact results computed in Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, expr, lit

from legwork.analytics import network, queries, sketches
from legwork.statements import load_sql
from tests.comparison import run_sql
from tests.rows import leg, make_legs_df, values


def query_exact_rows(query_name: str, folder: str) -> list[dict]:
    return run_sql(load_sql(query_name), folder).to_pylist()


def solve_pagerank(edges: list[tuple[str, str]]) -> dict[str, float]:
    airports = sorted({airport for edge in edges for airport in edge})
    weights = np.zeros((len(airports), len(airports)))
    for origin, dest in edges:
        weights[airports.index(origin), airports.index(dest)] += 1
    weights[weights.sum(axis=1) == 0] = 1
    transition = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(airports), 0.15 / len(airports))
    return dict(
        zip(
            airports,
            np.linalg.solve(np.eye(len(airports)) - 0.85 * transition.T, teleport),
        )
    )


def test_airport_pagerank_matches_exact_solution(spark, datasets):
    flown_legs = (
        row
        for row in query_exact_rows("standardized_legs", datasets)
        if row["cancelled"] is False
    )
    pairs = ((row["origin"], row["dest"]) for row in flown_legs)
    edges = [
        (origin, dest) for origin, dest in pairs if origin and dest and origin != dest
    ]
    ranks = queries.airport_rank(spark, datasets).collect()
    assert {row.airport: row.score for row in ranks} == pytest.approx(
        solve_pagerank(edges), abs=1e-9
    )
    assert Counter({row.airport: row.departures for row in ranks}) == Counter(
        edge[0] for edge in edges
    )


def test_airport_pagerank_handles_dangling_nodes_and_empty_input(spark):
    edges = [("HUB", f"A{i}") for i in (1, 1, 2, 3)]
    legs_df = make_legs_df(
        spark, [leg(origin=origin, dest=dest) for origin, dest in edges]
    )
    scores = dict(
        values(network.compute_airport_pagerank(legs_df), "airport", "score").keys()
    )
    assert scores == pytest.approx(solve_pagerank(edges), abs=1e-9)
    assert network.compute_airport_pagerank(legs_df.filter("cancelled")).count() == 0


def test_shortest_paths_traverse_entire_directed_cycle(spark):
    size = 12
    cycle = [leg(origin=str(node), dest=str((node + 1) % size)) for node in range(size)]
    assert values(
        network.compute_shortest_path_lengths(make_legs_df(spark, cycle)),
        "origin",
        "dest",
        "legs",
    ) == {
        (str(start), str((start + hops) % size), hops): 1
        for start in range(size)
        for hops in range(1, size)
    }


def test_earliest_arrivals_allow_return_to_hub_at_earlier_local_time(spark):
    def make_leg(origin: str, dest: str, dep_hour: int, arr_hour: int) -> dict:
        times = {
            "dep_time": datetime(2026, 3, 2, dep_hour),
            "arr_time": datetime(2026, 3, 2, arr_hour),
        }
        return leg(origin=origin, dest=dest, **times)

    legs = [
        make_leg("HUB", "FAR", 6, 1),
        make_leg("FAR", "HUB", 2, 3),
        make_leg("HUB", "END", 4, 5),
    ]
    arrivals_df = network.compute_earliest_arrivals(
        make_legs_df(spark, [*legs, make_leg("HUB", "GONE", 3, 9)])
    )
    assert {row.airport: row.earliest_arr.hour for row in arrivals_df.collect()} == {
        "FAR": 1,
        "END": 5,
    }


def test_delay_quantiles_are_within_rank_error(spark, datasets):
    delays = defaultdict(list)
    for row in query_exact_rows("completed_legs", datasets):
        delays[row["route"]].append(row["arr_delay_minutes"])
    estimates = queries.approx_delay_quantiles(spark, datasets).collect()
    assert {row.route: row.legs for row in estimates} == {
        r: len(d) for r, d in delays.items()
    }
    for route, count, *quantiles in estimates:
        sorted_delays = sorted(delays[route])
        tolerance = 0.005 * count + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(sorted_delays, value) + 1
            max_rank = bisect_right(sorted_delays, value)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_aircraft_counts_are_exact_for_small_fleets(spark, datasets):
    tail_numbers = defaultdict(list)
    for row in query_exact_rows("cleaned_legs", datasets):
        if row["tail_number"] and (day := row["flight_date"]):
            for week in (day - timedelta(days=day.weekday()), None):
                tail_numbers[row["origin"], week].append(row["tail_number"])
    expected = {
        (*key, len(group), len(set(group))): 1 for key, group in tail_numbers.items()
    }
    assert values(queries.approx_distinct_aircraft(spark, datasets)) == expected


def test_large_fleet_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    fleet_df = spark.range(200_000).select(
        lit("AAA").alias("origin"),
        col("id").cast("string").alias("tail_number"),
        date_add(lit(date(2026, 3, 2)), expr("int(id DIV 50000)")).alias("flight_date"),
    )
    baseline, with_duplicates = (
        values(
            sketches.estimate_weekly_distinct_aircraft(
                sketches.build_daily_aircraft_summaries(df)
            ),
            "aircraft",
        )
        for df in (fleet_df, fleet_df.union(fleet_df).repartition(5))
    )
    assert baseline == with_duplicates
    assert list(baseline) == [pytest.approx(200_000, rel=0.03)]


def test_frequent_late_routes_are_within_error_bounds(spark, datasets):
    late_counts = Counter(
        row["route"]
        for row in query_exact_rows("completed_legs", datasets)
        if row["late"]
    )
    estimates = queries.approx_frequent_late_routes(spark, datasets).collect()
    total = late_counts.total()
    assert {row.route for row in estimates} >= {
        route for route in late_counts if late_counts[route] >= 0.005 * total
    }
    for route, estimate, total_late in estimates:
        assert total_late == total
        assert late_counts[route] >= 0.004 * total
        assert abs(estimate - late_counts[route]) <= 0.001 * total


def test_frequent_late_routes_when_cardinality_exceeds_sketch_capacity(spark):
    route_expr = "CASE WHEN id < 500 THEN 'in' WHEN id < 899 THEN 'out' ELSE string(id) END AS route"
    legs_df = spark.range(100_000).selectExpr(
        route_expr, "false AS cancelled", "false AS diverted", "30 AS arr_delay_minutes"
    )
    assert list(values(sketches.find_frequent_late_routes(legs_df))) == [
        ("in", pytest.approx(500, abs=100), 100_000)
    ]
    assert sketches.find_frequent_late_routes(legs_df.filter("cancelled")).count() == 0
