"""Graph algorithms on the route network.

Functions expect standardized legs, where a missing origin is still null and so is not treated as an
airport. Each function aggregates the legs into edges and then iterates on the edges only, with a
reliable checkpoint between iterations.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, when

from legwork.functions import all_not_null
from legwork.functions.clock import minutes
from legwork.functions.delays import flew_as_planned
from legwork.operators.joins import broadcast_if_small
from legwork.workspace import materialize

# Virtual node for PageRank teleportation. No real airport has an empty code after cleaning.
_TELEPORT_NODE = ""
_ITERATIONS_PER_CHECKPOINT = 6


def compute_airport_pagerank(
    legs: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each airport's ``departures`` and PageRank ``score``, weighting edges by flown legs.

    Teleportation and the scores of dangling nodes (airports without departures) are routed through
    a virtual node linked to every airport. Each iteration is then a single join and sum with no
    global aggregate, and excluding that node at the end gives exactly the PageRank scores.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    routes = materialize(
        legs.filter("NOT cancelled AND origin != dest")
        .groupBy("origin", "dest")
        .count()
    )
    airports = (
        routes.selectExpr("stack(2, origin, count, dest, 0L) AS (airport, departures)")
        .groupBy("airport")
        .agg(F.sum("departures").alias("departures"))
    )
    airport_count = airports.count()
    if airport_count == 0:
        return airports.withColumn("score", lit(0.0))
    edges = materialize(
        _compute_transition_probabilities(routes, airports, airport_count, damping)
    )

    teleport_edges = edges.filter(col("airport") == _TELEPORT_NODE)
    scores = teleport_edges.selectExpr("target AS airport", "share AS score")
    edges = broadcast_if_small(edges, edges.count())
    while True:
        # The delta from the previous iteration is propagated as a second vector on the same edges.
        scores = _with_score_delta(_propagate_scores(scores, edges, "score"), scores)
        for _ in range(_ITERATIONS_PER_CHECKPOINT - 1):
            scores = _propagate_scores(scores, edges, "score", "change")
        scores = materialize(scores)
        airport_score_sum = F.sum(when(col("airport") != _TELEPORT_NODE, col("score")))
        l1_delta, total_score = scores.agg(
            F.sum(F.abs("change")), airport_score_sum
        ).first()
        if l1_delta * damping / (1 - damping) <= tolerance * total_score:
            return airports.join(scores, "airport").select(
                "airport", "departures", (col("score") / total_score).alias("score")
            )


def _compute_transition_probabilities(
    routes: DataFrame, airports: DataFrame, airport_count: int, damping: float
) -> DataFrame:
    """Return the transition probability (``share``) from each ``airport`` to each ``target``."""
    departures = F.sum("count").over(Window.partitionBy("origin"))
    route_edges = routes.select("origin", "dest", damping * col("count") / departures)
    teleport_node = lit(_TELEPORT_NODE)
    teleport_probability = when(col("departures") > 0, 1 - damping).otherwise(1.0)
    # Without a self-loop on the teleport node, scores could oscillate and never converge.
    self_loop = routes.sparkSession.range(1).select(
        teleport_node, teleport_node, lit(1 - damping)
    )
    return (
        route_edges.union(
            airports.select("airport", teleport_node, teleport_probability)
        )
        .union(airports.select(teleport_node, "airport", lit(damping / airport_count)))
        .union(self_loop)
        .toDF("airport", "target", "share")
    )


def _propagate_scores(scores: DataFrame, edges: DataFrame, *columns: str) -> DataFrame:
    weighted_sums = [F.sum(col(name) * col("share")).alias(name) for name in columns]
    return (
        scores.join(edges, "airport")
        .groupBy(col("target").alias("airport"))
        .agg(*weighted_sums)
    )


def _with_score_delta(
    current_scores: DataFrame, previous_scores: DataFrame
) -> DataFrame:
    return (
        current_scores.selectExpr("airport", "score", "score AS change")
        .union(previous_scores.selectExpr("airport", "0D", "-score"))
        .groupBy("airport")
        .agg(F.sum("score").alias("score"), F.sum("change").alias("change"))
    )


def compute_shortest_path_lengths(legs: DataFrame) -> DataFrame:
    """Compute the shortest path length in ``legs`` for each airline's reachable airport pairs."""
    path_key = ["airline_code", "origin", "dest"]
    flown_legs = legs.filter(
        "NOT cancelled AND origin != dest AND airline_code IS NOT NULL"
    )
    routes = materialize(flown_legs.select(*path_key).distinct())
    paths = routes.withColumn("legs", lit(1))
    path_count = routes.count()
    edges = broadcast_if_small(routes.withColumnRenamed("origin", "via"), path_count)
    for length in count(1):
        extended_paths = (
            paths.filter(col("legs") == length)
            .withColumnRenamed("dest", "via")
            .join(edges, ["airline_code", "via"])
            .filter("origin != dest")
            .select(*path_key, lit(length + 1).alias("legs"))
        )
        paths = materialize(
            paths.union(extended_paths)
            .groupBy(*path_key)
            .agg(F.min("legs").alias("legs"))
        )
        previous_count = path_count
        path_count = paths.count()
        if path_count == previous_count:
            return paths


def compute_earliest_arrivals(
    legs: DataFrame, start_hour: int = 6, min_layover: int = 45, hub: str | None = None
) -> DataFrame:
    """Compute the earliest feasible arrival at each airport from ``hub``, per day.

    The hub defaults to the busiest origin. Itineraries use the actual times of that flight date's
    legs. Timestamps are local, so a leg's arrival time can precede its departure time. Edges are
    therefore relaxed until convergence instead of being processed once in time order.
    """
    valid_legs = legs.filter(all_not_null("origin", "dest")).filter(
        flew_as_planned() & (col("arr_time") >= col("dep_time") - minutes(12 * 60))
    )
    if hub is None:
        busiest = (
            valid_legs.groupBy("origin")
            .count()
            .orderBy(desc("count"), "origin")
            .first()
        )
        hub = busiest and busiest.origin
    edges = materialize(_prune_dominated_legs(valid_legs))

    node_key = ["travel_date", "airport"]
    # Start one layover early so that a departure at start_hour passes the layover check.
    hub_arrival = col("travel_date").cast("timestamp_ntz") + minutes(
        60 * start_hour - min_layover
    )
    arrivals = (
        edges.filter(col("airport") == hub)
        .select(
            *node_key, hub_arrival.alias("earliest_arr"), lit(True).alias("improved")
        )
        .distinct()
    )
    while frontier_size := arrivals.filter("improved").count():
        candidates = (
            edges.join(
                broadcast_if_small(arrivals.filter("improved"), frontier_size), node_key
            )
            .filter(col("dep_time") >= col("earliest_arr") + minutes(min_layover))
            .select("travel_date", "dest", "arr_time", lit(None))
        )
        arrivals = materialize(
            arrivals.select(
                *node_key, "earliest_arr", col("earliest_arr").alias("before")
            )
            .union(candidates)
            .groupBy(*node_key)
            .agg(
                F.min("earliest_arr").alias("earliest_arr"),
                expr("min(earliest_arr) IS DISTINCT FROM min(before)").alias(
                    "improved"
                ),
            )
        )
    return arrivals.filter(col("airport") != hub).drop("improved")


def _prune_dominated_legs(legs: DataFrame) -> DataFrame:
    """Drop a leg if a later departure on the same route and flight date arrives no later."""
    route_day_key = ["flight_date", "origin", "dest"]
    later_legs_window = (
        Window.partitionBy(*route_day_key)
        .orderBy(desc("dep_time"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        legs.filter(all_not_null("flight_date"))
        .groupBy(*route_day_key, "dep_time")
        .agg(F.min("arr_time").alias("arr_time"))
        .withColumn("by_waiting", F.min("arr_time").over(later_legs_window))
        .filter("by_waiting IS NULL OR arr_time < by_waiting")
        .selectExpr(
            "flight_date AS travel_date",
            "origin AS airport",
            "dest",
            "dep_time",
            "arr_time",
        )
    )
