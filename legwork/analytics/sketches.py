"""Approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)
from pyspark.sql.types import StructType

from legwork.functions import all_not_null
from legwork.functions.delays import is_completed, is_late
from legwork.sources.tables import DailyTable

# The theta sketches keep the 2**14 smallest hashes: counts are exact up to that many aircraft, with
# a standard error of 0.8% beyond that. Unlike HyperLogLog, they do not depend on row order.
_LOG2_SKETCH_ENTRIES = 14

_SKETCH_MERGE_GROUPS = 256


def estimate_route_delay_quantiles(
    legs: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 arrival delay per route, to within ``rank_error``."""
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        "arr_delay_minutes",
        [percent / 100 for percent in percents],
        math.ceil(1 / rank_error),
    )
    return (
        legs.filter(is_completed())
        .groupBy("route")
        .agg(
            count("*").alias("legs"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ),
        )
    )


def aircraft_summary_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table that stores the output of ``build_daily_aircraft_summaries``."""
    schema = StructType.fromDDL(
        "origin string, flight_date date, legs bigint, sketch binary"
    )
    return DailyTable(spark, path, schema, "flight_date")


def build_daily_aircraft_summaries(legs: DataFrame) -> DataFrame:
    """Count legs and build a theta sketch of tail numbers per origin and flight date."""
    return (
        legs.filter(all_not_null("tail_number", "flight_date"))
        .groupBy("origin", "flight_date")
        .agg(
            count("*").alias("legs"),
            theta_sketch_agg("tail_number", _LOG2_SKETCH_ENTRIES).alias("sketch"),
        )
    )


def estimate_weekly_distinct_aircraft(summaries: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per origin and week. A null ``week_start`` covers all weeks."""
    merged_sketch = theta_union_agg("sketch", _LOG2_SKETCH_ENTRIES)
    return (
        summaries.withColumn("week_start", trunc("flight_date", "week"))
        .groupingSets([["origin", "week_start"], ["origin"]], "origin", "week_start")
        .agg(
            F.sum("legs").alias("legs"),
            theta_sketch_estimate(merged_sketch).alias("aircraft"),
        )
    )


def find_frequent_late_routes(
    legs: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find routes with at least ``share`` of all late arrivals, using a frequent-items sketch.

    Counts are accurate to within ``error`` times the total. Routes more than ``error`` below
    ``share`` are never returned.
    """
    if not 0 < error < share:
        raise ValueError("error must be positive and below share")
    # A sketch with m counters has an error bound of 3.5 / m, and the cutoff is share - error / 2.
    top_k = math.ceil(1 / (share - error))
    num_counters = max(math.ceil(7 / error), top_k)
    sketch = expr(f"approx_top_k_accumulate(route, {num_counters})")
    top_routes = expr(f"approx_top_k_estimate(approx_top_k_combine(sketch), {top_k})")
    # Merge the per-task sketches in two stages so that no single task receives them all. The
    # second stage groups by a constant because Spark cannot combine an empty set of sketches.
    return (
        legs.filter(is_late())
        .withColumn("merger", pmod(spark_partition_id(), _SKETCH_MERGE_GROUPS))
        .groupBy("merger")
        .agg(sketch.alias("sketch"), count("*").alias("late"))
        .groupBy(lit("all").alias("merger"))
        .agg(top_routes.alias("top"), F.sum("late").alias("total_late"))
        .select(inline("top").alias("route", "late_legs"), "total_late")
        .filter(col("late_legs") >= (share - error / 2) * col("total_late"))
    )
