"""Schedule analytics: UTC conversion of leg times, and connections between legs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, convert_timezone, expr, lit

from legwork.contract import LEG_KEY
from legwork.functions import all_not_null
from legwork.functions.clock import (
    clock_micros,
    valid_timezone_or_null,
    minutes,
    to_utc_instant,
    whole_minutes_between,
)
from legwork.functions.delays import flew_as_planned
from legwork.operators.ranges import count_points_in_ranges

_MICROS_PER_MINUTE = 60_000_000


def compute_utc_times(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Convert each leg's scheduled times to UTC instants and compute its scheduled block time.

    A local time that is skipped or repeated by a clock change (such as DST) uses the offset in
    effect before the transition. Airports without a known time zone produce nulls.
    """
    time_zones = airports.select(
        "airport_code", valid_timezone_or_null(col("time_zone"))
    )
    dep_utc = convert_timezone(col("origin_zone"), lit("UTC"), "scheduled_dep")
    arr_utc = convert_timezone(col("dest_zone"), lit("UTC"), "scheduled_arr")
    return (
        legs.join(time_zones.toDF("origin", "origin_zone"), "origin", "left")
        .join(time_zones.toDF("dest", "dest_zone"), "dest", "left")
        .select(
            *LEG_KEY,
            to_utc_instant(dep_utc).alias("dep_utc"),
            to_utc_instant(arr_utc).alias("arr_utc"),
            whole_minutes_between(dep_utc, arr_utc).alias("block_minutes"),
        )
    )


def count_missed_connections(
    legs: DataFrame,
    min_layover: int = 45,
    max_layover: int = 120,
    min_transfer: int = 30,
) -> DataFrame:
    """Count planned ``connections`` and how many were ``missed``, per airport and airline.

    An arrival connects to the same airline's departures scheduled ``min_layover`` to
    ``max_layover`` minutes later. A connection is missed if the actual departure is less than
    ``min_transfer`` minutes after the actual arrival. Expects standardized legs, where a missing
    origin is still null. The number of pairs is quadratic in a hub's traffic, so they are counted
    without being materialized.
    """
    flown_legs = legs.filter(flew_as_planned() & expr("(origin = dest) IS NOT TRUE"))
    keys = ["airport", "airline_code"]

    def select_movements(
        airport_col: str, scheduled: Column, actual: Column
    ) -> DataFrame:
        times = flown_legs.select(
            airport_col, "airline_code", clock_micros(scheduled), clock_micros(actual)
        )
        return times.toDF(*keys, "x", "y").filter(all_not_null(*keys, "x"))

    departures = select_movements("origin", col("scheduled_dep"), col("dep_time"))
    layover_ranges = select_movements(
        "dest",
        col("scheduled_arr") + minutes(min_layover),
        col("arr_time") + minutes(min_transfer),
    )
    width_micros = (max_layover - min_layover) * _MICROS_PER_MINUTE
    return count_points_in_ranges(
        departures, layover_ranges, keys, width_micros
    ).withColumnsRenamed({"pairs": "connections", "pairs_below": "missed"})
