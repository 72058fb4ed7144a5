"""Aircraft rotations: turnaround times and delay propagation between consecutive legs.

A placeholder tail number can account for a large share of all legs, so to limit skew no window
spans an aircraft's full history. Legs are ordered within each day, and a small second pass links
the days using only the first and last leg of each.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
)

from legwork.contract import LATE_AFTER_MINUTES
from legwork.functions import all_not_null
from legwork.functions.clock import whole_minutes_between

_LEG_ORDER_COLUMNS = ("scheduled_dep", "origin", "dest")
AIRCRAFT_LEG_KEY = ("tail_number", *_LEG_ORDER_COLUMNS)


def _deduplicate_flown_legs(legs: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate non-cancelled legs, taking the maximum of each column across duplicates."""
    return (
        legs.filter("NOT cancelled")
        .filter(all_not_null(*AIRCRAFT_LEG_KEY))
        .groupBy(*AIRCRAFT_LEG_KEY)
        .agg(*(F.max(name).alias(name) for name in columns))
        .withColumn("dep_date", col("scheduled_dep").cast("date"))
    )


def _aircraft_day_window() -> WindowSpec:
    return Window.partitionBy("tail_number", "dep_date").orderBy(*_LEG_ORDER_COLUMNS)


def _mark_day_boundaries(flown_legs: DataFrame, value: Column) -> DataFrame:
    """Flag each aircraft's first and last leg of the day.

    Also adds ``value`` as ``carried``, and its lag within the day as ``previous``.
    """
    day_window = _aircraft_day_window()
    return flown_legs.withColumn("carried", value).withColumns(
        {
            "previous": lag("carried").over(day_window),
            "opens_day": lag("scheduled_dep").over(day_window).isNull(),
            "closes_day": lead("scheduled_dep").over(day_window).isNull(),
        }
    )


def compute_turnarounds(legs: DataFrame) -> DataFrame:
    """Compute planned and actual turnaround minutes between each aircraft's consecutive legs.

    A leg is not ``connected`` if its origin differs from the previous leg's destination. Its
    turnaround times are then null, because the timestamps are local to different airports.
    """
    arrival = struct("dest", "scheduled_arr", "arr_time")
    flagged_legs = _mark_day_boundaries(
        _deduplicate_flown_legs(legs, "scheduled_arr", "dep_time", "arr_time"), arrival
    )
    cross_day_window = Window.partitionBy("tail_number").orderBy(*_LEG_ORDER_COLUMNS)
    overnight_turnarounds = (
        flagged_legs.filter("opens_day OR closes_day")
        .withColumn("previous", lag("carried").over(cross_day_window))
        .filter("opens_day AND previous IS NOT NULL")
    )
    is_connected = col("previous.dest") == col("origin")
    planned_minutes = whole_minutes_between(
        col("previous.scheduled_arr"), col("scheduled_dep")
    )
    actual_minutes = whole_minutes_between(col("previous.arr_time"), col("dep_time"))
    return (
        flagged_legs.filter("NOT opens_day")
        .unionByName(overnight_turnarounds)
        .select(
            *AIRCRAFT_LEG_KEY,
            col("previous.dest").alias("previous_dest"),
            is_connected.alias("connected"),
            when(is_connected, planned_minutes).alias("planned_minutes"),
            when(is_connected, actual_minutes).alias("actual_minutes"),
        )
    )


def find_delay_propagation_chains(legs: DataFrame) -> DataFrame:
    """Find chains of legs delayed by a late inbound aircraft, keyed by each chain's first leg."""
    segments = _build_daily_chain_segments(
        _deduplicate_flown_legs(legs, "dep_delay_minutes", "arr_delay_minutes")
    )
    # A segment that touches neither day boundary is a complete chain, so partition it by date.
    midday_date = when(~col("opens_day") & ~col("closes_day"), col("dep_date"))
    cross_day_window = Window.partitionBy("tail_number", "midday").orderBy(
        *_LEG_ORDER_COLUMNS
    )
    continues_chain = col("opens_day") & _is_propagated_delay(
        lag("late_at").over(cross_day_window)
    )
    return (
        segments.filter("opens_day OR closes_day OR followers > 0")
        .withColumn("midday", midday_date)
        .withColumn("follows", continues_chain)
        .withColumn("chain", _chain_number(cross_day_window))
        .groupBy("tail_number", "midday", "chain")
        .agg(*_chain_aggregates())
        .filter("followers > 0")
        .withColumnRenamed("arr_delay_minutes", "first_arr_delay")
        .select(*AIRCRAFT_LEG_KEY, "first_arr_delay", "followers", "knock_on_minutes")
    )


def _build_daily_chain_segments(flown_legs: DataFrame) -> DataFrame:
    """Build the delay chain segments within each day.

    ``late_at`` is the destination of the day's last leg, if that leg arrived late.
    """
    late_dest = when(col("arr_delay_minutes") > LATE_AFTER_MINUTES, col("dest"))
    # On-time legs are in no chain, but keep each day's last leg to prevent false cross-day links.
    is_delayed = greatest("dep_delay_minutes", "arr_delay_minutes") > LATE_AFTER_MINUTES
    return (
        _mark_day_boundaries(flown_legs, late_dest)
        .filter(is_delayed | col("closes_day"))
        .withColumns({"followers": lit(0), "knock_on_minutes": lit(0)})
        .withColumn("follows", _is_propagated_delay(col("previous")))
        .withColumn("chain", _chain_number(_aircraft_day_window()))
        .groupBy("tail_number", "dep_date", "chain")
        .agg(
            *_chain_aggregates(),
            bool_or("opens_day").alias("opens_day"),
            bool_or("closes_day").alias("closes_day"),
            F.max(when(col("closes_day"), late_dest)).alias("late_at"),
        )
    )


def _is_propagated_delay(previous_late_dest: Column) -> Column:
    is_late_departure = col("dep_delay_minutes") > LATE_AFTER_MINUTES
    return coalesce(
        is_late_departure & (col("origin") == previous_late_dest), lit(False)
    )


def _chain_number(window: WindowSpec) -> Column:
    """Return a running chain id that increments at each leg or segment that starts a new chain."""
    return count_if(~col("follows")).over(window)


def _chain_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge a chain's legs or segments into one row.

    Each row after the first adds its own first leg to ``followers``.
    """
    first_leg_columns = (*_LEG_ORDER_COLUMNS, "dep_delay_minutes", "arr_delay_minutes")
    return [
        *(
            expr(f"max({name}) FILTER (WHERE NOT follows)").alias(name)
            for name in first_leg_columns
        ),
        expr("sum(followers + if(follows, 1, 0)) AS followers"),
        expr(
            "sum(knock_on_minutes + if(follows, dep_delay_minutes, 0)) AS knock_on_minutes"
        ),
    ]
