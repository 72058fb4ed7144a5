"""Disruption impact: rebooking delay after cancellations, and delay attribution by flight phase."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, struct

from legwork.contract import LEG_KEY, UNKNOWN_ORIGIN
from legwork.functions import all_not_null
from legwork.functions.clock import whole_minutes_between
from legwork.functions.delays import flew_as_planned, is_late
from legwork.operators.joins import broadcast_if_small
from legwork.operators.percentiles import exact_percentiles
from legwork.workspace import materialize

MAX_PHASE_MINUTES = 1440

_ROUTE_KEY = ["origin", "dest"]
# Sort order for choosing a replacement flight.
_FLIGHT_COLUMNS = ("dep_time", "arr_time", "airline_code", "flight_number")
_PHASE_COLUMNS = {
    "taxi_out": "taxi_out_minutes",
    "air": "air_time_minutes",
    "taxi_in": "taxi_in_minutes",
}


def find_rebookings(legs: DataFrame) -> DataFrame:
    """Match each cancelled leg to the next flight on its route and compute ``lost_minutes``.

    Expects cleaned legs, deduplicated to one version each. Legs with an unknown route or departure
    time, or with no later flight, are kept with nulls in the rebooking columns.
    """
    status_columns = "cancelled", flew_as_planned().alias("flew")
    legs = materialize(
        legs.select(*LEG_KEY, "scheduled_arr", "dep_time", "arr_time", *status_columns)
    )
    has_route = (col("origin") != UNKNOWN_ORIGIN) & all_not_null("dest")
    flights = legs.filter(
        has_route & col("flew") & all_not_null("dep_time", "arr_time")
    )
    cancelled = legs.filter("cancelled").select(*LEG_KEY, "scheduled_arr")
    has_join_keys = has_route & all_not_null("scheduled_dep")
    matched = _with_next_flight(cancelled.filter(has_join_keys), flights)
    lost_minutes = whole_minutes_between(col("scheduled_arr"), col("next.arr_time"))
    return matched.unionByName(
        cancelled.filter(~has_join_keys), allowMissingColumns=True
    ).select(
        *LEG_KEY,
        col("next.airline_code").alias("next_airline_code"),
        col("next.flight_number").alias("next_flight_number"),
        col("next.dep_time").alias("next_dep_time"),
        lost_minutes.alias("lost_minutes"),
    )


def _with_next_flight(cancelled: DataFrame, flights: DataFrame) -> DataFrame:
    """Add the ``next`` flight on each cancelled leg's route using a forward as-of join.

    Uses a running minimum within each day and another across days to avoid a pairwise join.
    """
    candidates = flights.groupBy(*_ROUTE_KEY, col("dep_time").alias("at")).agg(
        F.min(struct(*_FLIGHT_COLUMNS)).alias("flight")
    )
    events = (
        cancelled.withColumn("at", col("scheduled_dep"))
        .unionByName(candidates, allowMissingColumns=True)
        .withColumn("day", col("at").cast("date"))
    )
    later_days_window = (
        Window.partitionBy(*_ROUTE_KEY)
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overnight_fallbacks = (
        events.groupBy(*_ROUTE_KEY, "day")
        .agg(F.min("flight").alias("first"))
        .select(
            *_ROUTE_KEY,
            "day",
            F.min("first").over(later_days_window).alias("overnight"),
        )
    )
    rest_of_day_window = Window.partitionBy(*_ROUTE_KEY, "day").orderBy(desc("at"))
    return (
        events.join(overnight_fallbacks, [*_ROUTE_KEY, "day"])
        .withColumn(
            "next", coalesce(F.min("flight").over(rest_of_day_window), "overnight")
        )
        .filter("flight IS NULL")
        .select(*cancelled.columns, "next")
    )


def attribute_delays(legs: DataFrame) -> DataFrame:
    """Break down the delay of late arrivals by flight phase, per airline and origin.

    ``gate_minutes`` is the departure delay. Each ``*_excess`` is a phase's duration minus its route
    median, and ``schedule_minutes`` is the residual, which reflects schedule shortfall or padding.
    Only legs that flew as planned and have complete timing data are included.
    """
    has_required_fields = all_not_null(
        *_ROUTE_KEY, "dep_delay_minutes", "arr_delay_minutes"
    )
    valid_legs = legs.filter(flew_as_planned() & has_required_fields)
    valid_legs = valid_legs.withColumnsRenamed(
        {column: phase for phase, column in _PHASE_COLUMNS.items()}
    )
    for phase in _PHASE_COLUMNS:
        valid_legs = valid_legs.filter(col(phase).between(0, MAX_PHASE_MINUTES))

    durations = valid_legs.unpivot(_ROUTE_KEY, list(_PHASE_COLUMNS), "phase", "minutes")
    medians = materialize(
        exact_percentiles(durations, [*_ROUTE_KEY, "phase"], "minutes", [50])
        .groupBy(*_ROUTE_KEY)
        .agg(
            *(
                expr(f"max(p50) FILTER (WHERE phase = '{p}') AS usual_{p}")
                for p in _PHASE_COLUMNS
            )
        )
    )
    excess_aggs = [
        expr(f"sum({phase} - usual_{phase}) AS {phase}_excess")
        for phase in _PHASE_COLUMNS
    ]
    attributed_minutes = col("gate_minutes") + sum(
        col(f"{phase}_excess") for phase in _PHASE_COLUMNS
    )
    return (
        valid_legs.filter(is_late())
        .join(broadcast_if_small(medians, medians.count()), _ROUTE_KEY)
        .groupBy("airline_code", "origin")
        .agg(
            count("*").alias("late_legs"),
            F.sum("arr_delay_minutes").alias("late_minutes"),
            F.sum("dep_delay_minutes").alias("gate_minutes"),
            *excess_aggs,
        )
        .withColumn("schedule_minutes", col("late_minutes") - attributed_minutes)
    )
