"""Traffic, delay and congestion metrics per airport."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    hour,
    lit,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from legwork.contract import LATE_AFTER_MINUTES
from legwork.functions import all_not_null
from legwork.functions.delays import flew_as_planned
from legwork.operators.percentiles import exact_percentiles


def compute_daily_traffic(legs: DataFrame) -> DataFrame:
    """Aggregate departures and arrivals per airport and flight date in a single scan."""
    movements = legs.filter(all_not_null("flight_date")).select(
        "*", posexplode(array("origin", "dest")).alias("end", "airport")
    )
    is_departure = col("end") == 0
    is_cancelled = col("cancelled")
    dep_delay = when(is_departure & ~is_cancelled, col("dep_delay_minutes"))
    arr_delay = when(~is_departure & flew_as_planned(), col("arr_delay_minutes"))
    return (
        movements.filter(all_not_null("airport"))
        .groupBy("airport", "flight_date")
        .agg(
            count_if(is_departure).alias("departures"),
            count_if(~is_departure).alias("arrivals"),
            count_if(is_departure & is_cancelled).alias("cancelled_departures"),
            avg(dep_delay).alias("mean_dep_delay"),
            avg(arr_delay).alias("mean_arr_delay"),
        )
    )


def summarize_cancellations_by_reason(legs: DataFrame) -> DataFrame:
    """Count cancellations per origin and reason.

    Each count is also reported as a share of the origin's cancellations and of all its legs.
    """
    origin_window = Window.partitionBy("origin")
    cancelled_count = col("cancelled_legs")
    return (
        legs.groupBy("origin", col("cancellation_code").alias("reason"))
        .agg(count("*").alias("legs"), count_if("cancelled").alias("cancelled_legs"))
        .select(
            "origin",
            "reason",
            cancelled_count,
            try_divide(
                cancelled_count, F.sum(cancelled_count).over(origin_window)
            ).alias("reason_share"),
            (cancelled_count / F.sum("legs").over(origin_window)).alias(
                "cancellation_rate"
            ),
        )
        .filter(cancelled_count > 0)
    )


def compute_weekly_delay_pattern(legs: DataFrame) -> DataFrame:
    """Aggregate departure delay per origin, weekday (Monday is 1) and scheduled local hour."""
    delay = col("dep_delay_minutes")
    return (
        legs.filter(
            "NOT cancelled AND scheduled_dep IS NOT NULL AND dep_delay_minutes IS NOT NULL"
        )
        .groupBy(
            "origin",
            (weekday("scheduled_dep") + 1).alias("weekday"),
            hour("scheduled_dep").alias("dep_hour"),
        )
        .agg(
            count("*").alias("departures"),
            avg(delay).alias("mean_delay"),
            stddev_samp(delay).alias("stddev_delay"),
            (count_if(delay > LATE_AFTER_MINUTES) / count("*")).alias("late_rate"),
        )
    )


def compute_taxi_out_percentiles(legs: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum taxi-out time per origin."""
    valid_legs = legs.filter("taxi_out_minutes >= 0")
    percentiles = exact_percentiles(
        valid_legs, ["origin"], "taxi_out_minutes", (50, 90, 99, 100)
    )
    return percentiles.withColumnsRenamed({"size": "legs", "p100": "longest"})


def flag_disrupted_days(
    legs: DataFrame, history_days: int = 14, min_history: int = 5, sigmas: float = 3.0
) -> DataFrame:
    """Flag days whose mean departure delay is an outlier for the origin.

    A day is flagged if it is more than ``sigmas`` standard deviations above the rolling mean of the
    preceding ``history_days`` days, at least ``min_history`` of which must have data.
    """
    history_window = (
        Window.partitionBy("origin")
        .orderBy(unix_date("flight_date"))
        .rangeBetween(-history_days, -1)
    )
    has_min_history = count("*").over(history_window) >= min_history
    is_outlier = col("mean_delay") > col("baseline") + sigmas * col("spread")
    return (
        legs.filter(
            "NOT cancelled AND flight_date IS NOT NULL AND dep_delay_minutes IS NOT NULL"
        )
        .groupBy("origin", "flight_date")
        .agg(avg("dep_delay_minutes").alias("mean_delay"))
        .withColumns(
            {
                "baseline": when(
                    has_min_history, avg("mean_delay").over(history_window)
                ),
                "spread": when(
                    has_min_history, stddev_samp("mean_delay").over(history_window)
                ),
            }
        )
        .withColumn("disrupted", coalesce(is_outlier, lit(False)))
    )


def compute_taxi_queue_peaks(legs: DataFrame) -> DataFrame:
    """Compute the peak number of aircraft taxiing out per origin and day, and when it occurred.

    The queue length is a running sum of +1 at each gate departure and -1 at each take-off. The sum
    is partitioned by day and the carry-over from earlier days is added afterwards, so no window
    partition holds more than one day of an airport's events.
    """
    queue_deltas = (
        legs.filter("dep_time < wheels_off")
        .selectExpr("origin", "stack(2, dep_time, 1, wheels_off, -1) AS (moment, step)")
        .groupBy("origin", col("moment").cast("date").alias("dep_date"), "moment")
        .agg(
            F.sum("step").alias("step"), expr("count_if(step = 1)").alias("departures")
        )
    )
    day_window = Window.partitionBy("origin", "dep_date").orderBy("moment")
    peak_sort_key = struct((-col("queue")).alias("shortfall"), "moment")
    daily_stats = (
        queue_deltas.withColumn("queue", F.sum("step").over(day_window))
        .groupBy("origin", "dep_date")
        .agg(
            F.sum("step").alias("left_over"),
            F.sum("departures").alias("departures"),
            F.min(when(col("departures") > 0, peak_sort_key)).alias("peak"),
        )
    )
    earlier_days_window = (
        Window.partitionBy("origin")
        .orderBy("dep_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = zeroifnull(F.sum("left_over").over(earlier_days_window))
    return daily_stats.select(
        "origin",
        "dep_date",
        "departures",
        (carry_over - col("peak.shortfall")).alias("peak_taxiing"),
        col("peak.moment").alias("peak_at"),
    ).filter("departures > 0")
