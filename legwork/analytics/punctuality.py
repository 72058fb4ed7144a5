"""Punctuality metrics by route, airline and scheduled flight.

All window functions run on daily or per-group aggregates rather than individual legs, so busy
routes and airlines do not skew the window partitions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bit_count,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    isnotnull,
    lit,
    rank,
    trunc,
    try_divide,
    unix_date,
    when,
)

from legwork.contract import DELAY_BUCKETS, FLIGHT_KEY, PARTITION_COLUMNS
from legwork.functions import all_not_null
from legwork.functions.delays import delay_bin, flew_as_planned, is_completed, is_late

_BUCKET_COLUMNS = ("on_time", "delay_0_15", "delay_16_60", "delay_over_60")

_ROUTE_BUCKETS_SQL = """
SELECT route, delay_bucket, count(*) AS flights, sum(arr_delay_minutes) AS total_delay
FROM IDENTIFIER(:table)
WHERE NOT cancelled AND NOT diverted
GROUP BY route, delay_bucket
"""


def query_route_delay_buckets(spark: SparkSession, table_name: str) -> DataFrame:
    """Query the published table for the flight count and total delay per route and delay bucket."""
    return spark.sql(_ROUTE_BUCKETS_SQL, args={"table": table_name})


def compute_delay_transitions(legs: DataFrame) -> DataFrame:
    """Cross-tabulate departure bins and arrival buckets to show how delay changes en route."""
    has_both_delays = isnotnull("dep_delay_minutes") & isnotnull("arr_delay_minutes")
    dep_bin_total = F.sum("row_count").over(Window.partitionBy("dep_bin"))
    return (
        legs.groupBy(
            delay_bin(col("dep_delay_minutes")).alias("dep_bin"), "delay_bucket"
        )
        .agg(
            count("*").alias("row_count"),
            count_if(has_both_delays).alias("measured_rows"),
        )
        .withColumn("share", col("row_count") / dep_bin_total)
    )


def rank_airlines(legs: DataFrame) -> DataFrame:
    """Compute monthly cancellation, diversion and delay metrics per airline.

    ``place`` is the airline's rank within the month, lowest late rate first.
    """
    rank_window = Window.partitionBy("month_start").orderBy(asc_nulls_last("late_rate"))
    completed = is_completed()
    return (
        legs.filter(all_not_null("flight_date"))
        .groupBy(trunc("flight_date", "month").alias("month_start"), "airline_code")
        .agg(
            count("*").alias("legs"),
            count_if("cancelled").alias("cancelled_legs"),
            count_if("diverted").alias("diverted_legs"),
            count_if(completed).alias("completed_legs"),
            try_divide(count_if(is_late()), count_if(completed)).alias("late_rate"),
            avg(when(completed, col("arr_delay_minutes"))).alias("mean_arr_delay"),
        )
        .withColumn("place", when(isnotnull("late_rate"), rank().over(rank_window)))
    )


def rollup_delay_buckets(legs: DataFrame) -> DataFrame:
    """Roll up bucket counts over the partition columns, from ``depth`` 0 (total) to 4 (origin)."""
    bucket_counts = [
        count_if(col("delay_bucket") == label).alias(name)
        for name, (label, _) in zip(_BUCKET_COLUMNS, DELAY_BUCKETS, strict=True)
    ]
    # Pre-aggregate by partition, because a rollup duplicates each input row once per level.
    partition_totals = (
        legs.filter(flew_as_planned())
        .groupBy(*PARTITION_COLUMNS)
        .agg(*bucket_counts, F.sum("arr_delay_minutes").alias("total_delay"))
    )
    measures = (*_BUCKET_COLUMNS, "total_delay")
    depth = len(PARTITION_COLUMNS) - bit_count(grouping_id())
    # A row of zero counts guarantees a grand total even when there are no flown legs.
    zero_row = legs.sparkSession.range(1).select(
        *(lit(0).alias(name) for name in _BUCKET_COLUMNS)
    )
    return (
        partition_totals.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*PARTITION_COLUMNS)
        .agg(depth.alias("depth"), *(F.sum(name).alias(name) for name in measures))
        .filter(f"depth = 0 OR {' + '.join(_BUCKET_COLUMNS)} > 0")
        .select("depth", *PARTITION_COLUMNS, *measures)
    )


def find_most_delayed_routes(legs: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each origin's ``top_n`` destinations by total delay of late arrivals."""
    origin_window = Window.partitionBy("origin")
    return (
        legs.filter(is_late() & isnotnull("dest"))
        .groupBy("origin", "dest")
        .agg(
            count("*").alias("late_legs"),
            F.sum("arr_delay_minutes").alias("late_minutes"),
        )
        .select(
            "origin",
            F.row_number()
            .over(origin_window.orderBy(desc("late_minutes"), "dest"))
            .alias("place"),
            "dest",
            "late_legs",
            "late_minutes",
            (col("late_minutes") / F.sum("late_minutes").over(origin_window)).alias(
                "origin_share"
            ),
        )
        .filter(col("place") <= top_n)
    )


def compute_rolling_late_rate(legs: DataFrame) -> DataFrame:
    """Compute the late rate per route and day over the last 7 calendar days and the prior 7."""
    route_window = Window.partitionBy("route").orderBy(unix_date("flight_date"))
    current_week = route_window.rangeBetween(-6, 0)
    previous_week = route_window.rangeBetween(-13, -7)
    late_count = F.sum("late")
    flown_count = F.sum("flown")
    return (
        legs.filter(is_completed() & isnotnull("flight_date"))
        .groupBy("route", "flight_date")
        .agg(count("*").alias("flown"), count_if(is_late()).alias("late"))
        .select(
            "route",
            "flight_date",
            flown_count.over(current_week).alias("legs_7d"),
            (late_count.over(current_week) / flown_count.over(current_week)).alias(
                "late_rate_7d"
            ),
            (late_count.over(previous_week) / flown_count.over(previous_week)).alias(
                "previous_rate_7d"
            ),
        )
    )


def find_late_streaks(legs: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of consecutive calendar days on which a scheduled flight arrived late."""
    late_days = (
        legs.filter(is_late())
        .filter(all_not_null(*FLIGHT_KEY, "flight_date"))
        .groupBy(*FLIGHT_KEY, "flight_date")
        .agg(F.max("arr_delay_minutes").alias("delay"))
    )
    # Gaps and islands: date minus row number is constant within a streak, so it identifies it.
    row_number = F.row_number().over(
        Window.partitionBy(*FLIGHT_KEY).orderBy("flight_date")
    )
    return (
        late_days.withColumn("streak", unix_date("flight_date") - row_number)
        .groupBy(*FLIGHT_KEY, "streak")
        .agg(
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
            count("*").cast("int").alias("late_days"),
            F.max("delay").alias("worst_delay"),
        )
        .filter(col("late_days") >= min_days)
        .drop("streak")
    )
