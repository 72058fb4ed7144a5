"""Completeness checks for missing records, which row-level rules cannot detect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnull,
    lead,
    percentile,
    posexplode,
    sequence,
    when,
)

from legwork.contract import FLIGHT_KEY
from legwork.functions import all_not_null
from legwork.workspace import materialize


def check_feed_volume(
    legs: DataFrame, history_days: int = 7, min_history: int = 3, factor: float = 2.0
) -> DataFrame:
    """Compare each feed's daily count of cleaned legs with its rolling baseline.

    ``usual_rows`` is the median of the preceding days. The status is ``missing`` for a day with no
    rows, ``low`` or ``high`` if the count deviates by more than ``factor``, and otherwise ``ok``.
    Dates range from the feed's first ingest date to the latest ingest date of any feed, so a feed
    that has stopped delivering is still reported.
    """
    counts = legs.groupBy("data_source", "ingest_date").count()
    by_day = Window.partitionBy("data_source").orderBy("ingest_date")
    last_ingest_date = counts.agg(F.max("ingest_date")).scalar()
    gap_end = coalesce(date_sub(lead("ingest_date").over(by_day), 1), last_ingest_date)
    daily_counts = (
        counts.withColumn("until", gap_end)
        .select("*", posexplode(sequence("ingest_date", "until")).alias("since", "day"))
        .selectExpr(
            "data_source", "day AS ingest_date", "if(since = 0, count, 0) AS row_count"
        )
    )
    lookback = by_day.rowsBetween(-history_days, -1)
    row_count = col("row_count")
    baseline = col("usual_rows")
    median = when(
        count("*").over(lookback) >= min_history,
        percentile(row_count, 0.5).over(lookback),
    )
    status = (
        when(row_count == 0, "missing")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("ok")
    )
    return daily_counts.withColumn("usual_rows", median).withColumn("status", status)


def find_reporting_gaps(
    legs: DataFrame, min_days: int = 7, min_regularity: float = 0.75
) -> DataFrame:
    """Find date ranges in which a daily flight has no cleaned leg, not even a cancelled one.

    A flight counts as daily if it is reported on at least ``min_days`` days and the fraction of
    one-day intervals between its reports is at least ``min_regularity``. An outage therefore counts
    as one irregular interval, regardless of its length. An open gap is marked ``ongoing`` and
    extends to the last complete flight date: the latest with at least half the peak flight count.
    """
    reported = legs.filter(all_not_null(*FLIGHT_KEY, "flight_date")).select(
        *FLIGHT_KEY, "flight_date"
    )
    reported = materialize(reported.distinct())
    daily_counts = reported.groupBy("flight_date").count()
    is_complete = 2 * col("count") >= daily_counts.agg(F.max("count")).scalar()
    last_complete_date = (
        daily_counts.filter(is_complete).agg(F.max("flight_date")).scalar()
    )

    by_flight = Window.partitionBy(*FLIGHT_KEY)
    intervals = count("resumed").over(by_flight)
    daily_intervals = count_if(datediff("resumed", "flight_date") == 1).over(by_flight)
    return (
        reported.withColumn(
            "resumed", lead("flight_date").over(by_flight.orderBy("flight_date"))
        )
        .withColumn(
            "daily",
            (intervals + 1 >= min_days)
            & (daily_intervals >= min_regularity * intervals),
        )
        .withColumn("first_date", date_add("flight_date", 1))
        .withColumn("last_date", coalesce(date_sub("resumed", 1), last_complete_date))
        .filter("daily AND first_date <= last_date")
        .select(
            *FLIGHT_KEY,
            "first_date",
            "last_date",
            (datediff("last_date", "first_date") + 1).alias("missing_days"),
            isnull("resumed").alias("ongoing"),
        )
    )
