"""Hourly streaming aggregates: contract violations per feed and departures per airport.

Their state grows with elapsed time, not with traffic, so it is kept in Spark's state store. Each
batch logs the aggregates it updated, and the ``current_*`` functions return the latest values.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    expr,
    floor,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from legwork.functions.clock import floor_to_multiple
from legwork.operators.curate import clean
from legwork.quality.rules import has_blocking_violation
from legwork.session import session_settings
from legwork.sources.tables import Day
from legwork.streaming.batches import BatchLog, latest_by, start

# The state is small and each state partition writes files on every batch, so a few are enough. The
# partition count is fixed when a checkpoint is created.
STATE_PARTITIONS = 8


def quality_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the log of quality monitor updates, partitioned by UTC load date."""
    schema = """data_source string, hour_start timestamp, row_count bigint, failing_rows bigint,
        failure_rate double, load_date date"""
    return BatchLog(
        spark, path, schema, "load_date", latest_by("data_source", "hour_start")
    )


def start_quality_monitor(
    legs: DataFrame,
    log: BatchLog,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Count incoming legs, and those with blocking violations, per feed and UTC load hour."""
    # A time window would drop rows with a null load time; here they form their own group.
    hour_start = timestamp_seconds(floor_to_multiple(unix_seconds("ingest_ts"), 3600))
    load_date = date_from_unix_date(
        floor(unix_seconds("hour_start") / 86400).cast("int")
    )
    totals = (
        legs.groupBy("data_source", hour_start.alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(has_blocking_violation()).alias("failing_rows"),
        )
        .withColumns(
            {"failure_rate": expr("failing_rows / row_count"), "load_date": load_date}
        )
    )
    return _start_update_logging(totals, log, checkpoint, every, state_partitions)


def current_quality(log: BatchLog, days: Collection[Day] | None = None) -> DataFrame:
    """Return the latest counts per feed and hour from a ``quality_log``."""
    return log.current(days).drop("load_date")


def departure_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the log of departure window updates, partitioned by local window start date."""
    schema = """origin string, window_start timestamp_ntz, departures bigint,
        cancelled_legs bigint, mean_dep_delay double, window_date date"""
    return BatchLog(
        spark, path, schema, "window_date", latest_by("origin", "window_start")
    )


def start_departure_windows(
    legs: DataFrame,
    log: BatchLog,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Aggregate departures per origin in three-hour local-time windows that slide hourly."""
    delay = when(~col("cancelled"), col("dep_delay_minutes"))
    window_start = col("window.start")
    totals = (
        clean(legs.select("origin", "scheduled_dep", "cancelled", "dep_delay_minutes"))
        .groupBy("origin", window("scheduled_dep", "3 hours", "1 hour"))
        .agg(
            count("*").alias("departures"),
            count_if("cancelled").alias("cancelled_legs"),
            avg(delay).alias("mean_dep_delay"),
        )
        .withColumns(
            {"window_start": window_start, "window_date": window_start.cast("date")}
        )
    )
    return _start_update_logging(totals, log, checkpoint, every, state_partitions)


def current_departures(log: BatchLog, days: Collection[Day] | None = None) -> DataFrame:
    """Return the latest aggregates per origin and window from a ``departure_log``."""
    return log.current(days).drop("window_date")


def _start_update_logging(
    totals: DataFrame,
    log: BatchLog,
    checkpoint: str,
    every: str | None,
    state_partitions: int,
) -> StreamingQuery:
    writer = totals.writeStream.outputMode("update").foreachBatch(log.write)
    with session_settings(
        totals.sparkSession, {"spark.sql.shuffle.partitions": state_partitions}
    ):
        return start(writer, checkpoint, every)
