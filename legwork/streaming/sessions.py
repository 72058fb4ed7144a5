"""Sessionize each aircraft's departures, starting a new session after a long inactivity gap.

A late-arriving departure may extend or merge sessions of any age. Spark's session windows could
support that only by retaining and re-emitting every session on every batch. Instead, each batch
logs only its changes: new sessions with ``sign`` 1, and the ones they replace with ``sign`` -1.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from legwork.functions import all_not_null
from legwork.functions.clock import clock_micros, floor_to_multiple, minutes
from legwork.operators.curate import normalize_text
from legwork.operators.joins import broadcast_if_small
from legwork.streaming.batches import BatchLog, start
from legwork.workspace import materialize

SESSION_GAP_MINUTES = 8 * 60

_SESSION_COLUMNS = ("first_dep", "last_dep", "row_count", "total_dep_delay")


def session_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the changelog of added and retracted sessions, partitioned by last departure date."""
    schema = """tail_number string, first_dep timestamp_ntz, last_dep timestamp_ntz,
        row_count bigint, total_dep_delay bigint, sign int, last_date date"""
    return BatchLog(spark, path, schema, "last_date", _drop_retracted_sessions)


def current_sessions(entries: DataFrame) -> DataFrame:
    """Return the sessions in the given ``session_log`` entries that have not been retracted."""
    return _drop_retracted_sessions(entries).drop("sign", "last_date")


def _drop_retracted_sessions(entries: DataFrame) -> DataFrame:
    sessions = entries.groupBy("tail_number", *_SESSION_COLUMNS, "last_date")
    return sessions.agg(F.sum("sign").cast("int").alias("sign")).filter("sign > 0")


def start_sessionization(
    legs: DataFrame, log: BatchLog, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates a ``session_log`` from a stream of incoming legs."""
    flown_legs = legs.filter("NOT cancelled").select(
        "tail_number", "dep_time", "dep_delay_minutes"
    )
    departures = normalize_text(flown_legs).filter(
        all_not_null("tail_number", "dep_time")
    )
    writer = departures.writeStream.foreachBatch(partial(add_departures, log))
    return start(writer, checkpoint, every)


def add_departures(log: BatchLog, departures: DataFrame, batch_id: int) -> None:
    """Merge a batch of departures into the sessions from earlier batches and log the changes."""
    log.prepare(batch_id)
    # Departures in one gap-sized slot always share a session, so pre-aggregating leaves at most
    # three spans per aircraft per day, however many rows share its tail number.
    slot = floor_to_multiple(
        clock_micros(col("dep_time")), SESSION_GAP_MINUTES * 60_000_000
    )
    spans = departures.groupBy("tail_number", slot.alias("slot")).agg(
        F.min("dep_time").alias("first_dep"),
        F.max("dep_time").alias("last_dep"),
        count("*").alias("row_count"),
        F.sum("dep_delay_minutes").alias("total_dep_delay"),
    )
    spans = materialize(spans)
    intervals = (
        current_sessions(
            find_merge_candidates(log, spans).filter(f"batch_id < {batch_id}")
        )
        .withColumn("logged", lit(True))
        .unionByName(spans.drop("slot").withColumn("logged", lit(False)))
    )
    log.write(_compute_session_changes(intervals), batch_id)


def find_merge_candidates(log: BatchLog, spans: DataFrame) -> DataFrame:
    """Return log entries within one session gap of the time range of each aircraft's new spans."""
    gap = minutes(SESSION_GAP_MINUTES)
    bounds = spans.groupBy(col("tail_number").alias("aircraft")).agg(
        (F.min("first_dep") - gap).alias("since"),
        (F.max("last_dep") + gap).alias("until"),
    )
    aircraft_count, first_day = bounds.agg(
        count("*"), F.min("since").cast("date")
    ).first()
    entries = log.read(
        {day for day in log.days() if aircraft_count and day >= first_day}
    )
    join_condition = expr(
        "tail_number = aircraft AND last_dep >= since AND first_dep <= until"
    )
    return entries.join(
        broadcast_if_small(bounds, aircraft_count), join_condition, "left_semi"
    )


def _compute_session_changes(intervals: DataFrame) -> DataFrame:
    """Merge logged sessions with new spans, emitting changed sessions and retracting old ones."""
    window = Window.partitionBy("tail_number").orderBy("first_dep", "logged")
    prev_end = F.max("last_dep").over(window.rowsBetween(Window.unboundedPreceding, -1))
    merged_session = struct(
        F.min("first_dep").alias("first_dep"),
        F.max("last_dep").alias("last_dep"),
        F.sum("row_count").alias("row_count"),
        F.sum("total_dep_delay").alias("total_dep_delay"),
        lit(1).alias("sign"),
    )
    retractions = collect_list(
        when(col("logged"), struct(*_SESSION_COLUMNS, lit(-1).alias("sign")))
    )
    return (
        intervals.withColumn(
            "after_gap", col("first_dep") > prev_end + minutes(SESSION_GAP_MINUTES)
        )
        .withColumn("session", count_if("after_gap").over(window))
        .groupBy("tail_number", "session")
        .agg(
            bool_and("logged").alias("unchanged"),
            array_append(retractions, merged_session).alias("entries"),
        )
        .filter("NOT unchanged")
        .select("tail_number", inline("entries"))
        .withColumn("last_date", col("last_dep").cast("date"))
    )
