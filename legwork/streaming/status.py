"""Upsert each leg's current status from original reports, duplicates and corrections.

The table is merge-on-read. A batch stores one row per reported leg, so a late record adds one row
instead of rewriting its whole flight date partition. Batches are merged by key on read, and also
during compaction once a partition has accumulated many of them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from legwork.contract import LEG_KEY, SCHEMA
from legwork.operators.curate import clean
from legwork.operators.versions import group_by_leg
from legwork.streaming.batches import BatchLog, start

# The report that sorts highest by these columns is kept, so a late-arriving older version does not
# change the status.
STATUS_COLUMNS = ("ingest_ts", "arr_delay_minutes", "cancelled")


def status_table(spark: SparkSession, path: str) -> BatchLog:
    """Return a table with one ``current`` row per leg, holding its status and ``reports`` count."""
    column_defs = (
        f"{name} {SCHEMA[name].dataType.simpleString()}"
        for name in (*LEG_KEY, *STATUS_COLUMNS)
    )
    return BatchLog(
        spark,
        path,
        f"{', '.join(column_defs)}, reports bigint",
        "flight_date",
        _aggregate_status_by_leg,
    )


def start_status_upsert(
    legs: DataFrame, table: BatchLog, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each batch of incoming legs into a ``status_table`` dedicated to this checkpoint."""
    reports = clean(legs.select(*LEG_KEY, *STATUS_COLUMNS))
    return start(
        reports.writeStream.foreachBatch(partial(merge_reports, table)),
        checkpoint,
        every,
    )


def merge_reports(table: BatchLog, reports: DataFrame, batch_id: int) -> None:
    """Merge one batch of cleaned reports. A replay overwrites only that batch's rows."""
    table.write(
        _aggregate_status_by_leg(reports.withColumn("reports", lit(1))), batch_id
    )


def _aggregate_status_by_leg(reports: DataFrame) -> DataFrame:
    return (
        group_by_leg(reports)
        .agg(
            F.max(struct(*STATUS_COLUMNS)).alias("status"),
            F.sum("reports").alias("reports"),
        )
        .select(*LEG_KEY, "status.*", "reports")
    )
