"""Incremental loads into the flight-date table and the one-row-per-leg table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from legwork import contract
from legwork.dates import collect_ingest_dates
from legwork.operators.curate import clean, curate
from legwork.operators.joins import broadcast_if_small
from legwork.operators.versions import merge_versions
from legwork.sources.tables import CuratedTable, DailyTable
from legwork.workspace import materialize


def get_flight_date_table(spark: SparkSession, path: str) -> CuratedTable:
    """Return a curated table partitioned by flight date, with an extra ``ingest_date`` column."""
    schema = StructType(list(contract.CURATED_SCHEMA)).add("ingest_date", "date")
    return CuratedTable(spark, path, schema)


def load_by_flight_date(legs: DataFrame, table: CuratedTable) -> None:
    """Merge complete ingest dates into a table from ``get_flight_date_table``.

    Overwriting would let a few late-arriving rows wipe out an old flight date, so new ingest dates
    are appended. If the table already has rows for the batch's ingest dates, from an earlier or
    interrupted run, the affected partitions are instead rewritten with the batch replacing them.
    """
    batch = curate(legs, col("flight_date")).select(*table.schema.names)
    stored = table.read_for_merge(batch)
    is_batch_date = col("ingest_date").isin(collect_ingest_dates(legs))
    if stored.filter(is_batch_date).isEmpty():
        table.append(batch)
        return
    partition = struct(*contract.PARTITION_COLUMNS).alias("partition")
    affected_partitions = materialize(batch.select(partition).distinct())
    retained_rows = (
        stored.filter(~is_batch_date)
        .select("*", partition)
        .join(
            broadcast_if_small(affected_partitions, affected_partitions.count()),
            "partition",
            "left_semi",
        )
    )
    table.rewrite_partitions(retained_rows.drop("partition").unionByName(batch))


def get_leg_table(spark: SparkSession, path: str) -> DailyTable:
    """Return a table with one row per leg, plus the ``batch`` and ``action`` that last wrote it.

    It is partitioned by flight date, which is part of the key, so a leg never changes partition.
    """
    schema = (
        StructType(list(contract.SCHEMA)).add("batch", "string").add("action", "string")
    )
    return DailyTable(spark, path, schema, "flight_date")


def upsert_legs(legs: DataFrame, table: DailyTable, batch: str) -> None:
    """Upsert legs into a table from ``get_leg_table``, rewriting only their flight dates.

    Stale versions are ignored, so merging a batch is idempotent.
    """
    incoming = clean(legs)
    merged = merge_versions(table.read_for_merge(incoming), incoming, batch)
    table.rewrite_partitions(merged, rebalance=False)
