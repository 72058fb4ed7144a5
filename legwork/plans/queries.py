"""Predefined runs of the batch jobs over the Parquet datasets in a folder.

Each builds its own tables in the shared folder and reports on their final contents.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from legwork.audit.storage import DEFAULT_ZONES
from legwork.audit.table import (
    compute_control_totals,
    compute_partition_totals,
    reconcile,
)
from legwork.contract import COLUMNS, LEG_KEY, PARTITION_COLUMNS
from legwork.dates import DEFAULT_RUN_DATE
from legwork.operators.curate import curate, curate_by_ingest_date
from legwork.plans import backfill, landing, merges, quarantine
from legwork.plans.summaries import DailySummary
from legwork.quality.files import summarize_lines
from legwork.quality.rules import STATUS_NULLS
from legwork.sources.datasets import create_curated_table, read_dataset
from legwork.sources.ledger import RunLedger
from legwork.sources.tables import CuratedTable
from legwork.workspace import materialize, new_shared_path


def raw_landing_dry_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the planned landing action for each delivered file, given the raw zone's contents."""
    files = summarize_lines(
        read_dataset(spark, sf_dir, "drop_files"),
        read_dataset(spark, sf_dir, "drop_lines"),
    )
    stored_files = read_dataset(spark, sf_dir, "store_objects")
    plan = landing.plan_landing(
        materialize(files), stored_files, DEFAULT_ZONES.raw_prefix
    )
    return plan.select("file_id", "object_key", "size_bytes", "action")


def lenient_load(
    spark: SparkSession, sf_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Clean and write the untyped feed, then return the resulting table."""
    feed = read_dataset(spark, sf_dir, "text_legs").select("record_id", *COLUMNS)
    return create_curated_table(curate(feed, run_date)).read()


def rerun_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all ingest dates, overwrite the resent partitions, and return control totals."""
    table = create_curated_table(
        curate_by_ingest_date(read_dataset(spark, sf_dir, "flight_legs"))
    )
    table.overwrite_partitions(
        curate_by_ingest_date(read_dataset(spark, sf_dir, "resent_legs"))
    )
    return compute_control_totals(table.read())


def rerun_replace_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all ingest dates, fully replace the resent ones, and count rows before and after."""
    table = create_curated_table(
        curate_by_ingest_date(read_dataset(spark, sf_dir, "flight_legs"))
    )
    before = materialize(compute_partition_totals(table.read()))
    table.replace_days(
        curate_by_ingest_date(read_dataset(spark, sf_dir, "resent_legs"))
    )
    totals = before.join(
        compute_partition_totals(table.read()), list(PARTITION_COLUMNS), "full"
    )
    return totals.toDF(*PARTITION_COLUMNS, "rows_before", "rows_after").fillna(0)


def summary_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and summarize all ingest dates, rerun the resent ones, and refresh the summary."""
    table = create_curated_table(
        curate_by_ingest_date(read_dataset(spark, sf_dir, "flight_legs"))
    )
    summary = DailySummary(table, new_shared_path(spark, "summary"))
    summary.refresh()
    table.overwrite_partitions(
        curate_by_ingest_date(read_dataset(spark, sf_dir, "resent_legs"))
    )
    summary.refresh()
    return summary.read()


def row_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all dates, rerun the resent ones, and reconcile each date's last run with the table."""
    folder = new_shared_path(spark, "reconciliation")
    table = CuratedTable(spark, f"{folder}/curated")
    ledger = RunLedger(spark, f"{folder}/ledger")
    for dataset in ("flight_legs", "resent_legs"):
        backfill.load_and_record(read_dataset(spark, sf_dir, dataset), table, ledger)
    return reconcile(table, ledger)


def flight_date_load(
    spark: SparkSession, sf_dir: str, rerun_date: date = date(2026, 3, 9)
) -> DataFrame:
    """Build the flight-date table in batches, running one twice, and return its control totals."""
    legs = read_dataset(spark, sf_dir, "flight_legs")
    ingest_date = col("ingest_date")
    table = merges.get_flight_date_table(
        spark, new_shared_path(spark, "by-flight-date")
    )
    is_rerun = ingest_date == rerun_date
    for batch_filter in (
        ingest_date < rerun_date,
        is_rerun,
        is_rerun,
        ingest_date > rerun_date,
    ):
        merges.load_by_flight_date(legs.filter(batch_filter), table)
    return compute_control_totals(table.read())


def leg_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load one row per leg, upsert the resent legs, and return each row with its merge action."""
    table = merges.get_leg_table(spark, new_shared_path(spark, "legs"))
    for dataset in ("flight_legs", "resent_legs"):
        merges.upsert_legs(read_dataset(spark, sf_dir, dataset), table, batch=dataset)
    action = when(col("batch") == "resent_legs", col("action")).otherwise("kept")
    return table.read().select(*COLUMNS, action.alias("action"))


def quarantine_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load valid rows, quarantine the rest, and return both tables' row counts per ingest date."""
    folder = new_shared_path(spark, "screened")
    table = CuratedTable(spark, f"{folder}/curated")
    legs = read_dataset(spark, sf_dir, "flight_legs")
    quarantine_table = quarantine.load_valid_rows(legs, table, f"{folder}/quarantine")
    loaded_counts = (
        table.read()
        .groupBy(table.day().alias("ingest_date"))
        .agg(
            count("*").alias("loaded_rows"),
            count_if(STATUS_NULLS.broken()).alias("warned_rows"),
        )
    )
    quarantined_counts = (
        quarantine_table.read()
        .groupBy("ingest_date")
        .agg(count("*").alias("quarantined_rows"))
    )
    return loaded_counts.join(quarantined_counts, "ingest_date", "full").fillna(0)


def quarantine_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load with a quarantine, replay it twice, and return each row with the table it ends up in."""
    folder = new_shared_path(spark, "replayed")
    table = CuratedTable(spark, f"{folder}/curated")
    legs = read_dataset(spark, sf_dir, "flight_legs")
    quarantine_table = quarantine.load_valid_rows(legs, table, f"{folder}/quarantine")
    for _ in range(2):
        quarantine.replay_quarantine(quarantine_table, table)
    columns = *LEG_KEY, "dep_delay_minutes", "arr_delay_minutes", "cancellation_code"
    curated, quarantined = (
        source.read().select(
            lit(name).alias("stored_in"), source.day().alias("ingest_date"), *columns
        )
        for name, source in {"curated": table, "quarantine": quarantine_table}.items()
    )
    return curated.union(quarantined)


def csv_salvage_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the well-formed records from the delivered files and return the quarantined lines."""
    folder = new_shared_path(spark, "salvaged")
    quarantine_table = quarantine.salvage_lines(
        read_dataset(spark, sf_dir, "drop_files"),
        read_dataset(spark, sf_dir, "drop_lines"),
        CuratedTable(spark, f"{folder}/curated"),
        f"{folder}/quarantine",
    )
    return quarantine_table.read().drop("ingest_date")
