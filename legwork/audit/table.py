"""Audits of the curated table's files, values and row counts."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    format_string,
    greatest,
    isnull,
    lit,
    make_date,
    sort_array,
    when,
    zeroifnull,
)

from legwork.contract import DATE_PARTS, PARTITION_COLUMNS, UNKNOWN_ORIGIN
from legwork.operators.curate import curate
from legwork.sources.ledger import RunLedger
from legwork.sources.tables import CuratedTable, DailyTable, Day

TARGET_FILE_BYTES = 128 * 2**20

# Sentinel for a missing delay, to avoid null lookup keys.
MISSING_DELAY = -999


def find_missing_output(
    table: CuratedTable, run_dates: Collection[date]
) -> dict[date, str]:
    """Return the ``run_dates`` with no output or no Parquet files, each mapped to the reason."""
    output_df = (
        table.files(run_dates)
        .groupBy(table.day())
        .agg(bool_or(col("file").endswith(".parquet")))
    )
    has_parquet = dict(output_df.collect())
    return {
        day: (
            "the output holds no Parquet file"
            if day in has_parquet
            else "the run left no output"
        )
        for day in run_dates
        if not has_parquet.get(day)
    }


def count_partition_files(
    table: DailyTable, days: Collection[Day] | None = None
) -> DataFrame:
    """Return the file count (``files``) and total ``size_bytes`` of each partition."""
    return (
        table.files(days)
        .groupBy(*table.partition_columns)
        .agg(count("*").alias("files"), F.sum("size_bytes").alias("size_bytes"))
    )


def with_too_many_files(partitions: DataFrame, target_file_bytes: int) -> DataFrame:
    """Filter ``count_partition_files`` rows to those above their target file count (``wanted``)."""
    target_file_count = greatest(ceil(col("size_bytes") / target_file_bytes), lit(1))
    return partitions.withColumn("wanted", target_file_count).filter("files > wanted")


def compute_partition_totals(curated_df: DataFrame, *measures: Column) -> DataFrame:
    """Compute ``row_count`` and any additional aggregate ``measures`` for each partition."""
    return curated_df.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("row_count"), *measures
    )


def compute_control_totals(curated_df: DataFrame) -> DataFrame:
    """Compute per-partition control totals to detect missing, duplicate or stale rows."""
    return compute_partition_totals(
        curated_df,
        F.sum("arr_delay_minutes").alias("total_arr_delay"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )


def reconcile(table: CuratedTable, ledger: RunLedger) -> DataFrame:
    """Compare the latest run's row count with the stored row count for each run date.

    The counts differ when an origin is absent from a rerun, which leaves its old partition in
    place. These origins are listed in ``stale_origins``.
    """
    stored_counts_df = (
        table.read().groupBy(table.day().alias("run_date"), "origin").count()
    )
    stale_origins = collect_list(when(isnull("attempt"), col("origin")))
    return (
        stored_counts_df.join(ledger.last_runs(), ["run_date", "origin"], "full")
        .groupBy("run_date")
        .agg(
            zeroifnull(F.sum("row_count")).alias("transformed_rows"),
            zeroifnull(F.sum("count")).alias("stored_rows"),
            array_join(sort_array(stale_origins), ",").alias("stale_origins"),
        )
        .withColumn("balanced", col("transformed_rows") == col("stored_rows"))
    )


def profile_distinct_values(curated_df: DataFrame) -> DataFrame:
    """Count the rows for each distinct origin, route, run date and partition."""
    partition_format = "/".join(f"{name}=%s" for name in PARTITION_COLUMNS)
    return (
        curated_df.groupBy(*PARTITION_COLUMNS, "route")
        .count()
        .withColumns(
            {
                "run_date": make_date(*DATE_PARTS).cast("string"),
                "partition": format_string(partition_format, *PARTITION_COLUMNS),
            }
        )
        .unpivot("count", ["origin", "route", "run_date", "partition"], "kind", "value")
        .groupBy("kind", "value")
        .agg(F.sum("count").alias("row_count"))
    )


def count_missing_keys(raw_df: DataFrame) -> DataFrame:
    """Count rows missing an origin or destination before and after curation, per ingest date."""
    flagged_df = raw_df.withColumn("null_as_delivered", isnull("origin"))
    null_key_predicate = " OR ".join(f"{name} IS NULL" for name in PARTITION_COLUMNS)
    return (
        curate(flagged_df, col("ingest_date"))
        .groupBy("ingest_date")
        .agg(
            count("*").alias("row_count"),
            count_if("null_as_delivered").alias("raw_null_origins"),
            count_if(col("origin") == UNKNOWN_ORIGIN).alias("unknown_origins"),
            count_if(isnull("dest")).alias("null_dests"),
            count_if(col("route") == "").alias("empty_routes"),
            count_if(expr(null_key_predicate)).alias("null_partition_keys"),
        )
    )


def build_delay_bucket_lookup(curated_df: DataFrame) -> DataFrame:
    """Return each distinct arrival delay with its bucket, for verifying bucket boundaries."""
    return (
        curated_df.fillna(MISSING_DELAY, "arr_delay_minutes")
        .groupBy("arr_delay_minutes", "delay_bucket")
        .agg(count("*").alias("row_count"))
    )
