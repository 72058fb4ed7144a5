"""Reports on a storage listing, which has ``object_key`` and ``size_bytes`` for every file.

The listing can be an object store inventory or the output of ``objects.list_objects``. Dates are
parsed from the object keys. Keys with an unrecognized layout or an invalid date are ignored.
"""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sequence,
    trunc,
    when,
)

from legwork.audit.table import TARGET_FILE_BYTES, with_too_many_files
from legwork.functions import all_not_null
from legwork.sources.layout import part_at
from legwork.sources.raw import is_csv
from legwork.workspace import materialize


@dataclass(frozen=True)
class StorageZones:
    """Key prefixes and retention periods for the raw and processed zones."""

    raw_prefix: str = "raw/legs/"
    processed_prefix: str = "processed/legs/"
    raw_retention_days: int = 90
    processed_retention_months: int = 12


DEFAULT_ZONES = StorageZones()


def parse_object_keys(
    listing: DataFrame, zones: StorageZones = DEFAULT_ZONES
) -> DataFrame:
    """Add each object's ``zone``, ``object_date`` and, in the processed zone, ``origin_folder``."""
    raw_regex = rf"^{re.escape(zones.raw_prefix)}ingest_date=(\d{{4}}-\d\d-\d\d)/"
    processed_regex = rf"^{re.escape(zones.processed_prefix)}year=(\d{{4}})/month=(\d\d?)/day=(\d\d?)/"
    key = col("object_key")
    date_str = when(col("zone") == "raw", regexp_extract(key, raw_regex, 1)).when(
        col("zone") == "processed",
        regexp_replace(key, f"{processed_regex}(?s:.*)", "$1-$2-$3"),
    )
    origin_folder = regexp_extract(key, f"{processed_regex}(origin=[^/]*)/", 4)
    zone = when(key.rlike(raw_regex), "raw").when(
        key.rlike(processed_regex), "processed"
    )
    return (
        listing.withColumn("zone", zone)
        .withColumn("object_date", date_str.try_cast("date"))
        .withColumn("origin_folder", nullif(origin_folder, lit("")))
        .filter(all_not_null("object_date"))
    )


def _sum_bytes_if(condition: Column) -> Column:
    return F.sum(when(condition, col("size_bytes")).otherwise(0))


def landing_census(
    listing: DataFrame, zones: StorageZones = DEFAULT_ZONES
) -> DataFrame:
    """Count raw files and bytes per day from the first to the last ingest date, including gaps."""
    is_nonempty_csv = is_csv("object_key") & (col("size_bytes") > 0)
    is_first_part = part_at("object_key") == 0
    daily_counts_df = materialize(
        parse_object_keys(
            listing.filter(col("object_key").startswith(zones.raw_prefix)), zones
        )
        .groupBy(col("object_date").alias("ingest_date"))
        .agg(
            count_if(is_first_part).alias("object_count"),
            count_if(is_first_part & is_nonempty_csv).alias("csv_files"),
            _sum_bytes_if(is_nonempty_csv).alias("csv_bytes"),
        )
    )
    date_spine = explode(sequence(F.min("ingest_date"), F.max("ingest_date")))
    return (
        daily_counts_df.select(date_spine.alias("ingest_date"))
        .join(daily_counts_df, "ingest_date", "left")
        .fillna(0)
        .withColumn("ready", col("object_count") > 0)
    )


def output_audit(listing: DataFrame, zones: StorageZones = DEFAULT_ZONES) -> DataFrame:
    """Classify each date with input or output as ``ok``, ``no_objects`` or ``no_parquet``."""
    is_output = col("zone") == "processed"
    is_parquet = is_output & col("object_key").endswith(".parquet")
    status = (
        when(col("object_count") == 0, "no_objects")
        .when(col("parquet_files") == 0, "no_parquet")
        .otherwise("ok")
    )
    return (
        parse_object_keys(listing, zones)
        .groupBy(col("object_date").alias("run_date"))
        .agg(
            count_if(is_output).alias("object_count"),
            count_if(is_parquet).alias("parquet_files"),
            _sum_bytes_if(is_parquet).alias("parquet_bytes"),
            count_distinct(when(is_parquet, col("origin_folder"))).alias(
                "origin_count"
            ),
        )
        .withColumn("status", status)
    )


def fragmented_days(
    listing: DataFrame,
    zones: StorageZones = DEFAULT_ZONES,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Return the run dates to compact, with current and target file counts and bytes to rewrite."""
    return (
        parse_object_keys(listing.filter(col("object_key").endswith(".parquet")), zones)
        .filter(all_not_null("origin_folder"))
        .groupBy(col("object_date").alias("run_date"), "origin_folder")
        .agg(count("*").alias("files"), F.sum("size_bytes").alias("size_bytes"))
        .transform(with_too_many_files, target_file_bytes)
        .groupBy("run_date")
        .agg(
            count("*").alias("partition_count"),
            F.sum("files").alias("files_now"),
            F.sum("wanted").alias("files_wanted"),
            F.sum("size_bytes").alias("bytes_to_rewrite"),
        )
    )


def summarize_retention(
    listing: DataFrame, as_of: date, zones: StorageZones = DEFAULT_ZONES
) -> DataFrame:
    """Summarize total and expired storage by zone and month. Does not delete anything."""
    raw_cutoff = date_sub(lit(as_of), zones.raw_retention_days)
    processed_cutoff = add_months(lit(as_of), -zones.processed_retention_months)
    retention_cutoff = when(col("zone") == "raw", raw_cutoff).otherwise(
        processed_cutoff
    )
    is_expired = col("object_date") < retention_cutoff
    return (
        parse_object_keys(listing, zones)
        .groupBy("zone", trunc("object_date", "month").alias("month_start"))
        .agg(
            count("*").alias("object_count"),
            F.sum("size_bytes").alias("total_bytes"),
            count_if(is_expired).alias("expired_objects"),
            _sum_bytes_if(is_expired).alias("expired_bytes"),
        )
    )
