"""Predefined audit queries over a directory of Parquet datasets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from legwork.audit import storage, table
from legwork.dates import DEFAULT_RUN_DATE
from legwork.operators.queries import curated_legs
from legwork.sources.datasets import read_dataset


def landing_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report raw data availability and volume for each ingest date."""
    return storage.landing_census(read_dataset(spark, sf_dir, "store_objects"))


def output_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each run produced Parquet output."""
    return storage.output_audit(read_dataset(spark, sf_dir, "store_objects"))


def fragmented_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the run dates that would benefit from compaction."""
    return storage.fragmented_days(read_dataset(spark, sf_dir, "store_objects"))


def retention_review(
    spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Summarize total and expired storage by zone and month."""
    return storage.summarize_retention(
        read_dataset(spark, sf_dir, "store_objects"), as_of
    )


def distinct_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the curated legs for each distinct origin, route, run date and partition."""
    return table.profile_distinct_values(curated_legs(spark, sf_dir))


def null_key_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows in each run with a missing partition key or route."""
    return table.count_missing_keys(read_dataset(spark, sf_dir, "flight_legs"))


def delay_bucket_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bucket assigned to each arrival delay during curation."""
    return table.build_delay_bucket_lookup(curated_legs(spark, sf_dir))
