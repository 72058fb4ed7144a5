"""Predefined cleaning queries over the Parquet datasets in a directory.

Run the full curation pipeline, or run a single step to inspect its effect on a feed.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from legwork.contract import COLUMNS, LEG_KEY, FieldType, columns_of_type
from legwork.dates import DEFAULT_RUN_DATE
from legwork.functions import lenient
from legwork.operators import curate, versions
from legwork.sources.datasets import read_dataset

DEFAULT_LOAD_TIME = datetime.combine(DEFAULT_RUN_DATE, time(2), UTC)


def curated_legs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Curate all raw legs, using each leg's ingest date as its run date."""
    return curate.curate_by_ingest_date(read_dataset(spark, sf_dir, "flight_legs"))


def curated_extract(
    spark: SparkSession, sf_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Curate a status extract that lacks most contract columns and has two extra columns."""
    columns = ("record_id", "origin", "dest", "tail_number", "cancelled", "remarks")
    return curate.curate(
        read_dataset(spark, sf_dir, "text_legs").select(*columns), run_date
    )


def curated_endpoints(
    spark: SparkSession, sf_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Curate an input with only the required columns, ``origin`` and ``dest``."""
    endpoints = read_dataset(spark, sf_dir, "flight_legs").select("origin", "dest")
    return curate.curate(endpoints, run_date)


def stamped_legs(
    spark: SparkSession, sf_dir: str, loaded_at: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Return the raw legs with missing ingest timestamps set to ``loaded_at``."""
    return curate.fill_missing_ingest_ts(
        read_dataset(spark, sf_dir, "flight_legs"), loaded_at
    )


def latest_leg_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most recently ingested version of each leg."""
    return versions.get_latest_versions(
        curate.clean(read_dataset(spark, sf_dir, "flight_legs"))
    )


def resend_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the inserts, deletes and updates that the resent deliveries would apply."""
    return versions.diff_deliveries(
        curate.clean(read_dataset(spark, sf_dir, "flight_legs")),
        curate.clean(read_dataset(spark, sf_dir, "resent_legs")),
    )


def leg_status_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the version history of each leg's arrival delay and cancellation status."""
    original, resent = (
        read_dataset(spark, sf_dir, name) for name in ("flight_legs", "resent_legs")
    )
    all_versions = curate.clean(original.unionByName(resent))
    return versions.build_version_history(
        all_versions, ["arr_delay_minutes", "cancelled"]
    )


def contract_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw legs with exactly the contract columns, in file order."""
    return curate.select_contract_columns(
        read_dataset(spark, sf_dir, "flight_legs").drop("ingest_date")
    )


def newest_legs(spark: SparkSession, sf_dir: str, rows: int = 10) -> DataFrame:
    """Preview the most recently ingested records in the feed."""
    return (
        contract_columns(spark, sf_dir).orderBy(desc("ingest_ts"), *COLUMNS).limit(rows)
    )


def normalized_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the untyped feed with strings trimmed and null tokens replaced with null."""
    return curate.normalize_text(read_dataset(spark, sf_dir, "text_legs"))


def typed_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the normalized feed with contract columns coerced to their declared types."""
    return curate.coerce_types(normalized_feed(spark, sf_dir))


def standardized_legs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the legs with normalized text and uppercase codes. A missing origin stays null."""
    return curate.standardize(read_dataset(spark, sf_dir, "flight_legs"))


def cleaned_legs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the standardized legs with null origins set to the placeholder code."""
    return curate.fill_unknown_origin(standardized_legs(spark, sf_dir))


def leg_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each leg's key and route."""
    return curate.with_route(standardized_legs(spark, sf_dir).select(*LEG_KEY))


def leg_delay_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each leg's key, arrival delay and delay bucket."""
    return curate.with_delay_bucket(
        cleaned_legs(spark, sf_dir).select(*LEG_KEY, "arr_delay_minutes")
    )


def run_date_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each leg's key and the partition columns derived from its ingest date."""
    legs = cleaned_legs(spark, sf_dir).select(*LEG_KEY, "ingest_date")
    return curate.with_date_parts(legs, col("ingest_date"))


def flight_date_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each leg's key and the partition columns derived from its flight date."""
    return curate.with_date_parts(
        cleaned_legs(spark, sf_dir).select(*LEG_KEY), col("flight_date")
    )


def _repaired(
    spark: SparkSession, sf_dir: str, parsers: dict[FieldType, Callable[[str], Column]]
) -> DataFrame:
    parsed_cols = [
        parse(name).alias(name)
        for field_type, parse in parsers.items()
        for name in columns_of_type(field_type)
    ]
    return normalized_feed(spark, sf_dir).select("record_id", *parsed_cols)


def feed_integers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the untyped feed's numeric columns as integers."""
    return _repaired(spark, sf_dir, {FieldType.INTEGER: lenient.to_integer})


def feed_doubles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the untyped feed's numeric columns as doubles, preserving fractional parts."""
    return _repaired(spark, sf_dir, {FieldType.INTEGER: lenient.to_double})


def feed_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the untyped feed's flight dates."""
    return _repaired(spark, sf_dir, {FieldType.DATE: lenient.to_date})


def feed_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the untyped feed's local times and ingest timestamps."""
    parsers = {
        FieldType.LOCAL_TIME: lenient.to_local_time,
        FieldType.INSTANT: lenient.to_instant,
    }
    return _repaired(spark, sf_dir, parsers)


def feed_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the untyped feed's two boolean flags."""
    return _repaired(spark, sf_dir, {FieldType.FLAG: lenient.to_flag})
