"""Predefined data quality reports over the Parquet datasets in a folder."""

from pyspark.sql import DataFrame, SparkSession

from legwork.operators.queries import cleaned_legs
from legwork.quality import completeness, files, gate, profile, rules, spelling
from legwork.sources.datasets import read_dataset


def _read_legs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset(spark, sf_dir, "flight_legs")


def _read_untyped_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset(spark, sf_dir, "text_legs")


def quality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report failures per ingest date and rule, and whether each date passes the quality gate."""
    return gate.summarize_rule_results(_read_legs(spark, sf_dir))


def key_uniqueness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find leg keys that were delivered more than once."""
    return gate.find_duplicate_keys(_read_legs(spark, sf_dir))


def row_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List invalid rows and the rules they violate."""
    return rules.find_violations(_read_legs(spark, sf_dir))


def offending_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize values that fail the not-null, format, range and cancellation reason rules."""
    return rules.summarize_invalid_values(_read_legs(spark, sf_dir))


def delay_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find reported delays that do not match the scheduled and actual times."""
    return rules.find_delay_mismatches(_read_legs(spark, sf_dir))


def presence_faults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values in each required column per feed."""
    return rules.count_violations_by_source(_read_legs(spark, sf_dir), [rules.NOT_NULL])


def code_faults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count malformed airline and airport codes per feed."""
    return rules.count_violations_by_source(
        _read_legs(spark, sf_dir), [rules.AIRLINE_FORMAT, rules.AIRPORT_FORMAT]
    )


def range_faults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count out-of-range durations and distances per feed."""
    return rules.count_violations_by_source(_read_legs(spark, sf_dir), [rules.RANGES])


def reason_faults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count cancellation reasons that are invalid for the leg's status, per feed."""
    return rules.count_violations_by_source(
        _read_legs(spark, sf_dir), [rules.CANCELLATION_CODE]
    )


def status_warnings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count cancelled legs that have a departure delay or an arrival time, per feed."""
    return rules.count_violations_by_source(
        _read_legs(spark, sf_dir), [rules.STATUS_NULLS]
    )


def header_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the field count and column names in each delivered CSV file's header."""
    file_summaries = files.summarize_lines(
        read_dataset(spark, sf_dir, "drop_files"),
        read_dataset(spark, sf_dir, "drop_lines"),
    )
    return files.build_header_report(file_summaries).select(
        "file_id", "file_path", "field_count", "ok", "names_match", "missing_names"
    )


def type_conformance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count values in the untyped feed that do not conform to their declared type."""
    return spelling.check_type_conformance(_read_untyped_feed(spark, sf_dir))


def time_format_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the date and time formats of each source in the untyped feed."""
    return spelling.check_time_formats(_read_untyped_feed(spark, sf_dir))


def cleaning_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count values in the untyped feed that cleaning converts to null, by cause."""
    return spelling.count_cleaning_outcomes(_read_untyped_feed(spark, sf_dir))


def erased_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the null tokens in each column of the untyped feed."""
    return spelling.count_null_tokens(_read_untyped_feed(spark, sf_dir))


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every contract column per ingest date."""
    return profile.profile_columns(_read_legs(spark, sf_dir))


def ingest_lag_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each feed's lag in days between flight date and ingest date."""
    return profile.profile_ingest_lag(cleaned_legs(spark, sf_dir))


def feed_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each feed's daily row count with its baseline."""
    return completeness.check_feed_volume(cleaned_legs(spark, sf_dir))


def unreported_flight_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find date ranges for which no record of a daily flight was delivered."""
    return completeness.find_reporting_gaps(cleaned_legs(spark, sf_dir))


def route_distance_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare reported distances with each route's great-circle distance."""
    return profile.count_distance_mismatches(
        _read_legs(spark, sf_dir), read_dataset(spark, sf_dir, "airports")
    )
