"""Checks for feeds read as strings: value formats, and which values cleaning would set to null.

Each check unpivots the columns into ``column_name, value`` rows in the scan stage, so one small
expression per type covers all columns and only the counts are shuffled.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    trim,
    when,
)

from legwork import contract
from legwork.contract import FieldType
from legwork.functions import strict
from legwork.functions.lenient import LENIENT_PARSERS
from legwork.functions.text import clean_text, full_match
from legwork.session import create_literal_df

log = logging.getLogger(__name__)

_ANY_TIMESTAMP = (
    rf"{strict.DATE}[T ]{strict.TIME_OF_DAY}(?:\.\d{{1,6}})?(?:Z|{strict.UTC_OFFSET})?"
)
_TYPE_PATTERNS = {
    **strict.TYPE_PATTERNS,
    FieldType.LOCAL_TIME: _ANY_TIMESTAMP,
    FieldType.INSTANT: _ANY_TIMESTAMP,
}
_TIME_PATTERNS = {
    kind: strict.TYPE_PATTERNS[kind]
    for kind in (FieldType.DATE, FieldType.LOCAL_TIME, FieldType.INSTANT)
}
_WRONG_TIMEZONE_PATTERNS = {
    FieldType.LOCAL_TIME: f"{strict.LOCAL_TIME}(?:Z|{strict.UTC_OFFSET})",
    FieldType.INSTANT: f"{strict.LOCAL_TIME}(?:{strict.UTC_OFFSET})?",
}


def _unpivot_values(
    feed: DataFrame, columns: Sequence[str], *id_columns: Column
) -> DataFrame:
    contract.require_columns(feed, columns)
    return feed.unpivot(list(id_columns), list(columns), "column_name", "value")


def _case_by_kind(branches: Mapping[FieldType, Column]) -> Column:
    """Select the branch for the field type of the row's ``column_name``; null for other types."""
    name = col("column_name")
    return coalesce(
        *(
            when(name.isin(*contract.columns_of_type(kind)), value)
            for kind, value in branches.items()
        )
    )


def _matches_format(patterns: Mapping[FieldType, str]) -> Column:
    return _case_by_kind(
        {kind: full_match("value", pattern) for kind, pattern in patterns.items()}
    )


def _fill_missing_column_counts(counts: DataFrame) -> DataFrame:
    """Add each contract column's declared type, with zero counts for columns that have no rows."""
    declared_types = [(field.name, field.kind.declared) for field in contract.FIELDS]
    columns = create_literal_df(
        counts.sparkSession, declared_types, "column_name string, declared_type string"
    )
    return columns.join(counts, "column_name", "left").fillna(0)


def check_type_conformance(feed: DataFrame) -> DataFrame:
    """Validate values against their types and count ``checked`` and ``failed`` per contract column.

    Raises ``ValueError`` if a contract column is missing, and logs columns outside the contract.
    """
    values = _unpivot_values(feed, contract.COLUMNS).filter("value != ''")
    if extra_columns := contract.extra_columns(feed):
        log.warning("columns outside the contract: %s", ", ".join(extra_columns))
    return _fill_missing_column_counts(
        values.groupBy("column_name").agg(
            count("*").alias("checked"),
            count_if(~_matches_format(_TYPE_PATTERNS)).alias("failed"),
        )
    )


def check_time_formats(feed: DataFrame) -> DataFrame:
    """Count missing, valid, wrong-timezone and invalid values per source and date/time column."""
    columns = [field.name for field in contract.FIELDS if field.kind in _TIME_PATTERNS]
    outcome = (
        when(expr("value IS NULL OR value = ''"), "missing")
        .when(_matches_format(_TIME_PATTERNS), "valid")
        .when(_matches_format(_WRONG_TIMEZONE_PATTERNS), "wrong_zone")
        .otherwise("invalid")
    )
    counts = [
        count_if(col("outcome") == name).alias(name)
        for name in ("missing", "valid", "wrong_zone", "invalid")
    ]
    return (
        _unpivot_values(feed, columns, col("data_source"))
        .withColumn("outcome", outcome)
        .groupBy("data_source", "column_name")
        .agg(*counts)
    )


def count_cleaning_outcomes(feed: DataFrame) -> DataFrame:
    """Count the values in each contract column by cleaning outcome.

    A value is ``absent`` (already null), ``erased`` (a null token), ``unreadable`` (unparseable as
    the column's type) or ``kept``. The most frequent unparseable value shows what to fix next.
    """
    is_unparseable = _case_by_kind(
        {kind: isnull(parser("text")) for kind, parser in LENIENT_PARSERS.items()}
    )
    outcome = (
        when(isnull("value"), "absent")
        .when(isnull("text"), "erased")
        .when(is_unparseable, "unreadable")
        .otherwise("kept")
    )
    # Values are highly repetitive, so aggregate first to parse each distinct value only once.
    value_counts = (
        _unpivot_values(feed, contract.COLUMNS)
        .groupBy("column_name", trim("value").alias("value"))
        .count()
        .withColumn("text", clean_text("value"))
        .withColumn("outcome", outcome)
    )
    outcome_counts = value_counts.groupBy("column_name").agg(
        *(
            expr(f"sum(count) FILTER (WHERE outcome = '{name}') AS {name}")
            for name in ("absent", "erased", "unreadable", "kept")
        ),
        expr(
            "min_by(text, (-count, text)) FILTER (WHERE outcome = 'unreadable') AS top_unreadable"
        ),
    )
    return _fill_missing_column_counts(outcome_counts).drop("declared_type")


def count_null_tokens(feed: DataFrame) -> DataFrame:
    """Count each token that cleaning treats as null, per contract column."""
    return (
        _unpivot_values(feed, contract.COLUMNS)
        .filter(isnotnull("value") & isnull(clean_text("value")))
        .groupBy("column_name", col("value").alias("spelling"))
        .agg(count("*").alias("row_count"))
    )
