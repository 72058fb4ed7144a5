"""Data profiling for detecting feed drift that the validation rules do not catch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    datediff,
    isnull,
    length,
    lit,
    stack,
    trim,
    unix_date,
    unix_micros,
    upper,
    when,
)

from legwork import contract
from legwork.contract import Field, FieldType
from legwork.functions import all_not_null
from legwork.functions.clock import clock_micros
from legwork.functions.geo import great_circle_miles

# One-to-one mappings to integers, which are far cheaper to group by than formatted strings.
_NUMERIC_CONVERTERS = {
    FieldType.INTEGER: lambda value: value,
    FieldType.FLAG: lambda value: value,
    FieldType.DATE: unix_date,
    FieldType.LOCAL_TIME: clock_micros,
    FieldType.INSTANT: unix_micros,
}


def _build_profile_fields(field: Field) -> list[Column]:
    """Return a field's name, text value and numeric value. The unused value column is null."""
    value, null = F.col(field.name), lit(None)
    if field.kind is FieldType.TEXT:
        return [lit(field.name), value, null]
    return [
        lit(field.name),
        null,
        _NUMERIC_CONVERTERS[field.kind](value).cast("bigint"),
    ]


def profile_columns(legs: DataFrame) -> DataFrame:
    """Profile contract columns per ingest date: nulls, exact distinct count, range and length."""
    stacked = stack(
        lit(len(contract.FIELDS)),
        *(expr for field in contract.FIELDS for expr in _build_profile_fields(field))
    )
    frequencies = (
        legs.select("ingest_date", stacked.alias("column_name", "text", "number"))
        .groupBy("ingest_date", "column_name", "text", "number")
        .count()
    )
    is_null = isnull("text") & isnull("number")
    is_integer = F.col("column_name").isin(*contract.columns_of_type(FieldType.INTEGER))
    return frequencies.groupBy("ingest_date", "column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_null, F.col("count")).otherwise(0)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        when(is_integer, F.min("number")).cast("int").alias("min_value"),
        when(is_integer, F.max("number")).cast("int").alias("max_value"),
        F.max(length("text")).alias("max_length"),
    )


def profile_ingest_lag(legs: DataFrame) -> DataFrame:
    """Count cleaned legs by source and days from flight to ingestion, with the cumulative share."""
    by_source = Window.partitionBy("data_source")
    running_total = F.sum("row_count").over(by_source.orderBy("lag_days"))
    return (
        legs.filter(all_not_null("flight_date"))
        .groupBy(
            "data_source", datediff("ingest_date", "flight_date").alias("lag_days")
        )
        .agg(count("*").alias("row_count"))
        .withColumn("landed_share", running_total / F.sum("row_count").over(by_source))
    )


def count_distance_mismatches(
    legs: DataFrame,
    airports: DataFrame,
    abs_tol_miles: float = 1.0,
    rel_tol: float = 0.05,
) -> DataFrame:
    """Count, per route, the reported distances outside tolerance of the great-circle distance.

    Codes are only trimmed and upper-cased, so an airport whose code is a null token is checked too.
    """
    reported = (
        legs.filter(all_not_null("distance_miles"))
        .groupBy(
            *(upper(trim(col)).alias(col) for col in ("origin", "dest")),
            "distance_miles"
        )
        .count()
    )
    coordinates = airports.select("airport_code", "latitude", "longitude").dropna()
    miles = great_circle_miles("origin_lat", "origin_lon", "dest_lat", "dest_lon")
    expected = F.col("great_circle_miles")
    is_mismatch = (
        F.abs(F.col("distance_miles") - expected) > abs_tol_miles + rel_tol * expected
    )
    return (
        reported.join(coordinates.toDF("origin", "origin_lat", "origin_lon"), "origin")
        .join(coordinates.toDF("dest", "dest_lat", "dest_lon"), "dest")
        .withColumn("great_circle_miles", miles)
        .groupBy("origin", "dest", "great_circle_miles")
        .agg(
            F.sum("count").alias("checked"),
            F.sum(when(is_mismatch, F.col("count")).otherwise(0)).alias("mismatches"),
        )
    )
