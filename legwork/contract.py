"""The flight-leg data contract: the single source of truth for columns, types, keys and codes.

Readers, cleaning steps and quality rules all derive from the declarations here.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class FieldType(Enum):
    """A column's declared contract type and its corresponding Spark type.

    Local times are wall-clock times at an airport. They are stored without a time zone, so that
    neither the session time zone nor a daylight-saving gap can shift them.
    """

    TEXT = ("string", StringType())
    INTEGER = ("integer", IntegerType())
    FLAG = ("boolean", BooleanType())
    DATE = ("date", DateType())
    LOCAL_TIME = ("timestamp", TimestampNTZType())
    INSTANT = ("timestamp", TimestampType())

    def __init__(self, declared: str, spark_type: DataType):
        self.declared = declared
        self.spark_type = spark_type


@dataclass(frozen=True)
class Field:
    """A contract column. Required columns must be populated by the data producer."""

    name: str
    kind: FieldType
    required: bool = False


# The columns of a source record, in file order.
FIELDS = (
    Field("flight_date", FieldType.DATE, required=True),
    Field("airline_code", FieldType.TEXT, required=True),
    Field("airline_name", FieldType.TEXT),
    Field("flight_number", FieldType.TEXT, required=True),
    Field("tail_number", FieldType.TEXT),
    Field("origin", FieldType.TEXT, required=True),
    Field("origin_city", FieldType.TEXT),
    Field("dest", FieldType.TEXT, required=True),
    Field("dest_city", FieldType.TEXT),
    Field("scheduled_dep", FieldType.LOCAL_TIME, required=True),
    Field("dep_time", FieldType.LOCAL_TIME),
    Field("dep_delay_minutes", FieldType.INTEGER),
    Field("scheduled_arr", FieldType.LOCAL_TIME, required=True),
    Field("arr_time", FieldType.LOCAL_TIME),
    Field("arr_delay_minutes", FieldType.INTEGER),
    Field("cancelled", FieldType.FLAG, required=True),
    Field("cancellation_code", FieldType.TEXT),
    Field("diverted", FieldType.FLAG, required=True),
    Field("wheels_off", FieldType.LOCAL_TIME),
    Field("wheels_on", FieldType.LOCAL_TIME),
    Field("taxi_out_minutes", FieldType.INTEGER),
    Field("taxi_in_minutes", FieldType.INTEGER),
    Field("air_time_minutes", FieldType.INTEGER),
    Field("distance_miles", FieldType.INTEGER),
    Field("equipment", FieldType.TEXT),
    Field("data_source", FieldType.TEXT, required=True),
    Field("ingest_ts", FieldType.INSTANT),
)

COLUMNS = tuple(field.name for field in FIELDS)
COLUMN_TYPES = {field.name: field.kind for field in FIELDS}
HEADER = ",".join(COLUMNS)
SCHEMA = StructType(
    [StructField(field.name, field.kind.spark_type) for field in FIELDS]
)

LEG_KEY = (
    "flight_date",
    "origin",
    "dest",
    "airline_code",
    "flight_number",
    "scheduled_dep",
)
FLIGHT_KEY = ("airline_code", "flight_number", "origin", "dest")
CODE_COLUMNS = ("origin", "dest", "airline_code")

# Strings that source feeds use for null, compared after trimming and lowercasing.
NULL_TOKENS = ("", "na", "n/a", "null", "none", "nan")

# Cancellation reason codes: weather, maintenance, air traffic control, not available.
CANCELLATION_REASONS = ("WX", "MX", "ATC", "NA")

# Delay buckets as (label, inclusive upper bound in minutes). The last bucket is unbounded.
DELAY_BUCKETS = (("on_time", 0), ("0-15", 15), ("16-60", 60), ("60+", None))
LATE_AFTER_MINUTES = 15

ROUTE_SEPARATOR = "→"
UNKNOWN_ORIGIN = "UNK"

DATE_PARTS = ("year", "month", "day")
PARTITION_COLUMNS = (*DATE_PARTS, "origin")
CURATED_SCHEMA = StructType(
    [
        *SCHEMA.fields,
        StructField("route", StringType()),
        StructField("delay_bucket", StringType()),
        *(StructField(part, IntegerType()) for part in DATE_PARTS),
    ]
)


def columns_of_type(field_type: FieldType) -> tuple[str, ...]:
    """Return the names of the contract columns of the given type, in file order."""
    return tuple(field.name for field in FIELDS if field.kind is field_type)


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` listing the missing columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def extra_columns(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that are not in the contract."""
    return [name for name in df.columns if name not in COLUMN_TYPES]
