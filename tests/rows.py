"""Test helpers for building flight legs and CSV files. All flights, airlines and airports are fictional."""

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from legwork.contract import COLUMNS, HEADER, SCHEMA
from legwork.session import create_literal_df

LANDED_SCHEMA = StructType(list(SCHEMA)).add("ingest_date", "date")

_VALID_LEG = {
    "flight_date": date(2026, 3, 2),
    "airline_code": "QA",
    "airline_name": "Quill Air, Ltd.",
    "flight_number": "0042",
    "tail_number": "Q-AAAA",
    "origin": "AAA",
    "origin_city": "Ålby",
    "dest": "BBB",
    "dest_city": "Bexford",
    "scheduled_dep": datetime(2026, 3, 2, 8, 0),
    "dep_time": datetime(2026, 3, 2, 8, 5),
    "dep_delay_minutes": 5,
    "scheduled_arr": datetime(2026, 3, 2, 10, 0),
    "arr_time": datetime(2026, 3, 2, 10, 7),
    "arr_delay_minutes": 7,
    "cancelled": False,
    "cancellation_code": None,
    "diverted": False,
    "wheels_off": datetime(2026, 3, 2, 8, 20),
    "wheels_on": datetime(2026, 3, 2, 10, 0),
    "taxi_out_minutes": 15,
    "taxi_in_minutes": 7,
    "air_time_minutes": 100,
    "distance_miles": 700,
    "equipment": "K1",
    "data_source": "gate",
    "ingest_ts": datetime(2026, 3, 3, 4, 0, tzinfo=UTC),
    "ingest_date": date(2026, 3, 3),
}


def leg(**overrides) -> dict:
    """Return a flight leg with valid defaults and ``overrides`` applied."""
    return _VALID_LEG | overrides


def make_legs_df(spark: SparkSession, legs: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of flight legs with the contract schema plus ``ingest_date``."""
    rows = [[record[name] for name in LANDED_SCHEMA.names] for record in legs]
    return create_literal_df(spark, rows, LANDED_SCHEMA)


def format_value(value) -> str | None:
    """Serialize a value in the format required by the data contract."""
    if isinstance(value, date):
        return value.isoformat().replace("+00:00", "Z")
    return None if value is None else str(value)


def to_csv_line(record: dict) -> str:
    """Serialize a flight leg as a CSV line."""
    fields = [format_value(record[name]) or "" for name in COLUMNS]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if {",", '"'} & set(field) else field
        for field in fields
    )


def write_csv(path: Path, *records: dict | str, header: str = HEADER) -> Path:
    """Write a CSV file with a header. Records can be flight leg dicts or raw CSV lines."""
    lines = [
        header,
        *(
            to_csv_line(record) if isinstance(record, dict) else record
            for record in records
        ),
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return path


def values(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, or of scalars if there is only one column."""
    table = df.select(*columns or df.columns).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return Counter(row[0] if len(row) == 1 else row for row in rows)


def file_mtimes(folder: Path) -> dict[str, int]:
    """Map the relative path of each file under ``folder`` to its modification time in nanoseconds."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}
