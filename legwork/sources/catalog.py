"""Publishing Parquet folders as Spark catalog tables, so that SQL can query them by name."""

from collections.abc import Collection
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, replace, str_to_map, url_decode
from pyspark.sql.types import StructType

from legwork.functions.text import quoted_text
from legwork.sources import filesystem
from legwork.sources.tables import DailyTable, Day

_PARTITIONS_PER_STATEMENT = 500


def register(table: DailyTable, name: str) -> None:
    """Create ``name`` as an external table over the folder, unless it already exists there."""
    spark = table.spark
    location = filesystem.qualify_path(spark, table.path)
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({table.schema.toNullable().toDDL()})
        USING parquet
        PARTITIONED BY ({", ".join(table.partition_columns)})
        LOCATION :location
        """,
        args={"name": name, "location": location},
    )
    metadata = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": name}
    )
    if (
        metadata.filter("col_name = 'Location'")
        .filter(col("data_type") == location)
        .isEmpty()
    ):
        raise ValueError(f"the table {name} exists, but not at {location}")


def sync(table: DailyTable, name: str) -> None:
    """Sync the catalog's partition metadata with the folder. No data is modified."""
    if filesystem.exists(table.spark, table.path):
        table.spark.sql(
            "REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", args={"name": name}
        )


def publish(
    table: DailyTable, name: str, new_days: Collection[date] | None = None
) -> None:
    """Register the table and sync its partitions. Idempotent, so it can run after every load.

    If the table is already registered and its only changes are new partitions, pass their dates as
    ``new_days`` to avoid listing the other partitions.
    """
    is_registered = table.spark.catalog.tableExists(name)
    register(table, name)
    if is_registered and new_days is not None:
        _add_partitions(table, name, new_days)
    else:
        sync(table, name)


def _add_partitions(table: DailyTable, name: str, days: Collection[date]) -> None:
    def build_clause(values: tuple) -> str:
        pairs = zip(
            table.partition_columns, map(quoted_text, map(str, values)), strict=True
        )
        return f"PARTITION ({', '.join(map('='.join, pairs))})"

    partition_rows = (
        table.files(days).select(*table.partition_columns).distinct().toLocalIterator()
    )
    while clauses := " ".join(
        map(build_clause, islice(partition_rows, _PARTITIONS_PER_STATEMENT))
    ):
        statement = (
            f"ALTER TABLE IDENTIFIER({quoted_text(name)}) ADD IF NOT EXISTS {clauses}"
        )
        table.spark.sql(statement)


def evolve(
    table: DailyTable, name: str, days: Collection[Day] | None = None
) -> list[str]:
    """Publish the table, add new columns from its files to the catalog, and return their names.

    Only Parquet footers are read, for ``days`` or for all files by default. Files that lack a
    column read it as null, so no file is rewritten and columns that are no longer delivered are
    retained. Raises ``ValueError`` if a column's stored type differs from its catalog type.
    """
    spark = table.spark
    publish(table, name)
    file_fields = table.stored_columns(days)
    catalog_types = {
        field.name.lower(): field.dataType for field in spark.table(name).schema
    }
    for field in file_fields:
        if catalog_types.get(field.name.lower(), field.dataType) != field.dataType:
            raise ValueError(
                f"{field.name} is stored as {field.dataType.simpleString()}"
            )
    added = StructType(
        [field for field in file_fields if field.name.lower() not in catalog_types]
    )
    if added.names:
        statement = f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({added.toDDL()})"
        spark.sql(statement, args={"name": name})
    return added.names


def partitions(table: DailyTable, name: str) -> DataFrame:
    """Return the partitions currently registered in the catalog, with their values unescaped."""
    registered = table.spark.sql(
        "SHOW PARTITIONS IDENTIFIER(:name)", args={"name": name}
    )
    spec = str_to_map(replace("partition", lit("+"), lit("%2B")), lit("/"), lit("="))
    return registered.select(
        *(
            url_decode(spec[column]).cast(table.schema[column].dataType).alias(column)
            for column in table.partition_columns
        )
    )
