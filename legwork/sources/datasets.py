"""Helpers that read Parquet datasets and build tables from them for the predefined queries."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from legwork.dates import DEFAULT_RUN_DATE
from legwork.operators.curate import curate
from legwork.sources import catalog
from legwork.sources.tables import CuratedTable
from legwork.workspace import new_shared_path


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_curated_dataset(
    spark: SparkSession, folder: str, name: str = "flight_legs"
) -> DataFrame:
    """Read a full dataset of legs and curate it with the default run date."""
    return curate(
        read_dataset(spark, folder, name).drop("ingest_date"), DEFAULT_RUN_DATE
    )


def create_curated_table(curated: DataFrame) -> CuratedTable:
    """Write curated rows to a new table in the shared folder."""
    spark = curated.sparkSession
    table = CuratedTable(spark, new_shared_path(spark, "curated"), curated.schema)
    table.overwrite_partitions(curated)
    return table


def generate_table_name() -> str:
    """Generate a catalog table name that is unique across runs."""
    return f"curated_legs_{uuid.uuid4().hex}"


def publish_new_table(curated: DataFrame) -> str:
    """Write curated rows to a new table, publish it and return its name."""
    name = generate_table_name()
    catalog.publish(create_curated_table(curated), name)
    return name
