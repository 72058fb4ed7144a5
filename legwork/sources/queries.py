"""Predefined queries that write a directory's datasets to a curated table and read it back.

Each query creates its own table in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from legwork.audit.table import compute_control_totals, compute_partition_totals
from legwork.contract import PARTITION_COLUMNS
from legwork.operators.curate import curate, curate_by_ingest_date
from legwork.sources import catalog, filesystem
from legwork.sources.datasets import (
    create_curated_table,
    generate_table_name,
    publish_new_table,
    read_curated_dataset,
    read_dataset,
)
from legwork.sources.tables import CuratedTable
from legwork.workspace import materialize, new_shared_path

_FLEET_USAGE_SQL = """
SELECT equipment, count(*) AS legs, count(DISTINCT tail_number) AS aircraft,
       sum(distance_miles) AS miles
FROM IDENTIFIER(:table)
WHERE NOT cancelled
GROUP BY equipment
"""


def stored_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one run and read it back, deriving partition columns from directory names."""
    return create_curated_table(read_curated_dataset(spark, sf_dir)).read()


def stored_run_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the control totals for each partition written by one run."""
    return compute_control_totals(stored_run(spark, sf_dir))


def overwritten_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the table after a rerun on resent legs overwrites only their origin partitions."""
    table = create_curated_table(read_curated_dataset(spark, sf_dir))
    table.overwrite_partitions(read_curated_dataset(spark, sf_dir, "resent_legs"))
    return table.read()


def fleet_use(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query the published table for leg count, aircraft count and miles per aircraft type."""
    return spark.sql(
        _FLEET_USAGE_SQL,
        args={"table": publish_new_table(read_curated_dataset(spark, sf_dir))},
    )


def latest_day_severe_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the legs that arrived over an hour late, reading only the latest date partition."""
    table = create_curated_table(
        curate_by_ingest_date(read_dataset(spark, sf_dir, "flight_legs"))
    )
    return table.read_latest_day().filter("delay_bucket = '60+'")


def catalog_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and sync the history, then the latest day. Report which sync found each partition."""
    legs_df = curate(read_dataset(spark, sf_dir, "flight_legs"), col("ingest_date"))
    is_latest = col("ingest_date") == legs_df.agg(F.max("ingest_date")).first()[0]
    table = CuratedTable(spark, new_shared_path(spark, "curated"))
    table_name = generate_table_name()
    snapshots = []
    for sync_id, batch_df in enumerate(
        [legs_df.filter(~is_latest), legs_df.filter(is_latest)], start=1
    ):
        table.overwrite_partitions(batch_df)
        catalog.publish(table, table_name)
        snapshots.append(
            catalog.partitions(table, table_name).withColumn("sync", lit(sync_id))
        )
    before_df, after_df = snapshots
    first_seen_df = (
        before_df.union(after_df)
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.min("sync").alias("found_in"))
    )
    with filesystem.single_listing_job(spark):
        counts_df = materialize(compute_partition_totals(spark.table(table_name)))
    return first_seen_df.join(counts_df, list(PARTITION_COLUMNS), "left").fillna(
        0, "row_count"
    )
