"""Date-partitioned Parquet tables, including the curated table.

A table supports one writer at a time. Old files are only deleted through Spark's overwrite modes.
Every write first completes any interrupted rewrite, which could otherwise undo it when replayed.
"""

import re
from collections.abc import Collection
from contextlib import suppress
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, make_date
from pyspark.sql.types import StructType

from legwork import contract
from legwork.session import create_literal_df, session_settings
from legwork.sources import filesystem
from legwork.sources.rewrites import Journal
from legwork.sources.writing import (
    PARQUET_OPTIONS,
    SORTABLE_SPLIT_SETTINGS,
    concurrent_writer_settings,
    sized_write_settings,
)
from legwork.workspace import scratch_folder

Day = date | None

_DYNAMIC_OVERWRITE_OPTIONS = {"mode": "overwrite", "partitionOverwriteMode": "dynamic"}
_STATIC_OVERWRITE_OPTIONS = {"mode": "overwrite", "partitionOverwriteMode": "static"}
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DailyTable:
    """A Parquet table partitioned by ``date_column``, including a partition for nulls."""

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str

    @property
    def day_columns(self) -> tuple[str, ...]:
        """The leading partition columns, which together identify a date."""
        return (self.date_column,)

    @property
    def partition_columns(self) -> tuple[str, ...]:
        """All partition columns, outermost first."""
        return self.day_columns

    def day(self) -> Column:
        """Return an expression for a row's partition date."""
        return col(self.date_column)

    def _folder_values(self, day: date) -> tuple:
        return (day.isoformat(),)

    def folder(self, day: Day) -> str:
        """Return the partition directory for ``day``."""
        values = (
            self._folder_values(day)
            if day
            else [_NULL_PARTITION_VALUE] * len(self.day_columns)
        )
        segments = [
            f"{name}={value}"
            for name, value in zip(self.day_columns, values, strict=True)
        ]
        return "/".join([self.path, *segments])

    def days(self) -> set[Day]:
        """Return the existing partition dates without listing or reading any data files."""
        pattern = "/".join([self.path, *(f"{name}=*" for name in self.day_columns)])
        return set(map(self._day_of_folder, filesystem.glob(self.spark, pattern)))

    def _day_of_folder(self, partition_dir: str) -> Day:
        """Parse the date from a partition directory.

        Rejects non-canonical names such as ``month=03``, because a rerun would duplicate their rows.
        """
        relative_path = "/".join(partition_dir.split("/")[-len(self.day_columns) :])
        date_parts = re.findall(r"(?<=[=-])\d+", relative_path)
        with suppress(ValueError):
            day = date(*map(int, date_parts)) if len(date_parts) == 3 else None
            if self.folder(day) == f"{self.path}/{relative_path}":
                return day
        raise ValueError(f"{partition_dir} is not a day folder of this table")

    def days_of(self, rows: DataFrame) -> set[Day]:
        """Collect the distinct partition dates of ``rows``, at most one value per calendar day."""
        return {row[0] for row in rows.select(self.day()).distinct().collect()}

    def is_on(self, days: Collection[Day]) -> Column:
        """Check whether a row's partition date is in ``days``."""
        matches_date = self.day().isin([day for day in days if day])
        return matches_date | self.day().isNull() if None in days else matches_date

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the table in schema column order. With ``days``, list only those partitions."""
        df = self._load(self.spark.read.format("parquet").schema(self.schema), days)
        if df is None:
            return create_literal_df(self.spark, [], self.schema)
        return df.select(*self.schema.names)

    def read_for_merge(self, changes_df: DataFrame) -> DataFrame:
        """Complete interrupted rewrites, then read the dates affected by ``changes_df``."""
        self.journal().finish_interrupted()
        return self.read(self.days_of(changes_df) if self.days() else ())

    def stored_columns(self, days: Collection[Day] | None = None) -> StructType:
        """Return the merged footer schema for ``days`` (default all), including unknown columns."""
        existing_days = self.days() if days is None else self.days().intersection(days)
        if not existing_days:
            return StructType()
        with filesystem.single_listing_job(self.spark):
            reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
            return reader.parquet(*map(self.folder, existing_days)).schema

    def files(self, days: Collection[Day] | None = None) -> DataFrame:
        """List each data file with its partition values, ``file`` URI and ``size_bytes``."""
        partition_fields = [self.schema[name] for name in self.partition_columns]
        listing_schema = StructType(
            [*StructType.fromDDL(filesystem.BINARY_FILE_SCHEMA), *partition_fields]
        )
        files_df = self._load(
            self.spark.read.format("binaryFile").schema(listing_schema), days
        )
        # With no files, Spark discovers no partition columns and would reject the schema.
        if files_df is None or not len(files_df._jdf.inputFiles()):
            output_schema = (
                StructType(partition_fields)
                .add("file", "string")
                .add("size_bytes", "long")
            )
            return create_literal_df(self.spark, [], output_schema)
        return files_df.select(
            *self.partition_columns,
            col("_metadata.file_path").alias("file"),
            col("length").alias("size_bytes"),
        )

    def _load(
        self, reader: DataFrameReader, days: Collection[Day] | None
    ) -> DataFrame | None:
        existing_days = self.days() if days is None else self.days().intersection(days)
        if not existing_days:
            return None
        if self.fed_by_stream():
            return reader.load(self.path).filter(self.is_on(existing_days))
        with filesystem.single_listing_job(self.spark):
            return reader.option("basePath", self.path).load(
                sorted(map(self.folder, existing_days))
            )

    def fed_by_stream(self) -> bool:
        """Check for a streaming sink's metadata log, the only record of its committed files."""
        return filesystem.exists(self.spark, f"{self.path}/_spark_metadata")

    def overwrite_partitions(self, rows: DataFrame, *, rebalance: bool = True) -> None:
        """Overwrite the partitions present in ``rows``, leaving all others unchanged.

        Nothing is committed until every task succeeds, so ``rows`` may be read from this table.
        Rebalancing writes one file per small partition and splits skewed partitions across tasks.
        Disable it if ``rows`` is already partitioned for the desired file layout.
        """
        self.journal().finish_interrupted()
        self.swap_partitions(rows, rebalance=rebalance)

    def rewrite_partitions(
        self, merged_df: DataFrame, *, rebalance: bool = True
    ) -> None:
        """Overwrite partitions through the journal. Use for rows derived from this table."""
        if self.days():
            self.journal(rebalance=rebalance).commit_tables(
                rows=merged_df.select(*self.schema.names)
            )
        else:
            self.overwrite_partitions(merged_df, rebalance=rebalance)

    def journal(self, *, rebalance: bool = True) -> Journal:
        """Return the table's rewrite journal.

        Each entry stages complete partitions, with all their columns, under ``rows``.
        """

        def publish(staging_dir: str) -> None:
            staged_df = self.spark.read.parquet(f"{staging_dir}/rows")
            replace(self, schema=staged_df.schema).swap_partitions(
                staged_df, rebalance=rebalance
            )

        return Journal(self.spark, f"{self.path}/_rewrites", publish)

    def swap_partitions(self, rows: DataFrame, *, rebalance: bool = True) -> None:
        """Run a dynamic partition overwrite without recovery. Used to publish journal entries."""
        self._write(
            rows,
            self.path,
            self.partition_columns,
            rebalance=rebalance,
            **_DYNAMIC_OVERWRITE_OPTIONS,
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table as new files."""
        self.journal().finish_interrupted()
        self._write(rows, self.path, self.partition_columns, mode="append")

    def replace_days(self, rows: DataFrame, days: Collection[Day] = ()) -> None:
        """Fully replace the dates present in ``rows`` and clear any other dates in ``days``.

        Spark deletes a date partition before rewriting it, so the rows are staged first. An
        unreadable input then fails before the table is modified.
        """
        self.journal().finish_interrupted()
        existing_days = self.days()
        if not existing_days:
            self.overwrite_partitions(rows)
            return
        with scratch_folder(self.spark, "replacement") as staging_dir:
            dated_df = rows.select(*self.schema.names, self.day().alias("stored_under"))
            staging = DailyTable(
                self.spark, staging_dir, dated_df.schema, "stored_under"
            )
            staging.overwrite_partitions(dated_df, rebalance=False)
            affected_days = staging.days().union(days)
            subpartition_columns = self.partition_columns[len(self.day_columns) :]
            # One dynamic overwrite covers all dates that are new or have no subpartitions.
            bulk_days = (
                staging.days() - existing_days
                if subpartition_columns
                else staging.days()
            )
            if bulk_days:
                self.overwrite_partitions(staging.read(bulk_days))
            for day in (affected_days & existing_days) - bulk_days:
                self._write(
                    staging.read([day]),
                    self.folder(day),
                    subpartition_columns,
                    **_STATIC_OVERWRITE_OPTIONS,
                )

    def _write(
        self,
        rows: DataFrame,
        path: str,
        partition_by: tuple[str, ...],
        *,
        rebalance: bool = True,
        **options: str,
    ) -> None:
        if self.fed_by_stream():
            raise ValueError(
                f"{self.path} belongs to a stream, which would not see a batch write"
            )
        columns_in_path = set(self.partition_columns) - set(partition_by)
        rows = rows.select(
            *(name for name in self.schema.names if name not in columns_in_path)
        )
        if rebalance:
            rows = rows.hint("rebalance", *partition_by)
        settings = sized_write_settings(rows)
        settings |= (
            concurrent_writer_settings(settings)
            if rebalance
            else SORTABLE_SPLIT_SETTINGS
        )
        with session_settings(rows.sparkSession, settings):
            rows.write.partitionBy(*partition_by).save(
                path, "parquet", **options | PARQUET_OPTIONS
            )


@dataclass(frozen=True)
class CuratedTable(DailyTable):
    """Curated flight legs, partitioned as ``year=Y/month=M/day=D/origin=XXX/``."""

    schema: StructType = contract.CURATED_SCHEMA
    date_column: None = field(default=None, init=False)

    day_columns = contract.DATE_PARTS
    partition_columns = contract.PARTITION_COLUMNS

    def day(self) -> Column:
        return make_date(*contract.DATE_PARTS)

    def _folder_values(self, day: date) -> tuple:
        return (day.year, day.month, day.day)

    def read_latest_day(self) -> DataFrame:
        """Read the latest date partition, determined from directory names alone."""
        return self.read(sorted(self.days() - {None})[-1:])
