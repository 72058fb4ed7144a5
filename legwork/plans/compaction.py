"""Compact a partition's small files into fewer, larger files."""

import logging
from collections.abc import Collection
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from legwork.audit.table import (
    TARGET_FILE_BYTES,
    count_partition_files,
    with_too_many_files,
)
from legwork.operators.joins import broadcast_if_small
from legwork.session import create_literal_df, session_settings
from legwork.sources.tables import DailyTable, Day
from legwork.sources.writing import PARQUET_OPTIONS, SORTABLE_SPLIT_SETTINGS
from legwork.workspace import materialize

log = logging.getLogger(__name__)

# Temporary columns, prefixed to avoid collisions with columns that a feed may add.
_PARTITION = "_partition"
_WANTED = "_wanted_files"
_FIRST_FILE = "_first_file"
# Without concurrent output writers, Spark sorts a task's rows even if they all go to one file.
_WRITE_UNSORTED = {"spark.sql.maxConcurrentOutputFileWriters": 2}


class CompactionError(Exception):
    """The staged row counts did not match the table, so the table was left unchanged."""


def compact(
    table: DailyTable,
    days: Collection[Day] | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> int:
    """Compact the fragmented partitions of ``days`` (default: all) and return the number rewritten.

    Rows are first staged in the table's journal and counted there. The old files are replaced only
    if every partition's row count matches. If the rewrite then fails, the next writer completes
    it. Columns present in the files but not in the table's schema are preserved.
    """
    if table.fed_by_stream():
        raise ValueError(
            f"{table.path} belongs to a stream, which would not see a compaction"
        )
    table.journal().finish_interrupted()
    partition = struct(*table.partition_columns).alias("partition")
    fragmented = materialize(
        with_too_many_files(count_partition_files(table, days), target_file_bytes)
    )
    daily_totals = (
        fragmented.groupBy(table.day()).agg(count("*"), F.sum("wanted")).collect()
    )
    if not daily_totals:
        return 0
    days, partition_counts, target_file_counts = zip(*daily_totals, strict=True)
    offsets = zip(days, accumulate(target_file_counts, initial=0))
    offsets_df = create_literal_df(
        table.spark, offsets, "stored_under date, day_start long"
    )
    day_window = Window.partitionBy("stored_under").orderBy(*table.partition_columns)
    first_file_id = col("day_start") + F.sum("wanted").over(day_window) - col("wanted")
    file_ranges = fragmented.join(
        offsets_df, table.day().eqNullSafe(col("stored_under"))
    ).select(partition, "wanted", first_file_id)
    targets = broadcast_if_small(
        file_ranges.toDF(_PARTITION, _WANTED, _FIRST_FILE), sum(partition_counts)
    )
    table = _with_merged_schema(table, days)

    def join_targets(df: DataFrame) -> DataFrame:
        return df.withColumn(_PARTITION, partition).join(targets, _PARTITION)

    def read_staged(staging_dir: str) -> DataFrame:
        return table.spark.read.schema(table.schema).parquet(f"{staging_dir}/rows")

    def stage(staging_dir: str) -> None:
        log.info(
            "compacting %d partitions by way of %s", sum(partition_counts), staging_dir
        )
        df = join_targets(table.read(days)).select(*table.schema.names)
        with session_settings(table.spark, SORTABLE_SPLIT_SETTINGS):
            df.write.options(**PARQUET_OPTIONS).parquet(f"{staging_dir}/rows")
        _require_equal_counts(
            df.select(partition), read_staged(staging_dir).select(partition)
        )

    def publish(staging_dir: str) -> None:
        # Hashing file path and row index distributes even duplicate rows and is stable on task retry.
        bucket = pmod(
            xxhash64("_metadata.file_path", "_metadata.row_index"), col(_WANTED)
        )
        file_id = (col(_FIRST_FILE) + bucket).cast("int")
        repartitioned = join_targets(read_staged(staging_dir)).repartitionById(
            sum(target_file_counts), file_id
        )
        with session_settings(table.spark, _WRITE_UNSORTED):
            table.swap_partitions(repartitioned, rebalance=False)

    replace(table.journal(), publish=publish).commit(stage)
    return sum(partition_counts)


def _with_merged_schema(table: DailyTable, days: Collection[Day]) -> DailyTable:
    known_names = {name.lower() for name in table.schema.names}
    extra_fields = (
        field
        for field in table.stored_columns(days)
        if field.name.lower() not in known_names
    )
    return replace(table, schema=StructType([*table.schema, *extra_fields]))


def _require_equal_counts(original: DataFrame, copy: DataFrame) -> None:
    signed = original.select("partition", lit(1).alias("sign")).union(
        copy.select("partition", lit(-1))
    )
    count_diffs = signed.groupBy("partition").agg(F.sum("sign").alias("lost"))
    if mismatch := count_diffs.filter("lost != 0").first():
        raise CompactionError(
            f"the copy of {mismatch.partition} is off by {mismatch.lost} rows"
        )
