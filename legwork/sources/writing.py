"""Write options and task sizing for partitioned Parquet output."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from legwork.session import CODEGEN_SETTINGS

# Parquet pages have their own checksums, so on ``file:`` paths Hadoop's checksum sidecar files
# would only double the number of files created.
PARQUET_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

WRITE_SETTINGS = {
    # The rebalance hint requires adaptive query execution (AQE).
    "spark.sql.adaptive.enabled": "true",
    # Writes have a per-file as well as a per-byte cost, so even small batches should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    **CODEGEN_SETTINGS,
}

# When a write task sorts rows by partition, they take up about four times their shuffle size.
MAX_SORT_BYTES = 512 * 2**20

# Bounds on shuffle bytes per write task. The output Parquet file is about a quarter of this size.
MIN_TASK_BYTES = 8 * 2**20
MAX_TASK_BYTES = MAX_SORT_BYTES // 4

# This much Parquet expands to about 400 MB of rows, which one task can sort without spilling.
SORTABLE_PARQUET_BYTES = 24 * 2**20
SORTABLE_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": SORTABLE_PARQUET_BYTES}

_MAX_SHUFFLE_PARTITIONS = 50_000


def sized_write_settings(rows: DataFrame) -> dict[str, str | int]:
    """Return ``WRITE_SETTINGS`` with task sizes tuned to the input size of ``rows``.

    Smaller batches use small tasks so that a skewed partition does not leave other cores idle. Very
    large batches use large tasks to produce large files, with enough shuffle partitions to match.
    """
    spark = rows.sparkSession
    total_bytes = input_bytes(rows)
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
    task_bytes = min(max(bytes_per_core, MIN_TASK_BYTES), MAX_TASK_BYTES)
    required_partitions = min(total_bytes // task_bytes, _MAX_SHUFFLE_PARTITIONS)
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return WRITE_SETTINGS | {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.shuffle.partitions": max(configured_partitions, required_partitions),
    }


def concurrent_writer_settings(settings: Mapping[str, str | int]) -> dict[str, int]:
    """Return settings that let tasks keep one file writer open per partition instead of sorting.

    ``settings`` is the result of ``sized_write_settings``. Rows buffered as Parquet use a fraction
    of the memory a sort needs. Writer buffers cannot spill, so each task gets one writer per
    ``MIN_TASK_BYTES`` and falls back to sorting the remaining rows once it reaches that limit.
    """
    max_writers = (
        int(settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"])
        // MIN_TASK_BYTES
    )
    return (
        {"spark.sql.maxConcurrentOutputFileWriters": max_writers}
        if max_writers > 1
        else {}
    )


def estimate_sort_tasks(rows: DataFrame) -> int:
    """Estimate the number of tasks needed to sort the Parquet input of ``rows`` in memory."""
    spark = rows.sparkSession
    total_bytes = input_bytes(rows)
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_tasks = (
        total_bytes // SORTABLE_PARQUET_BYTES if total_bytes else configured_partitions
    )
    return max(
        min(required_tasks, _MAX_SHUFFLE_PARTITIONS),
        spark.sparkContext.defaultParallelism,
    )


def input_bytes(rows: DataFrame) -> int:
    """Sum the known input sizes of ``rows`` from query plan statistics, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    ]
    unknown_size = 2**63 - 1
    return sum(size for size in sizes if size < unknown_size)
