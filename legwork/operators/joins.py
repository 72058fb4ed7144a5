"""Helpers for joins on skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, least, lit, sequence

MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(lookup: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table if ``row_count`` is within the threshold.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(lookup) if row_count <= MAX_BROADCAST_ROWS else lookup


def repeat_rows(
    df: DataFrame, count_column: str, chunk_size: int = 100_000
) -> DataFrame:
    """Expand pre-aggregated rows, repeating each ``count_column`` times. Counts must be positive.

    Large counts are split into chunks and repartitioned before being exploded, to avoid skew.
    """
    count = col(count_column)
    chunks = df.withColumn(
        "_done", explode(sequence(lit(0), count - 1, lit(chunk_size)))
    )
    num_copies = least(count - col("_done"), lit(chunk_size))
    return (
        chunks.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *chunks.columns
        )
        .withColumn("_copy", explode(sequence(lit(1), num_copies)))
        .drop(count_column, "_done", "_copy")
    )
