"""Count the matching pairs of a range join without materializing them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    dense_rank,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from legwork.functions.clock import floor_to_multiple

_START, _END, _POINT = 0, 1, 2


def count_points_in_ranges(
    points: DataFrame, ranges: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Count the (range, point) pairs per key where the range contains the point.

    Both inputs have ``keys``, an integer position ``x`` and a nullable height ``y``. A range
    covers ``x`` to ``x + width``, inclusive. The result has the total count, ``pairs``, and
    ``pairs_below``, the number of pairs where the point's ``y`` is less than the range's.

    Duplicate rows are first aggregated into weights. The x-axis is then split into blocks of
    ``width``, so each range is a suffix of one block plus a prefix of the next, and a skewed key is
    distributed across its blocks. Each block is swept in ascending ``y`` order with running point
    counts by position. The cost is O(n log n), regardless of the number of pairs.
    """
    if width <= 0:
        raise ValueError("ranges must have a positive width")
    # Spark sorts fastest when the leading sort column resolves most comparisons.
    block_keys = ["block", *keys]
    entries = _build_block_entries(points, ranges, keys, width)
    return (
        entries.transform(_count_by_position, block_keys)
        .transform(_count_by_height, block_keys)
        .groupBy(*keys)
        .agg(
            expr("sum(weight * inside) FILTER (WHERE level = 0)").alias("pairs"),
            expr("sum(weight * below)").alias("pairs_below"),
        )
        .filter("pairs > 0")
    )


def _build_block_entries(
    points: DataFrame, ranges: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Return weighted points, range starts and range ends, each assigned to its block."""

    def build_weighted_entries(df: DataFrame, roles: list[int]) -> DataFrame:
        weighted_df = df.groupBy(*keys, "x", "y").agg(count("*").alias("weight"))
        return weighted_df.withColumn("role", explode(lit(roles)))

    x = col("x")
    return (
        build_weighted_entries(points, [_POINT])
        .unionByName(build_weighted_entries(ranges, [_START, _END]))
        .withColumn("x", when(col("role") == _END, x + width).otherwise(x))
        .withColumn("block", floor_to_multiple(x, width))
    )


def _count_by_position(entries: DataFrame, block: Sequence[str]) -> DataFrame:
    """Add ``inside``, the point count each range bound covers in its block, and rank positions."""
    position_window = Window.partitionBy(*block).orderBy("x")
    block_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    role = col("role")
    point_count = expr(f"sum(if(role = {_POINT}, weight, 0))")
    preceding_count = zeroifnull(
        point_count.over(position_window.rangeBetween(Window.unboundedPreceding, -1))
    )
    suffix_count = point_count.over(block_window) - preceding_count
    prefix_count = point_count.over(position_window)
    inside_count = when(role == _START, suffix_count).when(role == _END, prefix_count)
    ranked = entries.withColumns(
        {"inside": inside_count, "rank": dense_rank().over(position_window) - 1}
    )
    return ranked.withColumn("top_rank", F.max("rank").over(block_window))


def _count_by_height(ranked: DataFrame, block: Sequence[str]) -> DataFrame:
    """Add ``below``, the count of points with smaller ``y`` each range bound covers in its block.

    Two ranks are ordered by the first hex ``digit`` after their longest common ``prefix``, so
    sixteen running counts per prefix can compare any number of positions. Each entry is exploded to
    one row per digit; most blocks have at most sixteen positions and need a single ``level``.
    """
    digits = (
        ranked.withColumn(
            "level", expr("explode(sequence(0, length(hex(top_rank)) - 1))")
        )
        .withColumn("prefix", expr("shiftright(bigint(rank), 4 * level + 4)"))
        .withColumn("digit", expr("shiftright(rank, 4 * level) & 15"))
    )
    # Range bounds sort before points with the same y, which makes the comparison strict.
    sweep_window = (
        Window.partitionBy(*block, "level", "prefix")
        .orderBy(asc_nulls_last("y"), "role")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_counts = [
        expr(f"sum(if(role = {_POINT} AND digit < {digit}, weight, 0))").over(
            sweep_window
        )
        for digit in range(17)
    ]
    # Points with an equal digit are deferred to the next level, or counted at the last (level 0).
    below_sql = f"""
        CASE WHEN y IS NULL OR role = {_POINT} THEN 0
             WHEN role = {_START} THEN under_digit[16] - under_digit[digit + int(level > 0)]
             ELSE under_digit[digit + int(level = 0)] END"""
    return digits.withColumn("under_digit", array(*running_counts)).withColumn(
        "below", expr(below_sql)
    )
