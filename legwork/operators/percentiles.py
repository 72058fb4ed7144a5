"""Exact percentiles for low-cardinality columns, such as whole minutes or miles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    weight: str | None = None,
) -> DataFrame:
    """Return each group's ``size`` and a ``p<percentile>`` column for each of ``percentiles``.

    Uses the nearest-rank method, ceiling(percentile * size / 100), ignoring nulls. Results come
    from a per-group histogram, so a task holds only the group's distinct values, not all its rows.
    ``weight`` optionally names a column of frequency weights.
    """
    group_window = Window.partitionBy(*keys)
    histogram = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg((F.sum(weight) if weight else count("*")).alias("count"))
        .withColumn("so_far", F.sum("count").over(group_window.orderBy(value_col)))
        .withColumn("size", F.sum("count").over(group_window))
    )
    return histogram.groupBy(*keys, "size").agg(
        *(
            expr(
                f"min({value_col}) FILTER (WHERE 100 * so_far >= {percentile:d} * size) AS p{percentile:d}"
            )
            for percentile in percentiles
        )
    )
