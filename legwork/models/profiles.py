"""Cluster scheduled flights by their delay bucket distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
)

from legwork.contract import DELAY_BUCKETS
from legwork.functions import all_not_null
from legwork.functions.delays import is_completed
from legwork.workspace import materialize

SHARE_COLUMNS = ("share_on_time", "share_0_15", "share_16_60", "share_over_60")

_MAX_STARTS = 10


def build_delay_profiles(legs: DataFrame, min_legs: int = 10) -> DataFrame:
    """Return each delay bucket's share for flights with at least ``min_legs`` completed legs."""
    shares = [
        (count_if(col("delay_bucket") == label) / count("*")).alias(name)
        for name, (label, _) in zip(SHARE_COLUMNS, DELAY_BUCKETS, strict=True)
    ]
    return (
        legs.filter(is_completed())
        .filter(all_not_null("airline_code", "flight_number"))
        .groupBy("airline_code", "flight_number")
        .agg(*shares, count("*").alias("legs"))
        .filter(col("legs") >= min_legs)
        .drop("legs")
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a k-means ``cluster`` to ``build_delay_profiles`` output, numbered most punctual first."""
    profiles = materialize(profiles)
    features = array_to_vector(array(*SHARE_COLUMNS))
    points = materialize(profiles.groupBy(*SHARE_COLUMNS).count()).withColumn(
        "features", features
    )
    if points.count() <= num_clusters:
        point_rank = row_number().over(Window.orderBy(*map(desc, SHARE_COLUMNS))) - 1
        assignments = points.select(*SHARE_COLUMNS, point_rank.alias("cluster"))
        return profiles.join(assignments, list(SHARE_COLUMNS)).select(
            *profiles.columns, "cluster"
        )
    on_time_rate = F.sum(expr("share_on_time * count")) / F.sum("count")
    # A poor initialization can leave a cluster empty; retry with a different seed.
    for seed in range(_MAX_STARTS):
        model = KMeans(k=num_clusters, weightCol="count", seed=seed, tol=1e-3).fit(
            points
        )
        punctuality = dict(
            model.transform(points).groupBy("prediction").agg(on_time_rate).collect()
        )
        if len(punctuality) == num_clusters:
            break
    else:
        raise RuntimeError(
            f"each of {_MAX_STARTS} starts left one of {num_clusters} clusters empty"
        )
    sorted_labels = sorted(punctuality, key=lambda label: (-punctuality[label], label))
    cluster_id = array_position(lit(sorted_labels), col("prediction")) - 1
    return model.transform(profiles.withColumn("features", features)).select(
        *profiles.columns, cluster_id.cast("int").alias("cluster")
    )
