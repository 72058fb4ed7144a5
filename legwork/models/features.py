"""Features derived from the leg key alone, and the date-based train/test split."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, weekday

SCHEDULE_FEATURES = ("airline_code", "origin", "dest", "weekday", "dep_hour")


def split_by_date(legs: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split legs by flight date into training (before ``cutoff``) and test (on or after) sets."""
    flight_date = col("flight_date")
    return legs.filter(flight_date < cutoff), legs.filter(flight_date >= cutoff)


def with_schedule_features(legs: DataFrame) -> DataFrame:
    """Add the ``weekday`` and the scheduled local ``dep_hour``."""
    return legs.withColumns(
        {"weekday": weekday("flight_date"), "dep_hour": hour("scheduled_dep")}
    )


def build_feature_hasher(columns: Sequence[str]) -> FeatureHasher:
    """Build a categorical hasher, which needs no vocabulary and handles unseen and null values."""
    input_cols = list(columns)
    return FeatureHasher(
        numFeatures=2**14,
        inputCols=input_cols,
        categoricalCols=input_cols,
        outputCol="features",
    )
