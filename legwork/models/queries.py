"""Predefined model queries over the Parquet datasets in a directory.

Predictive models train on flight dates before ``cutoff`` and predict for dates on or after it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from legwork.models import arrival, forecast, outliers, profiles, risk
from legwork.operators.queries import cleaned_legs, curated_legs
from legwork.sources.datasets import read_dataset

DEFAULT_CUTOFF = date(2026, 3, 9)


def late_arrival_classifier(
    spark: SparkSession, sf_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each held-out leg's probability of arriving more than 15 minutes late."""
    return risk.predict_late_arrival_risk(cleaned_legs(spark, sf_dir), cutoff)


def cancellation_risk(
    spark: SparkSession, sf_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each held-out leg's cancellation probability."""
    return risk.predict_cancellation_risk(cleaned_legs(spark, sf_dir), cutoff)


def arrival_delay_regression(
    spark: SparkSession, sf_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each held-out leg's arrival delay at gate departure."""
    return arrival.predict_arrival_delays(cleaned_legs(spark, sf_dir), cutoff)


def origin_delay_forecast(
    spark: SparkSession, sf_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each origin's daily late-arrival rate for the seven days starting at ``cutoff``."""
    return forecast.forecast_late_rates(cleaned_legs(spark, sf_dir), cutoff)


def flight_delay_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster scheduled flights into four punctuality profiles."""
    return profiles.cluster_profiles(
        profiles.build_delay_profiles(curated_legs(spark, sf_dir))
    )


def unusual_leg_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return legs that pass validation but are outliers for their route."""
    return outliers.find_outlier_legs(read_dataset(spark, sf_dir, "flight_legs"))
