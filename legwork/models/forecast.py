"""Forecast the daily late-arrival rate for each origin airport.

The model multiplies the network-wide late rate for a weekday by a per-origin factor. Storms cannot
be predicted a week ahead, so it targets typical days: late counts far above an initial fit are
capped and the model is refitted.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    sequence,
    sqrt,
    weekday,
)

from legwork.functions.delays import is_completed, is_late
from legwork.workspace import materialize

# Pseudo-count added to both observed and expected late legs to shrink origin factors toward 1.
_PRIOR_LATE_LEGS = 5
_OUTLIER_THRESHOLD_SIGMAS = 1.5


def forecast_late_rates(
    legs: DataFrame, start_date: date, horizon_days: int = 7
) -> DataFrame:
    """Return a ``forecast_rate`` per origin and day, fitted on legs before ``start_date``.

    ``past_rate``, the origin's unadjusted historical late rate, is included as a baseline.
    """
    history = materialize(
        legs.filter(is_completed() & (col("flight_date") < start_date))
        .groupBy("origin", "flight_date", weekday("flight_date").alias("weekday"))
        .agg(count("*").alias("flown"), count_if(is_late()).alias("late"))
    )
    weekday_rates, origin_factors = _fit(history)
    expected = expr("flown * weekday_rate * origin_factor")
    capped_history = (
        history.join(weekday_rates, "weekday")
        .join(origin_factors, "origin")
        .withColumn(
            "late", least("late", expected + _OUTLIER_THRESHOLD_SIGMAS * sqrt(expected))
        )
    )
    weekday_rates, origin_factors = _fit(capped_history.select(*history.columns))

    forecast_dates = sequence(
        lit(start_date), lit(start_date + timedelta(days=horizon_days - 1))
    )
    # Fall back to the origin's historical rate for weekdays missing from the history.
    forecast_rate = coalesce(expr("weekday_rate * origin_factor"), "past_rate")
    return (
        history.groupBy("origin")
        .agg((F.sum("late") / F.sum("flown")).alias("past_rate"))
        .join(origin_factors, "origin")
        .withColumn("forecast_date", explode(forecast_dates))
        .join(weekday_rates, weekday("forecast_date") == col("weekday"), "left")
        .select(
            "origin",
            "forecast_date",
            "past_rate",
            least(forecast_rate, lit(1.0)).alias("forecast_rate"),
        )
    )


def _fit(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Estimate ``weekday_rate`` per weekday and ``origin_factor`` per origin."""
    weekday_rates = history.groupBy("weekday").agg(
        (F.sum("late") / F.sum("flown")).alias("weekday_rate")
    )
    observed = F.sum("late")
    expected = F.sum(expr("flown * weekday_rate"))
    factor = (observed + _PRIOR_LATE_LEGS) / (expected + _PRIOR_LATE_LEGS)
    origin_factors = (
        history.join(weekday_rates, "weekday")
        .groupBy("origin")
        .agg(factor.alias("origin_factor"))
    )
    return weekday_rates, origin_factors
