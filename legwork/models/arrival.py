"""Predict a leg's arrival delay at gate departure.

Arrival delay is departure delay plus the time lost or recovered en route. The model learns the
latter, which depends mostly on the airline's schedule padding for the route.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, isnotnull

from legwork.contract import LEG_KEY
from legwork.functions.delays import delay_bin, is_completed
from legwork.models.features import build_feature_hasher, split_by_date
from legwork.workspace import materialize

log = logging.getLogger(__name__)

_FEATURES = ("airline_code", "origin", "dest", "service", "dep_bin")

# A coefficient supported by about this many legs is shrunk to half its unregularized value.
_SHRINKAGE_LEGS = 5.0


def _with_features(legs: DataFrame) -> DataFrame:
    return legs.withColumns(
        {
            "service": concat_ws(" ", "airline_code", "origin", "dest"),
            "dep_bin": delay_bin(col("dep_delay_minutes")),
        }
    )


@dataclass(frozen=True)
class ArrivalModel:
    """A ridge regression of the change in delay between departure and arrival.

    If the training set is empty, ``stages`` is ``None`` and the model predicts no change.
    """

    stages: PipelineModel | None

    @classmethod
    def fit(cls, legs: DataFrame) -> "ArrivalModel":
        """Train on legs with both delays. Weighted group means give the same fit as raw rows."""
        delay_change = col("arr_delay_minutes").cast("double") - col(
            "dep_delay_minutes"
        )
        examples = materialize(
            _with_features(legs)
            .groupBy(*_FEATURES)
            .agg(avg(delay_change).alias("label"), count("*").alias("legs"))
        )
        total_legs = examples.agg(F.sum("legs")).first()[0]
        if not total_legs:
            log.warning(
                "there are no legs to learn from, so the departure delay is predicted"
            )
            return cls(None)
        regression = LinearRegression(
            weightCol="legs",
            regParam=_SHRINKAGE_LEGS / total_legs,
            standardization=False,
            tol=1e-3,
        )
        return cls(
            Pipeline(stages=[build_feature_hasher(_FEATURES), regression]).fit(examples)
        )

    def predict(self, legs: DataFrame) -> DataFrame:
        """Add ``predicted_arr_delay``. Requires airline and airport codes and departure delay."""
        if self.stages is None:
            return legs.withColumn(
                "predicted_arr_delay", col("dep_delay_minutes").cast("double")
            )
        predicted = col("dep_delay_minutes") + col("prediction")
        return self.stages.transform(_with_features(legs)).select(
            *legs.columns, predicted.alias("predicted_arr_delay")
        )

    def mean_errors(self, legs: DataFrame) -> tuple[float | None, float | None]:
        """Return the mean absolute error of the model and of the departure delay baseline."""
        actual = col("arr_delay_minutes").cast("double")
        prediction_cols = ("predicted_arr_delay", "dep_delay_minutes")
        errors = self.predict(legs).agg(
            *(avg(F.abs(actual - col(name))) for name in prediction_cols)
        )
        return tuple(errors.first())


def predict_arrival_delays(legs: DataFrame, cutoff: date) -> DataFrame:
    """Train on legs before ``cutoff``; score the rest per distinct leg key and departure delay."""
    train_df, test_df = split_by_date(
        legs.filter(is_completed() & isnotnull("dep_delay_minutes")), cutoff
    )
    model = ArrivalModel.fit(train_df)
    log.info(
        "mean absolute error from %s on: %s minutes, against %s for the departure delay alone",
        cutoff,
        *model.mean_errors(test_df),
    )
    return model.predict(test_df.select(*LEG_KEY, "dep_delay_minutes").distinct())
