"""Predict the probability that a scheduled leg arrives late or is cancelled.

All features are categorical, so legs with the same features and label are aggregated into one
weighted example. The training set size is then bounded by the schedule, not by the number of legs.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from legwork.contract import LEG_KEY
from legwork.functions import all_not_null
from legwork.functions.delays import is_completed, is_late
from legwork.models.features import (
    SCHEDULE_FEATURES,
    build_feature_hasher,
    split_by_date,
    with_schedule_features,
)
from legwork.workspace import materialize

log = logging.getLogger(__name__)

# L2 penalty equivalent to a normal prior with standard deviation 1/3 on each log-odds coefficient.
# It shrinks rare categories toward the average and has less effect as the training set grows.
_PRIOR_PRECISION = 9.0

# Approximate long-run base rates in scheduled aviation, used when the training set is empty.
LATE_PRIOR = 0.2
CANCELLATION_PRIOR = 0.02


class EmptyTrainingSetError(ValueError):
    """Raised when no training leg has a known outcome."""


def _build_training_examples(legs: DataFrame, outcome: Column) -> DataFrame:
    return (
        with_schedule_features(legs.filter(outcome.isNotNull()))
        .groupBy(*SCHEDULE_FEATURES, outcome.cast("double").alias("label"))
        .agg(count("*").alias("legs"))
    )


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression for a binary ``outcome``. Training ignores null outcomes.

    Classes are not rebalanced, so the probabilities of rare outcomes stay calibrated.
    """

    outcome: Column
    stages: PipelineModel

    @classmethod
    def fit(cls, legs: DataFrame, outcome: Column) -> "RiskModel":
        """Train a model on ``legs`` to predict ``outcome``."""
        examples = materialize(_build_training_examples(legs, outcome))
        total_legs = examples.agg(F.sum("legs")).first()[0]
        if not total_legs:
            raise EmptyTrainingSetError("there are no legs to learn from")
        regression = LogisticRegression(
            weightCol="legs",
            regParam=_PRIOR_PRECISION / total_legs,
            standardization=False,
            tol=1e-5,
        )
        pipeline = Pipeline(
            stages=[build_feature_hasher(SCHEDULE_FEATURES), regression]
        )
        return cls(outcome, pipeline.fit(examples))

    def score(self, legs: DataFrame, output_col: str) -> DataFrame:
        """Return each distinct leg key with its predicted probability in ``output_col``."""
        features_df = with_schedule_features(legs.select(*LEG_KEY).distinct())
        return self._with_chance(features_df, output_col).select(*LEG_KEY, output_col)

    def area_under_roc(self, legs: DataFrame) -> float:
        """Return the ROC AUC on ``legs``: 0.5 is random and 1 is perfect."""
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="chance", weightCol="legs"
        )
        return evaluator.evaluate(
            self._with_chance(_build_training_examples(legs, self.outcome), "chance")
        )

    def _with_chance(self, df: DataFrame, output_col: str) -> DataFrame:
        probability = vector_to_array(col("probability"))[1]
        return self.stages.transform(df).withColumn(output_col, probability)


def predict_late_arrival_risk(legs: DataFrame, cutoff: date) -> DataFrame:
    """Train on completed legs before ``cutoff``; predict ``late_probability`` for all later legs."""
    outcome = when(is_completed(), is_late())
    return _backtest(legs, cutoff, outcome, "late_probability", LATE_PRIOR)


def predict_cancellation_risk(legs: DataFrame, cutoff: date) -> DataFrame:
    """Train on labelled legs before ``cutoff``; predict ``cancel_probability`` for later ones."""
    labelled_legs = legs.filter(all_not_null("cancelled"))
    return _backtest(
        labelled_legs,
        cutoff,
        col("cancelled"),
        "cancel_probability",
        CANCELLATION_PRIOR,
    )


def _backtest(
    legs: DataFrame, cutoff: date, outcome: Column, output_col: str, prior: float
) -> DataFrame:
    train_df, test_df = split_by_date(legs, cutoff)
    try:
        model = RiskModel.fit(train_df, outcome)
    except EmptyTrainingSetError as error:
        log.warning("%s, so every %s is %s", error, output_col, prior)
        return test_df.select(*LEG_KEY).distinct().withColumn(output_col, lit(prior))
    log.info(
        "%s from %s on: area under ROC %.3f",
        output_col,
        cutoff,
        model.area_under_roc(test_df),
    )
    return model.score(test_df, output_col)
