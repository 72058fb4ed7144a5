"""Test models on held-out dates and on synthetic data with known effects."""

import logging
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from legwork.contract import LEG_KEY
from legwork.models import arrival, forecast, outliers, profiles, queries, risk
from legwork.models.queries import DEFAULT_CUTOFF
from legwork.operators.queries import cleaned_legs
from legwork.session import create_literal_df
from legwork.statements import load_sql
from tests.comparison import dataset_folder, run_sql
from tests.rows import leg, make_legs_df, values


@pytest.fixture(scope="module")
def folder():
    return dataset_folder("sf0.01")


def held_out(
    query_name: str, folder: str, predictions_df, join_keys=LEG_KEY
) -> pd.DataFrame:
    """Return the query's rows on or after the cutoff, joined to the model's predictions."""
    join_condition = " AND ".join(
        f"legs.{name} IS NOT DISTINCT FROM result.{name}" for name in join_keys
    )
    join_sql = f"""
        SELECT legs.*, result.* EXCLUDE ({", ".join(join_keys)})
        FROM ({load_sql(query_name)}) legs JOIN result ON {join_condition}
        WHERE legs.flight_date >= DATE '{DEFAULT_CUTOFF}'"""
    return run_sql(join_sql, folder, result=predictions_df.toArrow()).to_pandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(scores) - positives))


def test_late_arrival_auc_meets_threshold_and_is_logged(spark, folder, caplog):
    with caplog.at_level(logging.INFO, "legwork"):
        holdout = held_out(
            "completed_legs", folder, queries.late_arrival_classifier(spark, folder)
        )
    auc = area_under_roc(holdout.late, holdout.late_probability)
    assert auc >= 0.62
    assert float(caplog.text.split()[-1]) == pytest.approx(auc, abs=0.002)


def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, folder):
    holdout = held_out("cleaned_legs", folder, queries.cancellation_risk(spark, folder))
    holdout = holdout.dropna(subset="cancelled").astype({"cancelled": bool})
    assert area_under_roc(holdout.cancelled, holdout.cancel_probability) >= 0.62
    assert 0.5 < holdout.cancel_probability.mean() / holdout.cancelled.mean() < 2


def test_arrival_delay_regression_outperforms_departure_delay_baseline(spark, folder):
    predictions_df = queries.arrival_delay_regression(spark, folder)
    holdout = held_out(
        "completed_legs", folder, predictions_df, (*LEG_KEY, "dep_delay_minutes")
    )
    mae = (holdout.arr_delay_minutes - holdout.predicted_arr_delay).abs().mean()
    assert (
        mae
        <= 0.6 * (holdout.arr_delay_minutes - holdout.dep_delay_minutes).abs().mean()
    )


@pytest.mark.parametrize(("scale", "ratio"), [("sf0.01", 1.05), ("sf0.1", 0.95)])
def test_forecast_mae_meets_threshold_relative_to_historical_baseline(
    spark, scale, ratio
):
    folder = dataset_folder(scale)
    forecast_df = queries.origin_delay_forecast(spark, folder).withColumnRenamed(
        "forecast_date", "flight_date"
    )
    holdout = held_out("completed_legs", folder, forecast_df, ("origin", "flight_date"))
    actual_rate = holdout.groupby(["origin", "flight_date"]).late.transform("mean")
    mae = (holdout.forecast_rate - actual_rate).abs().mean()
    assert mae <= ratio * (holdout.past_rate - actual_rate).abs().mean()


def test_forecast_covers_unseen_weekdays(spark):
    legs_df = make_legs_df(
        spark, [leg(arr_delay_minutes=delay) for delay in (0, 0, 0, 30)]
    )
    forecast_df = forecast.forecast_late_rates(legs_df, DEFAULT_CUTOFF)
    assert values(forecast_df) == {
        ("AAA", DEFAULT_CUTOFF + timedelta(days=offset), 0.25, 0.25): 1
        for offset in range(7)
    }


def test_all_edge_case_keys_are_scored_without_target_leakage(spark, awkward_folder):
    legs_df = cleaned_legs(spark, awkward_folder)
    is_holdout = col("flight_date") >= DEFAULT_CUTOFF
    perturbed_df = legs_df.withColumn(
        "arr_delay_minutes", when(is_holdout, 500).otherwise(legs_df.arr_delay_minutes)
    )
    baseline_scores, perturbed_scores = (
        {
            row[:-1]: row[-1]
            for row in risk.predict_late_arrival_risk(df, DEFAULT_CUTOFF).collect()
        }
        for df in (legs_df, perturbed_df)
    )
    assert baseline_scores.keys() == values(legs_df.where(is_holdout), *LEG_KEY).keys()
    assert all(0 < probability < 1 for probability in baseline_scores.values())
    assert perturbed_scores == pytest.approx(baseline_scores, abs=1e-3)


def test_unseen_categories_and_constant_training_data_give_finite_predictions(spark):
    unseen_leg = leg(
        flight_date=DEFAULT_CUTOFF, airline_code=None, origin="NEW", scheduled_dep=None
    )
    legs_df = make_legs_df(spark, [leg(), leg(), unseen_leg])
    assert (
        risk.predict_cancellation_risk(legs_df, DEFAULT_CUTOFF)
        .first()
        .cancel_probability
        == 0
    )
    assert (
        arrival.predict_arrival_delays(legs_df, DEFAULT_CUTOFF)
        .first()
        .predicted_arr_delay
        == 7
    )


def test_models_fall_back_and_warn_without_training_data(spark, caplog):
    legs_df = make_legs_df(spark, [leg(), leg()])
    cutoff = date(2020, 1, 1)
    assert values(
        risk.predict_late_arrival_risk(legs_df, cutoff), "late_probability"
    ) == {risk.LATE_PRIOR: 1}
    assert values(
        arrival.predict_arrival_delays(legs_df, cutoff), "predicted_arr_delay"
    ) == {5: 1}
    assert caplog.text.count("no legs to learn from") == 2


def test_arrival_model_fully_fits_large_en_route_delay(spark):
    legs_df = make_legs_df(
        spark, [leg(arr_delay_minutes=305), leg(flight_date=DEFAULT_CUTOFF)]
    )
    assert (
        arrival.predict_arrival_delays(legs_df, DEFAULT_CUTOFF)
        .first()
        .predicted_arr_delay
        == 305
    )


def test_clustering_raises_on_too_few_clusters(spark, monkeypatch):
    original_kmeans = profiles.KMeans
    monkeypatch.setattr(
        profiles, "KMeans", lambda k, **kwargs: original_kmeans(k=k - 1, **kwargs)
    )
    monkeypatch.setattr(profiles, "_MAX_STARTS", 1)
    rows = [(1 - rank / 8, rank / 8, 0.0, 0.0) for rank in range(6)]
    schema = ", ".join(f"{name} double" for name in profiles.SHARE_COLUMNS)
    with pytest.raises(RuntimeError, match="clusters empty"):
        profiles.cluster_profiles(create_literal_df(spark, rows, schema))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_clusters_have_low_variance_and_are_ordered_by_on_time_rate(spark, scale):
    flights = queries.flight_delay_clusters(spark, dataset_folder(scale)).toPandas()
    shares = flights[list(profiles.SHARE_COLUMNS)]
    within_cluster_sse = (
        np.square(shares - shares.groupby(flights.cluster).transform("mean"))
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse <= 0.35 * np.square(shares - shares.mean()).to_numpy().sum()
    )
    on_time_rates = flights.groupby("cluster").share_on_time.mean()
    assert list(on_time_rates.index) == [0, 1, 2, 3]
    assert on_time_rates.is_monotonic_decreasing
    np.testing.assert_allclose(shares.sum(axis=1), 1)


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, distinct):
    rows = [(1 - rank / 8, rank / 8, 0.0, 0.0) for rank in range(distinct)]
    schema = ", ".join(f"{name} double" for name in profiles.SHARE_COLUMNS)
    clustered_df = profiles.cluster_profiles(
        create_literal_df(spark, rows + rows[:1] * 500, schema)
    )
    assert set(values(clustered_df)) == {(*row, rank) for rank, row in enumerate(rows)}


def test_only_valid_but_anomalous_legs_are_flagged(spark):
    normal_legs = [
        leg(flight_number=str(i), air_time_minutes=95 + i, taxi_out_minutes=20 - i)
        for i in range(15)
    ]
    edge_case_legs = [
        leg(flight_number="kilometres", distance_miles=1127),
        leg(flight_number="placeholder", taxi_in_minutes=9999),
        leg(flight_number="invalid anyway", distance_miles=-5),
        *[leg(flight_number="thin route", dest="NAN")] * 2,
        leg(flight_number="thin route", dest="NAN", taxi_in_minutes=9999),
        leg(flight_number="only leg", origin="CCC", dest="DDD", taxi_in_minutes=9999),
        leg(flight_number="unmeasured", air_time_minutes=None, distance_miles=None),
    ]
    outliers_df = outliers.find_outlier_legs(
        make_legs_df(spark, normal_legs + edge_case_legs)
    )
    assert values(
        outliers_df, "flight_number", "measure", "value", "typical", "unusual"
    ) == {
        ("kilometres", "distance_miles", 1127, 700, "distance_miles,speed_mph"): 1,
        **{
            (
                flight_number,
                "taxi_in_minutes",
                9999,
                7,
                "taxi_in_minutes,unexplained_minutes",
            ): 1
            for flight_number in ("placeholder", "thin route", "only leg")
        },
    }


def test_detects_all_sentinel_durations_with_low_outlier_rate(spark):
    folder = dataset_folder("sf0.1")
    outlier_counts = values(queries.unusual_leg_detection(spark, folder), *LEG_KEY)
    sentinel_sql = f"""
        SELECT {", ".join(LEG_KEY)} FROM ({load_sql("checked_legs")})
        WHERE 9999 IN (taxi_out_minutes, air_time_minutes)
            AND NOT failing AND NOT cancelled AND NOT diverted"""
    expected = {
        tuple(row.values()) for row in run_sql(sentinel_sql, folder).to_pylist()
    }
    assert expected
    assert expected <= outlier_counts.keys()
    assert outlier_counts.total() < 0.01 * cleaned_legs(spark, folder).count()
