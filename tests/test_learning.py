"""Tests for model accuracy on held-out trips and behaviour with little or no training data."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from flagfall.functions.times import Interval
from flagfall.learning import (
    anomalies,
    forecast,
    queries,
    tariff,
    trip_models,
    zone_rhythms,
)
from flagfall.services import YELLOW
from flagfall.sources.dataset import read_raw_trips
from tests.support import FakeSourceTables, multiset, connect_duckdb, values

TEST_SPLIT_START = date(2020, 1, 1)


def make_yellow_trips(spark, *row_overrides):
    return read_raw_trips(
        FakeSourceTables(spark, yellow_tripdata=row_overrides), [YELLOW], "*"
    )


def make_trip(year, miles, minutes, **overrides):
    start = datetime(year, 6, 1, 12)
    timestamps = {
        "pickup_datetime": start,
        "dropoff_datetime": start + timedelta(minutes=minutes),
    }
    return {
        **timestamps,
        "trip_distance": miles,
        "fare_amount": 3 + 2 * miles + 0.5 * minutes,
        **overrides,
    }


def test_tariff_fit_recovers_exact_coefficients(spark):
    training = [
        make_trip(2019, 1, 5),
        make_trip(2019, 2, 20),
        make_trip(2019, 8, 25),
        make_trip(2019, 3, 9, ratecodeid=2, fare_amount=52),
    ]
    fit = tariff.fit_tariffs(
        make_yellow_trips(spark, *training, make_trip(2020, 4, 10, fare_amount=18)),
        TEST_SPLIT_START,
    ).first()
    assert fit[:3] == ("yellow", 3, 1)
    assert fit[3:] == pytest.approx((3, 2, 0.5, 2))


@pytest.mark.parametrize(
    "rides",
    [[], [(1, 5)], [(0.1, 3), (0.2, 6), (0.7, 21)], [(0.1, 3), (0.1, 6), (0.1, 8)]],
)
def test_tariff_fit_is_null_without_unique_solution(spark, rides):
    trips_df = make_yellow_trips(
        spark,
        *(make_trip(2019, *features) for features in rides),
        make_trip(2020, 4, 10)
    )
    assert values(tariff.fit_tariffs(trips_df, TEST_SPLIT_START)) == multiset(
        ("yellow", len(rides), 1, None, None, None, None)
    )


def test_duration_model_outperforms_median_baseline(spark, sample):
    [(median,)] = (
        connect_duckdb(sample)
        .sql(
            "SELECT *, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS s FROM yellow_tripdata"
        )
        .filter(
            "year(tpep_pickup_datetime) < 2020 AND s BETWEEN 1 AND 10800 AND trip_distance > 0"
        )
        .aggregate("median(s)")
        .fetchall()
    )
    scored = queries.evaluate_trip_duration_model(spark, sample).toPandas()
    assert scored.pulocationid.isna().any()
    assert (scored.predicted_seconds > 0).all()
    model_mae, baseline_mae = (
        (scored.actual_seconds - prediction).abs().mean()
        for prediction in (scored.predicted_seconds, median)
    )
    assert model_mae <= 0.6 * baseline_mae


def test_tip_model_meets_auc_and_calibration_thresholds(spark, sample):
    scored = queries.tip_likelihood_model(spark, sample).toPandas()
    assert scored.tip_probability.between(0, 1).all()
    tipped_count = scored.tipped.sum()
    untipped_count = (~scored.tipped).sum()
    roc_auc = (
        scored.tip_probability.rank()[scored.tipped].mean() - (tipped_count + 1) / 2
    ) / untipped_count
    assert roc_auc >= 0.75
    assert scored.tip_probability.mean() == pytest.approx(
        scored.tipped.mean(), abs=0.03
    )


@pytest.mark.parametrize(
    "training",
    [
        [],
        [make_trip(2019, 2, 10)],
        [make_trip(2019, 2, 10), make_trip(2019, 2, 12, tip_amount=0)],
    ],
)
def test_models_score_outliers_with_little_or_no_training_data(spark, training):
    unknown_zones = {"pulocationid": None, "dolocationid": 10**12}
    trips_df = make_yellow_trips(
        spark,
        *training,
        make_trip(2020, 99, 10, **unknown_zones),
        make_trip(2020, 99, 170, **unknown_zones, tip_amount=0)
    )
    [(seconds, duration_count)] = values(
        trip_models.predict_durations(trips_df, TEST_SPLIT_START), "predicted_seconds"
    ).items()
    [(probability, probability_count)] = values(
        trip_models.predict_tips(trips_df, TEST_SPLIT_START), "tip_probability"
    ).items()
    assert duration_count == probability_count == 2
    assert 0 < seconds <= trip_models.MAX_DURATION_SECONDS
    assert 0 <= probability <= 1


@pytest.mark.parametrize(
    ("hours", "numbers"), [([], []), ([8, 8], [1, 1]), ([20, 8, 20], [1, 2, 1])]
)
def test_cluster_count_is_limited_by_distinct_profiles(spark, hours, numbers):
    pickups = [
        {"pulocationid": n, "pickup_datetime": datetime(2019, 1, 1, hour)}
        for n, hour in enumerate(hours, 1)
    ]
    zones_df = FakeSourceTables(spark).read("taxi_zone_lookup")
    clustered_df = zone_rhythms.cluster_zones(
        zone_rhythms.hourly_profiles(
            make_yellow_trips(spark, *pickups), zones_df, min_trips=1
        )
    )
    assert values(clustered_df, "locationid", "cluster_no") == multiset(
        *enumerate(numbers, 1)
    )


@pytest.mark.parametrize(
    ("size", "allowed"), [("sf0.001", 1.1), ("sf0.01", 1.1), ("sf0.1", 0.95)]
)
def test_forecast_mse_against_zone_daily_mean_baseline(spark, samples, size, allowed):
    data_dir = str(samples / size)
    zone_means = connect_duckdb(data_dir).sql("""
        SELECT pulocationid, count(*) / 334 FROM yellow_tripdata
        WHERE tpep_pickup_datetime >= '2019-01-01' AND tpep_pickup_datetime < '2019-12-01' GROUP BY ALL
    """)
    forecasts = queries.zone_demand_forecast(spark, data_dir).toPandas()
    assert len(forecasts) == 265 * 31
    assert (forecasts.forecast_trips >= 0).all()
    daily_mean = forecasts.locationid.map(dict(zone_means.fetchall())).fillna(0)
    model_mse, baseline_mse = (
        ((forecasts.actual_trips - prediction) ** 2).mean()
        for prediction in (forecasts.forecast_trips, daily_mean)
    )
    assert model_mse <= allowed * baseline_mse


def test_forecast_has_no_data_leakage_from_horizon(spark):
    zones_df = FakeSourceTables(spark).read("taxi_zone_lookup")
    history = Interval.of_month(date(2019, 1, 1))
    horizon = Interval.of_month(date(2019, 2, 1))
    spike_trips = [
        {"pickup_datetime": "2019-02-01 00:00:00", "pulocationid": zone}
        for zone in (1, 1, 2)
    ]
    baseline_df, spike_df = (
        forecast.forecast_daily_pickups(
            make_yellow_trips(spark, {}, *future_trips), zones_df, history, horizon
        )
        for future_trips in ([], spike_trips)
    )
    assert values(baseline_df.drop("actual_trips")) == values(
        spike_df.drop("actual_trips")
    )
    assert values(
        spike_df.where("actual_trips > 0"), "locationid", "actual_trips"
    ) == multiset((1, 2), (2, 1))


def test_injected_anomalies_are_flagged_with_correct_reason(spark):
    normal_trips = [make_trip(2019, 2 + i / 500, 10 + i % 5) for i in range(40)]
    anomalous_trips = {
        "fare": make_trip(2019, 2, 12, fare_amount=900),
        "distance": make_trip(2019, 2, 12, trip_distance=5000),
        "duration": make_trip(2019, 2, -30, fare_amount=13),
        "tip": make_trip(2019, 2, 12, tip_amount=400),
    }
    null_trip = dict.fromkeys(
        ("trip_distance", "fare_amount", "tip_amount", "dropoff_datetime")
    )
    scored_df = anomalies.score_trips(
        make_yellow_trips(spark, *normal_trips, *anomalous_trips.values(), null_trip)
    )
    assert scored_df.where("anomaly_score >= 0").count() == 45
    assert values(scored_df.where("is_anomaly"), "most_unusual") == multiset(
        *anomalous_trips
    )
