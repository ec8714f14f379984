"""Queries that train and apply models on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.times import Interval
from flagfall.learning import anomalies, forecast, tariff, trip_models, zone_rhythms
from flagfall.services import ALL_SERVICES, TAXI_SERVICES, YELLOW
from flagfall.sources.dataset import Dataset, read_raw_trips

TEST_FROM = date(2020, 1, 1)


def evaluate_fare_model(
    spark: SparkSession, data_dir: str, test_start: date = TEST_FROM
) -> DataFrame:
    """Fit each service's standard tariff and report its RMSE on the test set."""
    columns = (
        "taxi_type",
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance",
        "fare_amount",
    )
    trips = read_raw_trips(
        Dataset(spark, data_dir),
        TAXI_SERVICES,
        *columns,
        "string(ratecodeid) AS ratecodeid"
    )
    return tariff.fit_tariffs(trips, test_start)


def evaluate_trip_duration_model(
    spark: SparkSession, data_dir: str, test_start: date = TEST_FROM
) -> DataFrame:
    """Compare predicted and actual durations of yellow trips in the test set, to reveal meter clock errors."""
    trips = read_raw_trips(
        Dataset(spark, data_dir),
        [YELLOW],
        *trip_models.INPUT_COLUMNS,
        "dropoff_datetime"
    )
    return trip_models.predict_durations(trips, test_start)


def tip_likelihood_model(
    spark: SparkSession, data_dir: str, test_start: date = TEST_FROM
) -> DataFrame:
    """Predict the tip probability for each card-paid yellow trip in the test set."""
    trips = read_raw_trips(
        Dataset(spark, data_dir),
        [YELLOW],
        *trip_models.INPUT_COLUMNS,
        "payment_type",
        "tip_amount"
    )
    return trip_models.predict_tips(trips, test_start)


def zone_demand_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster zones by their hourly pickup profiles."""
    dataset = Dataset(spark, data_dir)
    pickups = read_raw_trips(dataset, ALL_SERVICES, "pulocationid", "pickup_datetime")
    profiles = zone_rhythms.hourly_profiles(pickups, dataset.read("taxi_zone_lookup"))
    return zone_rhythms.cluster_zones(profiles, num_clusters)


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    history_start: date = date(2019, 1, 1),
    month: date = date(2019, 12, 1),
) -> DataFrame:
    """Forecast a month of daily yellow pickups per zone from earlier months, and include the actual counts."""
    dataset = Dataset(spark, data_dir)
    horizon = Interval.of_month(month)
    pickups = read_raw_trips(dataset, [YELLOW], "pulocationid", "pickup_datetime")
    history = Interval(history_start, horizon.start)
    return forecast.forecast_daily_pickups(
        pickups, dataset.read("taxi_zone_lookup"), history, horizon
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each taxi trip for anomalies in fare, distance, duration and tip."""
    id_columns = (
        "taxi_type",
        "vendorid",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
    )
    measure_columns = ("trip_distance", "fare_amount", "tip_amount")
    return anomalies.score_trips(
        read_raw_trips(
            Dataset(spark, data_dir), TAXI_SERVICES, *id_columns, *measure_columns
        )
    )
