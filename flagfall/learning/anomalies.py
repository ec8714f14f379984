"""Anomaly scoring for trips, to detect errors that the declared data quality checks do not cover."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flagfall.functions import Sql, aliased_columns
from flagfall.functions.times import seconds_between
from flagfall.operators.joins import join_lookup
from flagfall.runtime.scratch import materialize
from flagfall.runtime.threads import run_concurrently

# Transform each measure to reduce skew. Like a logarithm, asinh compresses long tails,
# but it is also defined for zero and negative values.
MEASURES = {
    "fare": "asinh(fare_amount)",
    "distance": "asinh(trip_distance * 4)",
    "duration": "asinh(duration_seconds / 60)",
    "tip": "asinh(tip_amount / if(abs(fare_amount) < 1, 1, abs(fare_amount)))",
}
# Trips of similar distance may have identical fares, so the spread has a floor of about 15%.
MIN_SPREAD = 0.15
ANOMALY_THRESHOLD = 5


def score_trips(trips: DataFrame) -> DataFrame:
    """Add a robust z-score per measure, their maximum as ``anomaly_score``, and the highest-scoring measure's name.

    Distance is scored per service; fare, duration and tip are scored per service and distance bucket.
    Baselines use medians and quartiles, so they are robust to the outliers being detected. Missing
    values get a null score and are left to the not-null checks.
    """
    duration_expr = (
        f"{seconds_between('pickup_datetime', 'dropoff_datetime')} AS duration_seconds"
    )
    band_expr = "if(trip_distance > 0 AND trip_distance < 100, int(6 * asinh(trip_distance)), -1) AS band"
    features_df = trips.selectExpr("*", duration_expr, band_expr)
    service_stats, band_stats = run_concurrently(
        trips.sparkSession,
        [
            lambda: _quartiles(features_df, ["taxi_type"], ["distance"]),
            lambda: _quartiles(
                features_df, ["taxi_type", "band"], ["fare", "duration", "tip"]
            ),
        ],
    )
    joined_df = join_lookup(
        join_lookup(features_df, service_stats, "taxi_type"),
        band_stats,
        ["taxi_type", "band"],
    )
    scored_df = joined_df.selectExpr(
        *trips.columns,
        "duration_seconds",
        *(f"{_z_score(name)} AS {name}_score" for name in MEASURES),
    )
    when_clauses = " ".join(f"WHEN {name}_score THEN '{name}'" for name in MEASURES)
    return scored_df.selectExpr(
        "*",
        f"greatest({', '.join(f'{name}_score' for name in MEASURES)}, 0D) AS anomaly_score",
        f"CASE anomaly_score {when_clauses} END AS most_unusual",
        f"anomaly_score > {ANOMALY_THRESHOLD} AS is_anomaly",
    )


def _quartiles(
    trips: DataFrame, group_keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    quartile_exprs = {
        f"{name}_norm": f"approx_percentile({MEASURES[name]}, array(0.25, 0.5, 0.75), 1000)"
        for name in measures
    }
    return materialize(
        trips.groupBy(*group_keys).agg(*aliased_columns(**quartile_exprs))
    )


def _z_score(measure: str) -> Sql:
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    robust_stddev = (
        f"greatest(({measure}_norm[2] - {measure}_norm[0]) / 1.349, {MIN_SPREAD})"
    )
    return f"abs({MEASURES[measure]} - {measure}_norm[1]) / {robust_stddev}"
