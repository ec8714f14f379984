"""Predict trip duration and tip probability from pickup time, pickup zone and distance.

Training trips are pre-aggregated by zone, hour and distance band, so the solvers see a bounded number of
weighted rows and the trips are scanned once. Categorical features are hashed into a fixed-size vector:
no vocabulary is needed, and a null or unseen zone is treated as an average zone.
"""

from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flagfall.functions import aliased_columns
from flagfall.functions.times import seconds_between, timestamp_literal
from flagfall.runtime.scratch import materialize

INPUT_COLUMNS = ("pickup_datetime", "pulocationid", "dolocationid", "trip_distance")
MAX_DURATION_SECONDS = 10_800

# Fallback values used when the training set is empty.
DEFAULT_SECONDS_PER_MILE = 300
DEFAULT_TIP_PROBABILITY = 0.5

_CATEGORICAL_FEATURES = {
    "pickup_zone": "string(pulocationid)",
    "hour": "string(hour(pickup_datetime))",
    "weekend": "weekday(pickup_datetime) >= 5",
}


def predict_durations(trips: DataFrame, split_date: date) -> DataFrame:
    """Train on valid trips before ``split_date`` and add ``predicted_seconds`` to those on or after it.

    The model is a ridge regression of log seconds on log miles, hour and pickup zone. The log transform makes
    it estimate the typical duration, which is robust to outliers from bad timestamps.
    """
    duration_expr = seconds_between("pickup_datetime", "dropoff_datetime")
    valid_df = trips.selectExpr(
        *INPUT_COLUMNS, f"{duration_expr} AS actual_seconds"
    ).filter(
        f"trip_distance > 0 AND trip_distance < 100 AND actual_seconds BETWEEN 1 AND {MAX_DURATION_SECONDS}"
    )
    distance_features = {
        "log_miles": "ln(trip_distance + 0.1)",
        "log_miles_squared": "log_miles * log_miles",
    }
    train_df, test_df = _train_test_split(
        valid_df.select(
            "*", *aliased_columns(**distance_features, **_CATEGORICAL_FEATURES)
        ),
        split_date,
    )
    mean_exprs = {name: f"avg({name})" for name in distance_features}
    grouped = train_df.groupBy(
        *_CATEGORICAL_FEATURES, *aliased_columns(distance_band="floor(2 * log_miles)")
    )
    weighted_df = materialize(
        grouped.agg(
            *aliased_columns(
                **mean_exprs, label="avg(ln(actual_seconds))", weight="count(*)"
            )
        )
    )
    if total_weight := _total_weight(weighted_df):
        ridge = LinearRegression(
            solver="normal",
            weightCol="weight",
            standardization=False,
            regParam=10 / total_weight,
        )
        scored_df = _fit(
            ridge, weighted_df, [*distance_features, *_CATEGORICAL_FEATURES], slots=1024
        ).transform(test_df)
    else:
        scored_df = test_df.withColumn(
            "prediction", expr(f"ln({DEFAULT_SECONDS_PER_MILE} * trip_distance)")
        )
    prediction_expr = f"least(greatest(exp(prediction), 1), {MAX_DURATION_SECONDS})"
    return scored_df.selectExpr(
        *valid_df.columns, f"{prediction_expr} AS predicted_seconds"
    )


def predict_tips(trips: DataFrame, split_date: date) -> DataFrame:
    """Train on card-paid trips before ``split_date`` and add ``tip_probability`` to those on or after it.

    Other payment types are excluded because cash tips are not recorded. The model is a logistic regression whose
    regularization shrinks zones with few trips toward the citywide average.
    """
    valid_df = trips.filter(
        "payment_type = 1 AND tip_amount IS NOT NULL AND pickup_datetime IS NOT NULL"
    )
    valid_df = valid_df.selectExpr(*INPUT_COLUMNS, "tip_amount > 0 AS tipped")
    clipped_miles = "least(greatest(trip_distance, 0), 50)"
    features = {
        "distance_band": f"string(int(3 * ln(1 + {clipped_miles})))",
        **_CATEGORICAL_FEATURES,
    }
    train_df, test_df = _train_test_split(
        valid_df.select("*", *aliased_columns(**features)), split_date
    )
    weighted_df = materialize(
        train_df.groupBy(*features, *aliased_columns(label="double(tipped)")).agg(
            *aliased_columns(weight="count(*)")
        )
    )
    if not (total_weight := _total_weight(weighted_df)):
        return test_df.selectExpr(
            *valid_df.columns, f"{DEFAULT_TIP_PROBABILITY}D AS tip_probability"
        )
    logistic = LogisticRegression(
        family="binomial",
        weightCol="weight",
        standardization=False,
        regParam=1 / total_weight,
        tol=1e-4,
    )
    scored_df = _fit(logistic, weighted_df, list(features), slots=16_384).transform(
        test_df
    )
    return scored_df.select(
        *valid_df.columns, vector_to_array("probability")[1].alias("tip_probability")
    )


def _train_test_split(
    trips: DataFrame, split_date: date
) -> tuple[DataFrame, DataFrame]:
    train_filter = f"pickup_datetime < {timestamp_literal(split_date)}"
    return trips.filter(train_filter), trips.filter(f"NOT {train_filter}")


def _total_weight(weighted_df: DataFrame) -> int | None:
    return weighted_df.selectExpr("sum(weight)").first()[0]


def _fit(
    estimator: Estimator, weighted_df: DataFrame, feature_cols: list[str], slots: int
) -> PipelineModel:
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=slots
    )
    return Pipeline(stages=[hasher, estimator]).fit(weighted_df)
