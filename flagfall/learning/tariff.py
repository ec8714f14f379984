"""Estimate each service's standard tariff by least-squares regression of fare on miles and minutes."""

from datetime import date

from pyspark.sql import DataFrame

from flagfall.functions import aliased_columns
from flagfall.functions.times import seconds_between, timestamp_literal

# Below these relative tolerances, a variance or determinant is floating-point noise and the fit is not unique.
_VARIANCE_TOLERANCE = 1e-20
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(trips: DataFrame, test_start: date) -> DataFrame:
    """Fit each service's tariff on valid standard-rate trips before ``test_start`` and compute RMSE on later ones.

    The coefficients and the test error are both derived from means and covariances, so the trips are scanned once.
    """
    minutes_expr = f"{seconds_between('pickup_datetime', 'dropoff_datetime')} / 60"
    valid_df = (
        trips.filter("ratecodeid = '1'")
        .selectExpr(
            "taxi_type",
            f"pickup_datetime < {timestamp_literal(test_start)} AS training",
            "trip_distance AS miles",
            f"{minutes_expr} AS minutes",
            "fare_amount AS fare",
        )
        .filter(
            "miles > 0 AND miles < 100 AND fare > 0 AND fare <= 500 AND minutes > 0 AND minutes <= 180"
        )
    )
    moments_expr = """struct(
        count(*) AS rows, avg(miles) AS miles, avg(minutes) AS minutes, avg(fare) AS fare,
        var_pop(miles) AS var_miles, var_pop(minutes) AS var_minutes, var_pop(fare) AS var_fare,
        covar_pop(miles, minutes) AS miles_minutes,
        covar_pop(miles, fare) AS miles_fare,
        covar_pop(minutes, fare) AS minutes_fare
    )"""
    moments_df = (
        valid_df.groupBy("taxi_type", "training")
        .agg(*aliased_columns(moments=moments_expr))
        .groupBy("taxi_type")
        .agg(
            *aliased_columns(
                train="max(moments) FILTER (WHERE training)",
                test="max(moments) FILTER (WHERE NOT training)",
            )
        )
    )
    return _with_test_error(_with_coefficients(moments_df)).selectExpr(
        "taxi_type",
        "coalesce(train.rows, 0) AS train_rows",
        "coalesce(test.rows, 0) AS test_rows",
        "intercept",
        "per_mile",
        "per_minute",
        "test_rmse",
    )


def _with_coefficients(moments_df: DataFrame) -> DataFrame:
    """Solve the two normal equations by Cramer's rule."""
    determinant = "var_miles * var_minutes - miles_minutes * miles_minutes"
    has_unique_solution = f"""var_miles > {_VARIANCE_TOLERANCE} * miles * miles AND var_minutes > {_VARIANCE_TOLERANCE} * minutes * minutes
        AND {determinant} > {_COLLINEARITY_TOLERANCE} * var_miles * var_minutes"""
    return moments_df.selectExpr("*", "train.*").selectExpr(
        *moments_df.columns,
        f"if({has_unique_solution}, {determinant}, NULL) AS determinant",
        "(miles_fare * var_minutes - minutes_fare * miles_minutes) / determinant AS per_mile",
        "(minutes_fare * var_miles - miles_fare * miles_minutes) / determinant AS per_minute",
        "fare - per_mile * miles - per_minute * minutes AS intercept",
    )


def _with_test_error(fitted_df: DataFrame) -> DataFrame:
    """Add ``test_rmse``, computing the mean squared error as the residual variance plus the squared mean residual."""
    bias = "test.fare - intercept - per_mile * test.miles - per_minute * test.minutes"
    variance = """test.var_fare
        + per_mile * (per_mile * test.var_miles - 2 * test.miles_fare)
        + per_minute * (per_minute * test.var_minutes - 2 * test.minutes_fare)
        + 2 * per_mile * per_minute * test.miles_minutes"""
    return fitted_df.selectExpr(
        "*", f"sqrt(abs({variance}) + pow({bias}, 2)) AS test_rmse"
    )
