"""Daily pickup forecasts per zone."""

from collections import Counter
from datetime import timedelta

from pyspark.sql import DataFrame

from flagfall.functions import aliased_columns
from flagfall.functions.times import Interval, day_of
from flagfall.operators.joins import join_lookup
from flagfall.runtime.scratch import materialize

WEEKDAYS = range(7)
RECENT_DAYS = 56
# Smoothing pseudocounts: the number of trips at which the observed data and the no-effect prior have equal weight.
WEEKDAY_PRIOR_TRIPS = 2000
TREND_PRIOR_TRIPS = 500


def forecast_daily_pickups(
    trips: DataFrame, zones: DataFrame, history: Interval, horizon: Interval
) -> DataFrame:
    """Return actual and forecast pickups for each zone and day of the horizon. Both intervals must span whole days.

    A forecast is the product of the zone's historical daily mean, its weekday factor and the citywide trend (the
    ratio of recent to long-run demand). Weekday factors of low-volume zones are shrunk toward the citywide factors.
    """
    date_filter = (
        f"{history.holds('pickup_datetime')} OR {horizon.holds('pickup_datetime')}"
    )
    grouped = trips.filter(date_filter).groupBy(
        *aliased_columns(
            locationid="pulocationid", pickup_date=day_of("pickup_datetime")
        )
    )
    daily_counts = materialize(
        join_lookup(grouped.count(), zones.select("locationid"), "locationid", "inner")
    )
    forecasts = _weekday_forecasts(
        daily_counts.filter(history.holds("pickup_date")), history
    )
    date_spine = f"explode(sequence(DATE '{horizon.start}', DATE '{horizon.end}' - 1)) AS pickup_date"
    return (
        zones.selectExpr("locationid", date_spine)
        .join(
            daily_counts.filter(horizon.holds("pickup_date")),
            ["locationid", "pickup_date"],
            "left",
        )
        .join(forecasts, "locationid", "left")
        .selectExpr(
            "locationid",
            "pickup_date",
            "coalesce(count, 0) AS actual_trips",
            "coalesce(by_weekday[weekday(pickup_date)], 0) AS forecast_trips",
        )
    )


def _weekday_forecasts(daily_counts: DataFrame, history: Interval) -> DataFrame:
    """Return an array of seven forecasts, Monday to Sunday, for each zone with historical data."""
    history_days = (history.end - history.start).days
    if history_days < len(WEEKDAYS):
        raise ValueError("the history must cover at least a week")
    weekday_counts = Counter(
        (history.start + timedelta(days=offset)).weekday()
        for offset in range(history_days)
    )
    recent_days = min(RECENT_DAYS, history_days)
    agg_columns = aliased_columns(
        trips="sum(count)",
        recent=f"sum(if(pickup_date >= DATE '{history.end}' - {recent_days}, count, 0))",
        weekdays=f"array({', '.join(f'sum(if(weekday(pickup_date) = {day}, count, 0))' for day in WEEKDAYS)})",
    )
    city_totals = daily_counts.agg(*agg_columns).first()
    if not city_totals.trips:
        return daily_counts.selectExpr(
            "locationid", "CAST(NULL AS array<double>) AS by_weekday"
        )
    trend = (city_totals.recent + TREND_PRIOR_TRIPS) / (
        city_totals.trips * recent_days / history_days + TREND_PRIOR_TRIPS
    )

    def build_forecast_expr(weekday: int) -> str:
        prior_trips = (
            WEEKDAY_PRIOR_TRIPS * city_totals.weekdays[weekday] / city_totals.trips
        )
        smoothed_share = (
            f"(weekdays[{weekday}] + {prior_trips}D) / (trips + {WEEKDAY_PRIOR_TRIPS})"
        )
        return f"{trend}D * trips * {smoothed_share} / {weekday_counts[weekday]}"

    zone_totals = daily_counts.groupBy("locationid").agg(*agg_columns)
    return zone_totals.selectExpr(
        "locationid",
        f"array({', '.join(map(build_forecast_expr, WEEKDAYS))}) AS by_weekday",
    )
