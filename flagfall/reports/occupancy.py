"""Concurrent trip counts, computed with a sweep line over trip start and end events.

Trips are split at hour boundaries, so each hour's running total starts from zero and is computed independently. Events
are pre-aggregated per second before the shuffle, which caps each hour at 3,600 rows regardless of trip volume.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from flagfall.functions import aliased_columns
from flagfall.functions.times import seconds_between, timestamp_literal

MAX_TRIP_DURATION = timedelta(hours=3)

_SECONDS_PER_HOUR = 3600
_TIME_ORIGIN = timestamp_literal(date.min)


def hourly_occupancy(
    trips: DataFrame, max_duration: timedelta = MAX_TRIP_DURATION
) -> DataFrame:
    """Return active trips, occupied seconds, peak concurrency and first peak time per service and wall-clock hour.

    A trip covers the half-open interval [pickup, dropoff) in whole seconds. Trips with a null timestamp, a
    non-positive duration or a duration above ``max_duration`` are treated as invalid and excluded.
    """
    deltas_by_second = _build_occupancy_deltas(trips, max_duration).groupBy(
        "service_type", "hour_no", "second_no"
    )
    running_totals = deltas_by_second.agg(
        *aliased_columns(entering="count_if(step > 0)", step="sum(step)")
    ).selectExpr(
        "*",
        "sum(step) OVER (PARTITION BY service_type, hour_no ORDER BY second_no) AS under_way",
    )
    hourly_stats = running_totals.groupBy("service_type", "hour_no").agg(
        *aliased_columns(
            trip_count="sum(entering)",
            occupied_seconds=f"sum(step * ({_SECONDS_PER_HOUR} - second_no))",
            peak_trips="max(under_way)",
            peak_second=f"max_by(second_no, under_way * {_SECONDS_PER_HOUR} - second_no)",
        )
    )
    return hourly_stats.selectExpr(
        "service_type",
        f"{_TIME_ORIGIN} + make_dt_interval(0, int(hour_no)) AS hour_start",
        "trip_count",
        "occupied_seconds",
        "peak_trips",
        f"{_TIME_ORIGIN} + make_dt_interval(0, int(hour_no), 0, int(peak_second)) AS peak_at",
    )


def _build_occupancy_deltas(trips: DataFrame, max_duration: timedelta) -> DataFrame:
    """Emit +1 when a trip starts in or carries over into an hour, and -1 if it ends before the end of that hour."""
    intervals = trips.selectExpr(
        "service_type",
        f"{seconds_between(_TIME_ORIGIN, 'pickup_datetime')} AS pickup",
        f"{seconds_between(_TIME_ORIGIN, 'dropoff_datetime')} AS dropoff",
    ).filter(f"dropoff - pickup BETWEEN 1 AND {int(max_duration.total_seconds())}")
    trip_hours = intervals.selectExpr(
        "*",
        f"explode(sequence(pickup DIV {_SECONDS_PER_HOUR}, (dropoff - 1) DIV {_SECONDS_PER_HOUR})) AS hour_no",
    )
    start_event = f"greatest(pickup - hour_no * {_SECONDS_PER_HOUR}, 0), 1"
    end_event = f"dropoff - hour_no * {_SECONDS_PER_HOUR}, -1"
    deltas = trip_hours.selectExpr(
        "service_type",
        "hour_no",
        f"stack(2, {start_event}, {end_event}) AS (second_no, step)",
    )
    return deltas.filter(f"second_no < {_SECONDS_PER_HOUR}")
