"""Tests for hourly occupancy (concurrent trips) against hand-calculated results."""

from flagfall.reports.occupancy import hourly_occupancy
from tests.support import multiset, make_df, values

TRIPS_SCHEMA = (
    "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
)
METRIC_EXPRS = (
    "hour(hour_start)",
    "trip_count",
    "occupied_seconds",
    "peak_trips",
    "right(string(peak_at), 8)",
)


def compute_occupancy(spark, *intervals):
    """Compute occupancy for trip intervals on a day when DST skips 02:00-03:00 in the session time zone."""
    rows = [
        ("Green", *(time and f"2019-03-10 {time}" for time in interval))
        for interval in intervals
    ]
    return values(hourly_occupancy(make_df(spark, TRIPS_SCHEMA, *rows)), *METRIC_EXPRS)


def test_trip_is_counted_in_every_overlapping_hour(spark):
    assert compute_occupancy(
        spark, ("01:00:00", "04:00:00"), ("01:59:59", "02:00:10")
    ) == multiset(
        (1, 2, 3601, 2, "01:59:59"),
        (2, 2, 3610, 2, "02:00:00"),
        (3, 1, 3600, 1, "03:00:00"),
    )


def test_back_to_back_trips_do_not_overlap(spark):
    intervals = (
        ("09:10:00", "09:20:00"),
        ("09:20:00", "09:30:00"),
        ("09:40:00", "09:41:00"),
    )
    assert compute_occupancy(spark, *intervals) == multiset((9, 3, 1260, 1, "09:10:00"))


def test_trips_with_invalid_timestamps_are_excluded(spark):
    dropoffs = (None, "08:59:59", "09:00:00", "12:00:01")
    assert not compute_occupancy(
        spark, (None, "09:00:00"), *(("09:00:00", dropoff) for dropoff in dropoffs)
    )
