"""Tests for report edge cases, and for estimates and graph reports against brute-force results."""

from datetime import date

import numpy as np
import pytest

from flagfall.definitions import load_definitions
from flagfall.functions.times import Interval
from flagfall.reports import queries
from flagfall.reports import trips as reports
from flagfall.services import GREEN
from tests.support import FakeSourceTables, multiset, connect_duckdb, trips, values

JANUARY = Interval.of_month(date(2019, 1, 1))


@pytest.fixture(params=["sample", "odd_sample"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def plain_sql(folder):
    connection = connect_duckdb(folder)
    definitions = load_definitions()
    for name in ("taxi_rows", "service_rows"):
        connection.sql(f"CREATE VIEW {name} AS {definitions[name]}")
    return lambda query: connection.sql(query).fetchall()


def test_distance_reports_handle_boundary_values(spark):
    trips_df = trips(
        spark,
        "green_feed",
        *({"trip_distance": miles} for miles in (-1, 1, 3, 99, 99, 100, None)),
    )
    assert values(reports.short_trip_count(trips_df, GREEN, JANUARY)) == multiset(2)
    assert values(
        reports.longest_trips(trips_df, GREEN), "trip_rank", "trip_distance"
    ) == multiset((1, 99), (2, 99), (3, 3))
    assert values(reports.distance_bands(trips_df, GREEN, JANUARY)) == multiset(
        ("up_to_1", 2), ("1_to_3", 1), ("3_to_7", 0), ("7_to_10", 0), ("over_10", 3)
    )


def test_largest_tip_zone_is_empty_when_top_trip_has_unknown_dropoff_zone(spark):
    trips_df = trips(
        spark,
        "green_feed",
        {"tip_amount": 50, "dolocationid": 999},
        {"tip_amount": None},
        {},
    )
    zones_df = FakeSourceTables(spark).read("taxi_zone_lookup")
    assert reports.largest_tip_zone(
        trips_df, zones_df, GREEN, "Harbour", month=1
    ).isEmpty()
