"""Tests for reports and audits on small datasets with hand-calculated expected results.

The default trip runs on 2019-01-10 from 10:00 to 10:20, from zone 1 (Harbour, North) to zone 2 (Market, South). It
is paid by card, with a fare of 10, a tip of 2 and a total of 12. Zone 3 is in the zone lookup but has no name.
"""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from flagfall.catalogue import QUERIES
from flagfall.schemas import SOURCE_TABLES
from tests.support import FakeSourceTables, multiset, values

JANUARY = date(2019, 1, 1)
FEBRUARY = date(2019, 2, 1)
JUNE = date(2019, 6, 1)
UNDATED = {"pickup_datetime": None}
NEXT_FILE = {"file_month": FEBRUARY}


@pytest.fixture(scope="module")
def tables_without_trips(spark):
    return {
        name: FakeSourceTables(spark).read(name).toArrow() for name in SOURCE_TABLES
    }


@pytest.fixture
def answer(spark, tmp_path, tables_without_trips):
    """Return a function that runs a query on the given trips and collects all or selected result columns."""

    def run_query(query_name, *columns, options=(), **overrides):
        for table, default_data in tables_without_trips.items():
            data = (
                FakeSourceTables(spark, **overrides).read(table).toArrow()
                if table in overrides
                else default_data
            )
            pq.write_table(data, tmp_path / f"{table}.parquet")
        return values(QUERIES[query_name](spark, str(tmp_path), *options), *columns)

    return run_query


def make_distinct_trips(*overrides):
    """Assign each trip a unique vendor ID so that deduplication retains all of them."""
    return [
        {"vendorid": vendor_id} | override
        for vendor_id, override in enumerate(overrides, 1)
    ]


def test_orphan_zone_trips_are_listed_once_per_unmatched_zone_role(answer):
    orphan = {"pulocationid": 998, "dolocationid": 999}
    valid = {"pulocationid": None, "dolocationid": 3}
    dropped_duplicate = {"dolocationid": 997, "dropoff_datetime": "2019-01-10 11:00:00"}
    trips = [
        orphan,
        orphan,
        valid,
        {},
        dropped_duplicate,
        {"vendorid": None, "pulocationid": 996},
    ]
    assert answer(
        "orphan_zone_trips",
        "zone_role",
        "location_id",
        "total_amount",
        yellow_tripdata=trips,
    ) == multiset(("pickup", 998, 12), ("dropoff", 999, 12))


def test_borough_flows_group_unknown_boroughs_and_keep_negative_durations(answer):
    negative_duration = {"dropoff_datetime": "2019-01-10 09:50:00"}
    nulls = {"total_amount": None, "dropoff_datetime": None}
    trips = make_distinct_trips(
        {},
        negative_duration,
        nulls | {"dolocationid": 3},
        nulls | {"dolocationid": 999},
    )
    return_trips = [{"pulocationid": 2, "dolocationid": 1}]
    assert answer(
        "borough_flows", yellow_tripdata=trips, green_tripdata=return_trips
    ) == multiset(
        ("Yellow", "North", "South", 2, 24, 5, 0.5),
        ("Yellow", "North", "Unknown", 2, None, None, 0.5),
        ("Green", "South", "North", 1, 12, 20, 1),
    )


def test_payment_mix_groups_unknown_codes_and_has_null_tip_rate_when_fares_sum_to_zero(
    answer,
):
    trips = make_distinct_trips(
        {},
        {"tip_amount": None},
        {"payment_type": None},
        {"payment_type": 9, "fare_amount": -10},
        UNDATED,
    )
    assert answer("payment_mix_by_month", green_tripdata=trips) == multiset(
        ("Green", JANUARY, "Card", 2, 0.5, 24, 0.1),
        ("Green", JANUARY, "Unknown", 2, 0.5, 24, None),
        ("Green", None, "Card", 1, 1, 12, 0.2),
    )


def test_top_zones_break_ties_by_name(answer):
    in_february = {"pickup_datetime": "2019-02-01 00:00:00"}
    trips = make_distinct_trips(
        {"pulocationid": 2}, {}, {"pulocationid": None, "total_amount": 24}, UNDATED
    )
    trips += [
        in_february | {"total_amount": 0},
        in_february | {"pulocationid": 2, "total_amount": None},
    ]
    assert answer("top_zones_per_month", yellow_tripdata=trips) == multiset(
        ("Yellow", JANUARY, 1, "Unknown Zone", 24, 0.5),
        ("Yellow", JANUARY, 2, "Harbour", 12, 0.25),
        ("Yellow", JANUARY, 3, "Market", 12, 0.25),
        ("Yellow", FEBRUARY, 1, "Harbour", 0, None),
    )


def test_revenue_growth_requires_positive_revenue_in_same_month_of_prior_year(answer):
    totals = {"2017-01": -4, "2018-01": 8, "2019-01": 12, "2019-02": 5, "2020-01": None}
    trips = [
        {"pickup_datetime": f"{month}-10 10:00:00", "total_amount": total}
        for month, total in totals.items()
    ]
    columns = (
        "left(string(revenue_month), 7)",
        "prior_revenue",
        "prior_trips",
        "revenue_growth",
    )
    assert answer(
        "revenue_year_over_year", *columns, yellow_tripdata=[*trips, UNDATED]
    ) == multiset(
        ("2017-01", None, None, None),
        ("2018-01", -4, 1, None),
        ("2019-01", 8, 1, 0.5),
        ("2019-02", None, None, None),
        ("2020-01", 12, 1, None),
    )


def test_service_shares_count_duplicates_and_exclude_null_vendor_or_base(answer):
    fhv_trips = [
        {},
        {},
        {"dispatching_base_num": None},
        UNDATED | {"pulocationid": None},
    ]
    taxi_tables = {"yellow_tripdata": [{}, {"vendorid": None}], "green_tripdata": [{}]}
    assert answer(
        "service_share_by_zone", fhv_tripdata=fhv_trips, **taxi_tables
    ) == multiset((1, JANUARY, "Harbour", 1, 1, 2, 0.5), (None, None, None, 0, 0, 1, 1))


def test_base_normalization_trims_whitespace_and_uppercases_ascii_only(answer):
    next_day = {
        "dispatching_base_num": " b1 ",
        "pickup_datetime": "2019-01-11 00:00:00",
        "pulocationid": None,
    }
    trips = [
        {},
        {"sr_flag": 1},
        next_day,
        *({"dispatching_base_num": base} | UNDATED for base in ("bé", " ", None)),
    ]
    assert answer("fhv_base_activity", fhv_tripdata=trips) == multiset(
        ("B1", JANUARY, 3, 1, 1, 2, 1), ("Bé", None, 1, 0, 0, 0, 1)
    )


def test_watermark_uses_earlier_files_from_either_service(answer):
    pickup_times = (
        "2019-01-10 10:00:00",
        "2019-01-31 23:59:59",
        "2019-02-01 00:00:00",
        "2019-03-01 00:00:00",
        None,
    )
    february_file_rows = [NEXT_FILE | {"pickup_datetime": ts} for ts in pickup_times]
    january_file_rows = [
        {},
        {"vendorid": None, "pickup_datetime": "2077-01-01 00:00:00"},
    ]
    assert answer(
        "late_rows_by_file",
        green_tripdata=january_file_rows,
        yellow_tripdata=february_file_rows,
    ) == multiset(
        ("Green", JANUARY, 1, 0, 1, 0, 0, None, 0),
        ("Yellow", FEBRUARY, 5, 2, 1, 1, 1, datetime(2019, 1, 10, 10), 1),
    )


def test_load_reconciliation_accounts_for_every_raw_row(answer):
    trips = [
        {},
        {},
        {"total_amount": -12},
        {"vendorid": None, "total_amount": 5},
        UNDATED | {"vendorid": None},
    ]
    assert answer("load_reconciliation", yellow_tripdata=trips) == multiset(
        ("Yellow", JANUARY, 4, 1, 2, 1, 17, 12), ("Yellow", None, 1, 1, 0, 0, 12, None)
    )


def test_duplicate_keys_are_null_safe_and_version_count_ignores_source_file(answer):
    null_location = {"pulocationid": None, "dropoff_datetime": None}
    trips = [
        {},
        NEXT_FILE,
        {"dropoff_datetime": "2019-01-10 10:30:00"},
        null_location,
        null_location,
        {"vendorid": 2},
    ]
    columns = (
        "pickup_location_id",
        "row_count",
        "version_count",
        "file_count",
        "minute(last_dropoff)",
    )
    assert answer(
        "repeated_trip_keys",
        *columns,
        green_tripdata=[*trips, *[{"vendorid": None}] * 2],
    ) == multiset((1, 3, 2, 2, 30), (None, 2, 1, 1, None))


def test_fingerprint_collisions_flag_ambiguous_concatenation_but_not_duplicates(answer):
    first = {"pulocationid": 1, "dolocationid": 23}
    second = {"pulocationid": 12, "dolocationid": 3}
    trips = [
        first,
        first,
        second | NEXT_FILE,
        {"pulocationid": None, "dolocationid": 123},
        {},
        {"tip_amount": 9},
    ]
    columns = ("taxi_type", "variant_count", "row_count", "file_count")
    collisions = answer(
        "fingerprint_collisions",
        *columns,
        yellow_tripdata=trips,
        green_tripdata=[first],
    )
    assert collisions == multiset(("yellow", 3, 4, 2))


def test_identity_comparison_counts_distinct_trips_per_key_definition(answer):
    trips = [
        {},
        {"tip_amount": 9},
        {"vendorid": None},
        {"trip_distance": 7},
        {"fare_amount": None},
        {"fare_amount": 3},
    ]
    assert answer(
        "trip_identity_comparison", green_tripdata=[*trips, UNDATED, UNDATED]
    ) == multiset(("green", JANUARY, 6, 5, 2, 3), ("green", None, 2, 1, 1, 1))


def test_code_validation_uses_exact_string_match_and_allows_nulls(answer):
    lowercase_flag = {"store_and_fwd_flag": "n"}
    fhv_trips = [{}, {"sr_flag": 2}]
    trips = [
        lowercase_flag,
        lowercase_flag | NEXT_FILE,
        {"ratecodeid": ""},
        {"vendorid": None},
    ]
    assert answer(
        "unaccepted_codes",
        green_tripdata=trips,
        yellow_tripdata=[{}],
        fhv_tripdata=fhv_trips,
    ) == multiset(
        ("green_tripdata", "store_and_fwd_flag", "n", 2, JANUARY, FEBRUARY),
        ("green_tripdata", "ratecodeid", "", 1, JANUARY, JANUARY),
        ("fhv_tripdata", "sr_flag", "2", 1, JANUARY, JANUARY),
    )


def test_amount_checks_round_before_comparing_totals(answer):
    valid_trips = [
        {"passenger_count": None, "trip_distance": 0},
        {"total_amount": None},
        {"total_amount": 12.0004},
    ]
    invalid_trips = [
        {"passenger_count": 0},
        {"total_amount": 12.0005},
        {"fare_amount": -10},
    ]
    trips = [*valid_trips, *invalid_trips, {"ehail_fee": 1, "total_amount": 13}]
    assert answer(
        "amount_checks",
        "check_name",
        "row_count",
        "failures",
        "status",
        green_tripdata=trips,
    ) == multiset(
        ("passengers_positive", 7, 1, "fail"),
        ("distance_non_negative", 7, 0, "pass"),
        ("fare_non_negative", 7, 1, "fail"),
        ("total_adds_up", 7, 2, "fail"),
    )


def test_clean_trip_is_listed_once_per_failed_check(answer):
    versions = [
        {"trip_distance": -5},
        {"trip_distance": None, "extracted_at": "2019-04-01 05:00:00"},
    ]
    trips = [
        *versions,
        {"fare_amount": None, "trip_distance": -1},
        {"fare_amount": None, "dolocationid": None},
    ]
    assert answer(
        "clean_trip_failures",
        "check_name",
        "column_name",
        "trip_distance",
        trip_extracts=trips,
    ) == multiset(
        ("not_null", "fare_amount", -1), ("non_negative", "trip_distance", -1)
    )


def test_reversal_requires_exactly_negated_amount_and_matching_timestamps(answer):
    later_dropoff = {"total_amount": -12, "dropoff_datetime": "2019-01-10 10:21:00"}
    refunds = make_distinct_trips(
        {"total_amount": -12},
        {"total_amount": -5},
        later_dropoff,
        {"total_amount": -12},
    )
    trips = [
        *make_distinct_trips({}, {}, {}),
        *refunds,
        UNDATED | {"total_amount": None},
    ]
    assert answer("reversed_revenue", yellow_tripdata=trips) == multiset(
        ("Yellow", JANUARY, 4, 1, 24, 12), ("Yellow", None, 1, 0, None, 0)
    )


def test_delivery_gaps_flag_low_volume_relative_to_neighbours_and_missing_due_month(
    answer,
):
    def make_file_rows(row_counts):
        return [
            {"file_month": date(2019, month, 1)}
            for month, count in row_counts.items()
            for _ in range(count)
        ]

    truncated = make_file_rows({1: 6, 2: 6, 3: 1, 4: 1, 6: 6})
    oversized = make_file_rows({1: 8, 2: 2, 3: 2, 4: 2})
    columns = (
        "left(source_table, 1)",
        "month(file_month)",
        "months_missing",
        "is_thin",
    )
    gaps = answer(
        "delivery_gaps",
        *columns,
        options=[JUNE],
        yellow_tripdata=truncated,
        fhv_tripdata=oversized,
    )
    assert gaps.total() == 10
    flagged = {row for row in gaps if any(row[2:])}
    assert flagged == {
        ("y", 3, 0, True),
        ("y", 4, 0, True),
        ("y", 6, 1, False),
        ("f", 6, 1, True),
    }
