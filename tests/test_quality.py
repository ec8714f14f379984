"""Tests for data quality checks on valid and invalid rows, and for audit edge cases."""

from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest

from flagfall.quality import checks, identity_audits, value_audits
from flagfall.quality.freshness import check_freshness
from flagfall.runtime.scratch import materialize
from flagfall.services import YELLOW
from flagfall.sources.dataset import read_raw_trips
from tests.support import (
    FakeSourceTables,
    multiset,
    make_df,
    get_physical_plan,
    trips,
    values,
)

SUITE = [
    *checks.not_null("id"),
    checks.unique("id"),
    checks.unique_combination("id", "kind"),
    checks.accepted_values("kind", ["a", "it's"]),
    checks.positive("size"),
    checks.non_negative("size"),
    checks.RelationshipCheck("id", "parents", "key"),
    checks.row_count_positive(),
    checks.QueryCheck("balanced", "SELECT sum(size) FROM {model}", expected=3),
]


def make_tables(spark, *rows):
    dfs_by_name = {
        "items": make_df(spark, "id int, kind string, size int", *rows),
        "parents": make_df(spark, "key int", (1,), (2,), (None,)),
    }
    return SimpleNamespace(read=dfs_by_name.get)


def failures(tables, suite=SUITE):
    results = checks.run_checks(tables, {"items": suite}).collect()
    assert len(results) == len(suite)
    assert all(
        (result.status == "pass") == (result.failures == 0) for result in results
    )
    return {result.check_name: result.failures for result in results if result.failures}


def test_valid_rows_pass_all_checks(spark):
    assert failures(make_tables(spark, (1, "a", 1), (2, "it's", 2))) == {}


def test_invalid_rows_fail_checks_and_nulls_fail_only_not_null(spark):
    tables = make_tables(
        spark, (9, "A", 0), (9, "a", -1), (9, "a ", 5), *[(None, None, None)] * 2
    )
    assert failures(tables) == {
        "not_null": 2,
        "unique": 1,
        "unique_combination": 1,
        "accepted_values": 2,
        "positive": 2,
        "non_negative": 1,
        "relationships": 3,
        "balanced": 1,
    }
    assert values(
        checks.positive("size").violations(tables.read("items"), tables), "size"
    ) == multiset(0, -1)


def test_empty_table_fails_only_query_checks(spark):
    assert failures(make_tables(spark)) == {"row_count_positive": 1, "balanced": 1}


def test_row_checks_and_relationships_to_small_parents_share_one_scan(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sources = make_tables(spark, (1, "a", 1))
    tables = SimpleNamespace(
        read={
            "items": materialize(sources.read("items")),
            "parents": sources.read("parents"),
        }.get
    )
    suite = [
        *checks.not_null("id"),
        *(checks.RelationshipCheck(name, "parents", "key") for name in ("id", "size")),
    ]
    plan = get_physical_plan(checks.run_checks(tables, {"items": suite}))
    assert plan.count("FileScan") == 1
    assert "hashpartitioning" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("parents_are_large", [False, True])
def test_relationship_checks_count_rows_once_with_null_duplicate_or_missing_keys(
    spark, request, parents_are_large
):
    if parents_are_large:
        request.getfixturevalue("no_broadcasts")
    dfs_by_name = {
        "items": make_df(
            spark,
            "id int, _orphan int",
            (1, None),
            (1, 9),
            (9, 7),
            (9, 1),
            (None, None),
        ),
        "parents": make_df(spark, "id string", ("1",), ("1",), ("01",), (None,)),
        "nobody": make_df(spark, "id int"),
    }
    suite = [
        checks.RelationshipCheck("id", "parents", "id", "repeated"),
        checks.RelationshipCheck("id", "nobody", "id", "absent"),
        checks.RelationshipCheck("_orphan", "items", "id", "own"),
        *checks.not_null("_orphan"),
    ]
    tables = SimpleNamespace(read=dfs_by_name.get)
    assert failures(tables, suite) == {
        "repeated": 2,
        "absent": 4,
        "own": 1,
        "not_null": 2,
    }
    assert (
        "Broadcast" in get_physical_plan(checks.run_checks(tables, {"items": suite}))
    ) != parents_are_large


@pytest.mark.parametrize("answers", [0, 2])
def test_query_check_requires_exactly_one_result_row(spark, answers):
    check = checks.QueryCheck("single", "SELECT id FROM {model}", expected=1)
    assert failures(make_tables(spark, *[(1, "a", 1)] * answers), [check]) == {
        "single": 1
    }


@pytest.mark.parametrize(
    ("age", "status"),
    [
        (-5, "pass"),
        (86_400, "pass"),
        (86_401, "warn"),
        (172_800, "warn"),
        (172_801, "error"),
    ],
)
def test_freshness_uses_wall_clock_age_across_dst_transition(spark, age, status):
    now = datetime(2020, 3, 8, 12)
    latest = now - timedelta(seconds=age)
    df = make_df(
        spark, "at timestamp_ntz", (latest,), ("2009-01-01 00:00:00",), (None,)
    )
    assert values(check_freshness(df, "at", now)) == multiset((latest, age, status))


def test_freshness_reports_error_for_empty_source(spark):
    assert values(
        check_freshness(make_df(spark, "at timestamp_ntz"), "at", datetime(2020, 1, 1))
    ) == multiset((None, None, "error"))


def test_profile_distinguishes_similar_values_and_handles_empty_table(spark):
    schema = "id bigint, size double, name string"
    df = make_df(
        spark, schema, (2**60, 0.0, "a"), (2**60 + 1, -0.0, "A"), (None, None, "")
    )
    columns = ("column_name", "row_count", "null_count", "distinct_count")
    profile_df = value_audits.profile_columns(df)
    empty_profile_df = value_audits.profile_columns(make_df(spark, schema))
    assert values(profile_df, *columns) == multiset(
        ("id", 3, 1, 2), ("size", 3, 1, 1), ("name", 3, 0, 3)
    )
    assert values(empty_profile_df, *columns) == multiset(
        *((name, 0, 0, 0) for name in df.columns)
    )


def test_duplicate_clusters_include_transitive_matches(spark):
    vendor_fares = [
        (4, 10),
        (2, 10),
        (2, None),
        (5, None),
        (5, 30),
        (1, 30),
        (6, 40),
        (7, 50),
        (7, 50),
        (None, 10),
    ]
    tables = FakeSourceTables(
        spark,
        yellow_tripdata=[
            {"vendorid": vendor, "fare_amount": fare} for vendor, fare in vendor_fares
        ],
    )
    clusters_df = identity_audits.find_duplicate_clusters(
        read_raw_trips(tables, [YELLOW], *identity_audits.CLUSTER_INPUT_COLUMNS)
    )
    assert values(clusters_df, "least_vendor", "row_count", "vendor_count") == multiset(
        (1, 6, 4), (7, 2, 1)
    )


def test_trip_is_compared_with_previous_extraction_containing_it(spark):
    tips_by_day = {
        1: [1, None],
        2: [None, 1, 1],
        4: [1],
        5: [1, None],
        6: [1, 2],
        7: [2, 1],
    }
    overrides = [
        {
            "extracted_at": f"2023-01-0{day} 05:00:00",
            "tip_amount": tip,
            "fare_amount": None,
        }
        for day, tips in tips_by_day.items()
        for tip in tips
    ]
    result_df = identity_audits.count_changes_by_extraction(
        trips(spark, "trip_extracts", *overrides)
    )
    assert values(
        result_df, "day(extracted_at)", "new_trips", "unchanged_trips", "changed_trips"
    ) == multiset(
        (1, 1, 0, 0),
        (2, 0, 1, 0),
        (4, 0, 0, 1),
        (5, 0, 0, 1),
        (6, 0, 0, 1),
        (7, 0, 1, 0),
    )
