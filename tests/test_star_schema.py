"""Tests for the star schema's business rules on small trip datasets."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import explode, lit

from flagfall.plans import fact_updates, raw_load, revenue_refresh, star_build
from flagfall.plans.staging import STG_GREEN
from flagfall.plans.star_models import (
    FACT_COLUMNS,
    build_fact_trips,
    monthly_zone_revenue,
    build_trips_unioned,
)
from flagfall.services import ALL_SERVICES, YELLOW
from flagfall.tables.table import Table
from tests.support import (
    FakeSourceTables,
    multiset,
    make_csv_line,
    write_csv_delivery,
    trips,
    values,
    write_csv,
    write_lookups,
)


def make_yellow_fact(spark, *overrides):
    return build_fact_trips(FakeSourceTables(spark, yellow_tripdata=overrides))


def make_trips_at(*pickup_times):
    return [{"pickup_datetime": pickup_time} for pickup_time in pickup_times]


def test_deduplication_prefers_earliest_dropoff_then_charge_over_reversal(spark):
    fact_df = make_yellow_fact(
        spark,
        {"dropoff_datetime": None, "total_amount": 99},
        {"dropoff_datetime": "2019-01-10 10:09:00", "total_amount": 99},
        {"dropoff_datetime": "2019-01-10 10:05:00", "total_amount": -12},
        {"dropoff_datetime": "2019-01-10 10:05:00", "total_amount": 12},
    )
    assert values(fact_df, "trip_duration_minutes", "total_amount") == multiset((5, 12))


def test_trips_with_unknown_payment_types_and_zones_are_retained(spark):
    fact_df = make_yellow_fact(
        spark,
        {"pulocationid": 999, "payment_type": 7},
        {"pulocationid": 3, "payment_type": None},
        {"vendorid": None},
    )
    actual = values(fact_df, "pickup_zone", "payment_type", "payment_type_description")
    assert actual == multiset((None, 7, "Unknown"), (None, 0, "Unknown"))
    assert values(
        monthly_zone_revenue(fact_df), "pickup_zone", "total_monthly_trips"
    ) == multiset(("Unknown Zone", 2))


def test_missing_ehail_fees_sum_to_null_for_green_and_zero_for_yellow(spark):
    revenue_df = monthly_zone_revenue(
        build_fact_trips(
            FakeSourceTables(spark, yellow_tripdata=[{}], green_tripdata=[{}])
        )
    )
    assert values(revenue_df, "service_type", "revenue_monthly_ehail_fee") == multiset(
        ("Green", None), ("Yellow", 0)
    )


def test_incremental_runs_load_only_pickups_after_watermark_until_full_refresh(
    spark, namespace
):
    table = fact_updates.fact_table(namespace)
    watermark = "2019-02-01 00:00:00"
    fact_updates.update_fact(
        table, make_yellow_fact(spark, {"pickup_datetime": None, "vendorid": 4})
    )
    fact_updates.update_fact(
        table, make_yellow_fact(spark, {"pickup_datetime": watermark, "vendorid": 2})
    )
    batch_df = make_yellow_fact(
        spark,
        *make_trips_at(None, "2019-01-31 23:59:59", watermark, "2019-02-01 00:00:01"),
    )
    for _ in range(2):
        fact_updates.update_fact(table, batch_df)
        assert values(table.read(), "vendor_id", "second(pickup_datetime)") == multiset(
            (2, 0), (1, 1)
        )
    fact_updates.update_fact(table, batch_df, full_refresh=True)
    assert values(table.read()) == values(batch_df)


def test_schema_contract_violation_leaves_fact_table_unchanged(spark, namespace):
    fact_df = make_yellow_fact(spark, {})
    table = fact_updates.fact_table(namespace)
    candidates = {
        "reversed": fact_df.select(*reversed(fact_df.columns)),
        "short": fact_df.drop("extra"),
        "mistyped": fact_df.withColumn("vendor_id", lit("one")),
        "wide": fact_df.withColumn("note", lit("x")),
    }
    assert values(fact_updates.try_replace_fact(table, candidates)) == multiset(
        ("reversed", True, None, None, 1, 12),
        ("short", False, "missing", "extra", 1, 12),
        ("mistyped", False, "wrong_type", "vendor_id", 1, 12),
        ("wide", False, "undeclared", "note", 1, 12),
    )
    assert table.read().columns == list(FACT_COLUMNS)


def test_revenue_refresh_replaces_only_affected_months(spark, namespace):
    old_trips = make_trips_at("2019-01-10 10:00:00", "2019-02-10 10:00:00", None)
    new_trips = [
        {"total_amount": 20},
        {"pickup_datetime": None, "vendorid": 2},
        old_trips[1] | {"vendorid": None},
    ]
    table = revenue_refresh.revenue_table(namespace)
    old_fact_df = build_fact_trips(
        FakeSourceTables(spark, yellow_tripdata=old_trips, green_tripdata=[{}])
    )
    revenue_refresh.store_monthly_revenue(table, old_fact_df)
    fact_df = build_fact_trips(
        FakeSourceTables(
            spark, yellow_tripdata=old_trips + new_trips, green_tripdata=[{}]
        )
    )
    revenue_refresh.refresh_monthly_revenue(
        table,
        fact_df,
        build_trips_unioned(FakeSourceTables(spark, yellow_tripdata=new_trips)),
    )
    actual = values(
        table.read(),
        "service_type",
        "month(revenue_month)",
        "revenue_monthly_total_amount",
        "refreshed",
    )
    assert actual == multiset(
        ("Yellow", 1, 20, True),
        ("Yellow", None, 24, True),
        ("Yellow", 2, 12, False),
        ("Green", 1, 12, False),
    )


def test_zone_dimension_preserves_special_characters_from_csv(namespace, tmp_path):
    header = ["LocationID", "Borough", "Zone", "service_zone"]
    write_csv(
        tmp_path / "taxi_zone_lookup.csv", header, '1,Søn,"Reach, ""Old"" ",N/A', "2,,,"
    )
    star_build.load_zone_dimension(namespace, str(tmp_path))
    assert values(namespace.read("dim_zones")) == multiset(
        (1, "Søn", 'Reach, "Old" ', "N/A"), (2, None, None, None)
    )


def test_interrupted_build_completes_on_rerun_and_dev_is_isolated_from_prod(
    spark, namespace, tmp_path, monkeypatch
):
    february_trip = {"pickup_datetime": "2019-02-01 00:00:00", "dolocationid": 999}
    sources = FakeSourceTables(
        spark,
        yellow_tripdata=[{}, {}, february_trip],
        green_tripdata=[{}],
        fhv_tripdata=[february_trip],
    )
    for service in ALL_SERVICES:
        Table(namespace, service.raw_table).replace(sources.read(service.raw_table))
    write_lookups(tmp_path)

    def build(target):
        return star_build.build_star_schema(
            namespace, str(tmp_path), f"star_{namespace.name}", target, str(tmp_path)
        )

    def simulate_crash(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(star_build, "update_fact", simulate_crash)
        build("prod")
    production, check_results = build("prod")
    development, _ = build("dev")

    assert len(check_results) == 33
    assert [
        (result.column_name, result.failures)
        for result in check_results
        if result.failures
    ] == [("dropoff_location_id", 1)]
    assert values(star_build.describe_models(production)) == multiset(
        ("stg_green", "view", 1, 12),
        ("stg_yellow", "view", 3, 36),
        ("stg_fhv", "view", 1, None),
        ("trips_unioned", "table", 4, 48),
        ("trips_enriched", "table", 3, 36),
        ("dim_zones", "table", 3, None),
        ("fct_trips", "table", 3, 36),
        ("dim_vendors", "table", 1, None),
        ("monthly_zone_revenue", "table", 3, 36),
    )
    assert values(
        development.read("monthly_zone_revenue"), "revenue_month"
    ) == multiset(*[date(2019, 1, 1)] * 2)
    assert development.read("stg_fhv").count() == 1


def test_non_numeric_green_payment_type_is_cast_to_null(spark):
    raw_df = trips(spark, "green_tripdata", {}).withColumn(
        "payment_type", explode(lit(["x", "2"]))
    )
    assert values(STG_GREEN.apply(raw_df), "payment_type") == multiset(None, 2)


def test_incremental_and_dev_builds_prune_month_partitions(
    namespace, tmp_path, written_plans
):
    def build(target, month, **overrides):
        write_csv_delivery(
            tmp_path,
            YELLOW,
            month,
            make_csv_line(YELLOW, pickup_datetime=f"{month}-10 10:00:00", **overrides),
        )
        raw_load.bulk_load(namespace, str(tmp_path))
        written_plans.clear()
        star, _checks = star_build.build_star_schema(
            namespace, str(tmp_path), f"star_{namespace.name}", target
        )
        return star

    def get_partition_lower_bounds(table_name):
        partition_filters = re.findall(
            rf"FileScan parquet \S+\.{table_name}\[.*PartitionFilters: \[(.*?)\]",
            "".join(written_plans),
        )
        return {
            "".join(re.findall(r">= ([\d-]+)", filters))
            for filters in partition_filters
        }

    write_lookups(tmp_path)
    write_csv_delivery(
        tmp_path,
        YELLOW,
        "2018-12",
        make_csv_line(YELLOW, pickup_datetime=None),
        make_csv_line(YELLOW, vendorid=4),
    )
    build("prod", "2019-02")
    star = build("prod", "2019-03", vendorid=2)
    assert (
        get_partition_lower_bounds("trips_enriched")
        == get_partition_lower_bounds("fct_trips")
        == {"2019-02-01"}
    )
    assert star.read("fct_trips").dtypes == list(FACT_COLUMNS.items())
    assert namespace.read("yellow_tripdata").dtypes == list(YELLOW.columns.items())
    assert values(star.read("monthly_zone_revenue")) == values(
        monthly_zone_revenue(star.read("fct_trips"))
    )
    assert values(
        star.read("monthly_zone_revenue"), "month(revenue_month)"
    ) == multiset(None, 1, 2, 3)
    assert values(star.read("dim_vendors"), "vendor_id") == multiset(1, 2, 4)
    build("dev", "2019-04")
    assert get_partition_lower_bounds("yellow_tripdata") == {"2019-01-01"}
