"""Tests for the monthly, bulk, database and warehouse loads using small files."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flagfall.functions.times import Interval
from flagfall.plans import raw_load
from flagfall.plans.monthly_load import FileReport, MonthlyLoad, reconcile_row_counts
from flagfall.plans.warehouse import (
    TABLE_KINDS,
    YearTables,
    aggregate_by_day_and_vendor,
)
from flagfall.quality.file_audits import compute_control_totals
from flagfall.reports.scan_costs import compare_layouts
from flagfall.reports.trips import vendors
from flagfall.schemas import SOURCE_TABLES
from flagfall.services import FHV, GREEN, YELLOW
from flagfall.sources.csv_files import read_deliveries
from flagfall.sources.deliveries import list_deliveries
from flagfall.sources.parquet_files import read_conformed
from tests.support import (
    multiset,
    make_csv_line,
    write_csv_delivery,
    write_parquet_delivery,
    trips,
    values,
    write_csv,
)

JANUARY = date(2019, 1, 1)
FEBRUARY = date(2019, 2, 1)
MARCH = date(2019, 3, 1)


@pytest.fixture
def three_months(tmp_path):
    """Write three files: January has a duplicate, February is malformed, and March redelivers a trip from each."""
    first_trip = make_csv_line(YELLOW)
    second_trip = make_csv_line(YELLOW, fare_amount="7")
    write_csv_delivery(tmp_path, YELLOW, "2019-01", first_trip, first_trip)
    write_csv_delivery(tmp_path, YELLOW, "2019-02", second_trip, "")
    write_csv_delivery(
        tmp_path,
        YELLOW,
        "2019-03",
        make_csv_line(YELLOW, fare_amount="10.00", tip_amount=9),
        second_trip,
    )
    return str(tmp_path)


EXPECTED_STORED_ROWS = multiset(
    *[("yellow_tripdata_2019-01.csv", 10, 2)] * 2, ("yellow_tripdata_2019-03.csv", 7, 2)
)


def test_monthly_load_rejects_malformed_file_and_skips_redelivered_trips(
    namespace, three_months
):
    loader = MonthlyLoad(namespace, "yellow")
    reports = [
        loader.load_month(three_months, month)
        for month in (JANUARY, FEBRUARY, MARCH, JANUARY)
    ]
    assert reports[1] == FileReport(
        "yellow_tripdata_2019-02.csv", data_lines=2, malformed_lines=1
    )
    assert [report.refused for report in reports] == [False, True, False, False]
    assert (
        values(loader.table.read(), "filename", "fare_amount", "tip_amount")
        == EXPECTED_STORED_ROWS
    )


def test_month_range_load_matches_sequential_loads(namespace, three_months):
    loader = MonthlyLoad(namespace, "yellow")
    loader.load_months(three_months, JANUARY, MARCH)
    assert (
        values(loader.table.read(), "filename", "fare_amount", "tip_amount")
        == EXPECTED_STORED_ROWS
    )


def test_missing_month_and_unknown_service_raise_errors(namespace, three_months):
    with pytest.raises(FileNotFoundError):
        MonthlyLoad(namespace, "green").load_month(three_months, JANUARY)
    with pytest.raises(ValueError, match="unknown taxi service"):
        MonthlyLoad(namespace, "fhv")


def test_header_is_skipped_only_in_first_file_split(namespace, settings, tmp_path):
    """The header is skipped even when it looks like a data row, and CRLF line endings are supported."""
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    lines = [make_csv_line(YELLOW, fare_amount=fare) for fare in range(30)]
    write_csv(
        tmp_path / "yellow_tripdata_2019-01.csv",
        [lines[0]],
        *lines[1:],
        line_end="\r\n",
    )
    loader = MonthlyLoad(namespace, "yellow", line_end="\r\n")
    loader.load_month(str(tmp_path), JANUARY)
    assert values(loader.table.read(), "fare_amount") == multiset(*range(1, 30))


def test_deduplicates_by_fingerprint_regardless_of_timestamp_column(
    namespace, tmp_path
):
    null_fields = {"vendorid": None, "pickup_datetime": None, "dropoff_datetime": None}
    original, *duplicates = (
        make_csv_line(YELLOW, **null_fields | {name: "2018-05-05 10:00:00"})
        for name in reversed(null_fields)
    )
    write_csv_delivery(tmp_path, YELLOW, "2019-01", original)
    write_csv_delivery(tmp_path, YELLOW, "2019-02", *duplicates)
    loader = MonthlyLoad(namespace, "yellow")
    assert not any(
        loader.load_month(str(tmp_path), month).refused for month in (JANUARY, FEBRUARY)
    )
    assert values(loader.table.read(), "filename") == multiset(
        "yellow_tripdata_2019-01.csv"
    )


def test_overlapping_backfills_are_idempotent_and_row_counts_reconcile(
    spark, namespace
):
    march_trip = {"file_month": "2019-03-01"}
    history_df = trips(
        spark,
        "green_tripdata",
        {},
        {},
        {"file_month": "2019-02-01"},
        march_trip,
        march_trip | {"vendorid": None},
    )
    loader = MonthlyLoad(namespace, "green")
    loader.backfill(history_df, last=FEBRUARY)
    loader.backfill(history_df)
    assert values(
        reconcile_row_counts(history_df, loader.table.read(), GREEN)
    ) == multiset(
        ("green_tripdata_2019-01.csv", 2, 2, 0, 1),
        ("green_tripdata_2019-02.csv", 1, 0, 1, 0),
        ("green_tripdata_2019-03.csv", 2, 1, 1, 1),
    )


def test_backfill_supports_out_of_order_months(spark, namespace):
    monthly_trips = [
        {"file_month": month, "fare_amount": month.month}
        for month in (JANUARY, FEBRUARY, MARCH)
    ]
    history_df = trips(spark, "green_tripdata", *monthly_trips)
    loader = MonthlyLoad(namespace, "green")
    loader.backfill(history_df, MARCH, MARCH)
    loader.backfill(history_df, JANUARY, MARCH)
    assert values(loader.table.read(), "fare_amount") == multiset(1, 2, 3)


def test_empty_file_is_reported(namespace, tmp_path):
    (tmp_path / "yellow_tripdata_2019-01.csv").touch()
    report = MonthlyLoad(namespace, "yellow").load_month(str(tmp_path), JANUARY)
    assert report == FileReport(
        "yellow_tripdata_2019-01.csv", data_lines=0, malformed_lines=0
    )


def test_raw_table_is_truncated_only_with_allow_empty(namespace, tmp_path):
    write_csv_delivery(tmp_path / "files", GREEN, "2019-01", make_csv_line(GREEN))
    raw_load.bulk_load(namespace, f"{tmp_path}/files")
    for invalid_dir in (tmp_path / "typo", tmp_path):
        with pytest.raises(FileNotFoundError):
            raw_load.bulk_load(namespace, str(invalid_dir))
    assert namespace.read("green_tripdata").count() == 1
    raw_load.bulk_load(namespace, str(tmp_path), allow_empty=True)
    assert namespace.read("green_tripdata").isEmpty()


def test_uncompressed_csv_is_splittable_unless_multiline(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    for base, min_partitions in (("one line", 5), ("two\nlines", 1)):
        write_csv(
            tmp_path / "trips.csv",
            FHV.columns,
            *[make_csv_line(FHV, dispatching_base_num=f'"{base}"')] * 50,
        )
        df = read_deliveries(spark, [f"{tmp_path}/trips.csv"], FHV.columns)
        assert values(df, "dispatching_base_num") == multiset(*[base] * 50)
        assert len(values(df, "spark_partition_id()")) >= min_partitions


def test_bulk_load_preserves_special_characters_and_is_idempotent(namespace, tmp_path):
    bases = {
        "": None,
        '""': "",
        " b1 ": " b1 ",
        '"a,""b""\\"': 'a,"b"\\',
        '"two\nlines"': "two\nlines",
        "#車": "#車",
    }
    lines = [
        make_csv_line(
            FHV, dispatching_base_num=base, pickup_datetime="2019-03-10 02:30:00"
        )
        for base in bases
    ]
    write_csv_delivery(tmp_path, FHV, "2019-03", *lines)
    write_csv_delivery(
        tmp_path, GREEN, "2019-01", make_csv_line(GREEN), make_csv_line(GREEN)
    )
    for _ in range(2):
        raw_load.bulk_load(namespace, str(tmp_path))
    stored_rows = values(
        namespace.read("fhv_tripdata"), "dispatching_base_num", "pickup_datetime"
    )
    assert stored_rows == multiset(
        *((base, datetime(2019, 3, 10, 2, 30)) for base in bases.values())
    )
    summary_df = raw_load.summarize_raw_tables(namespace)
    assert values(summary_df) == multiset(
        ("fhv", MARCH, 6, 5, 6, None), ("green", JANUARY, 2, 2, 1, 24)
    )


def test_malformed_file_leaves_raw_table_unchanged(namespace, tmp_path):
    write_csv_delivery(tmp_path, GREEN, "2019-01", make_csv_line(GREEN))
    raw_load.bulk_load(namespace, str(tmp_path), [GREEN])
    write_csv_delivery(
        tmp_path, GREEN, "2019-02", make_csv_line(GREEN, fare_amount="free")
    )
    with pytest.raises(Exception, match="green_tripdata_2019-02"):
        raw_load.bulk_load(namespace, str(tmp_path), [GREEN])
    assert namespace.read("green_tripdata").count() == 1


@pytest.fixture(params=["UTC", "America/New_York"])
def jvm_time_zone(spark, request):
    time_zone_cls = spark._jvm.java.util.TimeZone
    original = time_zone_cls.getDefault()
    time_zone_cls.setDefault(time_zone_cls.getTimeZone(request.param))
    yield
    time_zone_cls.setDefault(original)


def test_read_conformed_handles_schema_drift(spark, tmp_path):
    january = pa.table(
        {"passenger_count": pa.array([2, None], pa.int64()), "Airport_fee": [1.25, 0.0]}
    )
    february = pa.table(
        {
            "remark": ["x"],
            "total_amount": [9.0],
            "airport_fee": [1.75],
            "passenger_count": [1.5],
        }
    )
    pq.write_table(january, tmp_path / "yellow_tripdata_2019-01.parquet")
    pq.write_table(february, tmp_path / "yellow_tripdata_2019-02.parquet")
    schema = SOURCE_TABLES["yellow_feed"]
    feed_df = read_conformed(
        spark, list_deliveries(spark, str(tmp_path), YELLOW, "parquet"), schema
    )
    assert feed_df.dtypes == list(schema.items())
    assert values(compute_control_totals(feed_df)) == multiset(
        (JANUARY, 2, 2, 1.25, None, None), (FEBRUARY, 1, 1.5, 1.75, None, 9)
    )


def test_warehouse_tables_match_and_partition_pruning_reduces_scans(
    spark, namespace, tmp_path
):
    dropoffs = {
        2: "2024-03-15 23:59:59",
        None: "2024-03-15 00:00:00",
        1: "2024-03-15 12:00:00",
    }
    dropoffs |= {4: "2024-03-16 00:00:00", 5: None}
    row_overrides = [
        {"vendorid": vendor, "dropoff_datetime": dropoff}
        for vendor, dropoff in dropoffs.items()
    ]
    write_parquet_delivery(spark, tmp_path, YELLOW, "2024-03", *row_overrides)
    write_parquet_delivery(
        spark, tmp_path, YELLOW, "2023-12", row_overrides[0] | {"vendorid": 9}
    )
    tables = YearTables(namespace, 2024)
    date_range = Interval.of_days(date(2024, 3, 1), date(2024, 3, 15))
    tables.build(str(tmp_path))

    external, native, partitioned = (
        values(aggregate_by_day_and_vendor(tables.read(kind))) for kind in TABLE_KINDS
    )
    assert external == native == partitioned
    assert external.total() == 5
    expected_vendors = multiset(
        *((kind, vendor) for kind in TABLE_KINDS for vendor in (None, 1, 2))
    )
    assert values(tables.ask_each(TABLE_KINDS, vendors, date_range)) == expected_vendors
    [partition_file] = (
        path for path in tables.read("partitioned").inputFiles() if "2024-03-15" in path
    )
    assert [row.vendorid for row in spark.read.parquet(partition_file).collect()] == [
        None,
        1,
        2,
    ]

    costs = {
        (cost.query_name, cost.table_kind): cost
        for cost in compare_layouts(tables, date_range).collect()
    }
    assert costs["total_trip_count", "partitioned"].files_read == 3
    assert costs["vendors_between", "partitioned"].files_read == 1
    assert (
        costs["vendors_between", "partitioned"].column_bytes
        < costs["vendors_between", "native"].column_bytes
    )
    assert (
        0
        < costs["vendors_between", "partitioned"].bytes_read
        < costs["zero_fare_count", "partitioned"].bytes_read
    )
    assert (
        costs["total_trip_count", "native"].bytes_read
        < costs["distinct_pickup_locations", "native"].bytes_read
    )


def test_external_table_handles_schema_drift(namespace, tmp_path):
    integer_table = pa.table({"passenger_count": [2], "Airport_fee": [1.25]})
    pq.write_table(integer_table, tmp_path / "yellow_tripdata_2024-01.parquet")
    pq.write_table(
        pa.table({"passenger_count": [1.5]}),
        tmp_path / "yellow_tripdata_2024-02.parquet",
    )
    tables = YearTables(namespace, 2024)
    tables.build(str(tmp_path))
    for kind in TABLE_KINDS:
        assert values(tables.read(kind), "passenger_count", "airport_fee") == multiset(
            (2, 1.25), (1.5, None)
        )


def test_year_without_files_builds_empty_tables(spark, namespace, tmp_path):
    write_parquet_delivery(spark, tmp_path, YELLOW, "2023-12", {})
    tables = YearTables(namespace, 2024)
    tables.build(str(tmp_path))
    assert all(tables.read(kind).isEmpty() for kind in TABLE_KINDS)
    assert set(
        values(
            compare_layouts(tables, Interval.of_month(date(2024, 3, 1))), "rows_scanned"
        )
    ) == {0}
