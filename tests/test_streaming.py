"""Tests for streaming queries with restarts, batch replays, and late or future-dated rows."""

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from flagfall.plans.monthly_load import MonthlyLoad
from flagfall.plans.star_models import build_fact_trips
from flagfall.plans.window_job import FULL_HISTORY
from flagfall.services import GREEN, YELLOW
from flagfall.streaming import running_totals, trip_tables
from flagfall.streaming.runner import read_table_stream
from tests.support import (
    FakeSourceTables,
    multiset,
    make_csv_line,
    write_csv_delivery,
    trips,
    values,
    write_csv,
)

FUTURE = {"pickup_datetime": "2077-02-13 06:30:00"}
LONG_AGO = {"pickup_datetime": "2009-03-08 02:30:00"}


class StreamInputFolder:
    """Input directory for one source table's file stream."""

    def __init__(self, spark, table, parent_dir):
        self.spark = spark
        self.table = table
        self.folder = parent_dir / table
        self.folder.mkdir()
        self.stream = read_table_stream(
            spark, table, str(self.folder), files_per_batch=1
        )

    def receive(self, *overrides):
        trips(self.spark, self.table, *overrides).coalesce(1).write.parquet(
            str(self.folder), mode="append"
        )


@pytest.fixture
def lookups(spark):
    return FakeSourceTables(spark)


def delete_last_commit(namespace):
    """Delete the latest checkpoint commit to simulate a batch that was written but not yet committed."""
    commits = Path(urlparse(namespace.folder.path).path).glob(
        "_streams/*/commits/[0-9]*"
    )
    last_commit = max(commits, key=lambda commit: int(commit.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_monthly_files_load_exactly_once_and_malformed_file_does_not_block_stream(
    namespace, tmp_path
):
    def run_stream():
        trip_tables.load_monthly_files(
            MonthlyLoad(namespace, "yellow"), str(tmp_path)
        ).awaitTermination()

    write_csv_delivery(
        tmp_path, YELLOW, "2019-01", make_csv_line(YELLOW), make_csv_line(YELLOW)
    )
    write_csv(
        tmp_path / "yellow_tripdata_2019-01.csv",
        YELLOW.columns,
        make_csv_line(YELLOW),
        make_csv_line(YELLOW),
    )
    write_csv_delivery(tmp_path, GREEN, "2019-01", make_csv_line(GREEN))
    run_stream()
    write_csv_delivery(tmp_path, YELLOW, "2019-02", "cut short")
    write_csv(
        tmp_path / "yellow_tripdata_2019-03.csv/part-0.csv",
        YELLOW.columns,
        make_csv_line(YELLOW, tip_amount=9),
    )
    write_csv(
        tmp_path / "yellow_tripdata_2019-03.csv/part-1.csv",
        YELLOW.columns,
        make_csv_line(YELLOW, **LONG_AGO),
    )
    run_stream()
    delete_last_commit(namespace)
    run_stream()
    actual = values(
        namespace.read("yellow_trips"), "filename", "year(tpep_pickup_datetime)"
    )
    assert actual == multiset(
        *[("yellow_tripdata_2019-01.csv", 2019)] * 2,
        ("yellow_tripdata_2019-03.csv", 2009),
    )


def test_stream_rejects_same_files_as_batch_load_until_corrected(namespace, tmp_path):
    def run_stream():
        loader = MonthlyLoad(namespace, "yellow")
        trip_tables.load_monthly_files(loader, str(tmp_path)).awaitTermination()
        return loader.refused_files(), values(loader.table.read(), "fare_amount")

    for month, fare in (("2019-01", "NaN"), ("2019-02", "1e3"), ("2019-03", "3")):
        write_csv_delivery(
            tmp_path, YELLOW, month, make_csv_line(YELLOW, fare_amount=fare)
        )
    rejected_files, fares = run_stream()
    reports = MonthlyLoad(namespace, "yellow").load_months(
        str(tmp_path), date.min, date.max
    )
    assert rejected_files == [
        report.filename for report in reports if report.refused
    ] and fares == multiset(3)
    write_csv_delivery(
        tmp_path, YELLOW, "2019-02", make_csv_line(YELLOW, fare_amount="1000")
    )
    assert run_stream() == (["yellow_tripdata_2019-01.csv"], multiset(3, 1000))


def test_streaming_fact_matches_batch_fact(spark, namespace, lookups, tmp_path):
    """A later duplicate replaces a row with a null payment type (stored as 0), but not a row with an actual 0."""
    first_batch = [
        FUTURE,
        {"payment_type": None},
        {"vendorid": 2, "payment_type": 0},
        {"pickup_datetime": None},
    ]
    second_batch = [
        LONG_AGO,
        {},
        {"vendorid": 2},
        {"pickup_datetime": None, "total_amount": 50},
    ]
    green = StreamInputFolder(spark, "green_tripdata", tmp_path)
    yellow = StreamInputFolder(spark, "yellow_tripdata", tmp_path)
    yellow.receive(*first_batch)
    trip_tables.maintain_fact(
        namespace, green.stream, yellow.stream, lookups
    ).awaitTermination()
    yellow.receive(*second_batch)
    green.receive({})
    delete_last_commit(namespace)
    trip_tables.maintain_fact(
        namespace, green.stream, yellow.stream, lookups
    ).awaitTermination()
    batch_fact_df = build_fact_trips(
        FakeSourceTables(
            spark, yellow_tripdata=first_batch + second_batch, green_tripdata=[{}]
        )
    )
    assert values(trip_tables.read_live_fact(namespace)) == values(batch_fact_df)


def test_latest_extraction_is_kept_regardless_of_arrival_order(
    spark, namespace, lookups, tmp_path
):
    landing = StreamInputFolder(spark, "trip_extracts", tmp_path)
    for day in (2, 3, 1):
        landing.receive(
            {
                "extracted_at": f"2019-03-0{day} 05:00:00",
                "tip_amount": day,
                "fare_amount": None,
            },
            FUTURE,
        )
    payments_df = lookups.read("payment_lookup")
    trip_tables.maintain_clean_trips(
        namespace, landing.stream, payments_df, FULL_HISTORY
    ).awaitTermination()
    assert values(
        namespace.read("clean_trips"), "tip_amount", "payment_type_name"
    ) == multiset((3, "card"))


def test_corrected_trip_is_removed_from_previous_report_group(
    spark, namespace, lookups, tmp_path
):
    landing = StreamInputFolder(spark, "trip_extracts", tmp_path)
    payments_df = lookups.read("payment_lookup")
    landing.receive({}, {"pickup_datetime": "2019-01-11 10:00:00"})
    landing.receive({"payment_type": 2, "extracted_at": "2019-04-01 05:00:00"})
    for _ in range(2):
        trip_tables.maintain_daily_report(
            namespace, landing.stream, payments_df, FULL_HISTORY
        ).awaitTermination()
        report = values(
            namespace.read("daily_trips_report"),
            "day(pickup_date)",
            "payment_type_name",
            "trip_count",
        )
        assert report == multiset((10, "cash", 1), (11, "card", 1))
        delete_last_commit(namespace)


def test_hourly_demand_includes_late_rows_without_double_counting(
    spark, namespace, lookups, tmp_path
):
    yellow = StreamInputFolder(spark, "yellow_tripdata", tmp_path)
    zones_df = lookups.read("taxi_zone_lookup")
    yellow.receive(FUTURE, LONG_AGO | {"pulocationid": None})
    running_totals.maintain_hourly_demand(
        namespace, yellow.stream, zones_df, YELLOW
    ).awaitTermination()
    delete_last_commit(namespace)
    yellow.receive(
        LONG_AGO | {"pulocationid": None, "total_amount": None}, {"vendorid": None}
    )
    running_totals.maintain_hourly_demand(
        namespace, yellow.stream, zones_df, YELLOW
    ).awaitTermination()
    assert values(namespace.read("yellow_hourly_demand")) == multiset(
        (datetime(2077, 2, 13, 6), 1, "Harbour", 1, 12),
        (datetime(2009, 3, 8, 2), None, None, 2, 12),
    )


def test_state_partition_count_is_independent_of_session_shuffle_partitions(
    spark, settings, namespace, lookups, tmp_path
):
    green = StreamInputFolder(spark, "green_tripdata", tmp_path)
    zones_df = lookups.read("taxi_zone_lookup")
    green.receive({})
    settings({"spark.sql.shuffle.partitions": "1000"})
    query = running_totals.maintain_file_checks(
        namespace, green.stream, zones_df, GREEN, state_partitions=3
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1000"


def test_running_stream_accumulates_file_check_failures_across_batches(
    spark, namespace, lookups, tmp_path
):
    green = StreamInputFolder(spark, "green_tripdata", tmp_path)
    zones_df = lookups.read("taxi_zone_lookup")
    query = running_totals.maintain_file_checks(
        namespace, green.stream, zones_df, GREEN, every="100 milliseconds"
    )
    try:
        green.receive(
            {
                "pulocationid": 998,
                "dolocationid": 999,
                "vendorid": None,
                "trip_distance": -1,
            }
        )
        query.processAllAvailable()
        green.receive(
            {
                "pulocationid": None,
                "dolocationid": 3,
                "pickup_datetime": None,
                "total_amount": None,
            }
        )
        query.processAllAvailable()
    finally:
        query.stop()
    expected = (date(2019, 1, 1), 2, 1, 1, 1, 1, 1, datetime(2019, 1, 10, 10))
    assert values(namespace.read("green_file_checks")) == multiset(expected)
