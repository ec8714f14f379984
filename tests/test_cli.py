"""Tests for CLI commands, their output and exit codes."""

import os
import re

import pytest

from flagfall import cli
from flagfall.catalogue import QUERIES
from flagfall.reports.stored import headline_figures
from flagfall.schemas import LOOKUPS
from flagfall.services import GREEN, YELLOW
from tests.support import (
    FakeSourceTables,
    make_csv_line,
    write_csv_delivery,
    write_lookups,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        exit_code = cli.main(command.split())
        return exit_code, capsys.readouterr().out

    return run_command


@pytest.fixture
def place(namespace, tmp_path):
    write_lookups(tmp_path)
    return f"--namespace {namespace.name} --files {tmp_path}"


def test_query_prints_or_saves_result(spark, run, sample, tmp_path):
    assert "over_10" in run(f"query distance_bands --data {sample}")[1]
    assert run(f"query distance_bands --data {sample} --output {tmp_path}/bands") == (
        0,
        "",
    )
    assert spark.read.parquet(f"{tmp_path}/bands").count() == 5


def test_view_resolves_relative_source_path(run, sample):
    assert (
        "only showing top" in run(f"query stg_fhv --data {os.path.relpath(sample)}")[1]
    )


def test_help_includes_query_docstrings(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    output = capsys.readouterr().out
    assert all(query.__doc__ in output for query in QUERIES.values())


def test_rejected_file_fails_load(run, place, namespace, tmp_path):
    write_csv_delivery(tmp_path, YELLOW, "2019-01", make_csv_line(YELLOW))
    write_csv_delivery(tmp_path, YELLOW, "2019-02", "cut short")
    assert "yellow_tripdata_2019-02.csv" in run(f"audit-files --files {tmp_path}")[1]
    exit_code, output = run(f"load-months {place} --month 2019-01 --through 2019-02")
    assert exit_code == 1
    assert "2019-02.csv: 1 lines, refused" in output
    assert run(f"load-months {place} --month 2019-07")[0] == 2
    assert run(f"watch-files {place}") == (1, "yellow_tripdata_2019-02.csv: refused\n")
    assert namespace.read("yellow_trips").count() == 1
    write_csv_delivery(
        tmp_path, YELLOW, "2019-02", make_csv_line(YELLOW, fare_amount=7)
    )
    assert run(f"watch-files {place}") == (0, "")
    assert namespace.read("yellow_trips").count() == 2


def test_saved_output_is_not_truncated(spark, run, tmp_path):
    for month in range(cli.MAX_DISPLAY_ROWS + 8):
        write_csv_delivery(
            tmp_path, YELLOW, f"{2010 + month // 12}-{month % 12 + 1:02}"
        )
    assert run(f"audit-files --files {tmp_path} --output {tmp_path}/audit") == (0, "")
    assert spark.read.parquet(f"{tmp_path}/audit").count() == cli.MAX_DISPLAY_ROWS + 8


def test_reports_read_materialized_star_schema(
    spark, run, place, namespace, tmp_path, written_plans
):
    write_csv_delivery(
        tmp_path,
        GREEN,
        "2020-05",
        make_csv_line(GREEN, pickup_datetime="2020-05-01 10:00:00"),
    )
    run(f"bulk-load {place}")
    run(
        f"build-star --namespace {namespace.name}_star --files {tmp_path} --raw {namespace.name}"
    )
    stored_args = f"--stored {namespace.name}_star {namespace.name}"
    assert run(f"query best_revenue_zone {stored_args} --output {tmp_path}/best") == (
        0,
        "",
    )
    assert spark.read.parquet(f"{tmp_path}/best").collect() == [("Harbour", 12)]
    assert re.findall(r"FileScan parquet \S+\.(\w+)\[", written_plans[-1]) == [
        "monthly_zone_revenue"
    ]
    assert sorted(headline_figures(spark, f"{namespace.name}_star").collect()) == [
        ("best_revenue_zone", "Harbour", 12, None),
        ("fhv_trip_count", None, None, 0),
        ("monthly_trip_total", None, None, None),
    ]
    assert "North" in run(f"query borough_flows {stored_args}")[1]
    assert "Harbour" in run(f"query service_share_by_zone {stored_args}")[1]
    for invalid_args in (
        f"longest_trips {stored_args}",
        f"fct_trips {stored_args}",
        "borough_flows",
        "borough_flows --stored typo",
    ):
        assert run(f"query {invalid_args}")[0] == 2


def test_csv_to_star_schema_checks_end_to_end(run, place, namespace, tmp_path):
    write_csv_delivery(
        tmp_path, YELLOW, "2019-01", make_csv_line(YELLOW, dolocationid=999)
    )
    assert run(f"bulk-load {place}")[0] == 0
    exit_code, output = run(f"freshness --namespace {namespace.name} --now 2019-01-11")
    assert exit_code == 1
    assert "yellow_tripdata: pass" in output
    assert run(f"build-star {place} --raw {namespace.name}")[0] == 0
    exit_code, output = run(f"check star --namespace {namespace.name}")
    assert exit_code == 1
    assert "32 of 33 checks passed" in output


@pytest.mark.parametrize(
    ("choice", "table"),
    [
        ("fact", "fct_trips_live"),
        ("daily-report", "daily_trips_report"),
        ("hourly-demand", "yellow_hourly_demand"),
    ],
)
def test_maintain_processes_available_data_and_exits(
    spark, run, namespace, tmp_path, choice, table
):
    sources = FakeSourceTables(spark, yellow_tripdata=[{}], trip_extracts=[{}])
    for name in ("yellow_tripdata", "green_tripdata", "trip_extracts", *LOOKUPS):
        sources.read(name).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    assert (
        run(
            f"maintain {choice} --namespace {namespace.name} --data {tmp_path} --files-per-batch 1"
        )[0]
        == 0
    )
    assert namespace.read(table).count() == 1
    assert ("=2019-01-10/" in namespace.read(table).inputFiles()[0]) == (
        choice == "fact"
    )
