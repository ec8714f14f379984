"""Tests for the date-window job using a few monthly source files."""

from datetime import date

import pytest

from flagfall.functions.times import Interval
from flagfall.plans.window_job import WindowJob, compute_daily_totals
from flagfall.schemas import LANDING
from flagfall.services import GREEN, YELLOW
from tests.support import multiset, write_parquet_delivery, values, write_lookups

DECEMBER = date(2021, 12, 1)
JANUARY = Interval.of_month(date(2022, 1, 1))
FEBRUARY = Interval.of_month(date(2022, 2, 1))
IN_JANUARY = {"pickup_datetime": "2022-01-31 23:59:59"}
IN_FEBRUARY = {"pickup_datetime": "2022-02-01 00:00:00"}


@pytest.fixture
def job(spark, namespace, tmp_path):
    """Return a job whose February yellow file has a late-arriving January trip and whose February green file is missing."""
    write_lookups(tmp_path)
    write_parquet_delivery(
        spark,
        tmp_path,
        YELLOW,
        "2022-01",
        IN_JANUARY,
        IN_JANUARY,
        IN_JANUARY | {"dolocationid": None},
    )
    write_parquet_delivery(
        spark,
        tmp_path,
        YELLOW,
        "2022-02",
        IN_FEBRUARY,
        IN_JANUARY | {"fare_amount": None},
    )
    write_parquet_delivery(
        spark, tmp_path, GREEN, "2022-01", IN_JANUARY | {"payment_type": 7}
    )
    return WindowJob(namespace, str(tmp_path))


def test_ingest_includes_end_month_and_reports_missing_files(job):
    report = job.ingest(JANUARY, ["yellow", "green"])
    assert report.rows_by_file == {
        "yellow_tripdata_2022-01.parquet": 3,
        "yellow_tripdata_2022-02.parquet": 2,
        "green_tripdata_2022-01.parquet": 1,
    }
    assert report.missing_files == ["green_tripdata_2022-02.parquet"]
    assert (
        job.landing.read().filter("tpep_pickup_datetime = pickup_datetime").count() == 6
    )


def test_ingest_adds_no_rows_without_files_and_rejects_unknown_service(job):
    job.ingest(Interval.of_month(date(2010, 1, 1)))
    with pytest.raises(ValueError, match="unknown taxi service"):
        job.ingest(JANUARY, ["yellow", "fhv"])
    assert job.landing.columns() == LANDING
    assert job.landing.read().isEmpty()


def test_rerun_appends_to_landing_and_reports_latest_extraction(spark, job, tmp_path):
    checks = job.run(JANUARY, ["yellow", "green"])
    assert len(checks) == 16
    assert [
        (check.column_name, check.failures) for check in checks if check.failures
    ] == [("fare_amount", 1)]
    write_parquet_delivery(
        spark,
        tmp_path,
        GREEN,
        "2022-01",
        IN_JANUARY | {"payment_type": 7, "total_amount": 5},
    )
    job.run(JANUARY, ["yellow", "green"])
    assert job.landing.read().count() == 12
    report = values(
        job.report.read(),
        "taxi_type",
        "payment_type_name",
        "trip_count",
        "total_revenue",
        "avg_fare",
    )
    assert report == multiset(
        ("yellow", "card", 2, 24, 10), ("green", "unknown", 1, 5, 10)
    )


def test_full_refresh_removes_other_windows(job):
    job.run(JANUARY)
    job.run(FEBRUARY, full_refresh=True)
    assert job.landing.read().count() == 2
    assert values(job.report.read(), "month(pickup_datetime)") == multiset(2)


def test_run_months_resumes_from_interrupted_month(job, monkeypatch):
    def report_or_interrupt(window, original_report_window=job.report_window):
        if window == FEBRUARY:
            raise InterruptedError
        original_report_window(window)

    monkeypatch.setattr(job, "report_window", report_or_interrupt)
    with pytest.raises(InterruptedError):
        job.run_months(JANUARY.start, FEBRUARY.start)
    restarted_job = WindowJob(job.namespace, job.folder)
    restarted_job.run_months(JANUARY.start, FEBRUARY.start)
    assert len(values(restarted_job.landing.read(), "extracted_at")) == 3
    assert values(compute_daily_totals(restarted_job.report.read())) == multiset(
        (date(2022, 1, 31), "yellow", 2, 4, 24), (date(2022, 2, 1), "yellow", 1, 2, 12)
    )


def interrupt_in_february(job, monkeypatch):
    def report_or_interrupt(window, original_report_window=job.report_window):
        if window == FEBRUARY:
            raise InterruptedError
        original_report_window(window)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(job, "report_window", report_or_interrupt)
        job.run_months(DECEMBER, FEBRUARY.start)


@pytest.mark.parametrize("stopped", [False, True])
def test_run_months_reprocesses_month_when_file_arrives_late(
    spark, job, tmp_path, monkeypatch, stopped
):
    if stopped:
        interrupt_in_february(job, monkeypatch)
    else:
        job.run_months(DECEMBER, FEBRUARY.start)
    write_parquet_delivery(
        spark, tmp_path, YELLOW, "2021-12", {"pickup_datetime": "2021-12-24 18:00:00"}
    )
    job.run_months(DECEMBER, FEBRUARY.start)
    assert set(values(job.report.read(), "month(pickup_datetime)")) == {12, 1, 2}


def test_run_months_backfills_months_removed_by_full_refresh(job, monkeypatch):
    interrupt_in_february(job, monkeypatch)
    job.run(FEBRUARY, full_refresh=True)
    job.run_months(DECEMBER, FEBRUARY.start)
    assert set(values(job.report.read(), "month(pickup_datetime)")) == {1, 2}


def test_downstream_stages_rerun_without_reingesting(job):
    job.run(JANUARY)
    job.run(FEBRUARY, first_stage="clean")
    assert job.landing.read().count() == 5
    assert set(values(job.report.read(), "month(pickup_datetime)")) == {1, 2}


def test_downstream_stages_need_no_source_files_and_check_only_rewritten_tables(job):
    job.run(JANUARY)
    job_without_folder = WindowJob(job.namespace)
    expected_report = values(job.report.read())
    for stage, expected_tables in (
        ("clean", {"clean_trips", "trips_report"}),
        ("report", {"trips_report"}),
    ):
        assert {
            check.model for check in job_without_folder.run(JANUARY, first_stage=stage)
        } == expected_tables
        assert values(job.report.read()) == expected_report
    with pytest.raises(ValueError, match="needs a folder"):
        job_without_folder.run(JANUARY)


def test_full_refresh_without_files_raises_and_preserves_landing_table(job, tmp_path):
    job.ingest(JANUARY)
    with pytest.raises(FileNotFoundError, match="would be emptied"):
        job.ingest(Interval.of_month(date(2010, 1, 1)), full_refresh=True)
    with pytest.raises(FileNotFoundError, match="no folder"):
        WindowJob(job.namespace, f"{tmp_path}/typo").ingest(JANUARY, full_refresh=True)
    assert job.landing.read().count() == 5
