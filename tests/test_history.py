"""Tests for the SCD Type 2 history of clean trips across extraction runs."""

from datetime import datetime

import pytest

from flagfall import cli
from flagfall.operators.history import as_of
from flagfall.plans.window_job import FULL_HISTORY, WindowJob
from flagfall.plans.window_models import build_clean_trip_history, clean_trips
from flagfall.sources.dataset import Dataset
from tests.support import FakeSourceTables, multiset, values


def make_extracted_trip(day, **overrides):
    return {"extracted_at": f"2019-03-{day:02}"} | overrides


@pytest.fixture
def sources(spark):
    tip_updates = [
        make_extracted_trip(1),
        make_extracted_trip(1),
        make_extracted_trip(2),
        make_extracted_trip(3, tip_amount=None),
        make_extracted_trip(4, tip_amount=None),
        make_extracted_trip(6),
    ]
    lower_total_duplicate = make_extracted_trip(2, tip_amount=9, total_amount=1)
    null_fare_trips = [
        make_extracted_trip(day, fare_amount=None, store_and_fwd_flag=flag)
        for day, flag in ((2, "N"), (3, "N"), (5, "n"))
    ]
    return FakeSourceTables(
        spark,
        trip_extracts=[
            *tip_updates,
            lower_total_duplicate,
            *null_fare_trips,
            make_extracted_trip(1, pulocationid=None),
        ],
    )


def test_history_adds_versions_only_on_change_and_is_idempotent(namespace, sources):
    job = WindowJob(namespace)
    job.landing.replace(sources.read("trip_extracts"))
    job.payments.replace(sources.read("payment_lookup"))
    select_exprs = (
        "fare_amount",
        "version_no",
        "tip_amount",
        "day(valid_from)",
        "day(valid_to)",
    )
    for _ in range(2):
        assert (
            cli.main(
                f"record-history --namespace {namespace.name} --start 2019-01-01 --end 2019-02-01".split()
            )
            == 0
        )
        assert values(job.history.read(), *select_exprs) == multiset(
            (10, 1, 2, 1, 3),
            (10, 2, None, 3, 6),
            (10, 3, 2, 6, None),
            (None, 1, 2, 2, 5),
            (None, 2, 2, 5, None),
        )


def test_history_reproduces_point_in_time_snapshots(spark, odd_sample):
    landing_df, payments_df = map(
        Dataset(spark, odd_sample).read, ("trip_extracts", "payment_lookup")
    )
    history_df = build_clean_trip_history(landing_df, payments_df, FULL_HISTORY)
    extraction_times = sorted(values(landing_df, "extracted_at"))
    for as_of_time in (datetime(2000, 1, 1), extraction_times[2], extraction_times[-1]):
        extracted_df = landing_df.filter(
            f"extracted_at <= TIMESTAMP_NTZ '{as_of_time}'"
        )
        expected_df = clean_trips(extracted_df, payments_df, FULL_HISTORY).drop(
            "extracted_at"
        )
        assert values(as_of(history_df, as_of_time), *expected_df.columns) == values(
            expected_df
        )
