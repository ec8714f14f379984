"""The date-window job: ingest monthly Parquet files into a landing table, clean the trips and build a report."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Row

from flagfall.functions import aliased_columns
from flagfall.functions.amounts import sum_as_money
from flagfall.functions.times import Interval, day_of, months_through
from flagfall.operators.shapes import union_all
from flagfall.plans import window_models as models
from flagfall.quality.checks import run_and_log_checks
from flagfall.quality.suites import WINDOW_CHECKS
from flagfall.runtime.threads import run_concurrently
from flagfall.schemas import GREEN_FEED, YELLOW_FEED
from flagfall.services import GREEN, YELLOW, Service, get_taxi_service
from flagfall.sources.csv_files import read_lookup
from flagfall.sources.deliveries import Delivery, list_deliveries
from flagfall.sources.parquet_files import count_rows, read_conformed
from flagfall.tables.layout import Layout
from flagfall.tables.merges import replace_interval
from flagfall.tables.namespace import Namespace
from flagfall.tables.table import Table

log = logging.getLogger(__name__)

PICKUP_LAYOUT = Layout("pickup_datetime")
FEED_COLUMNS = {YELLOW: YELLOW_FEED, GREEN: GREEN_FEED}

DEFAULT_WINDOW = Interval(date(2022, 1, 1), date(2022, 2, 1))
DEFAULT_SERVICES = ("yellow",)
# Date range of a full backfill.
FULL_HISTORY = Interval(date(2019, 1, 1), date(2025, 11, 30))

# Stages in execution order, each mapped to the output table that its data quality checks run on.
_CHECKED_TABLES = {
    "ingest": "payment_lookup",
    "clean": "clean_trips",
    "report": "trips_report",
}
STAGES = tuple(_CHECKED_TABLES)

_OPEN_CALL = "open_call"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class IngestReport:
    rows_by_file: dict[str, int]
    missing_files: list[str]


class WindowJob:
    """Runs the ingest, clean and report stages for a date window.

    ``source_dir`` contains the trip files and ``payment_lookup.csv``, and is only required for the ingest stage.
    The landing table is append-only, so a rerun appends its files again. The clean and report stages overwrite
    their window, so they are idempotent. ``clock`` supplies the extraction timestamp for each ingest.
    """

    def __init__(
        self,
        namespace: Namespace,
        source_dir: str | None = None,
        clock: Callable[[], datetime] = utc_now,
    ) -> None:
        self.spark = namespace.spark
        self.namespace = namespace
        self.folder = source_dir
        self.clock = clock
        self.payments = Table(namespace, "payment_lookup")
        self.landing = Table(namespace, "trip_extracts", PICKUP_LAYOUT)
        self.clean = Table(namespace, "clean_trips", PICKUP_LAYOUT)
        self.report = Table(namespace, "trips_report", PICKUP_LAYOUT)
        self.history = Table(namespace, "clean_trip_history", PICKUP_LAYOUT)

    def run(
        self,
        window: Interval = DEFAULT_WINDOW,
        services: Sequence[str] = DEFAULT_SERVICES,
        full_refresh: bool = False,
        first_stage: str = STAGES[0],
    ) -> list[Row]:
        """Run the stages starting at ``first_stage`` and return their check results. Failed checks do not fail the run.

        A full refresh overwrites these stages' tables, so they contain only the output for this window.
        """
        if first_stage not in STAGES:
            raise ValueError(
                f"unknown stage {first_stage!r}: choose {', '.join(STAGES)}"
            )
        stages = STAGES[STAGES.index(first_stage) :]
        if "ingest" in stages and self.folder is None:
            raise ValueError("the ingest stage needs a folder of files")
        if full_refresh:
            self.report.remember(_OPEN_CALL, None)
        if "ingest" in stages:
            run_concurrently(
                self.spark,
                [
                    lambda: self.ingest(window, services, full_refresh),
                    self.load_payments,
                ],
            )
        if "clean" in stages:
            self.clean_window(window, full_refresh)
        self.report_window(window, full_refresh)
        return self.check(stages)

    def run_months(
        self,
        first_month: date,
        last_month: date,
        services: Sequence[str] = DEFAULT_SERVICES,
    ) -> list[Row]:
        """Run one window per month, oldest first, then run the data quality checks.

        Progress is checkpointed after each month's report is written. Retrying an interrupted run with the same
        arguments skips completed months, unless a new file has arrived for them. A completed run or a full refresh
        clears the checkpoint.
        """
        run_key = f"{first_month:%Y-%m} to {last_month:%Y-%m} for {', '.join(sorted(set(services)))}"
        checkpoint = (self.report.recall(_OPEN_CALL) or {}).get(run_key, {})
        service_files = [
            self._deliveries(get_taxi_service(name)) for name in set(services)
        ]
        self.load_payments()
        for month in months_through(first_month, last_month):
            window = Interval.of_month(month)
            file_count = sum(
                file_month in files
                for files in service_files
                for file_month in (window.start, window.end)
            )
            if checkpoint.get(f"{month:%Y-%m}") != file_count:
                self.ingest(window, services)
                self.clean_window(window)
                self.report_window(window)
                checkpoint[f"{month:%Y-%m}"] = file_count
                self.report.remember(_OPEN_CALL, {run_key: checkpoint})
        self.report.remember(_OPEN_CALL, None)
        return self.check()

    def load_payments(self) -> None:
        self.payments.replace(read_lookup(self.spark, self.folder, "payment_lookup"))

    def ingest(
        self,
        window: Interval = DEFAULT_WINDOW,
        services: Sequence[str] = DEFAULT_SERVICES,
        full_refresh: bool = False,
    ) -> IngestReport:
        """Load the files from the window's start month through its end month into the landing table.

        Missing files are skipped. Although the window's end is exclusive, the end month's file is read because it
        contains late-arriving rows for this window.
        """
        selected_services = [get_taxi_service(name) for name in dict.fromkeys(services)]
        if not selected_services:
            raise ValueError("choose at least one service")
        months = months_through(window.start, window.end)
        extracted_at = self.clock()
        dfs, files, missing_files = [], [], []
        for service in selected_services:
            files_by_month = self._deliveries(service)
            available_files = [
                files_by_month[month] for month in months if month in files_by_month
            ]
            missing_files += [
                f"{service.raw_table}_{month:%Y-%m}.parquet"
                for month in months
                if month not in files_by_month
            ]
            files += available_files
            feed = read_conformed(self.spark, available_files, FEED_COLUMNS[service])
            dfs.append(models.to_landing_schema(feed, service, extracted_at))
        if (
            full_refresh
            and not files
            and self.landing.exists()
            and self.landing.partitions()
        ):
            raise FileNotFoundError(
                f"the window has no file in {self.folder}: {self.landing.name} would be emptied"
            )
        write_landing = self.landing.replace if full_refresh else self.landing.append
        _, row_counts = run_concurrently(
            self.spark,
            [
                lambda: write_landing(union_all(dfs)),
                lambda: count_rows(self.spark, files),
            ],
        )
        for file_name, row_count in row_counts.items():
            log.info("landed %d rows from %s", row_count, file_name)
        if missing_files:
            log.warning(
                "skipped %d missing files: %s",
                len(missing_files),
                ", ".join(missing_files),
            )
        return IngestReport(row_counts, missing_files)

    def clean_window(self, window: Interval, full_refresh: bool = False) -> None:
        clean_df = models.clean_trips(
            self.landing.read_interval(window), self.payments.read(), window
        )
        write_window(self.clean, clean_df, window, full_refresh)

    def report_window(self, window: Interval, full_refresh: bool = False) -> None:
        write_window(
            self.report,
            models.trips_report(self.clean.read_interval(window)),
            window,
            full_refresh,
        )

    def record_history(self, window: Interval) -> None:
        """Overwrite the window in the history table, which holds every version of each clean trip."""
        history_df = models.build_clean_trip_history(
            self.landing.read_interval(window), self.payments.read(), window
        )
        write_window(self.history, history_df, window)

    def check(self, stages: Sequence[str] = STAGES) -> list[Row]:
        return run_and_log_checks(
            self.namespace,
            {name: WINDOW_CHECKS[name] for name in map(_CHECKED_TABLES.get, stages)},
        )

    def _deliveries(self, service: Service) -> dict[date, Delivery]:
        return {
            file.month: file
            for file in list_deliveries(self.spark, self.folder, service, "parquet")
        }


def write_window(
    table: Table, df: DataFrame, window: Interval, full_refresh: bool = False
) -> None:
    if full_refresh:
        table.replace(df)
    else:
        replace_interval(table, df, window)


def compute_daily_totals(report: DataFrame) -> DataFrame:
    """Aggregate a report's trip counts, tips and revenue by pickup date and taxi type."""
    return report.groupBy(
        *aliased_columns(pickup_date=day_of("pickup_datetime")), "taxi_type"
    ).agg(
        *aliased_columns(
            trip_count="sum(trip_count)",
            total_tips=sum_as_money("total_tips"),
            total_revenue=sum_as_money("total_revenue"),
        )
    )
