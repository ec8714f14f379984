"""Idempotent loading of monthly taxi CSV files, using row fingerprints and an insert-only merge.

A row is inserted unless its fingerprint was loaded from an earlier file. Duplicates within a file are kept, and a
redelivered trip is skipped even if it was amended. Each load is atomic.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from flagfall.functions import literal, aliased_columns
from flagfall.functions.identity import (
    fingerprint_fields,
    fingerprint_time,
    row_fingerprint,
)
from flagfall.functions.times import first_of_month
from flagfall.operators.joins import join_lookup
from flagfall.runtime.scratch import temporary_snapshot
from flagfall.schemas import Columns
from flagfall.services import Service, get_taxi_service
from flagfall.sources.csv_files import get_csv_columns, parse_lines, read_lines
from flagfall.sources.deliveries import (
    csv_name_expr,
    delivery_entry_expr,
    delivery_name_expr,
    list_deliveries,
    name_of,
)
from flagfall.tables.layout import Layout
from flagfall.tables.merges import insert_missing
from flagfall.tables.namespace import Namespace
from flagfall.tables.table import Table

log = logging.getLogger(__name__)

_REJECTED_FILES = "refused_files"


@dataclass(frozen=True)
class FileReport:
    """Load statistics for a single file."""

    filename: str
    data_lines: int
    malformed_lines: int

    @property
    def refused(self) -> bool:
        return self.malformed_lines > 0


class MonthlyLoad:
    """Loads one service's files into its ``<service>_trips`` table, creating it if it does not exist.

    ``columns`` declares the schema of the trip fields and defaults to ``get_csv_columns`` for the service.
    """

    def __init__(
        self,
        namespace: Namespace,
        service: str,
        columns: Columns | None = None,
        line_end: str = "\n",
    ) -> None:
        self.spark = namespace.spark
        self.namespace = namespace
        self.service = get_taxi_service(service)
        self.columns = columns or get_csv_columns(self.service)
        self.line_end = line_end
        has_string_ids = any(
            self.columns[name] == "string" for name in fingerprint_fields(self.service)
        )
        layout = Layout(
            fingerprint_time(self.service, has_string_ids), fixed_by="unique_row_id"
        )
        self.table = Table(namespace, f"{self.service.name}_trips", layout)
        self.table.create_if_absent(
            {"unique_row_id": "string", "filename": "string", **self.columns}
        )

    def load_month(self, folder: str, month: date) -> FileReport:
        """Load one month's file, raising ``FileNotFoundError`` if it is missing."""
        reports = self.load_months(folder, month, month)
        if not reports:
            raise FileNotFoundError(
                f"{folder} has no {self.service.name} CSV data for {month:%Y-%m}"
            )
        return reports[0]

    def load_months(self, folder: str, first: date, last: date) -> list[FileReport]:
        """Load the available files for an inclusive range of months."""
        deliveries = list_deliveries(self.spark, folder, self.service, "csv")
        return self.load_files(
            [
                file.path
                for file in deliveries
                if first_of_month(first) <= file.month <= last
            ]
        )

    def load_files(self, paths: Sequence[str]) -> list[FileReport]:
        """Load multiple files in one job, with the same result as loading them sequentially in filename order."""
        if not paths:
            return []
        reports = self.load_lines(read_lines(self.spark, paths, self.line_end))
        empty_filenames = set(map(name_of, paths)) - {
            report.filename for report in reports
        }
        empty_reports = [
            FileReport(name, data_lines=0, malformed_lines=0)
            for name in empty_filenames
        ]
        self._record(empty_reports)
        return sorted(reports + empty_reports, key=lambda report: report.filename)

    def load_lines(self, lines: DataFrame) -> list[FileReport]:
        """Load the numbered lines of complete files. Files with malformed lines are rejected; the rest still load."""
        # Each gzip file is decompressed by a single task. Parsing is far more expensive, so rebalance first.
        records = parse_lines(lines.hint("rebalance", "position"), self.columns)
        with (
            temporary_snapshot(self._with_fingerprint(records), self.spark) as parsed,
            temporary_snapshot(_summarize_file_parts(parsed), self.spark) as part_stats,
        ):
            file_stats = sorted(
                part_stats.groupBy("entry", "filename")
                .sum("data_lines", "malformed_lines")
                .collect()
            )
            if accepted := [
                literal(entry)
                for entry, *_, malformed_lines in file_stats
                if not malformed_lines
            ]:
                numbered_parts = part_stats.selectExpr(
                    "*",
                    f"array_position(array({', '.join(accepted)}), entry) AS file_no",
                )
                rows = join_lookup(
                    parsed, numbered_parts.filter("file_no > 0"), "path", "inner"
                )
                self._merge(rows.filter("position != header"), len(accepted) > 1)
        reports = [FileReport(*stats[1:]) for stats in file_stats]
        self._record(reports)
        return reports

    def refused_files(self) -> list[str]:
        """Return the names of files rejected on their most recent load attempt."""
        return self.table.recall(_REJECTED_FILES) or []

    def retry_refused(self, folder: str) -> list[FileReport]:
        """Retry rejected files in case they were corrected, and stop tracking any that no longer exist."""
        if not (rejected := self.refused_files()):
            return []
        pending_files = [
            file
            for file in list_deliveries(self.spark, folder, self.service, "csv")
            if file.name in rejected
        ]
        self.table.remember(_REJECTED_FILES, [file.name for file in pending_files])
        return self.load_files([file.path for file in pending_files])

    def backfill(
        self, source_df: DataFrame, first: date = date.min, last: date = date.max
    ) -> None:
        """Backfill a range of months from a raw table with a ``file_month`` column. Ranges may overlap."""
        month_filter = (
            f"file_month BETWEEN DATE '{first_of_month(first)}' AND DATE '{last}'"
        )
        file_exprs = (
            f"{csv_name_expr(self.service, 'file_month')} AS filename",
            "unix_date(file_month) AS file_no",
        )
        self._merge(
            self._with_fingerprint(
                source_df.filter(month_filter).selectExpr("*", *file_exprs)
            ),
            several_files=first != last,
        )

    def _record(self, reports: Sequence[FileReport]) -> None:
        for report in reports:
            if report.refused:
                log.warning(
                    "refused %s: %d malformed lines",
                    report.filename,
                    report.malformed_lines,
                )
            else:
                log.info("merged %d rows of %s", report.data_lines, report.filename)
        previously_rejected = set(self.refused_files())
        not_retried = previously_rejected - {report.filename for report in reports}
        if (
            rejected := not_retried
            | {report.filename for report in reports if report.refused}
        ) != previously_rejected:
            self.table.remember(_REJECTED_FILES, sorted(rejected))

    def _with_fingerprint(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr("*", f"{row_fingerprint(self.service)} AS unique_row_id")

    def _merge(self, fingerprinted_df: DataFrame, several_files: bool) -> None:
        batch = fingerprinted_df.selectExpr(
            "unique_row_id", "filename", *self.columns, "file_no"
        )
        if several_files:
            insert_missing(self.table, batch, ["unique_row_id"], arrival="file_no")
        else:
            insert_missing(self.table, batch.drop("file_no"), ["unique_row_id"])


def reconcile_row_counts(
    source_df: DataFrame, target_df: DataFrame, service: Service
) -> DataFrame:
    """Return per-file counts of rows read, stored and skipped, and of distinct stored fingerprints."""
    source_counts = source_df.groupBy("file_month").count()
    source_counts = source_counts.selectExpr(
        f"{csv_name_expr(service, 'file_month')} AS filename", "count AS rows_read"
    )
    counts_by_id = target_df.groupBy("filename", "unique_row_id").count()
    target_counts = counts_by_id.groupBy("filename").agg(
        *aliased_columns(rows_stored="sum(count)", distinct_ids="count(*)")
    )
    return (
        source_counts.join(target_counts, "filename", "left")
        .fillna(0)
        .selectExpr(
            "filename",
            "rows_read",
            "rows_stored",
            "rows_read - rows_stored AS rows_skipped",
            "distinct_ids",
        )
    )


def _summarize_file_parts(parsed: DataFrame) -> DataFrame:
    """Return each physical file's delivery, data and malformed line counts, and header position."""
    header_position = "min(position) FILTER (WHERE block = 0)"
    header_is_malformed = f"int({header_position} <=> min(position) FILTER (WHERE block = 0 AND fault IS NOT NULL))"
    agg_exprs = {
        "data_lines": "count(*) - 1",
        "malformed_lines": f"count(fault) - {header_is_malformed}",
        "header": header_position,
    }
    return parsed.groupBy("path").agg(
        *aliased_columns(
            entry=delivery_entry_expr("path"),
            filename=delivery_name_expr("path"),
            **agg_exprs,
        )
    )
