"""Source file audits: malformed lines, column types, file sizes and completeness."""

from codecs import BOM_UTF8
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions import aliased_columns
from flagfall.functions.amounts import sum_as_money
from flagfall.functions.csv_fields import (
    DECIMAL,
    INTEGER,
    is_valid_timestamp,
    matches_pattern,
    split_fields,
)
from flagfall.functions.times import first_of_month
from flagfall.operators.shapes import literal_frame, union_all
from flagfall.runtime.folders import Folder
from flagfall.runtime.threads import run_concurrently
from flagfall.services import TAXI_SERVICES
from flagfall.sources.csv_files import get_csv_columns, read_lines, validate_lines
from flagfall.sources.deliveries import delivery_name_expr, name_of


def malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return each line that would cause a yellow or green file to be rejected, with its line number and reason."""
    data_lines_df = lines_df.filter("line_no != 1")
    validated_df = union_all(
        validate_lines(
            data_lines_df.filter(f"startswith(file_name, '{service.name}_')"),
            get_csv_columns(service),
        )
        for service in TAXI_SERVICES
    )
    return validated_df.filter("fault IS NOT NULL").selectExpr(
        "file_name", "line_no", "fault AS reason", "line_text"
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and header column.

    Lines whose field count differs from the header's are skipped. Values are aggregated by field count
    before the join to the headers, so the lines themselves are never joined or shuffled.
    """
    fields_df = lines_df.selectExpr(
        "file_name", "line_no", f"explode(array({split_fields('line_text')})) AS fields"
    )
    values_df = (
        fields_df.selectExpr("*", "size(fields) AS width")
        .selectExpr(
            "file_name", "line_no", "width", "posexplode(fields) AS (position, value)"
        )
        .fillna("", "value")
    )
    type_code_expr = f"""CASE
        WHEN value = '' THEN NULL
        WHEN {matches_pattern("value", INTEGER)} THEN 1
        WHEN {matches_pattern("value", DECIMAL)} THEN 2
        WHEN {is_valid_timestamp("value")} THEN 3
        ELSE 4
    END"""
    inferred_type_expr = """CASE
        WHEN max(kind) = 1 THEN 'integer'
        WHEN max(kind) = 2 THEN 'double'
        WHEN min(kind) = 3 AND max(kind) = 3 THEN 'timestamp'
    END"""
    field_key = ["file_name", "width", "position"]
    field_stats_df = (
        values_df.filter("line_no != 1")
        .selectExpr(*field_key, f"{type_code_expr} AS kind")
        .groupBy(*field_key)
        .agg(
            *aliased_columns(
                value_count="count(kind)", inferred_type=inferred_type_expr
            )
        )
    )
    return (
        values_df.filter("line_no = 1")
        .join(field_stats_df, field_key, "left")
        .selectExpr(
            "file_name",
            "position + 1 AS field_no",
            "value AS column_name",
            "coalesce(value_count, 0) AS value_count",
            "coalesce(inferred_type, 'string') AS inferred_type",
        )
    )


def audit_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Count data rows and uncompressed bytes per CSV delivery, even if empty. Repeated part-file headers count once."""

    def get_bom_length(path: str) -> tuple[str, int]:
        """Return the file name and the length of its byte-order mark, which Spark's line reader strips."""
        folder, _, name = path.rstrip("/").rpartition("/")
        has_bom = (
            Folder(spark, folder or ".").first_bytes(name, len(BOM_UTF8)) == BOM_UTF8
        )
        return name_of(path), len(BOM_UTF8) if has_bom else 0

    bom_lengths = run_concurrently(
        spark, [partial(get_bom_length, path) for path in paths]
    )
    lines_df = read_lines(spark, paths).selectExpr(
        "*", "octet_length(line_text) + 1L AS bytes"
    )
    part_stats_df = lines_df.groupBy("path").agg(
        *aliased_columns(
            lines="count(*)",
            bytes="sum(bytes)",
            header="min_by(bytes, position) FILTER (WHERE block = 0)",
        )
    )
    file_stats_df = part_stats_df.groupBy(
        *aliased_columns(file_name=delivery_name_expr("path"))
    ).agg(
        *aliased_columns(
            data_rows="sum(lines - 1)", bytes="sum(bytes - header) + max(header)"
        )
    )
    all_files_df = literal_frame(
        spark, dict(bom_lengths).items(), {"file_name": "string", "mark": "bigint"}
    )
    audit_df = all_files_df.join(file_stats_df, "file_name", "left").fillna(0)
    return audit_df.selectExpr(
        "file_name", "data_rows", "mark + bytes AS uncompressed_bytes"
    )


def compute_control_totals(raw_df: DataFrame) -> DataFrame:
    """Compute control totals per monthly yellow trip file for the columns prone to schema drift."""
    return raw_df.groupBy("file_month").agg(
        *aliased_columns(
            row_count="count(*)",
            passengers=sum_as_money("passenger_count"),
            airport_fees=sum_as_money("airport_fee"),
            congestion_surcharges=sum_as_money("congestion_surcharge"),
            total_revenue=sum_as_money("total_amount"),
        )
    )


def delivery_gaps(
    df: DataFrame, min_volume_ratio: float = 0.5, due: date | None = None
) -> DataFrame:
    """Report the row count, number of preceding missing months and a low-volume flag per source table and file month.

    Ingestion skips missing files and accepts truncated ones, so neither shows up as a failure elsewhere. A file is
    flagged ``is_thin`` if its row count is below ``min_volume_ratio`` times the median of its neighbours, up to three
    on each side. If a source's latest file predates the ``due`` month, that month gets a flagged entry with zero rows.
    """
    month_window = "OVER (PARTITION BY source_table ORDER BY file_month)"
    neighbour_counts = ", ".join(
        f"{fn}(row_count, {offset}) {month_window}"
        for fn in ("lag", "lead")
        for offset in (1, 2, 3)
    )
    median = "(get(neighbours, int((size(neighbours) - 1) / 2)) + get(neighbours, int(size(neighbours) / 2))) / 2"
    counts_df = df.groupBy("source_table", "file_month").agg(
        *aliased_columns(row_count="count(*)")
    )
    files_df = counts_df.selectExpr(
        "*", f"sort_array(array_compact(array({neighbour_counts}))) AS neighbours"
    )
    files_df = files_df.selectExpr(
        *counts_df.columns,
        f"(row_count < {min_volume_ratio} * {median}) IS TRUE AS is_thin",
    )
    if due:
        due_month = f"DATE '{first_of_month(due)}'"
        overdue_df = (
            counts_df.groupBy("source_table")
            .agg(*aliased_columns(newest="max(file_month)"))
            .filter(f"newest < {due_month}")
        )
        files_df = files_df.union(
            overdue_df.selectExpr("source_table", due_month, "0L", "true")
        )
    months_missing_expr = f"coalesce(int(months_between(file_month, lag(file_month) {month_window})) - 1, 0)"
    return files_df.selectExpr(
        *counts_df.columns, f"{months_missing_expr} AS months_missing", "is_thin"
    )
