"""Source freshness checks, based on the age of each source's latest row."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from flagfall.functions.times import seconds_between, timestamp_literal
from flagfall.operators.shapes import union_labelled
from flagfall.services import ALL_SERVICES
from flagfall.sources.dataset import read_raw_tables
from flagfall.tables.namespace import TableProvider


def check_freshness(
    df: DataFrame,
    time_column: str,
    now: datetime,
    warn_after: timedelta = timedelta(hours=24),
    error_after: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Return one row with the latest timestamp, its wall-clock age and a status (``error`` if no timestamp exists)."""
    status_expr = f"""CASE
        WHEN age_seconds <= {warn_after.total_seconds()} THEN 'pass'
        WHEN age_seconds <= {error_after.total_seconds()} THEN 'warn'
        ELSE 'error'
    END"""
    return (
        df.selectExpr(f"max({time_column}) AS latest")
        .selectExpr(
            "latest",
            f"{seconds_between('latest', timestamp_literal(now))} AS age_seconds",
        )
        .selectExpr("*", f"{status_expr} AS status")
    )


def check_raw_freshness(sources: TableProvider, now: datetime) -> DataFrame:
    """Check each raw table's freshness by pickup time. Timestamps from misconfigured clocks are not excluded."""
    results = {
        service.raw_table: check_freshness(df, service.pickup, now)
        for service, df in read_raw_tables(sources, ALL_SERVICES)
    }
    return union_labelled("source_table", results).withColumnRenamed(
        "latest", "latest_pickup"
    )
