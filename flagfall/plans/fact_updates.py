"""Incremental updates and full refreshes of the fact table, validated against its schema contract."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flagfall.functions import aliased_columns
from flagfall.functions.amounts import MONEY_SUM, sum_money
from flagfall.functions.times import month_of, timestamp_literal
from flagfall.operators.shapes import literal_frame
from flagfall.plans.star_models import FACT_COLUMNS, TRIP_LAYOUT, build_fact_trips
from flagfall.quality.contract import ContractError, enforce_schema
from flagfall.tables.merges import upsert
from flagfall.tables.namespace import Namespace, TableProvider
from flagfall.tables.table import Table


def fact_table(namespace: Namespace) -> Table:
    return Table(namespace, "fct_trips", TRIP_LAYOUT)


def update_fact(
    table: Table,
    fact_df: DataFrame,
    full_refresh: bool = False,
    grouped: bool = False,
    mark: datetime | None = None,
) -> None:
    """Upsert trips after the high-water mark (the latest stored pickup); a first run or full refresh writes all trips.

    The mark is exclusive and shared by both services. Until a full refresh, late-arriving rows are skipped and a single
    future-dated trip blocks subsequent loads. Older rows are filtered out at the scan, before any shuffle.
    Trips already ``grouped`` by pickup time are written without repartitioning. A caller that has held the table's
    ``exclusive`` lock since reading the high-water mark can pass it as ``mark`` to avoid reading it again.
    """
    fact_df = enforce_schema(fact_df, FACT_COLUMNS)
    with table.exclusive():
        mark = None if full_refresh else mark or table.latest_time()
        if mark is None:
            table.replace(fact_df, grouped)
        else:
            new_trips = fact_df.filter(f"pickup_datetime > {timestamp_literal(mark)}")
            upsert(table, new_trips, ["trip_id"], new_columns=True, grouped=grouped)


def update_fact_from_sources(
    table: Table, sources: TableProvider, full_refresh: bool = False
) -> None:
    """Run ``update_fact`` from the raw tables. One shuffle deduplicates the trips and partitions them for writing."""
    with table.exclusive():
        mark = None if full_refresh else table.latest_time()
        update_fact(
            table,
            build_fact_trips(sources, after=mark, grouped=True),
            full_refresh,
            grouped=True,
            mark=mark,
        )


def try_replace_fact(table: Table, candidates: Mapping[str, DataFrame]) -> DataFrame:
    """Attempt a full refresh with each candidate in order, and report each outcome with the resulting table totals."""
    table.create_if_absent(FACT_COLUMNS)
    attempts = []
    for name, candidate in candidates.items():
        try:
            update_fact(table, candidate, full_refresh=True)
            result = (True, None, None)
        except ContractError as error:
            result = (False, *error.breaches[0])
        stored_totals = (
            table.read()
            .selectExpr("count(*)", f"string({sum_money('total_amount')})")
            .first()
        )
        attempts.append((name, *result, *stored_totals))
    result_columns = {
        "candidate": "string",
        "accepted": "boolean",
        "problem": "string",
        "column_name": "string",
    }
    return literal_frame(
        table.spark,
        attempts,
        result_columns | {"stored_rows": "bigint", "stored_revenue": MONEY_SUM},
    )


def fact_totals_by_month(fact_df: DataFrame) -> DataFrame:
    groups = fact_df.groupBy(
        "service_type", *aliased_columns(pickup_month=month_of("pickup_datetime"))
    )
    return groups.agg(
        *aliased_columns(trips="count(*)", revenue=sum_money("total_amount"))
    )


def compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two results of ``fact_totals_by_month`` side by side."""
    combined = before.withColumn("later", lit(False)).unionByName(
        after.withColumn("later", lit(True))
    )
    return combined.groupBy("service_type", "pickup_month").agg(
        *aliased_columns(
            trips_before="sum(if(later, 0, trips))",
            trips_after="sum(if(later, trips, 0))",
            revenue_before="max(revenue) FILTER (WHERE NOT later)",
            revenue_after="max(revenue) FILTER (WHERE later)",
        )
    )
