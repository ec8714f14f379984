"""Incremental refresh of the monthly revenue table, recomputing only the affected months."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flagfall.functions import Sql
from flagfall.functions.times import month_of, timestamp_literal
from flagfall.plans.star_models import monthly_zone_revenue
from flagfall.tables.layout import Layout
from flagfall.tables.merges import delete_insert
from flagfall.tables.namespace import Namespace
from flagfall.tables.table import Table


def revenue_table(namespace: Namespace) -> Table:
    return Table(
        namespace, "monthly_zone_revenue_current", Layout("revenue_month", "month")
    )


def store_monthly_revenue(table: Table, fact: DataFrame) -> None:
    """Build a monthly revenue table that ``refresh_monthly_revenue`` can update incrementally."""
    table.replace(monthly_zone_revenue(fact).withColumn("refreshed", lit(False)))


def refresh_monthly_revenue(table: Table, fact: DataFrame, arrivals: DataFrame) -> None:
    """Recompute revenue for each (service, pickup month) in ``arrivals`` and flag those rows as refreshed.

    ``fact`` must cover all input, including ``arrivals``. Duplicates of a trip share a pickup time, so each month
    can be recomputed independently and only the affected months are deduplicated.
    """
    affected_months = (
        arrivals.selectExpr("service_type", month_of("pickup_datetime"))
        .distinct()
        .collect()
    )
    if not affected_months:
        return
    affected_trips = fact.filter(
        " OR ".join(
            _pickup_month_predicate(service, month)
            for service, month in affected_months
        )
    )
    refreshed_revenue = monthly_zone_revenue(affected_trips).withColumn(
        "refreshed", lit(True)
    )
    delete_insert(
        table,
        refreshed_revenue,
        ["service_type", "revenue_month"],
        nulls_match=True,
        may_repeat=False,
    )


def _pickup_month_predicate(service: str, month: date | None) -> Sql:
    month_predicate = "pickup_datetime IS NULL"
    if month is not None:
        start = timestamp_literal(month)
        month_predicate = f"pickup_datetime >= {start} AND pickup_datetime < {start} + INTERVAL 1 MONTH"
    return f"(service_type = '{service}' AND {month_predicate})"
