"""Bulk load of all monthly CSV files into the three raw tables."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from flagfall.functions import aliased_columns
from flagfall.functions.amounts import MONEY_SUM, to_money
from flagfall.functions.times import month_of
from flagfall.operators.shapes import union_all
from flagfall.runtime.threads import run_concurrently
from flagfall.services import ALL_SERVICES, Service
from flagfall.sources.csv_files import read_deliveries
from flagfall.sources.deliveries import list_deliveries
from flagfall.tables.layout import Layout
from flagfall.tables.namespace import Namespace, TableProvider
from flagfall.tables.table import Table


def raw_table(raw: Namespace, service: Service) -> Table:
    return Table(raw, service.raw_table, Layout(service.pickup))


def bulk_load(
    raw: Namespace,
    source_dir: str,
    services: Iterable[Service] = ALL_SERVICES,
    allow_empty: bool = False,
) -> None:
    """Reload each service's raw table from all its files, partitioned by pickup time.

    A malformed file leaves its table unchanged. If a non-empty table has no source files, ``FileNotFoundError`` is
    raised before anything is loaded, unless ``allow_empty`` is set. The files are already split by month, so they
    are written without a shuffle.
    """
    load_tasks = []
    for service in services:
        table = raw_table(raw, service)
        paths = [
            delivery.path
            for delivery in list_deliveries(raw.spark, source_dir, service, "csv")
        ]
        if not (paths or allow_empty) and table.exists() and table.partitions():
            raise FileNotFoundError(
                f"{source_dir} has no {service.name} files, so {table.name} would be emptied"
            )
        load_tasks.append(
            partial(
                table.reload,
                read_deliveries(raw.spark, paths, service.columns),
                grouped=True,
            )
        )
    run_concurrently(raw.spark, load_tasks)


def summarize_raw_tables(raw: TableProvider) -> DataFrame:
    """Per service and pickup month: rows, rows with a vendor or base, different rows and revenue."""

    def summarize_service(service: Service) -> DataFrame:
        # Pre-aggregate identical rows, so the table is shuffled once and duplicates are combined map-side.
        row_counts = raw.read(service.raw_table).groupBy(*service.columns).count()
        revenue_expr = (
            f"sum({to_money('total_amount')} * count)"
            if "total_amount" in service.columns
            else "NULL"
        )
        groups = row_counts.groupBy(
            *aliased_columns(
                service=f"'{service.name}'", pickup_month=month_of(service.pickup)
            )
        )
        return groups.agg(
            *aliased_columns(
                row_count="sum(count)",
                identified_rows=f"sum(if({service.reporter} IS NULL, 0, count))",
                distinct_rows="count(*)",
                total_revenue=f"CAST({revenue_expr} AS {MONEY_SUM})",
            )
        )

    return union_all(map(summarize_service, ALL_SERVICES))
