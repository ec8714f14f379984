"""Build and publish the star schema's tables and views."""

from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Row

from flagfall.functions.amounts import MONEY_SUM, sum_money
from flagfall.functions.times import Interval, first_of_month
from flagfall.operators.shapes import union_all
from flagfall.plans import star_models as models
from flagfall.plans.fact_updates import fact_table, update_fact
from flagfall.plans.staging import STG_FHV, STG_GREEN, STG_YELLOW
from flagfall.quality.checks import run_and_log_checks
from flagfall.quality.suites import STAR_SCHEMA_CHECKS
from flagfall.runtime.threads import run_concurrently
from flagfall.sources.csv_files import read_lookup
from flagfall.tables.namespace import Namespace
from flagfall.tables.table import Table

LOOKUP_TABLES = ("taxi_zone_lookup", "payment_type_lookup")

_SUMMARISED = "summarised"


@dataclass(frozen=True)
class Target:
    """A target environment: a namespace suffix and an optional pickup interval for filtering taxi trips."""

    suffix: str = ""
    pickups: Interval | None = None


TARGETS = {"prod": Target(), "dev": Target("_dev", Interval.of_month(date(2019, 1, 1)))}


def build_star_schema(
    raw: Namespace,
    lookup_dir: str,
    namespace: str,
    target: str = "prod",
    warehouse_dir: str | None = None,
    full_refresh: bool = False,
) -> tuple[Namespace, list[Row]]:
    """Load the lookup files, publish all nine models and run their data quality checks.

    The dev target writes to ``<namespace>_dev``, so it never affects production. Failed checks are logged and
    returned, but do not fail the build. An interrupted build can be completed by rerunning it.
    ``warehouse_dir`` is the parent directory for a new namespace, and defaults to the session's warehouse.
    """
    if target not in TARGETS:
        raise ValueError(f"unknown target {target!r}: choose {' or '.join(TARGETS)}")
    spark = raw.spark
    name = namespace + TARGETS[target].suffix
    star = Namespace(spark, name, f"{warehouse_dir}/{name}" if warehouse_dir else None)
    load_tasks = [
        partial(Table(star, table).replace, read_lookup(spark, lookup_dir, table))
        for table in LOOKUP_TABLES
    ]
    run_concurrently(spark, load_tasks)
    publish_models(star, raw, TARGETS[target].pickups, full_refresh)
    return star, run_and_log_checks(star, STAR_SCHEMA_CHECKS)


def load_zone_dimension(star: Namespace, lookup_dir: str) -> None:
    """Rebuild only ``dim_zones`` from the lookup file, e.g. after zone names are corrected."""
    Table(star, "dim_zones").replace(
        models.dim_zones(read_lookup(star.spark, lookup_dir, "taxi_zone_lookup"))
    )


def publish_models(
    star: Namespace,
    raw: Namespace,
    pickups: Interval | None = None,
    full_refresh: bool = False,
) -> None:
    """Publish three staging views and write six tables. The namespace must already contain the lookup tables."""
    for model in (
        STG_GREEN.restricted_to(pickups),
        STG_YELLOW.restricted_to(pickups),
        STG_FHV,
    ):
        model.publish(star, raw)

    enriched = Table(star, "trips_enriched", models.TRIP_LAYOUT)

    def write_trips() -> None:
        Table(star, "trips_unioned").replace(
            models.trips_unioned(star.read("stg_green"), star.read("stg_yellow"))
        )
        trips = models.trips_enriched(
            star.read("trips_unioned"), star.read("payment_type_lookup"), grouped=True
        )
        enriched.replace(trips, grouped=True)

    write_zones = partial(
        Table(star, "dim_zones").replace,
        models.dim_zones(star.read("taxi_zone_lookup")),
    )
    run_concurrently(star.spark, [write_trips, write_zones])
    _update_marts(star, enriched, full_refresh)


def _update_marts(star: Namespace, enriched: Table, full_refresh: bool) -> None:
    """Update the fact table and its two summary tables, reading only from the high watermark's month onward.

    A flag on the fact table records whether the summaries completed, so they are rebuilt after an interrupted run.
    """
    fact = fact_table(star)
    vendors = Table(star, "dim_vendors")
    revenue = Table(star, "monthly_zone_revenue")
    with fact.exclusive():
        watermark = None if full_refresh else fact.latest_time()
        refresh_window = (
            Interval(first_of_month(watermark), datetime.max) if watermark else None
        )
        can_update_incrementally = (
            refresh_window
            and fact.recall(_SUMMARISED)
            and vendors.exists()
            and revenue.exists()
        )
        fact.remember(_SUMMARISED, False)
        trips = (
            enriched.read_interval(refresh_window)
            if refresh_window
            else enriched.read()
        )
        # Enriched trips are read by partition, so no shuffle is needed unless the fact table's partitions are finer.
        grouped = enriched.layout.grain in (fact.layout.grain, "day")
        update_fact(
            fact,
            models.fct_trips(trips, star.read("dim_zones")),
            full_refresh,
            grouped,
            watermark,
        )

        affected_trips = (
            fact.read_interval(refresh_window)
            if can_update_incrementally
            else fact.read()
        )
        vendors_df, revenue_df = models.dim_vendors(
            affected_trips
        ), models.monthly_zone_revenue(affected_trips)
        if can_update_incrementally:
            unchanged_revenue = revenue.read().filter(
                f"(revenue_month >= DATE '{refresh_window.start}') IS NOT TRUE"
            )
            vendors_df, revenue_df = vendors.read().union(
                vendors_df
            ).distinct(), unchanged_revenue.union(revenue_df)
        run_concurrently(
            star.spark,
            [
                partial(vendors.replace, vendors_df),
                partial(revenue.replace, revenue_df),
            ],
        )
        fact.remember(_SUMMARISED, True)


def describe_models(star: Namespace) -> DataFrame:
    """Return the materialization (view or table), row count and total revenue of each published model."""
    no_revenue = "NULL"
    trip_revenue = sum_money("total_amount")
    revenue_exprs = {
        "stg_green": trip_revenue,
        "stg_yellow": trip_revenue,
        "stg_fhv": no_revenue,
        "trips_unioned": trip_revenue,
        "trips_enriched": trip_revenue,
        "dim_zones": no_revenue,
        "fct_trips": trip_revenue,
        "dim_vendors": no_revenue,
        "monthly_zone_revenue": "sum(revenue_monthly_total_amount)",
    }
    views = star.views()
    return union_all(
        star.read(model).selectExpr(
            f"'{model}' AS model",
            f"'{'view' if model in views else 'table'}' AS stored_as",
            "count(*) AS row_count",
            f"CAST({revenue_expr} AS {MONEY_SUM}) AS total_revenue",
        )
        for model, revenue_expr in revenue_exprs.items()
    )
