"""End-to-end jobs that run on a directory of source tables.

Each job takes a SparkSession and the directory, writes its tables to a new scratch namespace, and returns
the result. To persist the tables, call the underlying job with your own namespace.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions import Sql, aliased_columns
from flagfall.functions.amounts import sum_as_money
from flagfall.functions.times import Interval, timestamp_literal
from flagfall.operators.dedup import SurvivorshipRule, keep_best
from flagfall.operators.shapes import conform_to_schema, empty_frame, union_all
from flagfall.plans import fact_updates, revenue_refresh, star_models, window_models
from flagfall.plans.monthly_load import MonthlyLoad
from flagfall.plans.staging import STG_FHV, STG_GREEN, STG_YELLOW, StagingModel
from flagfall.plans.window_job import PICKUP_LAYOUT, FULL_HISTORY
from flagfall.runtime.scratch import materialize
from flagfall.runtime.threads import run_concurrently
from flagfall.services import GREEN, TAXI_SERVICES, YELLOW, Service
from flagfall.sources.dataset import Dataset
from flagfall.tables import merges
from flagfall.tables.namespace import Namespace
from flagfall.tables.table import Table

INCREMENTAL_RUN_DATES = (date(2020, 1, 1), date(2020, 7, 1), date(2020, 12, 1))


@dataclass(frozen=True)
class _FilteredSources(Dataset):
    """Source tables filtered to a subset of the monthly files. Lookup tables are not filtered."""

    files: Sql

    def read(self, name: str) -> DataFrame:
        df = super().read(name)
        return df.filter(self.files) if "file_month" in df.columns else df


def stg_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of green trips with a non-null vendor, using standardized column names and types."""
    return _publish_view(spark, data_dir, STG_GREEN)


def stg_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of yellow trips with a non-null vendor, using standardized column names and types."""
    return _publish_view(spark, data_dir, STG_YELLOW)


def stg_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of for-hire trips with a non-null dispatching base, using standardized column names."""
    return _publish_view(spark, data_dir, STG_FHV)


def trips_unioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the union of the staged green and yellow trips."""
    return _write_and_read_table(
        "trips_unioned", star_models.build_trips_unioned(Dataset(spark, data_dir))
    )


def trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated taxi trips with a surrogate key and a payment description."""
    sources = Dataset(spark, data_dir)
    enriched = star_models.trips_enriched(
        star_models.build_trips_unioned(sources), sources.read("payment_type_lookup")
    )
    return _write_and_read_table("trips_enriched", enriched)


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table: one row per taxi trip, with zone names and duration."""
    table = fact_updates.fact_table(Namespace.scratch(spark, "star"))
    fact_updates.update_fact_from_sources(table, Dataset(spark, data_dir))
    return table.read()


def dim_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vendor dimension: the ID and name of each vendor that has trips."""
    # Skip deduplication: the vendor is part of the trip key, so it cannot change the set of vendors.
    return _write_and_read_table(
        "dim_vendors",
        star_models.dim_vendors(
            star_models.build_trips_unioned(Dataset(spark, data_dir))
        ),
    )


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue, trip counts and averages by pickup zone, month and service."""
    fact = star_models.build_fact_trips(Dataset(spark, data_dir))
    return _write_and_read_table(
        "monthly_zone_revenue", star_models.monthly_zone_revenue(fact)
    )


def fct_trips_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table incrementally over four runs, each with more monthly files available."""
    return _run_incrementally(spark, data_dir).read()


def fct_trips_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the incrementally loaded fact table and compare monthly totals to show what it had missed."""
    table = _run_incrementally(spark, data_dir)
    incremental_totals = materialize(fact_updates.fact_totals_by_month(table.read()))
    fact_updates.update_fact_from_sources(
        table, Dataset(spark, data_dir), full_refresh=True
    )
    return fact_updates.compare_totals(
        incremental_totals, fact_updates.fact_totals_by_month(table.read())
    )


def monthly_revenue_refresh(
    spark: SparkSession, data_dir: str, cutoff_month: date = date(2020, 12, 1)
) -> DataFrame:
    """Write monthly revenue from the files before ``cutoff_month``, then refresh the months affected by the rest."""
    table = revenue_refresh.revenue_table(Namespace.scratch(spark, "star"))
    initial_sources = _FilteredSources(
        spark, data_dir, f"file_month < DATE '{cutoff_month}'"
    )
    new_sources = _FilteredSources(
        spark, data_dir, f"file_month >= DATE '{cutoff_month}'"
    )
    revenue_refresh.store_monthly_revenue(
        table, star_models.build_fact_trips(initial_sources)
    )
    fact = star_models.build_fact_trips(Dataset(spark, data_dir))
    revenue_refresh.refresh_monthly_revenue(
        table, fact, arrivals=star_models.build_trips_unioned(new_sources)
    )
    return table.read()


def monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both taxi services through 2019, then for all months. Reloading the overlap is idempotent."""
    sources = Dataset(spark, data_dir)
    namespace = Namespace.scratch(spark, "loads")

    def backfill_service(service: Service) -> DataFrame:
        loader = MonthlyLoad(namespace, service.name, service.columns)
        history = sources.read(service.raw_table)
        loader.backfill(history, last=date(2019, 12, 1))
        loader.backfill(history)
        return loader.table.read().selectExpr(
            f"'{service.name}' AS taxi_type",
            "unique_row_id",
            "filename",
            f"{service.pickup} AS pickup_datetime",
            "tip_amount",
            "total_amount",
        )

    return union_all(
        run_concurrently(
            spark, [partial(backfill_service, service) for service in TAXI_SERVICES]
        )
    )


def clean_trips(
    spark: SparkSession, data_dir: str, window: Interval = FULL_HISTORY
) -> DataFrame:
    """Write the latest extracted version of each valid landed trip in the window."""
    table = Table(Namespace.scratch(spark, "window"), "clean_trips", PICKUP_LAYOUT)
    merges.replace_interval(
        table, window_models.build_clean_trips(Dataset(spark, data_dir), window), window
    )
    return table.read()


def clean_trip_history(
    spark: SparkSession, data_dir: str, window: Interval = FULL_HISTORY
) -> DataFrame:
    """Write every version of each clean trip with its validity period (SCD Type 2), for point-in-time reporting."""
    sources = Dataset(spark, data_dir)
    table = Table(
        Namespace.scratch(spark, "window"), "clean_trip_history", PICKUP_LAYOUT
    )
    history = window_models.build_clean_trip_history(
        sources.read("trip_extracts"), sources.read("payment_lookup"), window
    )
    merges.replace_interval(table, history, window)
    return table.read()


def trips_report(
    spark: SparkSession, data_dir: str, window: Interval = FULL_HISTORY
) -> DataFrame:
    """Write the window's trip, passenger and amount totals by pickup timestamp, taxi type and payment type."""
    table = Table(Namespace.scratch(spark, "window"), "trips_report", PICKUP_LAYOUT)
    report = window_models.trips_report(
        window_models.build_clean_trips(Dataset(spark, data_dir), window)
    )
    merges.replace_interval(table, report, window)
    return table.read()


def daily_trips_report(
    spark: SparkSession, data_dir: str, window: Interval = FULL_HISTORY
) -> DataFrame:
    """Return the window's trip, passenger and amount totals by pickup date, taxi type and payment type."""
    return window_models.daily_trips_report(
        window_models.build_clean_trips(Dataset(spark, data_dir), window)
    )


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extraction batches, oldest first, so that corrections overwrite existing trips."""
    key_columns = window_models.TRIP_KEY
    value_columns = ("payment_type", "tip_amount", "total_amount", "extracted_at")
    rule = SurvivorshipRule(
        key_columns,
        order=("total_amount", "payment_type", "tip_amount"),
        greatest=("total_amount",),
    )
    extracts = (
        Dataset(spark, data_dir)
        .read("trip_extracts")
        .selectExpr(*key_columns, *value_columns)
    )
    table = Table(Namespace.scratch(spark, "extracts"), "current_trips", PICKUP_LAYOUT)
    table.create_if_absent(dict(extracts.dtypes))
    for batch in _iter_extraction_batches(extracts):
        merges.upsert(
            table, keep_best(batch.dropna(subset=key_columns), rule), key_columns
        )
    return table.read()


def delete_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each extraction batch with delete+insert, oldest first, replacing all rows of a redelivered trip."""
    key_columns = ("taxi_type", "vendor_id", "pickup_datetime", "pu_location_id")
    value_columns = (
        "dropoff_datetime",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "extracted_at",
    )
    extracts = (
        Dataset(spark, data_dir)
        .read("trip_extracts")
        .selectExpr(*key_columns, *value_columns)
    )
    table = Table(Namespace.scratch(spark, "extracts"), "trip_charges", PICKUP_LAYOUT)
    table.create_if_absent(dict(extracts.dtypes))
    for batch in _iter_extraction_batches(extracts):
        merges.delete_insert(table, batch, key_columns)
    return table.read()


def replace_interval(
    spark: SparkSession,
    data_dir: str,
    clean_window: Interval = Interval(datetime(2023, 2, 10, 12), datetime(2023, 4, 20)),
    delete_window: Interval = Interval.of_month(date(2023, 5, 1)),
) -> DataFrame:
    """Write all landed trips, overwrite ``clean_window`` with clean trips, and delete the rows in ``delete_window``."""
    sources = Dataset(spark, data_dir)
    columns = (*window_models.TRIP_KEY, "total_amount", "extracted_at")
    table = Table(Namespace.scratch(spark, "extracts"), "landed_trips", PICKUP_LAYOUT)
    table.replace(sources.read("trip_extracts").selectExpr(*columns))
    merges.replace_interval(
        table,
        window_models.build_clean_trips(sources, clean_window).selectExpr(*columns),
        clean_window,
    )
    merges.replace_interval(table, empty_frame(spark, table.columns()), delete_window)
    return table.read()


def append_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three trip file schemas with schema evolution, and return non-null counts and totals by file month."""
    sources = Dataset(spark, data_dir)
    table = Table(Namespace.scratch(spark, "history"), "all_trips")
    history = sources.read("yellow_tripdata")
    table.append(
        conform_to_schema(
            history,
            dict(history.dtypes)
            | {"passenger_count": "double", "ratecodeid": "double"},
        )
    )
    table.append(sources.read("yellow_feed"), new_columns=True)
    green_to_yellow_columns = {
        GREEN.pickup: YELLOW.pickup,
        GREEN.dropoff: YELLOW.dropoff,
    }
    table.append(
        sources.read("green_feed").withColumnsRenamed(green_to_yellow_columns),
        new_columns=True,
    )
    non_null_counts = {
        f"{name}_rows": f"count({name})"
        for name in ("airport_fee", "ehail_fee", "trip_type")
    }
    sums = {
        "airport_fees": sum_as_money("airport_fee"),
        "total_revenue": sum_as_money("total_amount"),
    }
    return (
        table.read()
        .groupBy("file_month")
        .agg(*aliased_columns(row_count="count(*)", **non_null_counts, **sums))
    )


def _publish_view(spark: SparkSession, data_dir: str, model: StagingModel) -> DataFrame:
    namespace = Namespace.scratch(spark, "star")
    Dataset(spark, data_dir).publish(namespace, [model.service.raw_table])
    model.publish(namespace, raw=namespace)
    return namespace.read(model.name)


def _write_and_read_table(name: str, rows: DataFrame) -> DataFrame:
    table = Table(Namespace.scratch(rows.sparkSession, "star"), name)
    table.replace(rows)
    return table.read()


def _run_incrementally(spark: SparkSession, data_dir: str) -> Table:
    table = fact_updates.fact_table(Namespace.scratch(spark, "star"))
    for file_filter in [
        *(f"file_month < DATE '{run_date}'" for run_date in INCREMENTAL_RUN_DATES),
        "true",
    ]:
        fact_updates.update_fact_from_sources(
            table, _FilteredSources(spark, data_dir, file_filter)
        )
    return table


def _iter_extraction_batches(extracts: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch per ingest run, oldest first. Only the extraction timestamps are collected to the driver."""
    for (extracted_at,) in sorted(extracts.select("extracted_at").distinct().collect()):
        yield extracts.filter(f"extracted_at = {timestamp_literal(extracted_at)}")
