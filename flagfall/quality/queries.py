"""Entry points for running checks and audits on a directory of source tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.shapes import union_labelled
from flagfall.plans import star_build, star_models, window_models
from flagfall.plans.window_job import FULL_HISTORY
from flagfall.quality import file_audits, identity_audits, load_audits, value_audits
from flagfall.quality.checks import get_failing_rows, run_checks
from flagfall.quality.freshness import check_raw_freshness
from flagfall.quality.suites import STAR_SCHEMA_CHECKS, WINDOW_CHECKS
from flagfall.schemas import SOURCE_TABLES
from flagfall.services import ALL_SERVICES, TAXI_SERVICES
from flagfall.sources.dataset import Dataset, read_raw_tables, read_raw_trips
from flagfall.tables.namespace import Namespace
from flagfall.tables.table import Table


def star_schema_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the star schema models and count the failures for each of their 33 declared checks."""
    namespace = Namespace.scratch(spark, "star")
    source_tables = [
        *(service.raw_table for service in ALL_SERVICES),
        *star_build.LOOKUP_TABLES,
    ]
    Dataset(spark, data_dir).publish(namespace, source_tables)
    star_build.publish_models(namespace, raw=namespace)
    return run_checks(namespace, STAR_SCHEMA_CHECKS)


def window_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the date-window job's models and count the failures for each of their 16 declared checks."""
    dataset = Dataset(spark, data_dir)
    namespace = Namespace.scratch(spark, "window")
    dataset.publish(namespace, ["payment_lookup"])
    Table(namespace, "clean_trips").replace(
        window_models.build_clean_trips(dataset, FULL_HISTORY)
    )
    Table(namespace, "trips_report").replace(
        window_models.trips_report(namespace.read("clean_trips"))
    )
    return run_checks(namespace, WINDOW_CHECKS)


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2021, 1, 2, 12)
) -> DataFrame:
    """Check each raw table's freshness as of ``now``, based on its latest pickup time."""
    return check_raw_freshness(Dataset(spark, data_dir), now)


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CSV line that would prevent its file from loading, with the reason."""
    return file_audits.malformed_lines(Dataset(spark, data_dir).read("trip_csv_lines"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types from its values to detect schema drift between months."""
    return file_audits.infer_column_types(
        Dataset(spark, data_dir).read("trip_csv_lines")
    )


def unaccepted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in the raw tables that are not among their column's documented values."""
    tables = read_raw_tables(Dataset(spark, data_dir), ALL_SERVICES)
    invalid_codes = {
        service.raw_table: value_audits.unaccepted_codes(raw_df)
        for service, raw_df in tables
    }
    return union_labelled("source_table", invalid_codes)


def amount_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with an invalid sign or a total that does not match its components, per raw taxi file."""
    tables = read_raw_tables(Dataset(spark, data_dir), TAXI_SERVICES)
    results = {
        service.raw_table: value_audits.amount_checks(raw_df)
        for service, raw_df in tables
    }
    return union_labelled("source_table", results)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and value range of every column in the raw tables."""
    tables = read_raw_tables(Dataset(spark, data_dir), ALL_SERVICES)
    profiles = {
        service.raw_table: value_audits.profile_columns(raw_df)
        for service, raw_df in tables
    }
    return union_labelled("source_table", profiles)


def repeated_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip keys in the raw data and summarize how their rows differ."""
    tables = read_raw_tables(Dataset(spark, data_dir), TAXI_SERVICES)
    duplicates = {
        service.label: identity_audits.repeated_trip_keys(raw_df, service)
        for service, raw_df in tables
    }
    return union_labelled("service_type", duplicates)


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row fingerprints shared by distinct trips."""
    tables = read_raw_tables(Dataset(spark, data_dir), TAXI_SERVICES)
    collisions = {
        service.name: identity_audits.fingerprint_collisions(raw_df, service)
        for service, raw_df in tables
    }
    return union_labelled("taxi_type", collisions)


def trip_identity_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly trip counts under each job's deduplication key to explain why their totals differ."""
    tables = read_raw_tables(Dataset(spark, data_dir), TAXI_SERVICES)
    counts = {
        service.name: identity_audits.compare_trip_key_counts(raw_df, service)
        for service, raw_df in tables
    }
    return union_labelled("taxi_type", counts)


def duplicate_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of raw rows that are transitively linked by any of the deduplication keys."""
    trips_df = read_raw_trips(
        Dataset(spark, data_dir), TAXI_SERVICES, *identity_audits.CLUSTER_INPUT_COLUMNS
    )
    return identity_audits.find_duplicate_clusters(trips_df)


def extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in each extraction that were new, unchanged or revised by the publisher."""
    return identity_audits.count_changes_by_extraction(
        Dataset(spark, data_dir).read("trip_extracts")
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every raw taxi row as dropped for a missing vendor, removed as a duplicate, or loaded."""
    dataset = Dataset(spark, data_dir)
    columns = ("service_type", "pickup_datetime", "total_amount")
    raw_df = read_raw_trips(dataset, TAXI_SERVICES, *columns, "identified")
    return load_audits.reconcile_row_counts(
        raw_df, star_models.build_fact_trips(dataset, columns)
    )


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips outside the file month and trips that an incremental load would skip, per monthly file."""
    columns = ("service_type", "file_month", "pickup_datetime", "identified")
    trips_df = read_raw_trips(Dataset(spark, data_dir), TAXI_SERVICES, *columns)
    return load_audits.late_rows_by_file(trips_df.filter("identified"))


def orphan_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table trips that fail either zone relationship check."""
    dataset = Dataset(spark, data_dir)
    zone_columns = ("pickup_location_id", "dropoff_location_id")
    fact_df = star_models.build_fact_trips(
        dataset,
        ("trip_id", *zone_columns, "service_type", "pickup_datetime", "total_amount"),
    )
    return load_audits.orphan_zone_trips(
        fact_df, star_models.dim_zones(dataset.read("taxi_zone_lookup"))
    )


def clean_trip_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean trips that fail the date-window job's row checks."""
    clean_df = window_models.build_clean_trips(Dataset(spark, data_dir), FULL_HISTORY)
    return get_failing_rows(clean_df, WINDOW_CHECKS["clean_trips"])


def reversed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much the fact table overstates monthly revenue by dropping reversals as duplicates."""
    return load_audits.reversed_revenue(
        star_models.build_trips_unioned(Dataset(spark, data_dir))
    )


def delivery_gaps(
    spark: SparkSession, data_dir: str, due: date | None = None
) -> DataFrame:
    """List each source's monthly files, flagging missing months and sudden drops in row count."""
    dataset = Dataset(spark, data_dir)
    monthly_tables = [
        name for name in SOURCE_TABLES if "file_month" in SOURCE_TABLES[name]
    ]
    months_by_table = {
        name: dataset.read(name).select("file_month") for name in monthly_tables
    }
    return file_audits.delivery_gaps(
        union_labelled("source_table", months_by_table), due=due
    )
