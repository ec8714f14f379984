"""Models for the date-window job: landing rows, clean trips and trip reports."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flagfall.functions import Sql, aliased_columns
from flagfall.functions.amounts import safe_divide, sum_as_money
from flagfall.functions.times import Interval, day_of, timestamp_literal
from flagfall.operators.dedup import SurvivorshipRule, keep_best
from flagfall.operators.history import build_scd2_history
from flagfall.operators.joins import join_lookup
from flagfall.operators.shapes import conform_to_schema
from flagfall.schemas import LANDING
from flagfall.services import Service
from flagfall.tables.namespace import TableProvider

TRIP_KEY = (
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "fare_amount",
    "taxi_type",
)

# Keep the row from the latest extraction, breaking ties by highest total. The remaining columns are tiebreakers
# that make deduplication deterministic.
LATEST_EXTRACTION_RULE = SurvivorshipRule(
    key=TRIP_KEY,
    order=(
        "extracted_at",
        "total_amount",
        "passenger_count",
        "trip_distance",
        "payment_type",
        "tip_amount",
        "vendor_id",
        "ratecode_id",
        "store_and_fwd_flag",
        "extra",
        "mta_tax",
        "tolls_amount",
        "improvement_surcharge",
        "congestion_surcharge",
    ),
    greatest=("extracted_at", "total_amount"),
)

CLEAN_COLUMNS = (
    *TRIP_KEY,
    "passenger_count",
    "trip_distance",
    "payment_type",
    "payment_type_name",
    "tip_amount",
    "total_amount",
    "vendor_id",
    "ratecode_id",
    "store_and_fwd_flag",
    "extra",
    "mta_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "extracted_at",
)


def to_landing_schema(
    raw_df: DataFrame, service: Service, extracted_at: datetime
) -> DataFrame:
    """Conform a service's raw rows to the landing schema without filtering or cleaning them."""
    column_mapping = {
        "vendorid": "vendor_id",
        "ratecodeid": "ratecode_id",
        "pulocationid": "pu_location_id",
        "dolocationid": "do_location_id",
        service.pickup: "pickup_datetime",
        service.dropoff: "dropoff_datetime",
    }
    standardized_df = raw_df.withColumnsRenamed(column_mapping).selectExpr(
        "*",
        "pickup_datetime AS tpep_pickup_datetime",
        "dropoff_datetime AS tpep_dropoff_datetime",
        f"'{service.name}' AS taxi_type",
        f"{timestamp_literal(extracted_at)} AS extracted_at",
    )
    return conform_to_schema(standardized_df, LANDING)


def clean_trips(
    landing_df: DataFrame, payments: DataFrame, window: Interval
) -> DataFrame:
    """Return the latest extraction of each valid trip picked up in the window, with its payment type name."""
    return name_payments(
        keep_best(filter_valid_trips(landing_df, window), LATEST_EXTRACTION_RULE),
        payments,
    )


def build_clean_trips(sources: TableProvider, window: Interval) -> DataFrame:
    """Read the landing table and the payment lookup, and apply ``clean_trips``."""
    return clean_trips(
        sources.read("trip_extracts"), sources.read("payment_lookup"), window
    )


def build_clean_trip_history(
    landing_df: DataFrame, payments: DataFrame, window: Interval
) -> DataFrame:
    """Build the SCD Type 2 history of ``clean_trips``. Each version is valid from its extraction to the next change.

    Re-extracting an unchanged trip does not open a version, and absence from an extraction does not close one. Each
    extraction is deduplicated before the shuffle, so a trip's history is built from one row per extraction.
    """
    per_extraction_rule = replace(
        LATEST_EXTRACTION_RULE, key=(*TRIP_KEY, "extracted_at")
    )
    snapshots_df = name_payments(
        keep_best(filter_valid_trips(landing_df, window), per_extraction_rule), payments
    )
    return build_scd2_history(snapshots_df, TRIP_KEY, "extracted_at")


def filter_valid_trips(landing_df: DataFrame, window: Interval) -> DataFrame:
    """Keep trips picked up in the window that have a dropoff time and both location IDs."""
    not_null_filters = (
        f"{column} IS NOT NULL"
        for column in ("dropoff_datetime", "pu_location_id", "do_location_id")
    )
    return landing_df.filter(
        " AND ".join([window.holds("pickup_datetime"), *not_null_filters])
    )


def name_payments(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Look up payment type names and select the clean table's columns. Unmatched codes get a null name."""
    lookup_df = payments.selectExpr(
        "payment_type_id AS payment_type", "payment_type_name"
    )
    return join_lookup(trips, lookup_df, "payment_type").selectExpr(*CLEAN_COLUMNS)


def trips_report(clean_df: DataFrame) -> DataFrame:
    """Aggregate trip, passenger and revenue metrics by pickup timestamp, taxi type and payment type name."""
    return _report(clean_df, "pickup_datetime", "pickup_datetime")


def daily_trips_report(clean_df: DataFrame) -> DataFrame:
    """Aggregate the ``trips_report`` metrics by pickup date."""
    return _report(clean_df, "pickup_date", day_of("pickup_datetime"))


def _report(clean_df: DataFrame, period_column: str, period_expr: Sql) -> DataFrame:
    keyed_df = clean_df.withColumns(
        {
            period_column: expr(period_expr),
            "payment_type_name": expr("coalesce(payment_type_name, 'unknown')"),
        }
    )
    return keyed_df.groupBy(period_column, "taxi_type", "payment_type_name").agg(
        *aliased_columns(
            trip_count="count(*)",
            total_passengers=f"double({sum_as_money('passenger_count')})",
            avg_trip_distance=safe_divide(
                sum_as_money("trip_distance"), "count(trip_distance)"
            ),
            total_fare=f"double({sum_as_money('fare_amount')})",
            total_tips=f"double({sum_as_money('tip_amount')})",
            total_revenue=f"double({sum_as_money('total_amount')})",
            avg_fare=safe_divide(sum_as_money("fare_amount"), "count(fare_amount)"),
        )
    )
