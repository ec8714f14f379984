"""Star schema models downstream of staging, implemented as DataFrame transformations."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flagfall.functions import literal, aliased_columns
from flagfall.functions.amounts import MONEY, safe_divide, sum_money
from flagfall.functions.identity import surrogate_key
from flagfall.functions.times import (
    minute_boundaries_between,
    month_of,
    timestamp_literal,
    time_text,
)
from flagfall.operators.dedup import SurvivorshipRule, keep_best, keep_best_in_ranges
from flagfall.operators.joins import join_lookup
from flagfall.plans.staging import AMOUNT_COLUMNS, STG_GREEN, STG_YELLOW
from flagfall.services import GREEN, YELLOW
from flagfall.tables.layout import Layout
from flagfall.tables.namespace import TableProvider

# Meter vendor names by vendor ID.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}

FACT_COLUMNS = {
    "trip_id": "string",
    "vendor_id": "bigint",
    "service_type": "string",
    "rate_code_id": "int",
    "pickup_location_id": "bigint",
    "pickup_borough": "string",
    "pickup_zone": "string",
    "dropoff_location_id": "bigint",
    "dropoff_borough": "string",
    "dropoff_zone": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "passenger_count": "int",
    "trip_distance": MONEY,
    "trip_type": "int",
    "trip_duration_minutes": "bigint",
    **dict.fromkeys(AMOUNT_COLUMNS, MONEY),
    "payment_type": "bigint",
    "payment_type_description": "string",
}
_FACT_ONLY_COLUMNS = (
    "pickup_borough",
    "pickup_zone",
    "dropoff_borough",
    "dropoff_zone",
    "trip_duration_minutes",
)

# Keep the earliest dropoff, then the highest total, so a charge is preferred over its reversal. The other columns
# are tie-breakers for determinism. Pickup time is first in the key because it alone resolves nearly every comparison.
TRIP_DEDUP_RULE = SurvivorshipRule(
    key=("pickup_datetime", "pickup_location_id", "vendor_id", "service_type"),
    order=(
        "dropoff_datetime",
        "total_amount",
        "rate_code_id",
        "dropoff_location_id",
        "store_and_fwd_flag",
        "passenger_count",
        "trip_distance",
        "trip_type",
        *(amount for amount in AMOUNT_COLUMNS if amount != "total_amount"),
        "payment_type",
    ),
    greatest=("total_amount",),
)

# Hex IDs account for most of a trip's size on disk. Zstandard halves them, while Snappy does not compress them.
TRIP_LAYOUT = Layout("pickup_datetime", fixed_by="trip_id", compression="zstd")

REVENUE_KEY_COLUMNS = ("pickup_zone", "pickup_datetime", "service_type")


def trips_unioned(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Union green and yellow trips into one schema. Yellow trips are always street hails with no e-hail fee."""
    yellow_defaults = ("1 AS trip_type", f"CAST(0 AS {MONEY}) AS ehail_fee")
    return green.selectExpr("*", f"'{GREEN.label}' AS service_type").unionByName(
        yellow.selectExpr("*", *yellow_defaults, f"'{YELLOW.label}' AS service_type")
    )


def trips_enriched(
    unioned: DataFrame, payments: DataFrame, grouped: bool = False
) -> DataFrame:
    """Deduplicate trips and add the trip ID and payment description. ``grouped`` range-partitions by pickup time."""
    deduplicate = keep_best_in_ranges if grouped else keep_best
    enriched = _with_payment(
        _with_trip_id(deduplicate(unioned, TRIP_DEDUP_RULE)), payments
    )
    return enriched.selectExpr(
        *(name for name in FACT_COLUMNS if name not in _FACT_ONLY_COLUMNS)
    )


def dim_zones(zone_lookup: DataFrame) -> DataFrame:
    return zone_lookup.selectExpr(
        "locationid AS location_id", "borough", "zone", "service_zone"
    )


def fct_trips(enriched: DataFrame, zones: DataFrame) -> DataFrame:
    """Build fact rows by adding zone names and duration. Trips with an unmatched zone are kept, with null names."""
    trips_with_zones = _with_zone(
        _with_zone(enriched, zones, "pickup"), zones, "dropoff"
    )
    return _with_duration(trips_with_zones).selectExpr(*FACT_COLUMNS)


def dim_vendors(trips: DataFrame) -> DataFrame:
    """Return the distinct vendors in ``trips``. Vendors missing from ``VENDOR_NAMES`` get a null name."""
    when_clauses = " ".join(
        f"WHEN {vendor_id} THEN {literal(name)}"
        for vendor_id, name in VENDOR_NAMES.items()
    )
    return (
        trips.select("vendor_id")
        .distinct()
        .withColumn("vendor_name", expr(f"CASE vendor_id {when_clauses} END"))
    )


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Aggregate revenue, trip counts and averages by pickup zone name, month and service.

    ``fact`` must contain ``REVENUE_KEY_COLUMNS``. Measures whose source column is missing are omitted.
    """
    available_columns = set(fact.columns)
    revenue_sums = {
        f"revenue_monthly_{'fare' if amount == 'fare_amount' else amount}": sum_money(
            amount
        )
        for amount in AMOUNT_COLUMNS
        if amount in available_columns
    }
    totals = {
        "passenger_count": "sum(passenger_count)",
        "trip_distance": sum_money("trip_distance"),
    }
    averages = {
        f"avg_monthly_{name}": safe_divide(total, f"count({name})")
        for name, total in totals.items()
        if name in available_columns
    }
    trips_with_keys = fact.withColumns(
        {
            "pickup_zone": expr("coalesce(pickup_zone, 'Unknown Zone')"),
            "revenue_month": expr(month_of("pickup_datetime")),
        }
    )
    groups = trips_with_keys.groupBy("pickup_zone", "revenue_month", "service_type")
    return groups.agg(
        *aliased_columns(**revenue_sums, total_monthly_trips="count(*)", **averages)
    )


def build_trips_unioned(sources: TableProvider) -> DataFrame:
    """Build ``trips_unioned`` directly from the raw tables."""
    return trips_unioned(STG_GREEN.rows(sources), STG_YELLOW.rows(sources))


def build_fact_trips(
    sources: TableProvider,
    columns: Collection[str] = FACT_COLUMNS,
    after: datetime | None = None,
    grouped: bool = False,
) -> DataFrame:
    """Build the requested fact columns directly from the raw and lookup tables, in a single shuffle.

    Tie-breakers that cannot affect the requested columns are pruned, so they are not read or shuffled.
    ``after`` filters to pickups later than that time, and ``grouped`` range-partitions by pickup time.
    """
    derived_to_source = {
        "dropoff_borough": "dropoff_location_id",
        "dropoff_zone": "dropoff_location_id",
        "payment_type_description": "payment_type",
    }
    rule = TRIP_DEDUP_RULE.deciding(
        derived_to_source.get(name, name) for name in columns
    )
    trips = build_trips_unioned(sources)
    if after is not None:
        trips = trips.filter(f"pickup_datetime > {timestamp_literal(after)}")
    deduplicate = keep_best_in_ranges if grouped else keep_best
    return derive_fact_columns(deduplicate(trips, rule), sources, columns)


def derive_fact_columns(
    trips: DataFrame, lookups: TableProvider, columns: Collection[str]
) -> DataFrame:
    """Derive the requested columns for each ``trips_unioned`` row, joining only the lookup tables they need."""
    requested_columns = set(columns)
    if requested_columns & {"payment_type", "payment_type_description"}:
        trips = _with_payment(trips, lookups.read("payment_type_lookup"))
    for prefix in ("pickup", "dropoff"):
        if requested_columns & {f"{prefix}_borough", f"{prefix}_zone"}:
            trips = _with_zone(
                trips, dim_zones(lookups.read("taxi_zone_lookup")), prefix
            )
    return _with_duration(_with_trip_id(trips)).selectExpr(*columns)


def _with_trip_id(trips: DataFrame) -> DataFrame:
    trip_id = surrogate_key(
        "vendor_id", time_text("pickup_datetime"), "pickup_location_id", "service_type"
    )
    return trips.withColumn("trip_id", expr(trip_id))


def _with_payment(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Join payment descriptions, defaulting null payment codes to 0 and missing descriptions to "Unknown"."""
    trips_with_defaults = trips.withColumn(
        "payment_type", expr("coalesce(payment_type, 0)")
    )
    descriptions = payments.selectExpr(
        "payment_type", "description AS payment_type_description"
    )
    return join_lookup(trips_with_defaults, descriptions, "payment_type").fillna(
        "Unknown", "payment_type_description"
    )


def _with_zone(trips: DataFrame, zones: DataFrame, prefix: str) -> DataFrame:
    prefixed_zones = zones.selectExpr(
        *(f"{name} AS {prefix}_{name}" for name in ("location_id", "borough", "zone"))
    )
    return join_lookup(trips, prefixed_zones, f"{prefix}_location_id")


def _with_duration(trips: DataFrame) -> DataFrame:
    duration = minute_boundaries_between("pickup_datetime", "dropoff_datetime")
    return trips.withColumn("trip_duration_minutes", expr(duration))
