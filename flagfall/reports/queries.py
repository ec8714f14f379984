"""Entry points for the named reports. Date and zone filters are parameters with defaults.

``source`` is either a directory of source tables or a search path over the tables that the jobs have written. Star
schema reports read the materialized tables if they exist, and otherwise derive only the required fact columns from the
raw tables.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.times import Interval
from flagfall.plans.staging import STG_FHV
from flagfall.plans.star_models import (
    REVENUE_KEY_COLUMNS,
    build_fact_trips,
    monthly_zone_revenue,
)
from flagfall.reports import demand, estimates, occupancy, revenue, routes, trips
from flagfall.services import ALL_SERVICES, GREEN, TAXI_SERVICES
from flagfall.sources.dataset import Dataset, read_raw_trips
from flagfall.tables.namespace import SearchPath

Source = str | SearchPath


def short_trip_count(
    spark: SparkSession, source: Source, month: date = date(2025, 11, 1)
) -> DataFrame:
    """Count green trips of at most one mile in the given month."""
    return trips.short_trip_count(
        _resolve_source(spark, source).read("green_feed"),
        GREEN,
        Interval.of_month(month),
    )


def distance_bands(
    spark: SparkSession, source: Source, month: date = date(2019, 10, 1)
) -> DataFrame:
    """Count the given month's green trips in each of five distance bands."""
    return trips.distance_bands(
        _resolve_source(spark, source).read("green_tripdata"),
        GREEN,
        Interval.of_month(month),
    )


def longest_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Return the three longest green trips under 100 miles."""
    return trips.longest_trips(_resolve_source(spark, source).read("green_feed"), GREEN)


def longest_trip_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return each day's longest green trip under 100 miles."""
    return trips.longest_trip_per_day(
        _resolve_source(spark, source).read("green_feed"), GREEN
    )


def top_pickup_zone(
    spark: SparkSession, source: Source, day: date = date(2025, 11, 18)
) -> DataFrame:
    """Return the pickup zone with the highest green taxi revenue on the given day."""
    tables = _resolve_source(spark, source)
    green_trips = tables.read("green_feed")
    zones = tables.read("taxi_zone_lookup")
    return trips.top_pickup_zones(green_trips, zones, GREEN, day, places=1).drop(
        "zone_rank"
    )


def zones_over_revenue(
    spark: SparkSession,
    source: Source,
    day: date = date(2019, 11, 18),
    over: float = 13_000,
) -> DataFrame:
    """Return the top three pickup zones whose green taxi revenue on the given day exceeds ``over``."""
    tables = _resolve_source(spark, source)
    green_trips = tables.read("green_tripdata")
    zones = tables.read("taxi_zone_lookup")
    return trips.top_pickup_zones(green_trips, zones, GREEN, day, places=3, over=over)


def largest_tip_zone(
    spark: SparkSession,
    source: Source,
    pickup_zone: str = "East Harlem North",
    month: int = 11,
) -> DataFrame:
    """Return the dropoff zone of the green trip from ``pickup_zone`` with the largest tip in ``month`` of any year."""
    tables = _resolve_source(spark, source)
    green_trips = tables.read("green_feed")
    zones = tables.read("taxi_zone_lookup")
    return trips.largest_tip_zone(green_trips, zones, GREEN, pickup_zone, month)


def zero_fare_count(spark: SparkSession, source: Source, year: int = 2024) -> DataFrame:
    """Count zero-fare trips in the given year's yellow taxi files."""
    year_filter = f"file_month BETWEEN DATE '{year}-01-01' AND DATE '{year}-12-31'"
    return trips.zero_fare_count(
        _resolve_source(spark, source).read("yellow_feed").filter(year_filter)
    )


def fhv_trip_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count staged for-hire trips."""
    tables = _resolve_source(spark, source)
    return trips.trip_count(
        tables.read(STG_FHV.name) if tables.has(STG_FHV.name) else STG_FHV.rows(tables)
    )


def best_revenue_zone(
    spark: SparkSession, source: Source, year: int = 2020
) -> DataFrame:
    """Return the pickup zone with the highest green taxi revenue in the given year."""
    pickups = Interval(date(year, 1, 1), date(year + 1, 1, 1))
    return revenue.best_revenue_zone(
        _get_monthly_totals(spark, source, pickups), GREEN, year
    )


def monthly_trip_total(
    spark: SparkSession, source: Source, month: date = date(2019, 10, 1)
) -> DataFrame:
    """Count green trips in the given month, after deduplication."""
    return revenue.monthly_trip_total(
        _get_monthly_totals(spark, source, Interval.of_month(month)), GREEN, month
    )


def top_zones_per_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top three pickup zones by revenue for each service and month."""
    return revenue.top_zones_per_month(_get_monthly_totals(spark, source))


def revenue_year_over_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each zone's monthly revenue and trip count with the same month of the prior year."""
    return revenue.year_over_year(_get_monthly_totals(spark, source))


def borough_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Return trip count, revenue and mean duration per service and borough pair."""
    columns = (
        "service_type",
        "pickup_borough",
        "dropoff_borough",
        "total_amount",
        "trip_duration_minutes",
    )
    return revenue.borough_flows(
        _get_fact_trips(_resolve_source(spark, source), columns)
    )


def payment_mix_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payment method's trip share, revenue and tip rate per service and month."""
    amount_columns = ("fare_amount", "tip_amount", "total_amount")
    columns = (
        "service_type",
        "pickup_datetime",
        "payment_type_description",
        *amount_columns,
    )
    return revenue.payment_mix_by_month(
        _get_fact_trips(_resolve_source(spark, source), columns)
    )


def trips_in_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Return concurrent trip counts and occupied vehicle time per service and hour."""
    columns = ("service_type", "pickup_datetime", "dropoff_datetime")
    return occupancy.hourly_occupancy(
        _get_fact_trips(_resolve_source(spark, source), columns)
    )


def service_share_by_zone(spark: SparkSession, source: Source) -> DataFrame:
    """Count yellow, green and for-hire pickups per zone and month."""
    tables = _resolve_source(spark, source)
    pickups = read_raw_trips(
        tables,
        ALL_SERVICES,
        "taxi_type",
        "pulocationid",
        "pickup_datetime",
        "identified",
    )
    return demand.service_share_by_zone(
        pickups.filter("identified"), tables.read("taxi_zone_lookup")
    )


def fhv_base_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Count trips, shared rides, active days and pickup zones per for-hire base and month."""
    return demand.base_activity(_resolve_source(spark, source).read("fhv_tripdata"))


def route_duration_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the median and 90th-percentile trip duration per service and route."""
    columns = (
        "service_type",
        "pickup_location_id",
        "dropoff_location_id",
        "trip_duration_minutes",
    )
    return routes.duration_percentiles(
        _get_fact_trips(_resolve_source(spark, source), columns)
    )


def approx_busy_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the routes that account for a large share of all taxi and for-hire trips."""
    return routes.busy_routes(
        read_raw_trips(
            _resolve_source(spark, source), ALL_SERVICES, "pulocationid", "dolocationid"
        )
    )


def zone_flow_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Score zones by PageRank over the graph of observed trips."""
    tables = _resolve_source(spark, source)
    raw_trips = read_raw_trips(tables, ALL_SERVICES, "pulocationid", "dolocationid")
    return routes.zone_flow_rank(raw_trips, tables.read("taxi_zone_lookup"))


def zone_travel_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return shortest-path travel times between zones, including pairs with no direct trips."""
    tables = _resolve_source(spark, source)
    raw_trips = read_raw_trips(
        tables,
        TAXI_SERVICES,
        "pulocationid",
        "dolocationid",
        "pickup_datetime",
        "dropoff_datetime",
    )
    return routes.zone_travel_times(raw_trips, tables.read("taxi_zone_lookup"))


def approx_distinct_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct trips and routes per file and overall, as a cheap way to monitor duplicates."""
    columns = (
        "taxi_type",
        "file_month",
        "vendorid",
        "pickup_datetime",
        "pulocationid",
        "dolocationid",
    )
    return estimates.distinct_trips(
        read_raw_trips(_resolve_source(spark, source), TAXI_SERVICES, *columns)
    )


def approx_fare_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 fare per service and pickup zone."""
    columns = ("taxi_type", "pulocationid", "fare_amount")
    return estimates.fare_percentiles(
        read_raw_trips(_resolve_source(spark, source), TAXI_SERVICES, *columns)
    )


def _get_monthly_totals(
    spark: SparkSession, source: Source, pickups: Interval | None = None
) -> DataFrame:
    """Read or derive monthly trip counts and revenue. ``pickups`` only applies when deriving, to filter raw scans."""
    tables = _resolve_source(spark, source)
    if tables.has("monthly_zone_revenue"):
        return tables.read("monthly_zone_revenue")
    fact_trips = _get_fact_trips(tables, (*REVENUE_KEY_COLUMNS, "total_amount"))
    return monthly_zone_revenue(
        fact_trips.filter(pickups.holds("pickup_datetime")) if pickups else fact_trips
    )


def _get_fact_trips(tables: Dataset | SearchPath, columns: Sequence[str]) -> DataFrame:
    return (
        tables.read("fct_trips").select(*columns)
        if tables.has("fct_trips")
        else build_fact_trips(tables, columns)
    )


def _resolve_source(spark: SparkSession, source: Source) -> Dataset | SearchPath:
    return source if isinstance(source, SearchPath) else Dataset(spark, source)
