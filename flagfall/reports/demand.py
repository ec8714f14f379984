"""Pickup demand reports by service, location and time."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from flagfall.functions import aliased_columns
from flagfall.functions.amounts import sum_as_money
from flagfall.functions.times import hour_of, month_of
from flagfall.operators.joins import join_lookup
from flagfall.services import ALL_SERVICES, Service


def service_share_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each service's pickup count and the for-hire share of pickups per zone and month."""
    count_exprs = {
        f"{service.name}_trips": f"count_if(taxi_type = '{service.name}')"
        for service in ALL_SERVICES
    }
    grouped = trips.groupBy(
        *aliased_columns(
            pickup_location_id="pulocationid", pickup_month=month_of("pickup_datetime")
        )
    )
    shares = grouped.agg(
        *aliased_columns(
            **count_exprs, fhv_share=f"{count_exprs['fhv_trips']} / count(*)"
        )
    )
    zone_names = zones.selectExpr("locationid AS pickup_location_id", "zone")
    return join_lookup(shares, zone_names, "pickup_location_id").select(
        "pickup_location_id", "pickup_month", "zone", *count_exprs, "fhv_share"
    )


def base_activity(fhv_trips: DataFrame) -> DataFrame:
    """Count trips, shared rides, active days and pickup zones per dispatching base and month.

    Base numbers are normalized by trimming spaces and uppercasing ASCII letters.
    """
    # Pre-aggregate by raw base number and zone so that few rows need normalizing. A month's days fit in one bitmask.
    grouped = fhv_trips.groupBy(
        "dispatching_base_num",
        *aliased_columns(pickup_month=month_of("pickup_datetime")),
        "pulocationid",
    )
    per_zone = grouped.agg(
        *aliased_columns(
            trips="count(*)",
            shared="count_if(sr_flag = 1)",
            days="bit_or(1L << day(pickup_datetime))",
        )
    )
    normalized_base = f"translate(trim(dispatching_base_num), '{ascii_lowercase}', '{ascii_uppercase}')"
    return (
        per_zone.filter("trim(dispatching_base_num) != ''")
        .groupBy(*aliased_columns(base=normalized_base), "pickup_month")
        .agg(
            *aliased_columns(
                trip_count="sum(trips)",
                shared_trips="sum(shared)",
                unlocated_trips="sum(if(pulocationid IS NULL, trips, 0))",
                active_days="bigint(coalesce(bit_count(bit_or(days)), 0))",
                pickup_zones="count(DISTINCT pulocationid)",
            )
        )
    )


def hourly_zone_demand(
    trips: DataFrame, zones: DataFrame, service: Service
) -> DataFrame:
    """Return pickups and revenue per wall-clock hour and zone, excluding null vendors. ``trips`` may be a stream."""
    demand = (
        trips.filter(f"vendorid IS NOT NULL AND {service.pickup} IS NOT NULL")
        .groupBy(*aliased_columns(hour_start=hour_of(service.pickup)), "pulocationid")
        .agg(
            *aliased_columns(
                trip_count="count(*)", total_revenue=sum_as_money("total_amount")
            )
        )
    )
    with_zone_names = join_lookup(
        demand, zones.selectExpr("locationid AS pulocationid", "zone"), "pulocationid"
    )
    return with_zone_names.select(
        "hour_start", "pulocationid", "zone", "trip_count", "total_revenue"
    )
