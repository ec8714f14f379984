"""Basic queries on one service's raw trips. Input is not deduplicated, and ties are broken explicitly."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last

from flagfall.functions import literal, aliased_columns
from flagfall.functions.amounts import MONEY_SUM, sum_as_money
from flagfall.functions.times import Interval, day_of
from flagfall.operators.dedup import SurvivorshipRule, keep_best
from flagfall.operators.joins import join_lookup
from flagfall.operators.ranks import top_n
from flagfall.services import Service


def trip_count(trips: DataFrame) -> DataFrame:
    return trips.selectExpr("count(*) AS trip_count")


def short_trip_count(
    trips: DataFrame,
    service: Service,
    pickup_interval: Interval,
    max_miles: float = 1.0,
) -> DataFrame:
    return trip_count(
        trips.filter(
            f"{pickup_interval.holds(service.pickup)} AND trip_distance <= {max_miles}D"
        )
    )


def zero_fare_count(trips: DataFrame) -> DataFrame:
    return trip_count(trips.filter("fare_amount = 0"))


def distinct_pickup_locations(trips: DataFrame) -> DataFrame:
    return trips.selectExpr("count(DISTINCT pulocationid) AS distinct_pu_locations")


def vendors(trips: DataFrame) -> DataFrame:
    return trips.select("vendorid").distinct()


def distance_bands(
    trips: DataFrame,
    service: Service,
    pickup_interval: Interval,
    bounds: Sequence[int] = (1, 3, 7, 10),
) -> DataFrame:
    """Count trips per distance band in miles, including empty bands. Upper bounds are inclusive."""
    band_conditions = {
        f"up_to_{bounds[0]}": f"trip_distance <= {bounds[0]}",
        **{
            f"{low}_to_{high}": f"trip_distance > {low} AND trip_distance <= {high}"
            for low, high in pairwise(bounds)
        },
        f"over_{bounds[-1]}": f"trip_distance > {bounds[-1]}",
    }
    count_exprs = aliased_columns(
        **{
            band: f"count_if({condition})"
            for band, condition in band_conditions.items()
        }
    )
    return (
        trips.filter(pickup_interval.holds(service.pickup))
        .agg(*count_exprs)
        .unpivot([], None, "band", "trip_count")
    )


def longest_trips(
    trips: DataFrame, service: Service, cutoff_miles: float = 100, places: int = 3
) -> DataFrame:
    """Return the ``places`` longest trips below the outlier cutoff, breaking ties by earliest pickup."""
    valid_trips = trips.filter(f"trip_distance < {cutoff_miles}D").select(
        service.pickup, "trip_distance"
    )
    return top_n(
        valid_trips,
        [desc("trip_distance"), asc_nulls_last(service.pickup)],
        places,
        "trip_rank",
    )


def longest_trip_per_day(
    trips: DataFrame, service: Service, cutoff_miles: float = 100
) -> DataFrame:
    """Return each day's longest trip below the outlier cutoff, breaking ties by earliest pickup."""
    valid_trips = trips.filter(
        f"trip_distance < {cutoff_miles}D AND {service.pickup} IS NOT NULL"
    )
    with_pickup_date = valid_trips.selectExpr(
        f"{day_of(service.pickup)} AS pickup_date", "trip_distance", service.pickup
    )
    rule = SurvivorshipRule(
        ["pickup_date"],
        order=["trip_distance", service.pickup],
        greatest=["trip_distance"],
    )
    return keep_best(with_pickup_date, rule)


def top_pickup_zones(
    trips: DataFrame,
    zones: DataFrame,
    service: Service,
    day: date,
    places: int,
    over: float | None = None,
) -> DataFrame:
    """Return the top ``places`` pickup zones by revenue on the given day.

    Location IDs that share a zone name are combined. If ``over`` is set, a zone's revenue must exceed it.
    """
    revenue_by_location = (
        trips.filter(Interval.of_days(day, day).holds(service.pickup))
        .groupBy(*aliased_columns(locationid="pulocationid"))
        .agg(*aliased_columns(revenue=sum_as_money("total_amount")))
    )
    revenue_by_zone = (
        join_lookup(revenue_by_location, zones, "locationid", "inner")
        .groupBy("zone")
        .agg(*aliased_columns(total_revenue=f"CAST(sum(revenue) AS {MONEY_SUM})"))
    )
    eligible_zones = (
        revenue_by_zone
        if over is None
        else revenue_by_zone.filter(f"total_revenue > {over}")
    )
    return top_n(
        eligible_zones,
        [desc_nulls_last("total_revenue"), asc_nulls_last("zone")],
        places,
        "zone_rank",
    )


def largest_tip_zone(
    trips: DataFrame, zones: DataFrame, service: Service, pickup_zone: str, month: int
) -> DataFrame:
    """Return the dropoff zone of the trip from ``pickup_zone`` with the largest tip in ``month`` of any year.

    The result is empty if that trip's dropoff location is null or missing from ``zones``.
    """
    pickup_locations = zones.filter(f"zone = {literal(pickup_zone)}").selectExpr(
        "locationid AS pulocationid"
    )
    candidate_trips = trips.filter(
        f"month({service.pickup}) = {month} AND tip_amount IS NOT NULL"
    )
    top_trip = (
        join_lookup(candidate_trips, pickup_locations, "pulocationid", "left_semi")
        .selectExpr("dolocationid AS locationid", "tip_amount")
        .orderBy(desc("tip_amount"), asc_nulls_last("locationid"))
        .limit(1)
    )
    return join_lookup(top_trip, zones, "locationid", "inner").select(
        "zone", "tip_amount"
    )
