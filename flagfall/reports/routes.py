"""Reports on the graph of routes between zones.

Each report first aggregates trips to one row per route, or per route and duration. All later steps
scale with the number of zones rather than the number of trips.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions import aliased_columns
from flagfall.functions.times import seconds_between
from flagfall.operators.graphs import page_rank, shortest_paths
from flagfall.operators.joins import join_lookup
from flagfall.operators.ranks import exact_percentiles
from flagfall.runtime.scratch import materialize


def duration_percentiles(fact_trips: DataFrame) -> DataFrame:
    """Return each route's exact median and 90th-percentile duration in minutes, excluding negative durations."""
    route_keys = ["service_type", "pickup_location_id", "dropoff_location_id"]
    valid_trips = fact_trips.dropna(subset=route_keys).filter(
        "trip_duration_minutes >= 0"
    )
    percentiles = exact_percentiles(
        valid_trips,
        route_keys,
        "trip_duration_minutes",
        median_minutes=50,
        p90_minutes=90,
    )
    return percentiles.withColumnRenamed("value_count", "trip_count")


def busy_routes(trips: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of the trips that have both location IDs.

    Route cardinality is low enough for each task to count every route, which is exact and cheaper than a sketch.
    """
    route_keys = ["pulocationid", "dolocationid"]
    route_counts = (
        trips.dropna(subset=route_keys)
        .groupBy(*route_keys)
        .agg(*aliased_columns(trips_estimate="count(*)"))
    )
    total_trips = route_counts.select(F.sum("trips_estimate")).scalar()
    return route_counts.withColumn("total_trips", total_trips).filter(
        f"trips_estimate >= {min_share} * total_trips"
    )


def zone_flow_rank(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's outbound and inbound trip counts and its PageRank, with routes weighted by trip count."""
    routes = trips.groupBy(
        *aliased_columns(source="pulocationid", target="dolocationid")
    ).agg(*aliased_columns(weight="count(*)"))
    edges = materialize(_filter_routes_by_zones(routes, zones))
    ranks = page_rank(zones.selectExpr("locationid AS node"), edges).toDF(
        "locationid", "flow_rank"
    )
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (locationid, leaving, arriving)"
    )
    traffic = endpoints.groupBy("locationid").agg(
        *aliased_columns(trips_out="sum(leaving)", trips_in="sum(arriving)")
    )
    zones_with_traffic = (
        zones.select("locationid", "zone").join(traffic, "locationid", "left").fillna(0)
    )
    return zones_with_traffic.join(ranks, "locationid")


def zone_travel_times(
    trips: DataFrame, zones: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Return the shortest-path travel time between each connected pair of known zones.

    Each route with at least ``min_trips`` trips is an edge, weighted by its median trip duration.
    """
    duration_expr = seconds_between("pickup_datetime", "dropoff_datetime")
    durations = trips.selectExpr(
        "pulocationid AS source",
        "dolocationid AS target",
        f"{duration_expr} AS seconds",
    )
    durations = _filter_routes_by_zones(
        durations.filter("seconds > 0 AND source != target"),
        zones.filter("zone != 'Unknown Zone'"),
    )
    medians = exact_percentiles(durations, ["source", "target"], "seconds", length=50)
    edges = materialize(
        medians.filter(f"value_count >= {min_trips}").drop("value_count")
    )
    return join_lookup(
        shortest_paths(edges),
        edges.withColumnRenamed("length", "direct"),
        ["source", "target"],
    ).toDF(
        "from_location_id",
        "to_location_id",
        "best_seconds",
        "leg_count",
        "direct_seconds",
    )


def _filter_routes_by_zones(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep the rows whose ``source`` and ``target`` both exist in ``zones``."""
    for join_key in ("target", "source"):
        routes = join_lookup(
            routes, zones.selectExpr(f"locationid AS {join_key}"), join_key, "left_semi"
        )
    return routes
