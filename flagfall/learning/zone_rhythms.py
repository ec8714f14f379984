"""Cluster zones by their hourly pickup distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flagfall.functions import aliased_columns
from flagfall.operators.joins import join_lookup
from flagfall.runtime.scratch import materialize

HOURS = range(24)
SEEDS = range(10)


def hourly_profiles(
    trips: DataFrame, zones: DataFrame, min_trips: int = 20
) -> DataFrame:
    """Return the trip count, peak hour and 24 hourly shares (``profile``) of zones with at least ``min_trips``."""
    pickups = trips.filter("pickup_datetime IS NOT NULL")
    hourly_counts = pickups.groupBy(
        *aliased_columns(locationid="pulocationid", hour="hour(pickup_datetime)")
    ).count()
    count_exprs = ", ".join(f"sum(if(hour = {hour}, count, 0))" for hour in HOURS)
    zone_counts = hourly_counts.groupBy("locationid").agg(
        *aliased_columns(trip_count="sum(count)", counts=f"array({count_exprs})")
    )
    return join_lookup(
        zone_counts.filter(f"trip_count >= {min_trips}"), zones, "locationid", "inner"
    ).selectExpr(
        "locationid",
        "trip_count",
        "int(array_position(counts, array_max(counts)) - 1) AS peak_hour",
        "transform(counts, count -> count / trip_count) AS profile",
    )


def cluster_zones(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Run k-means to convergence. Clusters are numbered from 1, ordered by their minimum zone id."""
    profiles = materialize(profiles)
    k = min(num_clusters, profiles.select("profile").distinct().count())
    for seed in SEEDS:
        assignments = _assign_clusters(profiles, k, seed)
        centroid_expr = f"array({', '.join(f'avg(profile[{hour}])' for hour in HOURS)})"
        centroids = materialize(
            assignments.groupBy("cluster").agg(
                *aliased_columns(centre=centroid_expr, first="min(locationid)")
            )
        )
        # K-means occasionally produces an empty cluster; if so, retry with the next seed.
        if centroids.count() == k:
            break
    else:
        raise RuntimeError(f"found no split of the zones into {k} non-empty clusters")
    numbered_centroids = centroids.selectExpr(
        "*", "row_number() OVER (ORDER BY first) AS cluster_no"
    )
    squared_diffs = "zip_with(profile, centre, (share, mean) -> pow(share - mean, 2))"
    distance_expr = (
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    return join_lookup(assignments, numbered_centroids, "cluster", "inner").selectExpr(
        "locationid",
        "trip_count",
        "peak_hour",
        "cluster_no",
        f"{distance_expr} AS centre_distance",
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    if num_clusters < 2:
        return profiles.withColumn("cluster", lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        initSteps=num_clusters,
        maxIter=1000,
        tol=1e-12,
        predictionCol="cluster",
    )
    return kmeans.fit(features_df).transform(features_df)
