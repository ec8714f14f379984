"""Audits of trip deduplication keys.

Trips have no source ID, so each of the three jobs uses its own key. These audits show how many rows each key
deduplicates, where it merges distinct trips, and how the duplicates differ.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flagfall.functions import aliased_columns
from flagfall.functions.identity import (
    fingerprint_fields,
    fingerprint_text,
    null_safe_hash,
    row_fingerprint,
)
from flagfall.functions.times import month_of
from flagfall.operators.graphs import connected_components
from flagfall.operators.joins import join_lookup, prepare_for_skew_join, with_keys
from flagfall.plans.window_models import TRIP_KEY
from flagfall.runtime.scratch import materialize
from flagfall.services import Service

CLUSTER_INPUT_COLUMNS = (
    "taxi_type",
    "pickup_datetime",
    "pulocationid",
    "vendorid",
    "dropoff_datetime",
    "dolocationid",
    "fare_amount",
    "file_month",
)


def repeated_trip_keys(raw_df: DataFrame, service: Service) -> DataFrame:
    """Find fact table keys duplicated in the raw data, with their row, distinct version and file counts."""
    key = ["vendorid", service.pickup, "pulocationid"]
    duplicates_df = _get_duplicate_key_versions(
        raw_df.filter("vendorid IS NOT NULL").select(*service.columns, "file_month"),
        key,
    )
    group_keys = aliased_columns(
        vendor_id="vendorid",
        pickup_datetime=service.pickup,
        pickup_location_id="pulocationid",
    )
    return duplicates_df.groupBy(*group_keys).agg(
        *aliased_columns(
            row_count="sum(count)",
            version_count=f"count(DISTINCT struct({', '.join(service.columns)}))",
            file_count="count(DISTINCT file_month)",
            first_dropoff=f"min({service.dropoff})",
            last_dropoff=f"max({service.dropoff})",
        )
    )


def fingerprint_collisions(raw_df: DataFrame, service: Service) -> DataFrame:
    """Find fingerprints shared by distinct trips, which the monthly load would treat as duplicates."""
    fields = fingerprint_fields(service)
    # Collisions are rare, so shuffle only three hashes per row to find the candidates.
    hashed_df = raw_df.selectExpr(
        "*",
        f"xxhash64({fingerprint_text(service)}) AS text",
        f"{null_safe_hash(*fields)} AS variant",
    )
    candidates_df = (
        hashed_df.groupBy("text")
        .agg(*aliased_columns(differs="min(variant) < max(variant)"))
        .filter("differs")
    )
    versions_df = _count_versions(
        hashed_df.select("text", *fields, "file_month"), candidates_df, ["text"]
    )
    return (
        versions_df.groupBy(*aliased_columns(unique_row_id=row_fingerprint(service)))
        .agg(
            *aliased_columns(
                variant_count=f"count(DISTINCT struct({', '.join(fields)}))",
                row_count="sum(count)",
                file_count="count(DISTINCT file_month)",
            )
        )
        .filter("variant_count > 1")
    )


def compare_trip_key_counts(raw_df: DataFrame, service: Service) -> DataFrame:
    """Count distinct trips per pickup month using the monthly load, fact table and date-window job keys."""
    load_key_counts_df = raw_df.groupBy(*fingerprint_fields(service)).count()
    window_key = (
        f"{service.pickup}, {service.dropoff}, pulocationid, dolocationid, fare_amount"
    )
    return load_key_counts_df.groupBy(
        *aliased_columns(pickup_month=month_of(service.pickup))
    ).agg(
        *aliased_columns(
            row_count="sum(count)",
            by_load_key="count(*)",
            by_fact_key=f"count(DISTINCT struct(vendorid, {service.pickup}, pulocationid))",
            by_window_key=f"count(DISTINCT struct({window_key}))",
        )
    )


def find_duplicate_clusters(trips_df: DataFrame) -> DataFrame:
    """Cluster rows that share a pickup key and are transitively linked by a matching vendor or dropoff key.

    ``trips_df`` must contain ``CLUSTER_INPUT_COLUMNS``. Rows with the same vendor are all linked, so vendors are the
    graph nodes. Vendors sharing a dropoff key each get an edge to the lowest of their IDs, avoiding all-pairs edges.
    """
    pickup_key = ["taxi_type", "pickup_datetime", "pulocationid"]
    dropoff_key = ["dropoff_datetime", "dolocationid", "fare_amount"]
    valid_df = trips_df.select(*CLUSTER_INPUT_COLUMNS).dropna(
        subset=[*pickup_key, "vendorid"]
    )
    versions_df = materialize(_get_duplicate_key_versions(valid_df, pickup_key))
    dropoffs_df = versions_df.selectExpr(
        *pickup_key, f"struct({', '.join(dropoff_key)}) AS ending", "vendorid AS node"
    )
    roots_df = dropoffs_df.groupBy(*pickup_key, "ending").agg(
        *aliased_columns(root="min(node)")
    )
    edges_df = (
        dropoffs_df.join(prepare_for_skew_join(roots_df), [*pickup_key, "ending"])
        .filter("root < node")
        .drop("ending")
    )
    components_df = connected_components(edges_df, pickup_key).withColumnRenamed(
        "node", "vendorid"
    )
    return (
        join_lookup(versions_df, components_df, [*pickup_key, "vendorid"])
        .groupBy(*pickup_key, *aliased_columns(least_vendor="coalesce(root, vendorid)"))
        .agg(
            *aliased_columns(
                row_count="sum(count)",
                vendor_count="count(DISTINCT vendorid)",
                file_count="count(DISTINCT file_month)",
                first_dropoff="min(dropoff_datetime)",
            )
        )
        .filter("row_count > 1")
    )


def count_changes_by_extraction(landing_df: DataFrame) -> DataFrame:
    """Count trips that are new, unchanged or changed since they were last extracted, per extraction and taxi type.

    Trips are compared by their set of (payment type, tip, total) tuples. A trip is unchanged if every tuple was in its
    previous extraction and the tuple count is the same, which avoids collecting the sets. Rows are deduplicated
    before the shuffle by trip, which is reused by both windows and the aggregation between them.
    """
    key_sql = ", ".join(TRIP_KEY)
    payment_sql = "payment_type, tip_amount, total_amount"
    payments_df = landing_df.selectExpr(
        *TRIP_KEY, *payment_sql.split(", "), "extracted_at"
    ).distinct()
    # Exclude fare_amount: Spark renormalises floating-point keys at each step, which prevents reusing the partitioning.
    payments_df = payments_df.repartition(
        *(column for column in TRIP_KEY if column != "fare_amount")
    )
    last_seen_expr = f"lag(extracted_at) OVER (PARTITION BY {key_sql}, {payment_sql} ORDER BY extracted_at)"
    snapshots_df = (
        payments_df.withColumn("last_seen", expr(last_seen_expr))
        .groupBy(*TRIP_KEY, "extracted_at")
        .agg(
            *aliased_columns(
                size="count(*)",
                all_seen="if(count(last_seen) = count(*), min(last_seen), NULL)",
            )
        )
    )
    trip_window = f"OVER (PARTITION BY {key_sql} ORDER BY extracted_at)"
    classified_df = snapshots_df.selectExpr(
        "extracted_at",
        "taxi_type",
        f"lag(size) {trip_window} IS NULL AS is_new",
        f"(lag(size) {trip_window} = size AND lag(extracted_at) {trip_window} = all_seen) IS TRUE AS is_unchanged",
    )
    return classified_df.groupBy("extracted_at", "taxi_type").agg(
        *aliased_columns(
            trip_count="count(*)",
            new_trips="count_if(is_new)",
            unchanged_trips="count_if(is_unchanged)",
            changed_trips="count_if(NOT is_new AND NOT is_unchanged)",
        )
    )


def _get_duplicate_key_versions(df: DataFrame, key: list[str]) -> DataFrame:
    """Return the distinct rows for each duplicate key, with their ``count``.

    Duplicates are rare, so finding them from the key columns alone lets most rows skip the more expensive steps.
    """
    return _count_versions(df, df.groupBy(*key).count().filter("count > 1"), key)


def _count_versions(df: DataFrame, keys_df: DataFrame, key: list[str]) -> DataFrame:
    """The different rows with a wanted key, each with its ``count``. No copy is ever shuffled by that key."""
    return (
        with_keys(df, materialize(keys_df.select(*key)), key, nulls_match=True)
        .groupBy(*df.columns)
        .count()
    )
