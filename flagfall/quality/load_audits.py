"""Audits of the load from the raw tables into the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flagfall.functions import aliased_columns
from flagfall.functions.amounts import sum_money, sum_as_money
from flagfall.functions.times import month_of
from flagfall.operators.dedup import keep_best
from flagfall.operators.joins import join_lookup
from flagfall.plans.star_models import TRIP_DEDUP_RULE
from flagfall.runtime.scratch import materialize


def reconcile_row_counts(raw_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Count raw rows dropped for a missing vendor, removed as duplicates and loaded, per service and pickup month."""
    group_keys = [
        "service_type",
        *aliased_columns(pickup_month=month_of("pickup_datetime")),
    ]
    raw_totals_df = raw_df.groupBy(*group_keys).agg(
        *aliased_columns(
            raw_rows="count(*)",
            no_vendor_rows="count_if(NOT identified)",
            raw_revenue=sum_as_money("total_amount"),
        )
    )
    fact_totals_df = fact_df.groupBy(*group_keys).agg(
        *aliased_columns(fact_rows="count(*)", fact_revenue=sum_money("total_amount"))
    )
    fact_rows_expr = "coalesce(max(fact_rows), 0)"
    return (
        raw_totals_df.unionByName(fact_totals_df, allowMissingColumns=True)
        .groupBy("service_type", "pickup_month")
        .agg(
            *aliased_columns(
                raw_rows="max(raw_rows)",
                no_vendor_rows="max(no_vendor_rows)",
                duplicate_rows=f"max(raw_rows - no_vendor_rows) - {fact_rows_expr}",
                fact_rows=fact_rows_expr,
                raw_revenue="max(raw_revenue)",
                fact_revenue="max(fact_revenue)",
            )
        )
    )


def late_rows_by_file(trips_df: DataFrame) -> DataFrame:
    """Count each monthly file's rows by pickup time relative to the file month and the high-water mark.

    The high-water mark is the latest pickup in all earlier files. An incremental fact load skips rows at or before it.
    """
    latest_pickups_df = trips_df.groupBy("file_month").agg(
        *aliased_columns(latest="max(pickup_datetime)")
    )
    # An unpartitioned window is safe here because there is only one row per calendar month.
    watermark_expr = "max(latest) OVER (ORDER BY file_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    watermarks_df = materialize(
        latest_pickups_df.selectExpr("file_month", f"{watermark_expr} AS mark")
    )
    joined_df = join_lookup(trips_df, watermarks_df, "file_month").withColumn(
        "month", expr(month_of("pickup_datetime"))
    )
    return joined_df.groupBy("service_type", "file_month").agg(
        *aliased_columns(
            row_count="count(*)",
            late_rows="count_if(month < file_month)",
            on_time_rows="count_if(month = file_month)",
            early_rows="count_if(month > file_month)",
            undated_rows="count_if(month IS NULL)",
            mark="max(mark)",
            behind_mark_rows="count_if(pickup_datetime <= mark)",
        )
    )


def orphan_zone_trips(fact_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Return one row for each pickup or dropoff whose location ID is missing from the zone dimension."""
    locations_df = fact_df.selectExpr(
        "trip_id",
        "stack(2, 'pickup', pickup_location_id, 'dropoff', dropoff_location_id) AS (zone_role, location_id)",
        "service_type",
        "pickup_datetime",
        "total_amount",
    )
    non_null_df = locations_df.filter("location_id IS NOT NULL")
    return join_lookup(
        non_null_df, zones_df.select("location_id"), "location_id", "left_anti"
    ).select(*locations_df.columns)


def reversed_revenue(unioned_df: DataFrame) -> DataFrame:
    """Compute fact table revenue from trips whose charge was reversed, per service and pickup month.

    A reversal has the same key and dropoff time as the trip, with the total negated. Deduplication keeps the charge
    and drops the reversal, so the fact table overstates revenue by ``reversed_revenue``.
    """
    amount_ranges_df = unioned_df.groupBy(*TRIP_DEDUP_RULE.key, "dropoff_datetime").agg(
        *aliased_columns(
            total_amount="max(total_amount)", least_amount="min(total_amount)"
        )
    )
    trips_df = keep_best(
        amount_ranges_df, TRIP_DEDUP_RULE.deciding(["dropoff_datetime"])
    ).selectExpr(
        "*",
        "if(total_amount > 0 AND least_amount = -total_amount, total_amount, 0) AS taken_back",
    )
    return trips_df.groupBy(
        "service_type", *aliased_columns(pickup_month=month_of("pickup_datetime"))
    ).agg(
        *aliased_columns(
            trip_count="count(*)",
            reversed_trips="count_if(taken_back > 0)",
            fact_revenue=sum_money("total_amount"),
            reversed_revenue=sum_money("taken_back"),
        )
    )
