"""Revenue reports over the fact table and the monthly revenue table, either materialized or derived on the fly."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, expr

from flagfall.functions import aliased_columns
from flagfall.functions.amounts import MONEY_SUM, safe_divide, sum_money
from flagfall.functions.times import first_of_month, month_of
from flagfall.services import Service


def best_revenue_zone(
    monthly_revenue: DataFrame, service: Service, year: int
) -> DataFrame:
    """Return a service's highest-revenue pickup zone in the given year, breaking ties by ascending zone name."""
    return (
        monthly_revenue.filter(
            f"service_type = '{service.label}' AND year(revenue_month) = {year}"
        )
        .groupBy("pickup_zone")
        .agg(
            *aliased_columns(
                total_revenue=f"CAST(sum(revenue_monthly_total_amount) AS {MONEY_SUM})"
            )
        )
        .orderBy(desc_nulls_last("total_revenue"), "pickup_zone")
        .limit(1)
    )


def monthly_trip_total(
    monthly_revenue: DataFrame, service: Service, month: date
) -> DataFrame:
    zone_totals = monthly_revenue.filter(
        f"service_type = '{service.label}' AND revenue_month = DATE '{first_of_month(month)}'"
    )
    return zone_totals.selectExpr("sum(total_monthly_trips) AS total_trips")


def top_zones_per_month(monthly_revenue: DataFrame, num_zones: int = 3) -> DataFrame:
    """Return the top pickup zones by revenue for each service and month, with their revenue share."""
    month_partition = "PARTITION BY service_type, revenue_month"
    return (
        monthly_revenue.withColumnRenamed(
            "revenue_monthly_total_amount", "total_revenue"
        )
        .dropna(subset=["revenue_month", "total_revenue"])
        .selectExpr(
            "service_type",
            "revenue_month",
            f"row_number() OVER ({month_partition} ORDER BY total_revenue DESC, pickup_zone) AS zone_rank",
            "pickup_zone",
            "total_revenue",
            f"{safe_divide('total_revenue', f'sum(total_revenue) OVER ({month_partition})')} AS revenue_share",
        )
        .filter(f"zone_rank <= {num_zones}")
    )


def year_over_year(monthly_revenue: DataFrame) -> DataFrame:
    """Compare each zone's monthly totals year over year. Growth is null unless the prior revenue is positive."""
    prior_year_window = """OVER (
        PARTITION BY pickup_zone, service_type ORDER BY year(revenue_month) * 12 + month(revenue_month)
        RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING
    )"""
    with_prior_year = monthly_revenue.filter("revenue_month IS NOT NULL").selectExpr(
        "pickup_zone",
        "revenue_month",
        "service_type",
        "revenue_monthly_total_amount AS total_revenue",
        "total_monthly_trips AS trip_count",
        f"max(revenue_monthly_total_amount) {prior_year_window} AS prior_revenue",
        f"max(total_monthly_trips) {prior_year_window} AS prior_trips",
    )
    growth_expr = safe_divide("total_revenue - prior_revenue", "prior_revenue")
    return with_prior_year.selectExpr(
        "*", f"if(prior_revenue > 0, {growth_expr}, NULL) AS revenue_growth"
    )


def borough_flows(fact_trips: DataFrame) -> DataFrame:
    """Return trip count, revenue, mean duration and share of the origin's trips per service and borough pair."""
    filled_trips = fact_trips.fillna("Unknown", ["pickup_borough", "dropoff_borough"])
    flows = filled_trips.groupBy(
        "service_type", "pickup_borough", "dropoff_borough"
    ).agg(
        *aliased_columns(
            trip_count="count(*)",
            total_revenue=sum_money("total_amount"),
            avg_duration_minutes=safe_divide(
                "sum(trip_duration_minutes)", "count(trip_duration_minutes)"
            ),
        )
    )
    origin_total_expr = (
        "sum(trip_count) OVER (PARTITION BY service_type, pickup_borough)"
    )
    return flows.selectExpr("*", f"trip_count / {origin_total_expr} AS origin_share")


def payment_mix_by_month(fact_trips: DataFrame) -> DataFrame:
    """Return each payment method's trip share, revenue and tip-to-fare ratio per service and month."""
    group_keys = ["service_type", "pickup_month", "payment_type_description"]
    totals = (
        fact_trips.withColumn("pickup_month", expr(month_of("pickup_datetime")))
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                trip_count="count(*)",
                total_revenue=sum_money("total_amount"),
                tip_rate=safe_divide(sum_money("tip_amount"), sum_money("fare_amount")),
            )
        )
    )
    share_expr = "trip_count / sum(trip_count) OVER (PARTITION BY service_type, pickup_month) AS trip_share"
    return totals.selectExpr(
        *group_keys, "trip_count", share_expr, "total_revenue", "tip_rate"
    )
