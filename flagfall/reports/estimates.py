"""Approximate aggregates using mergeable sketches. Each needs one scan, and shuffle size does not grow with trips."""

from pyspark.sql import DataFrame

from flagfall.functions import Sql, aliased_columns
from flagfall.functions.identity import null_safe_hash

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
SKETCH_BITS = 15
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trips and routes per file. Rows with a null month hold per-service totals."""
    per_file = trips.groupBy("taxi_type", "file_month").agg(
        *aliased_columns(
            rows="count(*)",
            trips=_hll_sketch_expr("vendorid", "pickup_datetime", "pulocationid"),
            routes=_hll_sketch_expr("pulocationid", "dolocationid"),
        )
    )
    grouping_sets = [["taxi_type", "file_month"], ["taxi_type"]]
    return per_file.groupingSets(grouping_sets, "taxi_type", "file_month").agg(
        *aliased_columns(
            row_count="sum(rows)",
            trips_estimate="hll_sketch_estimate(hll_union_agg(trips))",
            routes_estimate="hll_sketch_estimate(hll_union_agg(routes))",
        )
    )


def fare_percentiles(trips: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 fare per service and pickup zone. The estimates are robust to outliers."""
    percentiles_expr = (
        f"approx_percentile(fare_amount, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY})"
    )
    return (
        trips.filter("fare_amount IS NOT NULL")
        .groupBy("taxi_type", "pulocationid")
        .agg(*aliased_columns(trip_count="count(*)", fares=percentiles_expr))
        .selectExpr(
            "* EXCEPT (fares)",
            "fares[0] AS fare_p50",
            "fares[1] AS fare_p90",
            "fares[2] AS fare_p99",
        )
    )


def _hll_sketch_expr(*columns: str) -> Sql:
    return f"hll_sketch_agg({null_safe_hash(*columns)}, {SKETCH_BITS})"
