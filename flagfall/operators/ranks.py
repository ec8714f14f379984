"""Order statistics: top-N rows and exact percentiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from flagfall.functions import aliased_columns


def top_n(
    rows: DataFrame, order_by: Sequence[Column], n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered from 1 in a leading ``rank_column``.

    Each task keeps only its local top rows, so the ranking window processes at most ``n`` rows.
    """
    top_rows = rows.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_column), "*"
    )


def exact_percentiles(
    rows: DataFrame, key: Sequence[str], value_column: str, **percentiles: int
) -> DataFrame:
    """Compute ``value_count`` and one nearest-rank percentile per keyword argument over each key's non-null values.

    Rows are first aggregated into a histogram, so sort cost depends on a group's distinct values rather than its
    row count. This suits low-cardinality values, such as durations in whole minutes or seconds.
    """
    histogram = (
        rows.filter(f"{value_column} IS NOT NULL").groupBy(*key, value_column).count()
    )
    window_prefix = f"PARTITION BY {', '.join(key)} ORDER BY {value_column} ROWS BETWEEN UNBOUNDED PRECEDING"
    cumulative_counts = histogram.selectExpr(
        *key,
        value_column,
        f"sum(count) OVER ({window_prefix} AND CURRENT ROW) AS _reached",
        f"sum(count) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS _size",
    )
    percentile_exprs = {
        name: f"min({value_column}) FILTER (WHERE _reached * 100 >= _size * {percentile})"
        for name, percentile in percentiles.items()
    }
    return cumulative_counts.groupBy(*key).agg(
        *aliased_columns(value_count="max(_size)", **percentile_exprs)
    )
