"""Size checks that do not trigger a Spark job."""

from pyspark.sql import DataFrame

MEBIBYTE = 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes for scans and ignores filters and grouping."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions, before adaptive execution coalesces them."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
