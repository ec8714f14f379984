"""Table partitioning and file layout."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flagfall.functions import Sql
from flagfall.functions.times import (
    Interval,
    to_datetime,
    day_of,
    first_of_month,
    month_of,
)

PARTITION_COLUMN = "partition_date"

Grain = Literal["month", "day"]

# A partition is identified by its first day in ISO format, or by Spark's default partition name for null dates.
Partition = str
NULL_PARTITION: Partition = "__HIVE_DEFAULT_PARTITION__"

NUM_SALT_BUCKETS = 64

_ONE_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class Layout:
    """Partitioning by the month or day of ``time``, using a hidden partition column.

    Merges rewrite whole partitions, so use daily partitions for large tables and monthly ones for small tables. If
    ``grain`` is unset, a new table uses ``spark.flagfall.partitionGrain``, which defaults to monthly.

    ``fixed_by`` names a column whose value determines the partition, such as a hash that includes the timestamp. A
    merge on that column only scans the partitions in its batch. ``cluster_by`` sorts rows within each file so that
    Parquet statistics can be used to skip row groups. ``compression`` overrides the session's Parquet codec.
    """

    time: Sql
    grain: Grain | None = None
    fixed_by: str | None = None
    cluster_by: Sequence[str] = ()
    compression: str | None = None

    def __post_init__(self) -> None:
        if self.grain not in ("month", "day", None):
            raise ValueError(
                f"unknown partition grain {self.grain!r}: choose month or day"
            )

    def partition_of(self, time_expr: Sql) -> Sql:
        return month_of(time_expr) if self.grain == "month" else day_of(time_expr)

    def is_settled_by(self, key: Sequence[str]) -> bool:
        """Return whether rows with the same ``key`` always belong to the same partition."""
        return self.time in key or self.fixed_by in key

    def reaches(self, interval: Interval, partition: Partition) -> bool:
        """Return whether the interval overlaps the partition's time range."""
        first, last = self._span(interval)
        return partition != NULL_PARTITION and first <= partition <= last

    def covers(self, interval: Interval, partition: Partition) -> bool:
        """Return whether the interval fully contains the partition's time range."""
        ends_inside = self.reaches(interval, partition) and partition < self._holding(
            to_datetime(interval.end)
        )
        return ends_inside and to_datetime(interval.start) <= datetime.fromisoformat(
            partition
        )

    def overlapping(self, interval: Interval) -> Sql:
        """Build a predicate that prunes a scan to the partitions overlapping the interval."""
        first, last = self._span(interval)
        return f"{PARTITION_COLUMN} BETWEEN DATE '{first}' AND DATE '{last}'"

    def partitions_in(self, df: DataFrame) -> list[Partition]:
        """Collect the rows' distinct partitions. The result size is bounded by the date range, not the row count."""
        dates_df = df.selectExpr(f"{self.partition_of(self.time)} AS day").distinct()
        return sorted(
            day or NULL_PARTITION
            for (day,) in dates_df.selectExpr("string(day)").collect()
        )

    def arrange(self, df: DataFrame, rebalance: bool) -> DataFrame:
        """Add the partition column, optionally rebalance, and sort the rows for writing."""
        df = df.withColumn(PARTITION_COLUMN, expr(self.partition_of(self.time)))
        if rebalance:
            df = rebalance_for_write(df, PARTITION_COLUMN)
        return df.sortWithinPartitions(PARTITION_COLUMN, *self.cluster_by)

    def _span(self, interval: Interval) -> tuple[Partition, Partition]:
        return self._holding(to_datetime(interval.start)), self._holding(
            to_datetime(interval.end) - _ONE_MICROSECOND
        )

    def _holding(self, timestamp: datetime) -> Partition:
        return str(
            first_of_month(timestamp) if self.grain == "month" else timestamp.date()
        )


def rebalance_for_write(df: DataFrame, column: str) -> DataFrame:
    """Rebalance rows so that a write partitioned by ``column`` produces few, evenly sized files.

    Adaptive execution splits skewed partitions and coalesces small ones. It measures compressed bytes and so
    underestimates large groups of identical rows; salting spreads those across tasks.
    """
    salted_df = df.withColumn(
        "_salt", expr(f"pmod(spark_partition_id(), {NUM_SALT_BUCKETS})")
    )
    return salted_df.hint("rebalance", column, "_salt").drop("_salt")


def among(partitions: Iterable[Partition]) -> Sql:
    """Build a predicate that prunes a scan to the given partitions."""
    partition_set = set(partitions)
    date_literals = ", ".join(
        f"DATE '{day}'" for day in sorted(partition_set - {NULL_PARTITION})
    )
    date_predicate = (
        f"{PARTITION_COLUMN} IN ({date_literals})" if date_literals else "false"
    )
    return (
        f"{date_predicate} OR {PARTITION_COLUMN} IS NULL"
        if NULL_PARTITION in partition_set
        else date_predicate
    )


def partition_clause(partition: Partition) -> Sql:
    """Build the ``PARTITION`` clause for an ``ALTER TABLE`` statement."""
    value = "NULL" if partition == NULL_PARTITION else f"'{partition}'"
    return f"PARTITION ({PARTITION_COLUMN} = {value})"


def parse_partition_folder(folder_name: str) -> Partition:
    return folder_name.removeprefix(f"{PARTITION_COLUMN}=")
