"""Range-partition rows by day.

Spark's built-in range partitioning scans its input an extra time to find the boundaries. Here they are derived from
per-day row counts, which also determine the number of partitions and where a key could be too large for one task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod

from flagfall.functions import Sql
from flagfall.functions.times import day_of
from flagfall.operators.hot_keys import is_hash_safe
from flagfall.operators.joins import join_lookup
from flagfall.operators.shapes import literal_frame, unique_column_name

_NULL_DAY = -(2**31)


def day_number(timestamp: Sql) -> Sql:
    """Return SQL for the days since the Unix epoch. Null timestamps map to a sentinel day that sorts first."""
    return f"coalesce(unix_date({day_of(timestamp)}), {_NULL_DAY})"


@dataclass(frozen=True)
class DayRangePartitioner:
    """Maps each ``day`` to a range of partition ids. The mapping grows with the number of days, not rows."""

    day: Sql
    tasks_by_day: Mapping[int, range]

    @classmethod
    def from_counts(
        cls, day: Sql, counts_by_day: Mapping[int, int], parallelism: int
    ) -> Self:
        """Build a partitioner that assigns at most ``1 / parallelism`` of the rows to each partition.

        A day above that limit is skewed and gets several dedicated partitions. Other days are packed in date order.
        """
        max_rows = sum(counts_by_day.values()) / parallelism
        # Exclude skewed days from the target size: their rows may be duplicates that never reach the shuffle.
        target_rows = (
            sum(
                row_count
                for row_count in counts_by_day.values()
                if row_count <= max_rows
            )
            / parallelism
        )
        tasks_by_day, tasks, capacity = {}, range(0), 0
        for epoch_day, row_count in sorted(counts_by_day.items()):
            if row_count > capacity:
                tasks = range(tasks.stop, tasks.stop + ceil(row_count / max_rows))
                capacity = target_rows
            tasks_by_day[epoch_day] = tasks
            capacity -= row_count
        return cls(day, tasks_by_day)

    def crowded(self) -> Sql:
        """Return a SQL predicate that matches rows on skewed days, which span multiple partitions."""
        skewed_days = ", ".join(
            str(epoch_day)
            for epoch_day, tasks in self.tasks_by_day.items()
            if len(tasks) > 1
        )
        return f"({self.day} IN ({skewed_days}))" if skewed_days else "false"

    def shuffle(
        self, df: DataFrame, key_cols: Sequence[str], task_col: str
    ) -> DataFrame:
        """Repartition by day and add the partition id as ``task_col``. Skewed days are hash-partitioned by key."""
        day, first, count = (
            unique_column_name(df, label)
            for label in ("day", "first_task", "task_count")
        )
        entries = [
            (epoch_day, tasks.start, len(tasks))
            for epoch_day, tasks in self.tasks_by_day.items()
        ]
        day_lookup = literal_frame(
            df.sparkSession, entries, dict.fromkeys((day, first, count), "int")
        )
        key_hash = F.hash(*(name for name in key_cols if is_hash_safe(df, [name])))
        joined = join_lookup(df.withColumn(day, expr(self.day)), day_lookup, day)
        assigned = joined.withColumn(
            task_col, col(first) + pmod(key_hash, col(count))
        ).drop(day, first, count)
        return assigned.repartitionById(
            max((tasks.stop for tasks in self.tasks_by_day.values()), default=1),
            task_col,
        )
