"""Deduplication of rows by key."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from flagfall.functions import aliased_columns
from flagfall.operators.day_ranges import DayRangePartitioner, day_number
from flagfall.operators.hot_keys import HotKeys, is_hash_safe
from flagfall.operators.joins import can_broadcast
from flagfall.operators.shapes import unique_column_name

# A task can sort ROWS_PER_RANGE wide rows in memory. The minimum avoids writing small files.
ROWS_PER_RANGE = 400_000
MIN_ROWS_PER_RANGE = 10_000


@dataclass(frozen=True)
class SurvivorshipRule:
    """Defines which row to keep per key: the first when sorted by the ``order`` columns, ascending with nulls last.

    Columns also listed in ``greatest`` are sorted descending. Null keys are treated as equal.
    """

    key: Sequence[str]
    order: Sequence[str]
    greatest: Sequence[str] = ()

    def deciding(self, columns: Iterable[str]) -> Self:
        """Return the shortest rule that yields the same values for ``columns`` as the full rule.

        Tie-breakers after the last required column only choose among rows that are equal in all required columns.
        """
        required_columns = set(columns)
        last_index = max(
            (
                index
                for index, name in enumerate(self.order)
                if name in required_columns
            ),
            default=0,
        )
        return replace(self, order=self.order[: last_index + 1])


def keep_best(rows: DataFrame, rule: SurvivorshipRule) -> DataFrame:
    """Deduplicate to one row per key according to ``rule``.

    Spark applies a ``row_number() = 1`` filter on both sides of the shuffle, so each map task emits one
    row per key regardless of how many duplicates it read.
    """
    order_by = ", ".join(
        f"{name} {'DESC' if name in rule.greatest else 'ASC'} NULLS LAST"
        for name in rule.order
    )
    row_number = expr(
        f"row_number() OVER (PARTITION BY {', '.join(rule.key)} ORDER BY {order_by})"
    )
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def keep_best_in_ranges(
    rows: DataFrame, rule: SurvivorshipRule, rivals: DataFrame | None = None
) -> DataFrame:
    """Deduplicate like ``keep_best``, partitioning by day range if the first key column is a date or timestamp.

    If that is the time column of a table's layout, the result can be written without another shuffle. Rows per day are
    counted eagerly. A key cannot span partitions, so on days too large for one task, hot keys are deduplicated first.
    ``rivals`` take part in the deduplication but are excluded from the counts, so they should add at most one row per
    key.
    """
    [(time_column, data_type)] = rows.select(rule.key[0]).dtypes
    if data_type not in ("date", "timestamp", "timestamp_ntz"):
        return keep_best(_union_competing_rows(rows, rivals), rule)
    partitioner = _build_partitioner(rows, time_column)
    task_column = unique_column_name(rows, "task")
    if not partitioner.tasks_by_day:
        # The input is empty, so avoid scanning the source again.
        rows = rows.limit(0)
    if hot_keys := HotKeys.among(rows.filter(partitioner.crowded()), rule.key):
        is_hot = hot_keys.include(rule.key)
        rows = rows.filter(f"NOT {is_hot}").union(keep_best(rows.filter(is_hot), rule))
    shuffled = partitioner.shuffle(
        _union_competing_rows(rows, rivals), rule.key, task_column
    )
    # The key determines the task. Partitioning the window by both tells Spark that each key is already co-located.
    return keep_best(shuffled, replace(rule, key=[*rule.key, task_column])).drop(
        task_column
    )


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count as ``_rows``. Null keys are treated as equal.

    For a large table, key hashes are counted eagerly. A duplicate key implies a duplicate hash, so when few
    hashes repeat, only their keys are shuffled and compared. Otherwise all keys are.
    """
    keys = rows.select(*key)
    if not can_broadcast(keys) and is_hash_safe(rows, key):
        candidate_keys = HotKeys.among(keys, keys.columns, least=2)
        if candidate_keys.is_complete():
            keys = keys.filter(candidate_keys.include(keys.columns))
    return (
        keys.groupBy(*keys.columns).agg(count("*").alias("_rows")).filter("_rows > 1")
    )


def _build_partitioner(rows: DataFrame, time_column: str) -> DayRangePartitioner:
    """Build a partitioner with enough ranges to use all cores, adding more for large inputs to avoid sort spills."""
    day_expr = day_number(f"`{time_column}`")
    rows_by_day = dict(rows.groupBy(*aliased_columns(day=day_expr)).count().collect())
    row_count = sum(rows_by_day.values())
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_ranges = max(
        row_count // ROWS_PER_RANGE + 1, min(row_count // MIN_ROWS_PER_RANGE, num_cores)
    )
    return DayRangePartitioner.from_counts(day_expr, rows_by_day, num_ranges)


def _union_competing_rows(rows: DataFrame, rivals: DataFrame | None) -> DataFrame:
    return (
        rows if rivals is None else rows.unionByName(rivals, allowMissingColumns=True)
    )
