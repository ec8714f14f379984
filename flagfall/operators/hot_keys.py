"""Detection of hot (skewed) keys, which have too many rows for one task.

Adaptive query execution detects skew by compressed size, so it misses large numbers of identical rows. This module
uses row counts instead.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from flagfall.functions import Sql, aliased_columns
from flagfall.runtime.sizes import get_shuffle_partitions

# Any key outside the top 1,000 has at most 0.1% of the rows and is shuffled normally.
MAX_HOT_KEYS = 1000
LEAST_HOT_ROWS = 200


@dataclass(frozen=True)
class HotKeys:
    """Row counts of hot keys, indexed by key hash. Falsy when there are no hot keys."""

    rows_by_hash: Mapping[int, int]

    @classmethod
    def among(
        cls, rows: DataFrame, key: Sequence[str], least: int | None = None
    ) -> Self:
        """Detect the hot keys in ``rows``. Only hashes are shuffled, after map-side aggregation."""
        return cls._hottest(
            rows.groupBy(*aliased_columns(hash=_hash_key(key))).count(), least
        )

    @classmethod
    def from_counts(cls, counts: DataFrame, key: Sequence[str], count: str) -> Self:
        """Detect hot keys from precomputed row counts, with one row per key."""
        return cls._hottest(
            counts.select(*aliased_columns(hash=_hash_key(key), count=count))
        )

    def __bool__(self) -> bool:
        return bool(self.rows_by_hash)

    def is_complete(self) -> bool:
        """Return whether all keys that meet the threshold are listed, rather than only the top ``MAX_HOT_KEYS``."""
        return len(self.rows_by_hash) < MAX_HOT_KEYS

    def include(self, key: Sequence[str]) -> Sql:
        """Build a predicate that matches hot keys. The key columns must have the same types as when counted."""
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.rows_by_hash)
        return f"({_hash_key(key)} IN ({hash_literals}))" if self else "false"

    def deal_out(self, hot_rows: DataFrame) -> DataFrame:
        """Distribute hot-key rows evenly using round-robin repartitioning."""
        return hot_rows.repartition(
            _task_count(
                sum(self.rows_by_hash.values()), get_shuffle_partitions(hot_rows)
            )
        )

    def salt_count(self, key: Sequence[str], most: int) -> Sql:
        """Build an expression for the number of salt buckets for a row's key, capped at ``most``."""
        counts = (
            f"{key_hash}L, {_task_count(row_count, most)}"
            for key_hash, row_count in self.rows_by_hash.items()
        )
        return f"if({self.include(key)}, map({', '.join(counts)})[{_hash_key(key)}], 1)"

    @classmethod
    def _hottest(cls, counts: DataFrame, least: int | None = None) -> Self:
        hot_counts = counts.filter(f"count >= {least or LEAST_HOT_ROWS}")
        return cls(
            dict(
                hot_counts.orderBy(desc("count"), "hash").limit(MAX_HOT_KEYS).collect()
            )
        )


def is_hash_safe(rows: DataFrame, key: Sequence[str]) -> bool:
    """Return whether equal keys always have equal hashes. Collated strings can be equal despite different bytes."""
    return not any(
        " collate " in data_type for _name, data_type in rows.select(*key).dtypes
    )


def _task_count(rows: int, most: int) -> int:
    return min(rows // LEAST_HOT_ROWS + 1, most)


def _hash_key(key: Sequence[str]) -> Sql:
    return f"xxhash64({', '.join(f'`{name}`' for name in key)})"
