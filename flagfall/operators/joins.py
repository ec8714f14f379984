"""Lookup joins, and semi and anti joins between large tables.

When a lookup is too large to broadcast, these joins handle skew by detecting hot keys and distributing them over tasks.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, xxhash64

from flagfall.functions import Sql
from flagfall.operators.hot_keys import HotKeys, is_hash_safe
from flagfall.operators.shapes import unique_column_name
from flagfall.runtime.scratch import temporary_snapshot
from flagfall.runtime.sizes import MEBIBYTE, estimate_size_bytes, get_shuffle_partitions

BROADCAST_LIMIT = 8 * MEBIBYTE


def can_broadcast(rows: DataFrame) -> bool:
    return estimate_size_bytes(rows) <= BROADCAST_LIMIT


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; larger ones use a regular shuffle join."""
    return broadcast(rows) if can_broadcast(rows) else rows


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table whose columns already have their output names."""
    return rows.join(broadcast_if_small(lookup), on, how)


def prepare_for_skew_join(grouped: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping key when the other side may be skewed.

    Spark would run the join in the aggregate's stage, where adaptive query execution cannot split a skewed
    partition. Adding a stage boundary allows the split. An aggregate of a small input is broadcast instead.
    """
    return broadcast(grouped) if can_broadcast(grouped) else grouped.hint("rebalance")


def with_keys(
    rows: DataFrame,
    other_rows: DataFrame,
    key: Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Return the rows whose key occurs in ``other_rows`` (left semi join)."""
    return _filter_by_keys(rows, other_rows, key, "left_semi", nulls_match)


def without_keys(
    rows: DataFrame,
    other_rows: DataFrame,
    key: Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Return the rows whose key does not occur in ``other_rows`` (left anti join)."""
    return _filter_by_keys(rows, other_rows, key, "left_anti", nulls_match)


@contextmanager
def narrowed_keys(keys: DataFrame, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a subset of ``keys`` that includes all those occurring in ``rows``, valid only inside the ``with`` block.

    Two large tables often share few keys. Shuffling hashes finds those, so ``with_keys`` or ``without_keys`` can
    broadcast them instead of shuffling full rows. False positives from hash collisions remain but match nothing.
    """
    with ExitStack() as stack:
        if (
            not can_broadcast(keys)
            and is_hash_safe(rows, keys.columns)
            and not rows.isEmpty()
        ):
            spark = rows.sparkSession
            key_hash = xxhash64(*keys.columns)
            aligned_keys = _align_key_types(rows, keys, keys.columns)
            hash_column = unique_column_name(keys, "hash")
            tagged_hashes = rows.select(
                key_hash.alias(hash_column), lit(1).alias("side")
            ).union(aligned_keys.select(key_hash, lit(2)))
            intersection = (
                tagged_hashes.groupBy(hash_column)
                .agg(bit_or("side").alias("sides"))
                .filter("sides = 3")
                .select(hash_column)
            )
            shared_hashes = stack.enter_context(temporary_snapshot(intersection, spark))
            if can_broadcast(shared_hashes):
                candidates = aligned_keys.join(
                    broadcast(shared_hashes), key_hash == col(hash_column), "left_semi"
                )
                keys = stack.enter_context(
                    temporary_snapshot(candidates.distinct(), spark)
                )
        yield keys


def split_skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str,
    hot_keys: HotKeys,
    nulls_match: bool = False,
    also: Sql = "true",
) -> tuple[DataFrame, DataFrame]:
    """Join a lookup table with one narrow row per key, on the key and the additional predicate ``also``.

    Return the results for regular keys and hot keys, in that order. Hot-key rows are never shuffled by key: their few
    lookup rows are broadcast, and the result is repartitioned evenly.
    """
    lookup, other_key, condition = _prepare_join_keys(rows, lookup, key, nulls_match)
    condition &= expr(also)
    regular_rows = rows.filter(f"NOT {hot_keys.include(key)}").join(
        broadcast_if_small(lookup), condition, how
    )
    hot_rows = rows.filter(hot_keys.include(key)).join(
        broadcast(lookup.filter(hot_keys.include(other_key))), condition, how
    )
    return regular_rows.drop(*other_key), hot_keys.deal_out(hot_rows.drop(*other_key))


def join_lookup_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_by: str,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a lookup table whose rows may be wide, salting hot keys.

    Hot-key rows are salted using their ``salt_by`` column, and the lookup row is replicated for each salt value.
    """
    salt_column = unique_column_name(rows, "salt")
    if not can_broadcast(lookup) and (hot_keys := HotKeys.among(rows, key)):
        salt_count = hot_keys.salt_count(key, most=get_shuffle_partitions(rows))
        lookup = _align_key_types(rows, lookup, key).withColumn(
            salt_column, expr(f"explode(sequence(0L, {salt_count} - 1))")
        )
        rows = rows.withColumn(
            salt_column,
            expr(f"pmod(xxhash64({salt_by}, spark_partition_id()), {salt_count})"),
        )
        key = [*key, salt_column]
    lookup, other_key, condition = _prepare_join_keys(rows, lookup, key, nulls_match)
    return rows.join(broadcast_if_small(lookup), condition, how).drop(
        *other_key, salt_column
    )


def _filter_by_keys(
    rows: DataFrame,
    other_rows: DataFrame,
    key: Sequence[str],
    how: str,
    nulls_match: bool,
) -> DataFrame:
    keys = other_rows.select(*key).distinct()
    hot_keys = HotKeys({}) if can_broadcast(keys) else HotKeys.among(rows, key)
    regular_rows, hot_rows = split_skew_join(
        rows, keys, key, how, hot_keys, nulls_match
    )
    return regular_rows.union(hot_rows) if hot_keys else regular_rows


def _prepare_join_keys(
    rows: DataFrame, other_rows: DataFrame, key: Sequence[str], nulls_match: bool
) -> tuple[DataFrame, list[str], Column]:
    """Return ``other_rows`` with its key renamed to avoid clashing with ``rows``, the new names and the join condition."""
    aliases = {name: unique_column_name(rows, f"other_{name}") for name in key}
    equality_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{name} {equality_op} {alias}" for name, alias in aliases.items()
    )
    return (
        _align_key_types(rows, other_rows, key).withColumnsRenamed(aliases),
        list(aliases.values()),
        expr(condition),
    )


def _align_key_types(
    rows: DataFrame, other_rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Cast the key columns of ``other_rows`` to their types in ``rows``, since hashes depend on the data type."""
    fields = rows.select(*key).schema
    return other_rows.withColumns(
        {field.name: col(field.name).cast(field.dataType) for field in fields}
    )
