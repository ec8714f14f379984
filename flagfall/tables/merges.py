"""Key-based merges and time-interval overwrites, which plain Parquet tables do not support.

These operations require a partitioned table and rewrite only partitions in which rows are deleted or replaced.
Insert-only partitions get new files appended, and all other partitions are neither read nor written.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flagfall.functions import aliased_columns
from flagfall.functions.times import Interval
from flagfall.operators.dedup import (
    SurvivorshipRule,
    keep_best_in_ranges,
    find_duplicate_keys,
)
from flagfall.operators.hot_keys import LEAST_HOT_ROWS, HotKeys
from flagfall.operators.joins import (
    split_skew_join,
    narrowed_keys,
    with_keys,
    without_keys,
)
from flagfall.runtime.scratch import temporary_snapshot
from flagfall.runtime.threads import run_concurrently
from flagfall.tables.change import StagedChange
from flagfall.tables.layout import Partition
from flagfall.tables.table import Table

_MIN_ARRIVAL_ORDER = -(2**62)


class BatchRejectedError(ValueError):
    """Raised when a batch violates a write constraint. The table's rows are left unchanged."""


def insert_missing(
    table: Table,
    batch_df: DataFrame,
    key_columns: Sequence[str],
    arrival: str | None = None,
) -> None:
    """Insert rows whose key is not yet in the table, without updating existing rows or deduplicating the batch.

    If the batch combines several loads, ``arrival`` names an extra integer column that orders them and is not stored.
    The result matches merging the loads sequentially: a key is inserted only from the first load that contains it.
    """
    sequenced_df = (
        batch_df.withColumnRenamed(arrival, "_turn")
        if arrival
        else batch_df.withColumn("_turn", lit(0))
    )
    with table.change() as change:
        candidate_partitions = _find_candidate_partitions(
            table, table.admit(sequenced_df.drop("_turn")), key_columns
        )
        # Only keys are shuffled, after map-side aggregation. The filter leaves just the few conflicting or hot keys.
        existing_df = table.read_partitions(candidate_partitions).selectExpr(
            *key_columns, f"{_MIN_ARRIVAL_ORDER}L AS _turn"
        )
        grouped_by_key = (
            sequenced_df.select(*key_columns, "_turn")
            .unionByName(existing_df)
            .groupBy(*key_columns)
        )
        key_stats_df = grouped_by_key.agg(
            *aliased_columns(
                _first="min(_turn)",
                _last="max(_turn)",
                _rows=f"count_if(_turn > {_MIN_ARRIVAL_ORDER}L)",
            )
        )
        with temporary_snapshot(
            key_stats_df.filter(f"_first < _last OR _rows >= {LEAST_HOT_ROWS}"),
            table.spark,
        ) as flagged_keys_df:
            hot_keys = HotKeys.from_counts(flagged_keys_df, key_columns, "_rows")
            non_skewed_df, skewed_df = split_skew_join(
                sequenced_df,
                flagged_keys_df,
                key_columns,
                "left_anti",
                hot_keys,
                also="_turn > _first",
            )
            change.add(table.admit(non_skewed_df.drop("_turn")))
            if hot_keys:
                change.add_as_spread(table.admit(skewed_df.drop("_turn")))


def delete_insert(
    table: Table,
    batch_df: DataFrame,
    key_columns: Sequence[str],
    nulls_match: bool = False,
    may_repeat: bool = True,
) -> None:
    """Delete every existing row whose key occurs in the batch, then insert the whole batch.

    As in SQL, a key containing a null never matches unless ``nulls_match`` is set. Setting ``may_repeat``
    costs an extra pass to detect heavily duplicated rows and distribute them across write tasks.
    """
    with table.change() as change:
        batch_df = table.admit(batch_df)
        hot_keys = (
            HotKeys.among(batch_df, batch_df.columns) if may_repeat else HotKeys({})
        )
        change.add(batch_df.filter(f"NOT {hot_keys.include(batch_df.columns)}"))
        if hot_keys:
            change.add_as_spread(
                hot_keys.deal_out(batch_df.filter(hot_keys.include(batch_df.columns)))
            )
        _delete_matching_rows(
            table, change, change.read_back(batch_df.select(*key_columns)), nulls_match
        )


def upsert(
    table: Table,
    batch_df: DataFrame,
    key_columns: Sequence[str],
    nulls_match: bool = False,
    new_columns: bool = False,
    grouped: bool = False,
) -> None:
    """Replace existing rows that match on the key and insert the rest. A batch with duplicate keys is rejected."""
    with table.change() as change:
        batch_df = table.admit(batch_df, new_columns)
        change.add(batch_df, grouped)
        if change.partitions():
            keys_df = change.read_back(batch_df.select(*key_columns))
            run_concurrently(
                table.spark,
                [
                    lambda: _require_unique_keys(
                        keys_df if nulls_match else keys_df.dropna()
                    ),
                    lambda: _delete_matching_rows(table, change, keys_df, nulls_match),
                ],
            )


def upsert_deduplicated(
    table: Table,
    batch_df: DataFrame,
    rule: SurvivorshipRule,
    derive_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Keep the top-ranked row per key across the table and the batch. Key comparison is null-safe.

    The merge is idempotent and independent of batch order. The batch needs only the rule's columns
    if ``derive_columns``, which is applied after the shuffle, computes the rest.
    """
    with table.change() as change:
        if not table.exists():
            table.create_if_absent(dict(derive_columns(batch_df).dtypes))
        existing_df = table.read_partitions(
            _find_candidate_partitions(table, batch_df, rule.key)
        ).selectExpr(*rule.key, *rule.order)
        # Put the layout's time column first so the deduplication shuffle also clusters rows for writing.
        time_first_key = sorted(rule.key, key=lambda name: name != table.layout.time)
        # Break ties in favor of the existing row, so a redelivered row does not trigger a rewrite.
        merge_rule = replace(rule, key=time_first_key, order=[*rule.order, "_new"])
        with narrowed_keys(batch_df.select(*rule.key), existing_df) as keys_df:
            matched_df = with_keys(
                existing_df, keys_df, rule.key, nulls_match=True
            ).withColumn("_new", lit(False))
            deduplicated_df = keep_best_in_ranges(
                batch_df.withColumn("_new", lit(True)), merge_rule, matched_df
            )
            upserts_df = table.admit(
                derive_columns(deduplicated_df.filter("_new").drop("_new"))
            )
            change.add(upserts_df, grouped=table.layout.time in rule.key)
        _delete_matching_rows(
            table,
            change,
            change.read_back(upserts_df.selectExpr(*rule.key)),
            nulls_match=True,
        )


def replace_interval(table: Table, batch_df: DataFrame, interval: Interval) -> None:
    """Overwrite the rows whose time column is in the interval with the batch, which must fall within it.

    Fully covered partitions are dropped without being read; only the two boundary partitions can retain rows.
    """
    layout = table.layout
    with table.change() as change:
        batch_df = table.admit(batch_df)
        overlapping_partitions = [
            partition
            for partition in table.partitions()
            if layout.reaches(interval, partition)
        ]
        outside_interval = f"NOT coalesce({interval.holds(layout.time)}, false)"
        change.add(batch_df)
        fully_covered = all(
            layout.covers(interval, partition) for partition in change.partitions()
        )
        if (
            not fully_covered
            and not change.read_back(batch_df).filter(outside_interval).isEmpty()
        ):
            raise BatchRejectedError(
                f"the batch has rows outside {interval.start} to {interval.end}"
            )
        if boundary_partitions := [
            partition
            for partition in overlapping_partitions
            if not layout.covers(interval, partition)
        ]:
            change.add_as_spread(
                table.read_partitions(boundary_partitions).filter(outside_interval)
            )
        change.drop(overlapping_partitions)


def _find_candidate_partitions(
    table: Table, batch_df: DataFrame, key_columns: Sequence[str]
) -> set[Partition]:
    """Return the existing partitions that could contain a key from the batch."""
    existing_partitions = set(table.partitions())
    if existing_partitions and table.layout.is_settled_by(key_columns):
        return existing_partitions.intersection(table.layout.partitions_in(batch_df))
    return existing_partitions


def _delete_matching_rows(
    table: Table, change: StagedChange, keys_df: DataFrame, nulls_match: bool
) -> None:
    """Delete existing rows with the given keys, rewriting only the partitions that contain a match."""
    candidate_partitions = set(table.partitions())
    if table.layout.is_settled_by(keys_df.columns):
        candidate_partitions.intersection_update(change.partitions())
    if not candidate_partitions:
        return
    existing_df = table.read_partitions(candidate_partitions)
    with narrowed_keys(keys_df, existing_df) as candidate_keys_df:
        if affected_partitions := table.layout.partitions_in(
            with_keys(existing_df, candidate_keys_df, keys_df.columns, nulls_match)
        ):
            change.add_as_spread(
                without_keys(
                    table.read_partitions(affected_partitions),
                    candidate_keys_df,
                    keys_df.columns,
                    nulls_match,
                )
            )
            change.drop(affected_partitions)


def _require_unique_keys(keys_df: DataFrame) -> None:
    if duplicate := find_duplicate_keys(keys_df, keys_df.columns).drop("_rows").first():
        raise BatchRejectedError(f"the batch repeats the key {duplicate.asDict()}")
