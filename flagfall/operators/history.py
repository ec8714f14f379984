"""Slowly changing dimension (SCD Type 2) history: row versions with their validity intervals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flagfall.functions.times import timestamp_literal
from flagfall.operators.shapes import unique_column_name


def build_scd2_history(
    snapshots: DataFrame, key: Sequence[str], time_column: str
) -> DataFrame:
    """Return rows that differ from their key's previous snapshot, with ``version_no``, ``valid_from`` and ``valid_to``.

    The input must be unique by key and time, so the number of distinct times bounds the rows per key. Comparison is
    null-safe, reverting to earlier values creates a new version, and the current version has a null ``valid_to``.
    """
    value_columns = [
        name for name in snapshots.columns if name not in (*key, time_column)
    ]
    change_flag = unique_column_name(snapshots, "new")
    state = f"struct({', '.join(value_columns)})"
    window = f"OVER (PARTITION BY {', '.join(key)} ORDER BY {time_column})"
    changes = snapshots.withColumn(
        change_flag, expr(f"{state} IS DISTINCT FROM lag({state}) {window}")
    ).filter(change_flag)
    return changes.selectExpr(
        *key,
        *value_columns,
        f"row_number() {window} AS version_no",
        f"{time_column} AS valid_from",
        f"lead({time_column}) {window} AS valid_to",
    )


def as_of(history: DataFrame, timestamp: date) -> DataFrame:
    """Return the versions valid at ``timestamp``, including those that start exactly then."""
    return history.filter(
        f"valid_from <= {timestamp_literal(timestamp)} AND (valid_to > {timestamp_literal(timestamp)}) IS NOT FALSE"
    )
