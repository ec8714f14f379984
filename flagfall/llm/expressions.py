"""Column expression helpers for operators that process whole texts using only Spark's built-in array functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    inline_outer,
    length,
    lit,
    reverse,
    sequence,
    size,
    transform,
    when,
)

WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on each use in a lambda."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def select_fields(df: DataFrame, *columns: Column | str, fields: Column) -> DataFrame:
    """Select columns and expand an expensive struct so that downstream filters and projections don't recompute it."""
    return df.select(*columns, inline_outer(array(fields)))


def index_range(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride on each pass. Appending would take quadratic time."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    return let(
        values,
        lambda initial: aggregate(_powers_of_two(size(initial)), initial, scan_step),
    )


def contains_sorted(sorted_array: Column, value: Column) -> Column:
    """Check whether an ascending array contains a value, using binary search."""

    def binary_search(target: Column) -> Column:
        def advance(idx: Column, step: Column) -> Column:
            return when(get(sorted_array, idx + step) <= target, idx + step).otherwise(
                idx
            )

        steps = reverse(_powers_of_two(size(sorted_array)))
        return get(sorted_array, aggregate(steps, lit(0), advance)).eqNullSafe(target)

    return let(value, binary_search)


def _powers_of_two(limit: Column) -> Column:
    """Return the array [1, 2, 4, ...], with one element per binary digit of ``limit``."""
    return transform(
        index_range(length(F.bin(limit))),
        lambda bit: call_function("shiftleft", lit(1), bit),
    )
