"""The exact binomial test, as a column expression."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    greatest,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    when,
)

_MAX_EXACT_FACTORIAL = 20


def lower_tail_p_value(errors: Column, trials: Column, error_rate: float) -> Column:
    """Return P(X <= errors) for X ~ Binomial(trials, error_rate), or 1 if ``errors`` is at or above the mean.

    Terms are summed in descending order. Those beyond 20 standard deviations are negligible at double precision.
    """
    log_binomial_coeff = (
        _log_factorial(trials)
        - _log_factorial(errors)
        - _log_factorial(trials - errors)
    )
    largest_term = exp(
        log_binomial_coeff
        + errors * math.log(error_rate)
        + (trials - errors) * math.log1p(-error_rate)
    )
    error_counts = sequence(
        errors, greatest(lit(0), errors - ceil(10 * sqrt(trials))), lit(-1)
    )

    def add_term(acc: Column, count: Column) -> Column:
        next_term = (
            acc["term"] * count / (trials - count + 1) * ((1 - error_rate) / error_rate)
        )
        return struct(
            (acc["total"] + acc["term"]).alias("total"), next_term.alias("term")
        )

    lower_tail = aggregate(
        error_counts,
        struct(lit(0.0).alias("total"), largest_term.alias("term")),
        add_term,
    )["total"]
    return when(errors < trials * error_rate, lower_tail).otherwise(1.0)


def _log_factorial(n: Column) -> Column:
    """Return ln(n!), using the exact factorial for small n and Stirling's series (accurate to 12 decimals) otherwise."""
    x = n.cast("double")
    correction = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    stirling = x * log(x) - x + log(2 * math.pi * x) / 2 + correction
    return when(n <= _MAX_EXACT_FACTORIAL, log(factorial(n.cast("int")))).otherwise(
        stirling
    )
