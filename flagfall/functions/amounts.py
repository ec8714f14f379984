"""Exact arithmetic on amounts and distances.

Sums of doubles depend on row order, so every amount is first rounded half-up to three decimal places. Sums are
accumulated as integer thousandths: Spark casts a double to a decimal via a string and stores a high-precision
decimal sum as a byte array, and both are many times slower than integer arithmetic.
"""

from flagfall.functions import Sql, literal
from flagfall.functions.casts import strict_cast

MONEY = "decimal(18,3)"
MONEY_SUM = "decimal(28,3)"
WIDE_SUM = "decimal(38,3)"


def to_money(value: Sql) -> Sql:
    """Round a double half-up to ``MONEY``, failing the job on overflow.

    Staging applies this to nine columns at once. Keep the expression this short, or the generated method exceeds
    the JVM's JIT compilation size limit and runs several times slower.
    """
    return f"if({value} = 0, 0, {_round_to_money(value)})"


def to_thousandths(value: Sql) -> Sql:
    """Like ``to_money``, but return integer thousandths and skip the decimal cast unless rounding is needed."""
    scaled = f"rint({value} * 1000)"
    has_three_decimals = f"abs({value}) < 1e11 AND {scaled} / 1000 = {value}"
    return f"if({has_three_decimals}, bigint({scaled}), bigint({_round_to_money(value)} * 1000))"


def _round_to_money(value: Sql) -> Sql:
    error_message = literal(f"{value} does not fit {MONEY}")
    return f"if(abs({value}) >= 1e15, raise_error({error_message}), CAST({value} AS {MONEY}))"


def sum_as_money(value: Sql) -> Sql:
    """Round each double and return the exact sum, or null if all values are null."""
    return _sum_thousandths(to_thousandths(value))


def sum_money(value: Sql) -> Sql:
    """Return the exact sum of a ``MONEY`` column, or null if all values are null."""
    return _sum_thousandths(f"bigint({value} * 1000)")


def sum_wide(value: Sql) -> Sql:
    """Like ``sum_as_money``, for values that may overflow ``MONEY``. Only very large values are summed as decimals."""
    is_large = f"abs({value}) >= 1e11"
    large_sum = (
        f"coalesce(sum(if({is_large}, {strict_cast(value, WIDE_SUM)}, NULL)), 0)"
    )
    return f"CAST({sum_as_money(f'if({is_large}, 0, {value})')} + {large_sum} AS {WIDE_SUM})"


def sum_integers(value: Sql) -> Sql:
    """Sum integers as decimals to avoid 64-bit overflow. Return null if all values are null."""
    return f"CAST(sum(CAST({value} AS decimal(20,0))) AS {WIDE_SUM})"


def _sum_thousandths(thousandths: Sql) -> Sql:
    # Sum whole thousands and remainders separately, so 64-bit sums can handle trillions of rows without overflow.
    thousands_sum = f"sum({thousandths} DIV 1000000)"
    remainder_sum = f"sum({thousandths} % 1000000)"
    return f"CAST({thousands_sum} * 1000BD + {remainder_sum} * 0.001 AS {MONEY_SUM})"


def safe_divide(numerator: Sql, denominator: Sql) -> Sql:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"
