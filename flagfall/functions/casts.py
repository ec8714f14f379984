"""Casts with explicit handling of invalid values, independent of the session's ANSI mode."""

from flagfall.functions import Sql


def strict_cast(value: Sql, data_type: str) -> Sql:
    """Cast to ``data_type``, failing the job if a non-null value cannot be converted."""
    error_expr = f"raise_error(concat(string({value}), ' does not fit {data_type}'))"
    return f"CASE WHEN {value} IS NOT NULL THEN coalesce(try_cast({value} AS {data_type}), {error_expr}) END"


def lenient_int(value: Sql, data_type: str = "int") -> Sql:
    """Parse an optionally signed integer, ignoring surrounding whitespace. Return null if invalid or out of range.

    Numeric columns are cast directly. The optimizer knows the column's type and prunes the unused branch.
    """
    digits = rf"regexp_extract(string({value}), r'(?U)\A\s*+([+-]?[0-9]++)\s*+\z')"
    return f"if(typeof({value}) = 'string', try_cast({digits} AS {data_type}), try_cast({value} AS {data_type}))"
