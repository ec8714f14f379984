"""Column expressions built as Spark SQL strings.

Strings work in ``selectExpr``, ``where`` and catalog views, so each rule is defined once. No expression
here uses a Python UDF or depends on the session's time zone or ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

Sql = str


def aliased_columns(**expressions: Sql) -> list[Column]:
    """Return one column per expression, aliased to its keyword, for ``select``, ``groupBy`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def literal(value: bool | int | float | str | None) -> Sql:
    """Format a Python value as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "NULL" if value is None else repr(value)
