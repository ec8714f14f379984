"""Helpers for conforming DataFrames to a schema, and for building and unioning them."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions import Sql, literal
from flagfall.functions.casts import strict_cast
from flagfall.schemas import Columns


def conform_to_schema(rows: DataFrame, columns: Columns) -> DataFrame:
    """Select exactly the declared columns, in order, cast to their declared types.

    Names are matched case-insensitively. Missing columns are filled with null, and undeclared ones are dropped.
    """
    return (
        rows
        if rows.dtypes == list(columns.items())
        else rows.selectExpr(*conform_expressions(dict(rows.dtypes), columns))
    )


def conform_expressions(source_columns: Columns, columns: Columns) -> list[Sql]:
    """Build the select expressions that ``conform_to_schema`` uses to map source columns to the declared ones."""
    source_by_name = {
        name.lower(): (f"`{name}`", data_type)
        for name, data_type in source_columns.items()
    }

    def build_column_expr(name: str, data_type: str) -> Sql:
        column, source_type = source_by_name.get(
            name.lower(), (f"CAST(NULL AS {data_type})", data_type)
        )
        return column if source_type == data_type else strict_cast(column, data_type)

    return [
        f"{build_column_expr(name, data_type)} AS `{name}`"
        for name, data_type in columns.items()
    ]


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_labelled(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames like ``union_all``, adding each one's label as the first column."""
    return union_all(
        df.selectExpr(f"{literal(label)} AS {label_column}", "*")
        for label, df in dfs.items()
    )


def empty_frame(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(0).select(), columns)


def literal_frame(
    spark: SparkSession, rows: Iterable[tuple], columns: Columns
) -> DataFrame:
    """Create a small DataFrame from literals, such as job metrics, without starting a Python worker."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return (
        conform_to_schema(spark.sql(f"VALUES {values}").toDF(*columns), columns)
        if values
        else empty_frame(spark, columns)
    )
