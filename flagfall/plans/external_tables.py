"""Creation and profiling of external tables with schemas inferred from Parquet files."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, NumericType, StructField

from flagfall.functions import Sql, literal
from flagfall.functions.amounts import WIDE_SUM, sum_integers, sum_wide
from flagfall.operators.shapes import empty_frame, union_all
from flagfall.runtime.folders import Folder
from flagfall.runtime.threads import run_concurrently
from flagfall.tables.namespace import Namespace

log = logging.getLogger(__name__)

PROFILE_SCHEMA = {
    "source_table": "string",
    "column_name": "string",
    "column_no": "int",
    "data_type": "string",
    "value_count": "bigint",
    "value_sum": WIDE_SUM,
}


def create_external_table(namespace: Namespace, name: str, pattern: str) -> None:
    """Create or replace an external table over the Parquet files matching a path pattern. No data is copied.

    Schemas are merged from all footers, so columns present in only some files are kept. If no files match or column
    types conflict, the call fails and any existing table is left unchanged. A managed table is never replaced.
    """
    spark = namespace.spark
    if not Folder(spark, pattern).matches_anything():
        raise FileNotFoundError(f"no file matches {pattern}")
    if (
        spark.catalog.tableExists(namespace.qualify(name))
        and namespace.describe(name).managed
    ):
        raise ValueError(
            f"{namespace.qualify(name)} is a stored table, whose rows would be lost"
        )
    namespace.publish_external(
        name, dict(spark.read.parquet(pattern, mergeSchema=True).dtypes), pattern
    )


def profile_table(namespace: Namespace, name: str) -> DataFrame:
    """Profile all columns in a single scan: position, type, non-null count and, for numeric columns, exact sum."""
    rows = namespace.read(name)
    profile_exprs = (
        f"struct({literal(name)}, {_entry(field, position)})"
        for position, field in enumerate(rows.schema, 1)
    )
    return (
        rows.selectExpr(f"array({', '.join(profile_exprs)}) AS entries")
        .selectExpr("inline(entries)")
        .toDF(*PROFILE_SCHEMA)
    )


def discover_tables(namespace: Namespace, patterns: Mapping[str, str]) -> DataFrame:
    """Register and profile an external table for each named pattern. Patterns without files are logged and skipped."""
    empty_profile = empty_frame(namespace.spark, PROFILE_SCHEMA)

    def register_and_profile(name: str) -> DataFrame:
        try:
            create_external_table(namespace, name, patterns[name])
        except FileNotFoundError as error:
            log.warning("skipped %s: %s", name, error)
            return empty_profile
        return profile_table(namespace, name)

    return union_all(
        [
            empty_profile,
            *run_concurrently(
                namespace.spark,
                [partial(register_and_profile, name) for name in patterns],
            ),
        ]
    )


def _entry(field: StructField, position: int) -> Sql:
    column = f"`{field.name}`"
    sum_expr = f"CAST(NULL AS {WIDE_SUM})"
    if isinstance(field.dataType, NumericType):
        sum_expr = (
            sum_integers(column)
            if isinstance(field.dataType, IntegralType)
            else sum_wide(column)
        )
    return f"{literal(field.name)}, {position}, {literal(field.dataType.simpleString())}, count({column}), {sum_expr}"
