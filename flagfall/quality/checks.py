"""Declarative data quality checks. Each can list its violations, and a suite counts them all in one query."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from flagfall.functions import Sql, literal
from flagfall.operators.dedup import find_duplicate_keys
from flagfall.operators.joins import broadcast_if_small, can_broadcast, join_lookup
from flagfall.operators.shapes import unique_column_name, union_all
from flagfall.tables.namespace import TableProvider

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowCheck:
    """Reports one failure per row where the ``fails`` predicate is true. A null result passes."""

    name: str
    column: str
    fails: Sql

    def violations(self, df: DataFrame, tables: TableProvider) -> DataFrame:
        return df.filter(self.fails)


@dataclass(frozen=True)
class UniquenessCheck:
    """Reports one failure per duplicate key among the rows matching the ``considered`` predicate."""

    name: str
    columns: Sequence[str]
    considered: Sql = "true"

    @property
    def column(self) -> str:
        return ",".join(self.columns)

    def violations(self, df: DataFrame, tables: TableProvider) -> DataFrame:
        return find_duplicate_keys(
            df.filter(self.considered), self.columns
        ).withColumnRenamed("_rows", "count")


@dataclass(frozen=True)
class RelationshipCheck:
    """Reports one failure per row whose non-null foreign key ``column`` has no matching ``key`` in ``parent``."""

    column: str
    parent: str
    key: str
    name: str = "relationships"

    def parent_keys(self, tables: TableProvider) -> DataFrame:
        return tables.read(self.parent).selectExpr(f"{self.key} AS {self.column}")

    def violations(
        self, df: DataFrame, tables: TableProvider, flag_column: str | None = None
    ) -> DataFrame:
        """Return the failing rows or, if ``flag_column`` is given, all rows with failures marked in that column."""
        parent_keys_df = self.parent_keys(tables)
        if flag_column is None:
            return join_lookup(
                df.filter(f"{self.column} IS NOT NULL"),
                parent_keys_df,
                self.column,
                "left_anti",
            )
        # Unlike a left join, an EXISTS subquery does not fan out rows when the parent has duplicate keys.
        child_key = col(f"_child.{self.column}")
        parent_key = col(f"_parent.{self.column}")
        has_parent = (
            broadcast_if_small(parent_keys_df)
            .alias("_parent")
            .filter(parent_key == child_key.outer())
            .exists()
        )
        return df.alias("_child").withColumn(
            flag_column, child_key.isNotNull() & ~has_parent
        )


@dataclass(frozen=True)
class QueryCheck:
    """Reports one failure unless ``query`` returns only the expected value. ``{model}`` refers to the checked table."""

    name: str
    query: Sql
    expected: bool | int | float | str | None
    column: str = "*"

    def violations(self, df: DataFrame, tables: TableProvider) -> DataFrame:
        result_df = df.sparkSession.sql(self.query, model=df).toDF("value")
        summary_df = result_df.selectExpr("count(*) AS answers", "max(value) AS value")
        return summary_df.filter(
            f"answers != 1 OR NOT value <=> {literal(self.expected)}"
        )


Check = RowCheck | UniquenessCheck | RelationshipCheck | QueryCheck
Suite = Mapping[str, Sequence[Check]]


def not_null(*columns: str) -> list[Check]:
    return [RowCheck("not_null", column, f"{column} IS NULL") for column in columns]


def accepted_values(column: str, values: Sequence[int | str]) -> Check:
    return RowCheck(
        "accepted_values",
        column,
        f"{column} NOT IN ({', '.join(map(literal, values))})",
    )


def positive(column: str) -> Check:
    return RowCheck("positive", column, f"{column} <= 0")


def non_negative(column: str) -> Check:
    return RowCheck("non_negative", column, f"{column} < 0")


def unique(column: str) -> Check:
    return UniquenessCheck("unique", [column], f"{column} IS NOT NULL")


def unique_combination(*columns: str) -> Check:
    return UniquenessCheck("unique_combination", columns)


def row_count_positive() -> Check:
    return QueryCheck(
        "row_count_positive", "SELECT count(*) > 0 FROM {model}", expected=True
    )


def run_checks(tables: TableProvider, suite: Suite) -> DataFrame:
    """Run read-only checks on existing tables and return one row per check with its failure count and status.

    A table's row checks and relationship checks against broadcastable parents share one scan. All checks run in a
    single query; only the search for duplicate hashes in a large table runs eagerly.
    """
    results = [
        result
        for model, checks in suite.items()
        for result in _build_results_by_scan(tables, model, checks)
    ]
    return with_status(union_all(results).selectExpr("inline(results)"))


def get_failing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each failing row once per row check it fails, using a single scan."""
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    stack_args = ", ".join(
        f"{literal(check.name)}, {literal(check.column)}, {check.fails}"
        for check in row_checks
    )
    failing_df = df.filter(" OR ".join(f"({check.fails})" for check in row_checks))
    stacked_df = failing_df.selectExpr(
        f"stack({len(row_checks)}, {stack_args}) AS (check_name, column_name, _fails)",
        "*",
    )
    return stacked_df.filter("_fails").drop("_fails")


def with_status(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn("status", expr("if(failures = 0, 'pass', 'fail')"))


def run_and_log_checks(tables: TableProvider, suite: Suite) -> list[Row]:
    """Run a suite eagerly, log the failed checks and return all results."""
    results = run_checks(tables, suite).collect()
    failed_results = [result for result in results if result.failures]
    for model, check_name, column, failures, _status in failed_results:
        log.warning(
            "check %s on %s.%s has %d failures", check_name, model, column, failures
        )
    log.info("%d of %d checks passed", len(results) - len(failed_results), len(results))
    return results


def _build_results_by_scan(
    tables: TableProvider, model: str, checks: Sequence[Check]
) -> list[DataFrame]:
    """Build a single-row DataFrame per table scan, with a ``results`` array for the checks that share the scan."""
    df = flagged_df = tables.read(model)
    shared_scan_exprs, scan_results = [], []
    for check in checks:
        if isinstance(check, RowCheck):
            shared_scan_exprs.append(
                _result_struct_expr(model, check, f"count_if({check.fails})")
            )
        elif isinstance(check, RelationshipCheck) and can_broadcast(
            check.parent_keys(tables)
        ):
            flag_column = unique_column_name(flagged_df, "orphan")
            flagged_df = check.violations(flagged_df, tables, flag_column)
            shared_scan_exprs.append(
                _result_struct_expr(model, check, f"count_if({flag_column})")
            )
        else:
            result_expr = _result_struct_expr(model, check, "count(*)")
            scan_results.append(
                check.violations(df, tables).selectExpr(
                    f"array({result_expr}) AS results"
                )
            )
    if shared_scan_exprs:
        scan_results.insert(
            0,
            flagged_df.selectExpr(f"array({', '.join(shared_scan_exprs)}) AS results"),
        )
    return scan_results


def _result_struct_expr(model: str, check: Check, failure_count_expr: Sql) -> Sql:
    label_fields = f"{literal(model)} AS model, {literal(check.name)} AS check_name"
    return f"struct({label_fields}, {literal(check.column)} AS column_name, {failure_count_expr} AS failures)"
