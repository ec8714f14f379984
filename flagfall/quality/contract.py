"""Schema contracts: a table's declared column names and types, enforced before any row is written."""

from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from flagfall.schemas import Columns


class ContractViolation(NamedTuple):
    problem: Literal["missing", "wrong_type", "undeclared"]
    column: str


class ContractError(ValueError):
    """Raised when a DataFrame does not match the declared schema. ``breaches`` lists every violation."""

    def __init__(self, violations: list[ContractViolation]) -> None:
        super().__init__(
            ", ".join(f"{column} is {problem}" for problem, column in violations)
        )
        self.breaches = violations


def enforce_schema(df: DataFrame, expected_schema: Columns) -> DataFrame:
    """Validate the schema, ignoring column order and nullability, and select the columns in the declared order."""
    actual_schema = dict(df.dtypes)
    violations = [
        ContractViolation("wrong_type" if name in actual_schema else "missing", name)
        for name, data_type in expected_schema.items()
        if actual_schema.get(name) != data_type
    ]
    violations += [
        ContractViolation("undeclared", name)
        for name in actual_schema
        if name not in expected_schema
    ]
    if violations:
        raise ContractError(violations)
    return df.selectExpr(*expected_schema)
