"""Data quality checks on the values of a single raw table. Each check scans its table once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from flagfall.functions import Sql, literal, aliased_columns
from flagfall.functions.amounts import to_thousandths
from flagfall.operators.joins import join_lookup
from flagfall.operators.shapes import literal_frame
from flagfall.plans.staging import LENIENT_CODE_COLUMNS, STG_GREEN
from flagfall.quality.checks import accepted_values, non_negative, positive, with_status
from flagfall.services import Service

# The documented values of the code columns.
ACCEPTED_CODES = {
    "vendorid": ("1", "2", "4"),
    "ratecodeid": ("1", "2", "3", "4", "5", "6"),
    "payment_type": ("1", "2", "3", "4", "5", "6"),
    "store_and_fwd_flag": ("Y", "N"),
    "trip_type": ("1", "2"),
    "sr_flag": ("1",),
}

# The charges that should sum to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
)

# Each data type is profiled in a struct field that preserves its distinct values; unlisted types use "text".
_PROFILE_FIELD_TYPES = {
    "whole": "bigint",
    "fraction": "double",
    "moment": "timestamp_ntz",
    "text": "string",
}
_PROFILE_FIELD_BY_TYPE = {
    "int": "whole",
    "bigint": "whole",
    "double": "fraction",
    "date": "moment",
    "timestamp_ntz": "moment",
}


def unaccepted_codes(
    raw_trips: DataFrame, accepted_codes: Mapping[str, Sequence[str]] = ACCEPTED_CODES
) -> DataFrame:
    """Return each invalid value of the code columns with its row count and its first and last file month."""
    code_columns = [name for name in accepted_codes if name in raw_trips.columns]
    stack_args = ", ".join(
        f"'{name}', if({accepted_values(f'string({name})', accepted_codes[name]).fails}, string({name}), NULL)"
        for name in code_columns
    )
    return (
        raw_trips.selectExpr(
            "file_month",
            f"stack({len(code_columns)}, {stack_args}) AS (column_name, bad_value)",
        )
        .filter("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                first_file="min(file_month)",
                last_file="max(file_month)",
            )
        )
    )


def audit_code_casts(green_trips: DataFrame) -> DataFrame:
    """Count staged rows per raw and staged value of each leniently cast code column, flagging values cast to null."""
    staged = STG_GREEN.with_columns(
        **{f"raw_{name}": f"string({name})" for name in LENIENT_CODE_COLUMNS}
    ).apply(green_trips)
    stack_args = ", ".join(
        f"'{name}', raw_{name}, bigint({staged_name})"
        for name, staged_name in LENIENT_CODE_COLUMNS.items()
    )
    return (
        staged.selectExpr(
            f"stack({len(LENIENT_CODE_COLUMNS)}, {stack_args}) AS (column_name, raw_value, staged_value)"
        )
        .groupBy("column_name", "raw_value", "staged_value")
        .agg(
            *aliased_columns(
                lost="staged_value IS NULL AND raw_value IS NOT NULL",
                row_count="count(*)",
            )
        )
    )


def amount_checks(raw_trips: DataFrame) -> DataFrame:
    """Count failures per monthly file for three sign checks and a reconciliation of charges against the total."""
    charges_sum = " + ".join(
        f"coalesce({to_thousandths(name)}, 0)"
        for name in CHARGE_COLUMNS
        if name in raw_trips.columns
    )
    failure_conditions = {
        "passengers_positive": positive("passenger_count").fails,
        "distance_non_negative": non_negative("trip_distance").fails,
        "fare_non_negative": non_negative("fare_amount").fails,
        "total_adds_up": f"{to_thousandths('total_amount')} != {charges_sum}",
    }
    count_exprs = {
        name: f"count_if({condition})" for name, condition in failure_conditions.items()
    }
    per_file = raw_trips.groupBy("file_month").agg(
        *aliased_columns(row_count="count(*)", **count_exprs)
    )
    per_check = per_file.unpivot(
        ["file_month", "row_count"], list(failure_conditions), "check_name", "failures"
    )
    return with_status(
        per_check.select("file_month", "check_name", "row_count", "failures")
    )


def count_failures_by_file(
    raw_trips: DataFrame, zones: DataFrame, service: Service
) -> DataFrame:
    """Return basic check failure counts and the latest pickup per monthly file. ``raw_trips`` may be a stream."""
    location_columns = ("pulocationid", "dolocationid")
    for column in location_columns:
        raw_trips = join_lookup(
            raw_trips,
            zones.selectExpr(f"locationid AS {column}", f"true AS {column}_listed"),
            column,
        )
    is_unknown_zone = " OR ".join(
        f"{column} IS NOT NULL AND {column}_listed IS NULL"
        for column in location_columns
    )
    return raw_trips.groupBy("file_month").agg(
        *aliased_columns(
            row_count="count(*)",
            null_vendor="count_if(vendorid IS NULL)",
            null_pickup=f"count_if({service.pickup} IS NULL)",
            null_total="count_if(total_amount IS NULL)",
            negative_distance="count_if(trip_distance < 0)",
            unknown_zone=f"count_if({is_unknown_zone})",
            latest_pickup=f"max({service.pickup})",
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, exact distinct count, and numeric or temporal min and max.

    The input is unpivoted to one row per cell, and partial aggregation combines equal values before the shuffle.
    """
    unpivot_expr = f"inline(array({', '.join(_cell_struct_expr(name, data_type) for name, data_type in df.dtypes)}))"
    value_counts = (
        df.selectExpr(unpivot_expr)
        .groupBy("column_name", *_PROFILE_FIELD_TYPES)
        .count()
    )
    is_null = " AND ".join(f"{field} IS NULL" for field in _PROFILE_FIELD_TYPES)
    column_stats = value_counts.groupBy("column_name").agg(
        *aliased_columns(
            row_count="sum(count)",
            null_count=f"sum(if({is_null}, count, 0))",
            distinct_count=f"count_if(NOT ({is_null}))",
            min_number="coalesce(double(min(whole)), min(fraction))",
            max_number="coalesce(double(max(whole)), max(fraction))",
            min_time="min(moment)",
            max_time="max(moment)",
        )
    )
    # Left join from the column names so that an empty table still reports every column.
    column_names = literal_frame(
        df.sparkSession, zip(df.columns), {"column_name": "string"}
    )
    return column_names.join(column_stats, "column_name", "left").fillna(
        0, ["row_count", "null_count", "distinct_count"]
    )


def _cell_struct_expr(name: str, data_type: str) -> Sql:
    value_field = _PROFILE_FIELD_BY_TYPE.get(data_type, "text")
    field_exprs = (
        f"CAST({f'`{name}`' if field == value_field else 'NULL'} AS {field_type}) AS {field}"
        for field, field_type in _PROFILE_FIELD_TYPES.items()
    )
    return f"struct({literal(name)} AS column_name, {', '.join(field_exprs)})"
