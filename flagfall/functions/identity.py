"""Surrogate keys and row fingerprints for trip records, which have no trip id."""

from flagfall.functions import Sql
from flagfall.functions.times import time_text
from flagfall.services import Service

# Null placeholder in surrogate keys. Previously stored keys depend on this exact string.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*values: Sql) -> Sql:
    """Return the MD5 hash of the values, cast to strings and joined with hyphens."""
    string_exprs = ", ".join(
        f"coalesce(string({value}), '{SURROGATE_NULL}')" for value in values
    )
    return f"md5(concat_ws('-', {string_exprs}))"


def null_safe_hash(*columns: str) -> Sql:
    """Return a null-safe 64-bit hash. Spark's built-in hash skips nulls, so (1, null) and (null, 1) would collide."""
    return f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in columns)})"


def plain_decimal(value: Sql) -> Sql:
    """Format a double in its shortest form without an exponent: ``7``, ``0.5``, ``0.0005``, ``10000000``."""
    string_expr = f"string({value})"
    # Spark uses scientific notation outside this range; only those rare values need the slower formatter.
    in_plain_range = f"abs({value}) >= 1e-3 AND abs({value}) < 1e7"
    fixed_point_expr = f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM format_string('%.340f', {value})))"
    return f"""CASE
        WHEN abs({value}) < 1e15 AND rint({value}) = {value} THEN string(bigint({value}))
        WHEN {in_plain_range} THEN {string_expr}
        WHEN {value} IS NOT NULL THEN {fixed_point_expr}
    END"""


def fingerprint_fields(service: Service) -> list[str]:
    """Return the seven columns that make up a row fingerprint."""
    timestamp_columns = [service.pickup, service.dropoff]
    return [
        "vendorid",
        *timestamp_columns,
        "pulocationid",
        "dolocationid",
        "fare_amount",
        "trip_distance",
    ]


def fingerprint_text(service: Service) -> Sql:
    """Concatenate the fingerprint fields without a separator, skipping nulls."""
    formatters = {
        "timestamp_ntz": time_text,
        "double": plain_decimal,
        "bigint": "string({})".format,
    }
    string_exprs = ", ".join(
        formatters[service.columns[name]](name) for name in fingerprint_fields(service)
    )
    return f"concat_ws('', {string_exprs})"


def row_fingerprint(service: Service) -> Sql:
    """Return the row hash that monthly loads use as a merge key. Zone pairs (1, 23) and (12, 3) collide."""
    return f"md5({fingerprint_text(service)})"


def fingerprint_time(service: Service, has_string_ids: bool) -> Sql:
    """Return the first timestamp in the fingerprint text, which is the same for all rows with that fingerprint.

    This is the pickup time, or the dropoff time if the pickup is null, unless a free-text id column
    contains a timestamp.
    """
    default_timestamp = f"coalesce({service.pickup}, {service.dropoff})"
    if not has_string_ids:
        return default_timestamp
    ids_contain_timestamp = (
        "contains(concat_ws('', vendorid, pulocationid, dolocationid), ':')"
    )
    extracted_timestamp = rf"regexp_extract({fingerprint_text(service)}, r'\d{{4}}-\d\d-\d\d \d\d:\d\d', 0)"
    return f"if({ids_contain_timestamp}, try_cast({extracted_timestamp} AS timestamp_ntz), {default_timestamp})"
