"""Strict parsing and validation of a single CSV line.

Spark's CSV reader accepts malformed input that should fail a load: it skips empty lines, tolerates unclosed quotes
and parses ``NaN``, ``1e3`` or padded strings as numbers. These expressions reject such input and never trim values.
"""

from flagfall.functions import Sql
from flagfall.schemas import Columns

# Accepted value formats.
INTEGER = r"[+-]?\d++"
DECIMAL = r"[+-]?(?:\d++\.?+\d*+|\.\d++)"
TIME = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"

_ANY_FIELD = r'(?:[^",]++|"[^"]*+")*+'
_BALANCED_QUOTES = r'(?:[^"]++|"[^"]*+")*+'
_NUMERIC_PATTERNS = {"int": INTEGER, "bigint": INTEGER, "double": DECIMAL}


def matches_pattern(text: Sql, pattern: str) -> Sql:
    """Check whether the entire string matches the regex."""
    return rf"regexp_like({text}, r'\A(?:{pattern})\z')"


def is_valid_timestamp(text: Sql) -> Sql:
    return f"({matches_pattern(text, TIME)} AND try_cast({text} AS timestamp_ntz) IS NOT NULL)"


def split_fields(line: Sql) -> Sql:
    """Split a line into an array of fields, or return null if it has an unclosed quote.

    Enclosing quotes are removed. An empty field is null, unless it was quoted.
    """
    raw_fields = f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {matches_pattern(line, _BALANCED_QUOTES)} THEN regexp_extract_all(concat({line}, ','), r'({_ANY_FIELD}),')
    END"""
    return f"""transform({raw_fields}, field -> CASE
        WHEN startswith(field, '"') AND endswith(field, '"')
            THEN replace(substr(field, 2, length(field) - 2), '""', '"')
        WHEN field != '' THEN field
    END)"""


def line_error_code(line: Sql, fields: Sql, columns: Columns) -> Sql:
    """Return the first applicable error code (``field_count``, ``bad_timestamp``, ``bad_number``), or null if valid."""
    invalid_timestamp_conditions = ["false"]
    invalid_number_conditions = [
        f"NOT {matches_pattern(line, ','.join(map(_field_pattern, columns.values())))}"
    ]
    for index, data_type in enumerate(columns.values()):
        field = f"get({fields}, {index})"
        if data_type == "timestamp_ntz":
            invalid_timestamp_conditions.append(
                f"{field} IS NOT NULL AND NOT {is_valid_timestamp(field)}"
            )
        elif data_type in ("int", "bigint"):
            invalid_number_conditions.append(
                f"{field} IS NOT NULL AND try_cast({field} AS {data_type}) IS NULL"
            )
    return f"""CASE
        WHEN {fields} IS NULL OR size({fields}) != {len(columns)} THEN 'field_count'
        WHEN {" OR ".join(invalid_timestamp_conditions)} THEN 'bad_timestamp'
        WHEN {" OR ".join(invalid_number_conditions)} THEN 'bad_number'
    END"""


def _field_pattern(data_type: str) -> str:
    numeric_pattern = _NUMERIC_PATTERNS.get(data_type)
    return (
        f'(?:{numeric_pattern}|"{numeric_pattern}")?+'
        if numeric_pattern
        else _ANY_FIELD
    )
