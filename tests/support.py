"""Helpers for building test inputs and comparing results. All trips built in the tests are synthetic."""

import gzip
import math
import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from flagfall.operators.shapes import literal_frame
from flagfall.schemas import SOURCE_TABLES

DEFAULT_TRIP = {
    "vendorid": 1,
    "pickup_datetime": "2019-01-10 10:00:00",
    "dropoff_datetime": "2019-01-10 10:20:00",
    "passenger_count": 1,
    "trip_distance": 2.5,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "pulocationid": 1,
    "dolocationid": 2,
    "payment_type": 1,
    "fare_amount": 10,
    "tip_amount": 2,
    "total_amount": 12,
    "dispatching_base_num": "B1",
    "taxi_type": "yellow",
    "extracted_at": "2019-03-01 05:00:00",
    "file_month": "2019-01-01",
}
_COLUMN_ALIASES = {
    "vendor_id": "vendorid",
    "ratecode_id": "ratecodeid",
    "pu_location_id": "pulocationid",
    "do_location_id": "dolocationid",
}

LOOKUP_ROWS = {
    "taxi_zone_lookup": [
        (1, "North", "Harbour", "Core"),
        (2, "South", "Market", "Core"),
        (3, None, None, None),
    ],
    "payment_type_lookup": [(1, "Card"), (2, "Cash")],
    "payment_lookup": [(1, "card"), (2, "cash")],
}


def make_df(spark, schema, *rows):
    """A DataFrame from a schema such as ``"id int, at timestamp_ntz"``; times are given as text."""
    return literal_frame(
        spark,
        map(_as_text, rows),
        dict(column.split() for column in schema.split(", ")),
    )


def make_trip_values(columns, overrides):
    """Return the default trip's values with overrides, keyed by yellow column name without the ``tpep_`` prefix."""
    trip = DEFAULT_TRIP | overrides
    names = (
        _COLUMN_ALIASES.get(name, name).removeprefix("tpep_").removeprefix("lpep_")
        for name in columns
    )
    return _as_text(map(trip.get, names))


def trips(spark, table, *row_overrides):
    """Create a source table DataFrame with one trip per dictionary of overrides."""
    columns = SOURCE_TABLES[table]
    return literal_frame(
        spark,
        [make_trip_values(columns, overrides) for overrides in row_overrides],
        columns,
    )


class FakeSourceTables:
    """In-memory source tables with a few trips each, plus small lookup tables."""

    def __init__(self, spark, **overrides_by_table):
        self.spark = spark
        self.changes = overrides_by_table

    def read(self, name):
        if name in LOOKUP_ROWS:
            return literal_frame(self.spark, LOOKUP_ROWS[name], SOURCE_TABLES[name])
        return trips(self.spark, name, *self.changes.get(name, []))


def make_csv_line(service, **overrides):
    return ",".join(
        value or "" for value in make_trip_values(service.columns, overrides)
    )


def write_csv(path, header, *lines, line_end="\n"):
    """Write a CSV file with a header row, gzipped if the path ends in ``.gz``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(line + line_end for line in (",".join(header), *lines)).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def write_csv_delivery(directory, service, month, *lines):
    write_csv(
        directory / f"{service.raw_table}_{month}.csv.gz", service.columns, *lines
    )


def write_parquet_delivery(spark, directory, service, month, *row_overrides):
    df = trips(spark, f"{service.name}_feed", *row_overrides).drop("file_month")
    pq.write_table(df.toArrow(), directory / f"{service.raw_table}_{month}.parquet")


def write_lookups(directory):
    for name, rows in LOOKUP_ROWS.items():
        lines = (",".join(value or "" for value in _as_text(row)) for row in rows)
        write_csv(directory / f"{name}.csv", SOURCE_TABLES[name], *lines)


def write_dirty_copy(source_dir: Path, target_dir: Path):
    """Copy the source tables, injecting exact duplicates, near-duplicates and extra nulls into the trips."""
    rng = random.Random(1)
    for name in SOURCE_TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        if "file_month" in table.column_names or "extracted_at" in table.column_names:
            rows = table.to_pylist()
            nullable_cols = sorted(
                set(table.column_names) - {"file_month", "extracted_at", "taxi_type"}
            )
            for row in rng.sample(rows, len(rows) // 5):
                row.update(
                    dict.fromkeys(
                        rng.sample(
                            nullable_cols, rng.choice([1, 3, len(nullable_cols)])
                        )
                    )
                )
            for row in rng.choices(rows, k=len(rows) // 2):
                changed_cols = rng.sample(table.column_names, rng.randrange(3))
                rows.append(
                    row | {column: rng.choice(rows)[column] for column in changed_cols}
                )
            table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(table, target_dir / f"{name}.parquet")


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def values(df, *expressions):
    """Collect SQL expressions into a multiset of scalars (one column) or tuples (multiple columns)."""
    rows = df.selectExpr(*expressions or ["*"]).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def multiset(*items):
    return Counter(items)


def assert_same_rows(df, relation):
    """Assert that a DataFrame matches a DuckDB relation's columns and rows, in any row order, with float tolerance."""
    assert df.columns == relation.columns
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key)
        for rows in (df.collect(), relation.fetchall())
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _as_text(row):
    return tuple(None if value is None else str(value) for value in row)


def _row_sort_key(row):
    return [
        (
            (0,)
            if value is None
            else (1, float(f"{value:.7g}") if type(value) is float else value)
        )
        for value in row
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected and type(actual) is type(expected)
