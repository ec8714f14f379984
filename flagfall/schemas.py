"""Schemas of the source files and tables.

A schema is an ordered mapping from column name to Spark SQL type, in the same form as ``dict(df.dtypes)``.
All timestamps are wall-clock times without a time zone.
"""

from collections.abc import Mapping

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Format a schema as a DDL string for readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


# The fields of the monthly CSV files, in file order.
YELLOW_TRIPS = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "ratecodeid": "int",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}
GREEN_TRIPS = {
    "vendorid": "bigint",
    "lpep_pickup_datetime": "timestamp_ntz",
    "lpep_dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "ratecodeid": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "passenger_count": "int",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "ehail_fee": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "payment_type": "bigint",
    "trip_type": "int",
    "congestion_surcharge": "double",
}
FHV_TRIPS = {
    "dispatching_base_num": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "sr_flag": "int",
    "affiliated_base_number": "string",
}

# The newer Parquet files store counts and codes as doubles, and the yellow files add an airport fee.
YELLOW_FEED = YELLOW_TRIPS | {
    "passenger_count": "double",
    "ratecodeid": "double",
    "airport_fee": "double",
}
GREEN_FEED = GREEN_TRIPS | {
    "passenger_count": "double",
    "ratecodeid": "double",
    "trip_type": "double",
}

# First day of the month parsed from the row's source file name.
FILE_MONTH = {"file_month": "date"}

# Append-only landing table for trips from both taxi services.
LANDING = {
    "vendor_id": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecode_id": "double",
    "store_and_fwd_flag": "string",
    "pu_location_id": "bigint",
    "do_location_id": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "taxi_type": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "extracted_at": "timestamp_ntz",
}

CSV_LINES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

LOOKUPS = {
    "taxi_zone_lookup": {
        "locationid": "bigint",
        "borough": "string",
        "zone": "string",
        "service_zone": "string",
    },
    "payment_type_lookup": {"payment_type": "bigint", "description": "string"},
    "payment_lookup": {"payment_type_id": "bigint", "payment_type_name": "string"},
}

SOURCE_TABLES = {
    "yellow_tripdata": YELLOW_TRIPS | FILE_MONTH,
    "green_tripdata": GREEN_TRIPS | FILE_MONTH,
    "fhv_tripdata": FHV_TRIPS | FILE_MONTH,
    "yellow_feed": YELLOW_FEED | FILE_MONTH,
    "green_feed": GREEN_FEED | FILE_MONTH,
    "trip_extracts": LANDING,
    "trip_csv_lines": CSV_LINES,
    **LOOKUPS,
}
