"""Staging models: raw trips with standardized column names and types.

Only rows with a null vendor or base are dropped. Duplicates, negative amounts and invalid timestamps are kept
so that downstream data quality checks can report them.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from flagfall.functions import Sql
from flagfall.functions.amounts import to_money
from flagfall.functions.casts import lenient_int, strict_cast
from flagfall.functions.times import Interval
from flagfall.plans.raw_load import raw_table
from flagfall.services import FHV, GREEN, YELLOW, Service
from flagfall.tables.layout import PARTITION_COLUMN
from flagfall.tables.namespace import Namespace, TableProvider

AMOUNT_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)

# Green taxi code columns that are cast leniently, mapped from raw name to staging name.
LENIENT_CODE_COLUMNS = {
    "ratecodeid": "rate_code_id",
    "trip_type": "trip_type",
    "payment_type": "payment_type",
}


@dataclass(frozen=True)
class StagingModel:
    """A projection and a filter over one raw table, usable as a DataFrame or as a catalog view."""

    service: Service
    columns: Mapping[str, Sql]
    pickups: Interval | None = None

    @property
    def name(self) -> str:
        return f"stg_{self.service.name}"

    def restricted_to(self, pickup_interval: Interval | None) -> Self:
        return replace(self, pickups=pickup_interval)

    def with_columns(self, **columns: Sql) -> Self:
        return replace(self, columns={**self.columns, **columns})

    def rows(self, raw: TableProvider) -> DataFrame:
        return self.apply(raw.read(self.service.raw_table))

    def apply(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.filter(self._condition()).selectExpr(*self._select_list())

    def publish(self, namespace: Namespace, raw: Namespace) -> None:
        """Publish the model as a view. On a bulk-loaded table, a pickup interval also enables partition pruning."""
        source_table = raw.qualify(self.service.raw_table)
        query = f"SELECT {', '.join(self._select_list())} FROM {source_table} WHERE {self._condition()}"
        if self.pickups and PARTITION_COLUMN in raw.spark.table(source_table).columns:
            query += (
                f" AND {raw_table(raw, self.service).layout.overlapping(self.pickups)}"
            )
        namespace.publish_view(self.name, query)

    def _select_list(self) -> list[Sql]:
        return [f"{expr} AS {name}" for name, expr in self.columns.items()]

    def _condition(self) -> Sql:
        reporter_not_null = f"{self.service.reporter} IS NOT NULL"
        return (
            f"{reporter_not_null} AND {self.pickups.holds(self.service.pickup)}"
            if self.pickups
            else reporter_not_null
        )


def _taxi_model(service: Service, rate_code: Sql, payment_type: Sql) -> StagingModel:
    columns = {
        "vendor_id": "bigint(vendorid)",
        "rate_code_id": rate_code,
        "pickup_location_id": "bigint(pulocationid)",
        "dropoff_location_id": "bigint(dolocationid)",
        "pickup_datetime": service.pickup,
        "dropoff_datetime": service.dropoff,
        "store_and_fwd_flag": "store_and_fwd_flag",
        "passenger_count": "int(passenger_count)",
        "trip_distance": to_money("trip_distance"),
        **(
            {"trip_type": lenient_int("trip_type")}
            if "trip_type" in service.columns
            else {}
        ),
        **{
            amount: to_money(amount)
            for amount in AMOUNT_COLUMNS
            if amount in service.columns
        },
        "payment_type": payment_type,
    }
    return StagingModel(service, columns)


# Green files are known to contain malformed codes, so cast them leniently. In a yellow file they are an error.
STG_GREEN = _taxi_model(
    GREEN,
    rate_code=lenient_int("ratecodeid"),
    payment_type=lenient_int("payment_type", "bigint"),
)
STG_YELLOW = _taxi_model(
    YELLOW,
    rate_code=strict_cast("ratecodeid", "int"),
    payment_type="bigint(payment_type)",
)
STG_FHV = StagingModel(
    FHV,
    {
        "dispatching_base_num": "dispatching_base_num",
        "pickup_location_id": "bigint(pulocationid)",
        "dropoff_location_id": "bigint(dolocationid)",
        "pickup_datetime": "pickup_datetime",
        "dropoff_datetime": "dropoff_datetime",
        "sr_flag": "string(sr_flag)",
        "affiliated_base_number": "affiliated_base_number",
    },
)
