"""Read source tables from a folder of Parquet data, and union raw tables across services."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions import Sql
from flagfall.operators.shapes import union_all
from flagfall.schemas import SOURCE_TABLES, to_ddl
from flagfall.services import Service
from flagfall.tables.namespace import Namespace, TableProvider


@dataclass(frozen=True)
class Dataset:
    """A folder that holds each source table as a file or subfolder called ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return name in SOURCE_TABLES

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, avoiding a schema inference job."""
        return self.spark.read.schema(to_ddl(SOURCE_TABLES[name])).parquet(
            self.path(name)
        )

    def publish(self, namespace: Namespace, names: Iterable[str]) -> None:
        """Register the named tables in a namespace as external tables, without copying their data."""
        for name in names:
            namespace.publish_external(name, SOURCE_TABLES[name], self.path(name))


def read_raw_tables(
    tables: TableProvider, services: Iterable[Service]
) -> list[tuple[Service, DataFrame]]:
    return [(service, tables.read(service.raw_table)) for service in services]


def read_raw_trips(
    tables: TableProvider, services: Iterable[Service], *columns: Sql
) -> DataFrame:
    """Select the given expressions from each service's raw table and union the results.

    In addition to the columns that the services share, expressions can reference ``taxi_type``, ``service_type``,
    ``pickup_datetime``, ``dropoff_datetime`` and ``identified`` (true if the vendor or base is not null).
    """
    return union_all(
        raw_df.withColumnsRenamed(
            {service.pickup: "pickup_datetime", service.dropoff: "dropoff_datetime"}
        )
        .selectExpr(
            "*",
            f"'{service.name}' AS taxi_type",
            f"'{service.label}' AS service_type",
            f"{service.reporter} IS NOT NULL AS identified",
        )
        .selectExpr(*columns)
        for service, raw_df in read_raw_tables(tables, services)
    )
