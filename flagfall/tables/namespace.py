"""A database in Spark's catalog."""

import atexit
import json
import re
from collections.abc import Sequence
from typing import NamedTuple, Protocol, Self

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions import Sql
from flagfall.runtime.folders import Folder
from flagfall.runtime.scratch import create_scratch_folder
from flagfall.schemas import Columns, to_ddl
from flagfall.tables.layout import PARTITION_COLUMN
from flagfall.tables.lease import LeaseTimeouts, TableBusy

PENDING_PROPERTY = "flagfall.pending"


class TableMetadata(NamedTuple):
    """Catalog metadata for a table."""

    managed: bool
    location: str | None
    properties: dict[str, str]


class TableProvider(Protocol):
    """Interface for reading tables by name, for example from a namespace or a folder of Parquet tables."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame: ...


class Namespace:
    """A catalog database, created on first use at ``location`` (by default, in the session's warehouse)."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        lease_timeouts: LeaseTimeouts = LeaseTimeouts(),
    ) -> None:
        self.spark = spark
        self.name = _validate_identifier(name)
        self.lease_terms = lease_timeouts
        if location is None:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
        else:
            path = Folder(spark, location).absolute()
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} LOCATION :path", {"path": path}
            )
        self.folder = Folder(spark, spark.catalog.getDatabase(name).locationUri)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Self:
        """Create an empty temporary namespace on shared storage that lasts until the application exits."""
        folder = create_scratch_folder(spark, label)
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_scratch_database, spark, folder.name)
        return cls(spark, folder.name, folder.path)

    def qualify(self, name: str) -> str:
        return f"{self.name}.{_validate_identifier(name)}"

    def read(self, name: str, partition_filter: Sql = "true") -> DataFrame:
        """Read a table or view. Raise ``TableBusy`` if a commit is pending, since rows would be missing."""
        if PENDING_PROPERTY in self.describe(name).properties:
            raise TableBusy(
                f"{self.qualify(name)} is being changed; if its writer has stopped, run that job again"
            )
        return (
            self.spark.table(self.qualify(name))
            .filter(partition_filter)
            .drop(PARTITION_COLUMN)
        )

    def describe(self, name: str) -> TableMetadata:
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.qualify(name)} AS JSON").collect()[
                0
            ][0]
        )
        return TableMetadata(
            metadata["type"] == "MANAGED",
            metadata.get("location"),
            metadata.get("table_properties", {}),
        )

    def views(self) -> set[str]:
        view_rows = self.spark.sql(f"SHOW VIEWS IN {self.name}").collect()
        return {view.viewName for view in view_rows if not view.isTemporary}

    def publish_view(self, name: str, query: Sql) -> None:
        """Create or replace a view over the query without materializing it."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualify(name)} AS {query}")

    def publish_external(
        self, name: str, columns: Columns, path: str, **options: str
    ) -> None:
        """Create or replace an external table over Parquet files. ``path`` may be a glob pattern."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualify(name)}")
        options["path"] = Folder(self.spark, path).absolute()
        placeholders = ", ".join(f"{option} :{option}" for option in options)
        definition = f"({to_ddl(columns)}) USING parquet OPTIONS ({placeholders})"
        self.spark.sql(f"CREATE TABLE {self.qualify(name)} {definition}", options)


class SearchPath:
    """An ordered list of existing namespaces used to resolve table names."""

    def __init__(self, spark: SparkSession, names: Sequence[str]) -> None:
        if missing := [
            name
            for name in names
            if not spark.catalog.databaseExists(_validate_identifier(name))
        ]:
            raise ValueError(f"there is no namespace {missing[0]}")
        self.spark = spark
        self._namespaces = [Namespace(spark, name) for name in names]

    def has(self, name: str) -> bool:
        return self._holder_of(name) is not None

    def read(self, name: str) -> DataFrame:
        if (namespace := self._holder_of(name)) is None:
            raise ValueError(
                f"there is no table {name} in {', '.join(ns.name for ns in self._namespaces)}"
            )
        return namespace.read(name)

    def _holder_of(self, name: str) -> Namespace | None:
        return next(
            (
                ns
                for ns in self._namespaces
                if self.spark.catalog.tableExists(ns.qualify(name))
            ),
            None,
        )


def _drop_scratch_database(spark: SparkSession, name: str) -> None:
    """Drop a scratch database from a persistent metastore, unless the session has already been stopped."""
    if SparkSession.getActiveSession() is not None:
        spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(
            f"{name!r} is not a plain name of letters, digits and underscores"
        )
    return name
