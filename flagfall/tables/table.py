"""A managed Parquet table that can recover from a writer failure at any point.

Spark's built-in overwrite deletes a partition before moving the new files in, and loses those files if it
is interrupted in between. Here, new files are staged next to the table, and a table property records the pending
commit until they are in place. A failure before this marker is set leaves the table unchanged; after that, the next
writer completes the commit. Until then the library rejects reads of the table, but external readers are not isolated.

A schema change is recorded on a successor table, which is then renamed to replace the old table.
"""

import json
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from functools import partial
from threading import RLock

from pyspark.sql import DataFrame

from flagfall.functions import Sql, literal
from flagfall.functions.times import Interval, day_of
from flagfall.operators.shapes import conform_to_schema
from flagfall.runtime.folders import Folder, ManagedPath
from flagfall.runtime.threads import run_concurrently
from flagfall.schemas import Columns, to_ddl
from flagfall.tables.change import StagedChange
from flagfall.tables.layout import (
    PARTITION_COLUMN,
    NULL_PARTITION,
    Layout,
    Partition,
    among,
    partition_clause,
    parse_partition_folder,
)
from flagfall.tables.lease import Lease
from flagfall.tables.namespace import PENDING_PROPERTY, TableMetadata, Namespace

GRAIN_SETTING = "spark.flagfall.partitionGrain"
GRAIN_PROPERTY = "flagfall.grain"


@dataclass(frozen=True)
class _PendingCommit:
    """The remaining steps to commit a change whose files are fully staged.

    ``folder`` is a base name rather than a path, because Spark redacts properties that look like URLs or secrets.
    """

    folder: str
    added: list[Partition]
    dropped: list[Partition] = field(default_factory=list)
    truncate: bool = False


class Table:
    """A table in a namespace, created on first write."""

    def __init__(
        self, namespace: Namespace, name: str, layout: Layout | None = None
    ) -> None:
        self.spark = namespace.spark
        self.name = namespace.qualify(name)
        self._namespace = namespace
        self._short_name = name
        self._successor = f"{self.name}__successor"
        self.layout = self._with_grain(layout) if layout else None
        self._workspace = namespace.folder.subfolder(f"_writes/{name.lower()}")
        self._lease: Lease | None = None
        self._threads = RLock()

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def columns(self) -> Columns:
        return dict(self.spark.table(self.name).drop(PARTITION_COLUMN).dtypes)

    def partitions(self) -> list[Partition]:
        if self.layout is None:
            raise ValueError(
                f"{self.name} needs a layout for keyed and interval writes"
            )
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [parse_partition_folder(name) for (name,) in partition_rows]

    def read(self) -> DataFrame:
        return self._read_pruned("true")

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        return self._read_pruned(among(partitions))

    def read_interval(self, interval: Interval) -> DataFrame:
        """Read the rows whose time column falls in the interval, pruning all other partitions."""
        return self._read_pruned(self.layout.overlapping(interval)).filter(
            interval.holds(self.layout.time)
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows whose time column falls on one of the given days, pruning all other partitions."""
        date_literals = [f"DATE '{day}'" for day in days]
        partition_filter = f"{PARTITION_COLUMN} IN ({', '.join(map(self.layout.partition_of, date_literals))})"
        return self._read_pruned(partition_filter).filter(
            f"{day_of(self.layout.time)} IN ({', '.join(date_literals)})"
        )

    def latest_time(self) -> datetime | None:
        """Return the time column's maximum, or ``None`` if it has no values. Only the latest partition is scanned."""
        non_null_partitions = (
            set(self.partitions()) - {NULL_PARTITION} if self.exists() else set()
        )
        if not non_null_partitions:
            return None
        return (
            self.read_partitions([max(non_null_partitions)])
            .selectExpr(f"max({self.layout.time})")
            .first()[0]
        )

    def create_if_absent(self, columns: Columns) -> None:
        if self.exists():
            return
        if self.spark.catalog.tableExists(self._successor):
            with self.exclusive():
                return
        self._create(self.name, columns)

    def admit(self, df: DataFrame, new_columns: bool = False) -> DataFrame:
        """Conform ``df`` to the table's column order and types, filling missing columns with nulls.

        Extra columns are rejected unless ``new_columns`` enables schema evolution. They are then added to the
        table and read as null for existing rows, without rewriting any files.
        """
        with self.exclusive():
            self.create_if_absent(dict(df.dtypes))
            columns = dict(self.spark.table(self.name).dtypes)
            if bool(columns.pop(PARTITION_COLUMN, None)) != bool(self.layout):
                raise ValueError(
                    f"{self.name} was created {'without' if self.layout else 'with'} a layout"
                )
            existing_names = {name.lower() for name in columns}
            extra_columns = {
                name: data_type
                for name, data_type in df.dtypes
                if name.lower() not in existing_names
            }
            if extra_columns and not new_columns:
                raise ValueError(
                    f"{self.name} has no column {', '.join(extra_columns)}"
                )
            if extra_columns:
                self._alter(f"ADD COLUMNS ({to_ddl(extra_columns)})")
        return conform_to_schema(df, {**columns, **extra_columns})

    def append(self, df: DataFrame, new_columns: bool = False) -> None:
        """Append rows to the table. Not idempotent: appending the same rows twice creates duplicates."""
        with self.change() as change:
            change.add(self.admit(df, new_columns))

    def reload(self, df: DataFrame, grouped: bool = False) -> None:
        """Truncate and reload the table, keeping its schema. See ``StagedChange.add`` for ``grouped``."""
        with self.change() as change:
            change.add(self.admit(df), grouped)
            change.drop_everything()

    def replace(self, df: DataFrame, grouped: bool = False) -> None:
        """Create or replace the table, including its schema. If computing ``df`` fails, the old table is preserved."""
        with self.change() as change:
            change.add(df, grouped)
            if self.exists() and self._has_shape_of(df):
                change.drop_everything()
            else:
                change.redefine(dict(df.dtypes))

    def recall(self, key: str) -> object:
        """Return the value that ``remember`` stored in the table properties under ``key``, or ``None``."""
        stored_json = (
            self._describe().properties.get(f"flagfall.{key}")
            if self.exists()
            else None
        )
        return json.loads(stored_json or "null")

    def remember(self, key: str, value: object) -> None:
        """Store a small JSON value as a table property until the schema is replaced. No-op if the table is missing."""
        if self.exists():
            self._alter(
                f"SET TBLPROPERTIES ('flagfall.{key}' = :value)",
                value=json.dumps(value),
            )

    @contextmanager
    def exclusive(self) -> Iterator[None]:
        """Acquire the exclusive write lease and recover any interrupted commit. Reentrant."""
        with self._threads:
            if self._lease is not None:
                yield
                return
            with Lease(
                self._workspace.subfolder("leases"), self._namespace.lease_terms
            ) as self._lease:
                try:
                    self._recover()
                    yield
                finally:
                    self._lease = None

    @contextmanager
    def change(self) -> Iterator[StagedChange]:
        """Stage a change and commit it unless the block raises."""
        with self.exclusive():
            staging_path = ManagedPath(self._workspace, "change")
            change = StagedChange(
                self._workspace.subfolder(staging_path.name), self.layout
            )
            try:
                yield change
                self._lease.confirm()
            except BaseException:
                staging_path.remove()
                raise
            self._publish(change, staging_path.name)
            staging_path.remove()

    def _publish(self, change: StagedChange, staging_folder: str) -> None:
        if change.definition:
            pending = _PendingCommit(staging_folder, change.partitions())
            table_exists = self.exists()
            self._create(
                self._successor if table_exists else self.name,
                change.definition,
                pending,
            )
            if table_exists:
                self._install_successor()
            self._finish(pending)
            return
        if self.layout is None:
            pending = _PendingCommit(
                staging_folder, added=[], truncate=change.drops_everything
            )
        else:
            dropped = (
                self.partitions() if change.drops_everything else sorted(change.dropped)
            )
            pending = _PendingCommit(staging_folder, change.partitions(), dropped)
            if not pending.added and not pending.dropped:
                return
        self._note(pending)
        self._finish(pending)

    def _create(
        self, name: str, columns: Columns, pending: _PendingCommit | None = None
    ) -> None:
        definition = f"({to_ddl(columns)}) USING parquet"
        properties = []
        if self.layout:
            definition += f" PARTITIONED BY ({PARTITION_COLUMN} date)"
            properties.append(f"'{GRAIN_PROPERTY}' = '{self.layout.grain}'")
        if pending:
            properties.append(
                f"'{PENDING_PROPERTY}' = {literal(json.dumps(asdict(pending)))}"
            )
        if properties:
            definition += f" TBLPROPERTIES ({', '.join(properties)})"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")

    def _install_successor(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.sql(f"ALTER TABLE {self._successor} RENAME TO {self.name}")

    def _recover(self) -> None:
        if self.spark.catalog.tableExists(self._successor):
            self._install_successor()
        if not self.exists():
            return
        metadata = self._describe()
        if not metadata.managed:
            raise ValueError(
                f"{self.name} is not a managed table, so its files are not ours to change"
            )
        self.spark.catalog.refreshTable(self.name)
        if pending_json := metadata.properties.get(PENDING_PROPERTY):
            self._finish(_PendingCommit(**json.loads(pending_json)))

    def _finish(self, pending: _PendingCommit) -> None:
        """Apply a pending commit. Every step is idempotent."""
        if pending.truncate:
            self.spark.sql(f"TRUNCATE TABLE {self.name}")
        if pending.dropped:
            self._alter(
                f"DROP IF EXISTS {', '.join(map(partition_clause, pending.dropped))}"
            )
        if pending.truncate or pending.dropped:
            # New files are moved in next, so clear the deletes from the marker to stop a retry from dropping them.
            self._note(_PendingCommit(pending.folder, pending.added))
        table_folder = Folder(self.spark, self._describe().location)
        self._move_in(self._workspace.subfolder(pending.folder), table_folder)
        if pending.added:
            self._alter(
                f"ADD IF NOT EXISTS {' '.join(map(partition_clause, pending.added))}"
            )
        self._alter(f"UNSET TBLPROPERTIES ('{PENDING_PROPERTY}')")
        self.spark.catalog.refreshTable(self.name)

    def _move_in(self, source: Folder, target: Folder) -> None:
        source_names = set(source.names())
        target_names = set(target.names())
        source.move_all(sorted(source_names - target_names), target)
        folders_to_merge = [
            (source.subfolder(partition), target.subfolder(partition))
            for partition in source_names & target_names
        ]
        run_concurrently(
            self.spark,
            [partial(self._move_in, *folders) for folders in folders_to_merge],
        )

    def _note(self, pending: _PendingCommit) -> None:
        self._alter(
            f"SET TBLPROPERTIES ('{PENDING_PROPERTY}' = :note)",
            note=json.dumps(asdict(pending)),
        )

    def _alter(self, action: Sql, **params: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {action}", params)

    def _describe(self) -> TableMetadata:
        return self._namespace.describe(self._short_name)

    def _with_grain(self, layout: Layout) -> Layout:
        """Resolve the partition grain. An existing table's grain takes precedence over layout and session settings."""
        stored_grain = (
            self._describe().properties.get(GRAIN_PROPERTY) if self.exists() else None
        )
        return replace(
            layout,
            grain=stored_grain
            or layout.grain
            or self.spark.conf.get(GRAIN_SETTING, "month"),
        )

    def _has_shape_of(self, df: DataFrame) -> bool:
        partition_dtypes = [(PARTITION_COLUMN, "date")] if self.layout else []
        return self.spark.table(self.name).dtypes == df.dtypes + partition_dtypes

    def _read_pruned(self, partition_filter: Sql) -> DataFrame:
        if self._lease is None:
            return self._namespace.read(self._short_name, partition_filter)
        return (
            self.spark.table(self.name).filter(partition_filter).drop(PARTITION_COLUMN)
        )
