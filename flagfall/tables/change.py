"""Staged table changes: new files to add and partitions to drop."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from flagfall.runtime.folders import Folder
from flagfall.runtime.session import sortable_splits
from flagfall.schemas import Columns
from flagfall.tables.layout import (
    PARTITION_COLUMN,
    Layout,
    Partition,
    parse_partition_folder,
)

# Readers assign files to tasks by size, so avoid compressing a huge number of identical rows into one small file.
ROWS_PER_FILE = 2_000_000


class StagedChange:
    """Collects the rows to add and partitions to drop. The table is not modified until the change is published."""

    def __init__(self, folder: Folder, layout: Layout | None) -> None:
        self.folder = folder
        self.dropped: set[Partition] = set()
        self.drops_everything = False
        self.definition: Columns | None = None
        self._layout = layout

    def add(self, df: DataFrame, grouped: bool = False) -> None:
        """Stage rows in their final file layout. They are computed once and not copied afterwards.

        Set ``grouped`` to skip the shuffle when each task's rows already belong to only a few table partitions. If
        they do not, the same rows are still written, but to more and smaller files.
        """
        if grouped:
            self.add_as_spread(df)
        else:
            self._write(df, regroup=True)

    def add_as_spread(self, df: DataFrame) -> None:
        """Stage rows without a shuffle, such as rows retained from a dropped partition or pre-distributed copies."""
        with sortable_splits(df.sparkSession):
            self._write(df, regroup=False)

    def drop(self, partitions: Iterable[Partition]) -> None:
        self.dropped.update(partitions)

    def drop_everything(self) -> None:
        self.drops_everything = True

    def redefine(self, columns: Columns) -> None:
        """Mark the table to be created or replaced with this schema and the staged rows."""
        self.definition = columns

    def partitions(self) -> list[Partition]:
        """Return the partitions that contain staged rows."""
        return (
            [parse_partition_folder(name) for name in self.folder.names()]
            if self._layout
            else []
        )

    def read_back(self, template_df: DataFrame) -> DataFrame:
        """Read the rows staged so far, using the schema of ``template_df``."""
        return self.folder.spark.read.schema(template_df.schema).parquet(
            self.folder.path, recursiveFileLookup=True
        )

    def _write(self, df: DataFrame, regroup: bool) -> None:
        if self._layout is None:
            writer = df.write
        else:
            writer = self._layout.arrange(df, regroup).write.partitionBy(
                PARTITION_COLUMN
            )
            if self._layout.compression:
                writer = writer.option("compression", self._layout.compression)
        writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
            self.folder.path, mode="append"
        )
