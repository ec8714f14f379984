"""Helpers to read file streams and start streaming queries that write to tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flagfall.schemas import SOURCE_TABLES, to_ddl
from flagfall.tables.namespace import Namespace


def read_table_stream(
    spark: SparkSession, name: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the named source table's schema."""
    reader = spark.readStream.schema(to_ddl(SOURCE_TABLES[name])).option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def start(
    df: DataFrame,
    namespace: Namespace,
    name: str,
    sink: Callable[[DataFrame], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes new or updated rows to ``sink``, resuming from the checkpoint for ``name``.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query runs until stopped. Otherwise, it processes all
    available data and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        df.writeStream.queryName(f"{namespace.name}_{name}")
        .outputMode("update")
        .option("checkpointLocation", namespace.folder / f"_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, _batch_id: sink(batch_df))
        .start()
    )
