"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flagfall.runtime.folders import Folder, ManagedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may leave it unset."""
    path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flagfall-"))
        path = spark.sparkContext.getCheckpointDir()
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedPath:
    """Create a folder on shared storage that is deleted when the application exits."""
    folder = ManagedPath(get_shared_folder(spark), label)
    folder.create_until_exit()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame and read it back, truncating its lineage and giving the planner size statistics."""
    return _write_and_read(
        df, create_scratch_folder(df.sparkSession, "snapshot"), df.sparkSession
    )


@contextmanager
def temporary_snapshot(df: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like ``materialize``, but read the result back in ``spark`` and delete its files on exit.

    This also moves a micro-batch out of its stream's private session, where adaptive execution may be
    disabled, and enables column pruning in later passes over the batch.
    """
    folder = ManagedPath(get_shared_folder(spark), "snapshot")
    try:
        yield _write_and_read(df, folder, spark)
    finally:
        folder.remove()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection to remove unreferenced shuffle files from executor disks.

    Spark deletes a shuffle's files only when its dependency object is garbage collected, which can otherwise take
    half an hour.
    """
    spark._jvm.System.gc()


def _write_and_read(
    df: DataFrame, folder: ManagedPath, spark: SparkSession
) -> DataFrame:
    df.write.parquet(folder.path, mode="append")
    return spark.read.schema(df.schema).parquet(folder.path)
