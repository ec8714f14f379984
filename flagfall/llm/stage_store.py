"""Checkpoint pipeline stage results so that an interrupted run resumes after the last completed stage."""

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.shapes import union_all
from flagfall.runtime.folders import Folder, ManagedPath

log = logging.getLogger(__name__)


class StageStore:
    """A checkpoint subfolder on shared storage, keyed by an input file fingerprint. Not safe for concurrent runs.

    Adding, removing or rewriting an input file selects a different subfolder, so all stages are recomputed. Code and
    model changes are not detected and require a new ``folder``. Completed results are never deleted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, inputs: Iterable[DataFrame]
    ) -> None:
        self._folder = Folder(spark, folder).subfolder(f"inputs_{_fingerprint(inputs)}")

    def result(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read a stage's result, computing it first if missing. Output is staged and renamed only once complete."""
        if self._folder.subfolder(name).exists():
            log.info("reusing %s", self._folder / name)
        else:
            staging = ManagedPath(self._folder, f"_{name}")
            try:
                compute().write.parquet(staging.path)
                self._folder.move(staging.name, self._folder / name)
            finally:
                staging.remove()
        return self._folder.spark.read.parquet(self._folder / name)


def _fingerprint(inputs: Iterable[DataFrame]) -> str:
    """Hash the path, size and modification time of every input file that has rows. No data columns are read."""
    hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS state"
    file_hashes = union_all(df.selectExpr(hash_expr) for df in inputs).distinct()
    return file_hashes.selectExpr("lower(hex(coalesce(bit_xor(state), 0)))").first()[0]
