"""Spark session setup for the CLI. Library functions work with any session."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Adaptive execution sizes the output files and handles skewed join keys and partitions.
    "spark.sql.adaptive.enabled": "true",
    # Coalescing to the default 1 MiB minimum would make a single task produce all files of a small write.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Recording the Python call site of every column operation dominates the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SORTABLE_SPLIT = "16m"

_splits_lock = Lock()
_active_split_overrides: Counter[SparkSession] = Counter()
_original_split_sizes: dict[SparkSession, str] = {}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Configure the master and resources through ``settings`` or ``spark-submit``."""
    return (
        SparkSession.builder.appName("flagfall")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily use input splits small enough to sort in memory, where rows take ten times their size on disk.

    Contexts may overlap across threads. The last one to exit restores the session's original split size.
    """
    with _splits_lock:
        _original_split_sizes.setdefault(spark, spark.conf.get(SPLIT_SETTING))
        spark.conf.set(SPLIT_SETTING, SORTABLE_SPLIT)
        _active_split_overrides[spark] += 1
    try:
        yield
    finally:
        with _splits_lock:
            _active_split_overrides[spark] -= 1
            if not _active_split_overrides[spark]:
                del _active_split_overrides[spark]
                spark.conf.set(SPLIT_SETTING, _original_split_sizes.pop(spark))
