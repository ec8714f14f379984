"""Read WARC archives into a DataFrame. Spark lists and distributes the files, and each is streamed by one task."""

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from flagfall.llm.warc.locations import resolve_filesystem
from flagfall.llm.warc.records import BLANK_LINE
from flagfall.llm.warc.salvage import Gap, Record, recover_records
from flagfall.llm.workers import CHUNK_BYTES, ship_package

log = logging.getLogger(__name__)

_ENTRY_BYTES = 1024
_ENTRIES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "fault": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files, returning one row per record or quarantined gap.

    Each row has its source file's ``path`` and its byte range from ``start`` to ``end``. Gaps are logged and have a
    ``fault`` naming the failed check. Records have header ``fields`` keyed by lowercase name and a ``payload``. For
    HTTP messages, the payload excludes the ``http_head``. Empty files and an empty folder produce no rows.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files.select("path").mapInArrow(
        _read_files, from_arrow_schema(_ENTRIES_SCHEMA)
    )


def filter_records(entries: DataFrame) -> DataFrame:
    """Return the recovered records from the output of ``read_archives``."""
    return entries.where("fault IS NULL").drop("fault")


def filter_gaps(entries: DataFrame) -> DataFrame:
    """Return the quarantined byte ranges from the output of ``read_archives``."""
    return entries.where("fault IS NOT NULL").select("path", "start", "end", "fault")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, fs_path = resolve_filesystem(path)
        with fs.open_input_file(fs_path) as file:
            for entry in recover_records(file):
                rows.append(_as_row(path, entry))
                buffered_bytes += _ENTRY_BYTES + len(rows[-1].get("payload", b""))
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _ENTRIES_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRIES_SCHEMA)


def _as_row(path: str, entry: Record | Gap) -> dict[str, object]:
    location = {"path": path, "start": entry.start, "end": entry.end}
    if isinstance(entry, Gap):
        log.warning(
            "quarantined bytes %d to %d of %s: %s",
            entry.start,
            entry.end,
            path,
            entry.fault,
        )
        return location | {"fault": entry.fault}
    if not entry.fields.get("content-type", "").startswith("application/http"):
        return location | {"fields": entry.fields, "payload": entry.block}
    http_head, _, payload = entry.block.partition(BLANK_LINE)
    return location | {
        "fields": entry.fields,
        "http_head": http_head.decode("latin-1"),
        "payload": payload,
    }
