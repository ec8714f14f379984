"""Python worker utilities for shipping this package to executors and splitting Arrow batches into bounded chunks."""

import io
import zipfile
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import SparkSession

from flagfall.runtime.folders import Folder
from flagfall.runtime.scratch import create_scratch_folder
from flagfall.runtime.sizes import MEBIBYTE

CHUNK_BYTES = 2 * MEBIBYTE

_PACKAGE = Path(__file__).parent.parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors. No-op if it was supplied as an archive via ``--py-files``."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    scratch = create_scratch_folder(spark, "package")
    folder = Folder(spark, scratch.path)
    folder.write(f"{scratch.name}.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(folder / f"{scratch.name}.zip")
    _shipped_contexts.add(spark.sparkContext)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def to_lists(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow list array, with one list per input array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *arrays])
    )


def from_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each Arrow list to a NumPy array, treating null lists as empty."""
    values = lists.flatten().to_numpy()
    offsets = np.cumsum([0, *lists.value_lengths().fill_null(0).to_numpy()])
    return [values[start:end] for start, end in pairwise(offsets)]
