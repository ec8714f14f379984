"""Directory operations on any file system that Spark can read."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import SparkSession

CONCURRENT_MOVES = 16


class Folder:
    """A directory accessed through the Hadoop FileSystem API, so local, HDFS and object store paths behave alike."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.path}/{name}"

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._root).toString()

    def subfolder(self, name: str) -> "Folder":
        return Folder(self.spark, self / name)

    def exists(self) -> bool:
        return self._system.exists(self._root)

    def matches_anything(self) -> bool:
        """Like ``exists``, but the path may be a glob pattern."""
        return bool(self._system.globStatus(self._root))

    def create(self) -> None:
        self._system.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return the sorted names of the entries Spark would read, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        statuses = self._system.listStatus(self._root)
        names = (statuses[index].getPath().getName() for index in range(len(statuses)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def modification_times(self) -> dict[str, float]:
        """Return each entry's modification time in epoch seconds, according to the file system's clock."""
        statuses = self._system.listStatus(self._root)
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def first_bytes(self, name: str, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` from the start of a file, decompressing it based on its extension.

        If ``name`` is a directory, read its first non-empty file.
        """
        if self._system.getFileStatus(
            path := self._new_path(self / name)
        ).isDirectory():
            directory = self.subfolder(name)
            return next(
                filter(
                    None,
                    (
                        directory.first_bytes(child, num_bytes)
                        for child in directory.names()
                    ),
                ),
                b"",
            )
        codec_factory = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._system.getConf()).getCodec(path)
        stream = self._system.open(path)
        try:
            if codec and stream.available():
                stream = codec.createInputStream(stream)
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def touch(self, name: str) -> None:
        """Write an empty file, overwriting any existing one."""
        self._system.create(self._new_path(self / name), True).close()

    def write(self, name: str, content: bytes) -> None:
        """Write a small file. The file must not already exist."""
        stream = self._system.create(self._new_path(self / name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, name: str, destination: str) -> None:
        """Rename an entry to ``destination``, which must not already exist."""
        if not self._system.rename(
            self._new_path(self / name), self._new_path(destination)
        ):
            raise OSError(f"could not move {self / name} to {destination}")

    def move_all(self, names: Sequence[str], target: "Folder") -> None:
        """Move entries into another directory concurrently."""
        destinations = [target / name for name in names]
        with ThreadPoolExecutor(CONCURRENT_MOVES) as pool:
            list(pool.map(self.move, names, destinations))


class ManagedPath:
    """A new, uniquely named path under a directory. These are the only paths that the library ever deletes."""

    def __init__(self, parent: Folder, label: str) -> None:
        self.name = f"{label}_{uuid4().hex}"
        self.path = parent / self.name
        self._system = parent._system
        self._entry = parent._new_path(self.path)

    def remove(self) -> None:
        self._system.delete(self._entry, True)

    def create_until_exit(self) -> None:
        """Create the path as a temporary directory that is deleted when the application exits."""
        self._system.mkdirs(self._entry)
        self._system.deleteOnExit(self._entry)
