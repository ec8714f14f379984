"""Resolve Spark's Hadoop paths to Arrow filesystems so that tasks can open files directly."""

import re
from urllib.parse import quote

from pyarrow.fs import FileSystem

_HADOOP_PATH = re.compile(r"(\w+):(?://([^/]*))?(/.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(absolute_path: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem for a scheme-qualified path, and the path within that filesystem."""
    scheme, authority, path = _HADOOP_PATH.fullmatch(absolute_path).groups("")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )
