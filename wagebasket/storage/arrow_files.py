"""PyArrow file access for executor tasks, where Spark's Hadoop filesystems are unavailable."""

import re

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem for ``path`` and the path within that filesystem.

    Local paths are not percent-decoded, matching Spark's behaviour.
    """
    if re.match(r"file:|[^:]*(/|$)", path):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path).rstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def can_open(path: str) -> bool:
    """Return whether Arrow can resolve a filesystem for ``path``."""
    try:
        resolve_filesystem(path)
    except (OSError, pa.ArrowException):
        return False
    return True
