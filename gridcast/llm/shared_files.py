"""Files of own formats in the storage that all executors share."""

from __future__ import annotations

import re

from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a folder as Spark names it, and the path in it."""
    local = re.match(r"(?:file:)?(/.*)", path)
    if local:
        return fs.LocalFileSystem(), re.sub("^/+", "/", local[1])
    return fs.FileSystem.from_uri(path)
