"""Access folders on shared storage from the driver and from executor tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Map Hadoop URI schemes to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def escape_glob(path: str) -> str:
    """Escape glob characters so Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """Metadata operations on a folder, using the same Hadoop file system as Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._array_utils = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils")
        location = self._hadoop_path(str(path))
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(location).toString()

    def path(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return f"{self.uri}/{name}"

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._fs.exists(self._entry(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        # Fetch all paths as one string: a Py4J call per entry costs far more than the listing.
        paths = self._file_util.stat2Paths(self._fs.listStatus(self._entry(name)))
        joined_uris = self._array_utils.toString(paths)[1:-1]
        scheme = self.uri.partition(":")[0]
        return sorted(
            uri.rpartition("/")[2] for uri in joined_uris.split(f",{scheme}:") if uri
        )

    def make(self, name: str) -> str:
        """Create a subfolder, including any missing parents, and return its URI."""
        self._fs.mkdirs(self._entry(name))
        return self.path(name)

    def create_text(self, name: str, text: str = "") -> None:
        """Create a small text file and any missing parent folders. Fail if the file exists."""
        stream = self._fs.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its name, and delete it on exit."""
        name = f"{prefix}-{uuid4().hex}"
        self.make(name)
        try:
            yield name
        finally:
            self._fs.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(self.path(name))


def arrow_location(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a ``Folder.uri`` to an Arrow file system and path, as Python workers have no JVM."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    return arrow_fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")
