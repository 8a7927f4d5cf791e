"""Small-file I/O and folder listing on any file system that Spark supports."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"


class Folder:
    """A folder in the session's Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._location = self._hadoop.Path(path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, posixpath.join(self.path, name))

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI."""
        return self._fs.makeQualified(self._location).toString()

    def commit(self) -> None:
        """Write the commit marker. The marker is empty, so it cannot be partially written."""
        self.write_text(COMMIT_MARKER, "")

    def is_committed(self) -> bool:
        return self.has(COMMIT_MARKER)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._file(name))

    def count(self, pattern: str = "*") -> int:
        """Count the entries matching a glob pattern. Return 0 if the folder does not exist."""
        return len(self._entries(pattern))

    def names(self, pattern: str) -> list[str]:
        """List the entry names matching a glob pattern. Intended for small listings only."""
        return [entry.getPath().getName() for entry in self._entries(pattern)]

    def committed_children(self) -> Iterator[str]:
        """Yield the names of committed subfolders in descending order."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        pattern = posixpath.join(escaped_path, "*", COMMIT_MARKER)
        markers = self._fs.globStatus(self._hadoop.Path(pattern))
        for marker in reversed(markers or ()):
            yield marker.getPath().getParent().getName()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._fs.create(self._file(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._file(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_temporary_child(self, name: str) -> Folder:
        """Create a new subfolder that is deleted on application exit."""
        child = self / name
        if self._fs.exists(child._location) or not self._fs.mkdirs(child._location):
            raise OSError(f"could not create {child.path} as a new folder")
        self._fs.deleteOnExit(child._location)
        return child

    @contextmanager
    def temporary_child(self, name: str) -> Iterator[Folder]:
        """Create a new subfolder that is deleted when the ``with`` block exits."""
        child = self.make_temporary_child(name)
        try:
            yield child
        finally:
            self._fs.delete(child._location, True)

    def _file(self, name: str):
        return self._hadoop.Path(self._location, name)

    def _entries(self, pattern: str):
        if not self._fs.exists(self._location):
            return ()
        return self._fs.listStatus(self._location, self._hadoop.GlobFilter(pattern))
