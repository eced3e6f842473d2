"""Lightweight metadata operations on any Hadoop-compatible file system (local, HDFS, S3, ...)."""

import re
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that Spark treats the paths literally."""
    return [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path) for path in paths]


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def qualified(self, path: str) -> str:
        """Return the fully qualified path: absolute, with a scheme and no trailing slash."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List entry names in sorted order, skipping those Spark treats as hidden. Empty if the directory is missing."""
        statuses = (
            self._fs.listStatus(self._path(directory)) if self.exists(directory) else []
        )
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def total_size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._fs.getContentSummary(self._path(directory)).getLength()

    def first_line(self, path: str) -> str | None:
        """Return the first line of a UTF-8 file, or None if the file is empty."""
        with closing(self._fs.open(self._path(path))) as stream:
            reader = self._new("java.io.InputStreamReader", stream, "UTF-8")
            return self._new("java.io.BufferedReader", reader).readLine()

    def publish_line(self, path: str, line: str) -> None:
        """Write a one-line file atomically, so that readers never see a partial write."""
        directory, _, name = path.rpartition("/")
        temp_path = self._path(f"{directory}/_{name}")
        with closing(self._fs.create(temp_path, True)) as stream:
            stream.write(line.encode())
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def make_temporary(self, directory: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self._fs.mkdirs(self._path(directory))
        self._fs.deleteOnExit(self._path(directory))

    def _new(self, java_class: str, *args):
        return getattr(self._jvm, java_class)(*args)
