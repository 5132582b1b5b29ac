"""Listing and small-file I/O on any Hadoop-compatible file system (HDFS, object stores, local)."""

import json
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. The failed write changes nothing."""


class HadoopFolder:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        dir_path = self._hadoop_path(self.path)
        if not self._files.exists(dir_path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(dir_path)
        )

    def size(self) -> int:
        """Return the total size in bytes of the directory, including subdirectories."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def contains(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._hadoop_path(self.path, f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.contains(name) or not self._files.rename(
            temp_path, self._hadoop_path(self.path, name)
        ):
            self._files.delete(temp_path, False)
            raise ConcurrentWriteError(f"{self.path}/{name} already exists")


class HadoopFiles:
    """Operations on individual files, including hidden files that Spark's file listing skips."""

    def __init__(self, spark: SparkSession):
        hadoop_fs = spark._jvm.org.apache.hadoop.fs
        java_io = spark._jvm.java.io
        self._path = hadoop_fs.Path
        self._utilities = hadoop_fs.FileUtil
        self._decoder = java_io.InputStreamReader
        self._line_reader = java_io.BufferedReader
        self._settings = spark._jsc.hadoopConfiguration()

    def matching(self, directory: str, pattern: str) -> list[str]:
        """List the files matching a glob, expanding matched directories to their data files."""
        glob_path = self._path(f"{escape_glob(directory)}/{pattern}")
        paths = []
        for status in (
            glob_path.getFileSystem(self._settings).globStatus(glob_path) or ()
        ):
            path = status.getPath().toString()
            paths += self.matching(path, "[!_.]*") if status.isDirectory() else [path]
        return paths

    def lines(self, path: str) -> Iterator[str]:
        """Lazily yield the lines of a text file."""
        file_path = self._path(path)
        stream = file_path.getFileSystem(self._settings).open(file_path)
        try:
            yield from iter(
                self._line_reader(self._decoder(stream, "UTF-8")).readLine, None
            )
        finally:
            stream.close()

    def copy(self, path: str, target_path: str) -> str:
        """Stream a file to ``target_path`` and return the fully qualified path of the copy."""
        source = self._path(path)
        target = self._path(target_path)
        source_fs, target_fs = (
            p.getFileSystem(self._settings) for p in (source, target)
        )
        self._utilities.copy(
            source_fs, source, target_fs, target, False, self._settings
        )
        return target_fs.makeQualified(target).toString()

    def uri(self, path: str) -> str:
        """Convert a fully qualified path to the URI format of Spark's ``_metadata.file_path``."""
        return self._path(path).toUri().toString()


def is_hidden(path: str) -> bool:
    """Return whether Spark may treat the file as a hidden marker file and skip it."""
    return path.rpartition("/")[2].startswith(("_", "."))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class VersionLog:
    """A commit log of JSON files numbered consecutively from 1. The highest version is current.

    Publishing the next version is the atomic commit that makes a completed write visible.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopFolder(spark, path)

    def current(self) -> tuple[int, dict | None]:
        """Return the current version number and content, or ``(0, None)`` if the log is empty."""
        version = self._highest_number()
        return version, (
            json.loads(self._folder.read_text(_version_file_name(version)))
            if version
            else None
        )

    def publish(self, version: int, content: dict) -> None:
        self._folder.create_text(
            _version_file_name(version), json.dumps(content, indent=2)
        )

    def _highest_number(self) -> int:
        """Binary search for the latest version, as streams create too many to list each time."""
        low, high = 0, 1
        while self._folder.contains(_version_file_name(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._folder.contains(_version_file_name(mid)):
                low = mid
            else:
                high = mid
        return low


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"
