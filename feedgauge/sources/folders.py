"""Helpers for directories and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession


def to_glob_escaped_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters so it is read as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


class Folder:
    """A directory that may not exist yet. Names are relative paths. Nothing is ever deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._path.getFileSystem(hadoop_conf)

    @property
    def location(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        """Return True if the path is a regular file."""
        return self._file_system.isFile(self._path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def holds(self, name: str) -> bool:
        """Return True if ``name`` exists in the directory."""
        return self._file_system.exists(self._to_path(self._path, name))

    def entries(self, name: str = ".") -> set[str]:
        """List entry names in the directory or a subdirectory; empty if it does not exist."""
        if not self.holds(name):
            return set()
        statuses = self._file_system.listStatus(self._to_path(self._path, name))
        return {status.getPath().getName() for status in statuses}

    def write_note(self, name: str, text: str = "") -> None:
        """Write a small text file."""
        stream = self._file_system.create(self._to_path(self._path, name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.holds(name):
            return ""
        stream = self._file_system.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
