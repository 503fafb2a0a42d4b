"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from pileon.errors import StoreConflictError


class FileSystem:
    """Wrapper around the Hadoop file system for `location`, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def full_name(self, path: str) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        return [
            status.getPath().toString()
            for status in self._hadoop.globStatus(self._path(pattern)) or []
        ]

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raise `StoreConflictError` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            raise StoreConflictError(
                f"{path} was written by another job in the meantime"
            )

    def outside_name(self, path: str) -> str:
        """Return the path's URI for non-Hadoop libraries, replacing the `s3a` scheme with `s3`."""
        return re.sub(
            "^s3a:",
            "s3:",
            self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString(),
        )

    def make_folder(self, path: str) -> str:
        """Create the folder and return its URI, as formatted by `outside_name`."""
        self._hadoop.mkdirs(self._path(path))
        return self.outside_name(path)

    def make_new_folder(self, parent: str) -> str:
        """Create a folder with a unique random name under `parent`."""
        folder = f"{parent.rstrip('/')}/pileon-{uuid.uuid4().hex}"
        self._hadoop.mkdirs(self._path(folder))
        return folder

    def make_temporary_folder(self, parent: str) -> str:
        """Create a uniquely named folder that is deleted on JVM exit. `parent` is left in place."""
        folder = self.make_new_folder(parent)
        self._hadoop.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary folder under `parent` and delete it when the block exits."""
        folder = self.make_temporary_folder(parent)
        try:
            yield folder
        finally:
            self._hadoop.delete(self._path(folder), True)
            self._hadoop.cancelDeleteOnExit(self._path(folder))
