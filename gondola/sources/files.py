"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory path, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._location)
        )

    def any_entry(self) -> Folder | None:
        """Return an arbitrary direct child, or None if there is none."""
        entries = self._file_system.listStatus(self._location) if self.exists() else []
        return self / entries[0].getPath().getName() if len(entries) else None

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._file_system.mkdirs(self._location)

    def mark(self, name: str) -> None:
        """Create a marker file in the directory. It is empty, so it can never be partially written."""
        self._file_system.create(self._location.suffix(f"/{name}"), True).close()

    def move_to(self, target: Folder) -> None:
        """Move the directory to another path on the same file system."""
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}")

    @contextmanager
    def temporary_child(self, remove_first: str | None = None) -> Iterator[Folder]:
        """Create a temporary subdirectory and delete it if the block succeeds.

        On failure it is kept for recovery. Recursive deletion is not atomic, so ``remove_first``, the marker
        file that flags the contents as complete, is deleted first.
        """
        temp_folder = self / uuid.uuid4().hex
        temp_folder.create()
        yield temp_folder
        if remove_first:
            self._file_system.delete((temp_folder / remove_first)._location, False)
        self._file_system.delete(temp_folder._location, True)
