"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

REPLACED_FOLDER = "_replaced"

# The version of each path written by this process. Only these versions may be deleted.
_own_versions: dict[str, str] = {}


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_same(self, path: str, other_path: str) -> bool:
        """Return whether two paths resolve to the same fully qualified path."""
        return self._qualified(path).equals(self._qualified(other_path))

    def uri(self, path: str) -> str:
        """Return the full URI of ``path``, for libraries unaware of Spark's default file system."""
        return self._qualified(path).toUri().toASCIIString()

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def children(self, folder: str) -> Iterator[str]:
        """List the paths in ``folder``, excluding Spark marker files and hidden files."""
        paths = (
            status.getPath().toString()
            for status in self._fs.listStatus(self._path(folder))
        )
        return (
            path for path in paths if not path.rpartition("/")[2].startswith(("_", "."))
        )

    def count_files(self, folder: str) -> int:
        return self._fs.getContentSummary(self._path(folder)).getFileCount()

    def count_bytes(self, folder: str) -> int:
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def version(self, path: str) -> str:
        """Return a version string that changes whenever the file or folder is replaced."""
        status = self._fs.getFileStatus(self._path(path))
        return f"{status.getModificationTime()}-{status.getLen()}"

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def claim(self, path: str) -> None:
        """Record that this run wrote the current version of ``path``."""
        _own_versions[path] = self.version(path)

    def is_own(self, path: str) -> bool:
        return _own_versions.get(path) == self.version(path)

    def retire(
        self, path: str, table_path: str, from_current_run: bool = False
    ) -> None:
        """Move superseded data out of a table with a single rename.

        Data from this run is deleted. Data from an earlier run is archived by timestamp in a hidden
        folder next to the table, so its owner can restore or expire it.
        """
        parent, _, table_name = table_path.rpartition("/")
        if from_current_run:
            with self.staging_folder(parent) as staging_path:
                self.move_into_place(path, staging_path)
        else:
            archive_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
            self.move_into_place(
                path, f"{parent}/{REPLACED_FOLDER}/{table_name}/{archive_id}"
            )

    def replace_folder(self, source: str, target: str) -> None:
        """Move a folder written by this run to ``target``, calling `retire` on existing data."""
        if self.exists(target):
            self.retire(target, target, self.is_own(target))
        self.move_into_place(source, target)
        self.claim(target)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique hidden staging path under ``parent`` and delete it on exit."""
        staging_path = f"{parent}/_staging-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            self._fs.delete(self._path(staging_path), True)

    def discard_on_exit(self, temp_folder: str) -> None:
        """Mark a temporary folder created by this run for deletion when the application exits."""
        self._fs.deleteOnExit(self._path(temp_folder))

    def move_into_place(self, source: str, target: str) -> None:
        """Rename a completed file or a new folder, so readers never see a partial write."""
        source_path = self._path(source)
        target_path = self._path(target)
        if not self._fs.exists(target_path.getParent()):
            self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path):
            self._rename_over(source, target)
        elif not self._fs.rename(source_path, target_path):
            raise OSError(f"Could not rename {source} to {target}")

    def _qualified(self, path: str) -> JavaObject:
        return self._path(path).makeQualified(
            self._fs.getUri(), self._fs.getWorkingDirectory()
        )

    def _rename_over(self, source: str, target: str) -> None:
        """Rename with overwrite, which a plain rename does not support. Atomic on HDFS."""
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._path(source), self._path(target), options)


def exists(spark: SparkSession, path: str) -> bool:
    return FileSystem(spark, path).exists(path)
