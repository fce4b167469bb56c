"""Atomic partition swaps for Parquet tables.

Each old partition is first moved to the table's ``_undo`` folder as a backup; an empty folder marks
a partition that did not exist. Removing ``_undo`` commits the swap. Until then, readers use the
backups, and the next writer restores them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from chaincrew.sources.files import FileSystem


class TableFolder:
    """A table directory. A "part" is a leaf partition, or a file if the table is unpartitioned."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._files = FileSystem(spark, path)
        self._path = path
        self._undo = f"{path}/_undo"

    def parts(self) -> list[str]:
        """Relative paths such as ``season=2023/week=1``."""
        return self._parts_in(self._path) if self._files.exists(self._path) else []

    def any_file(self) -> str | None:
        """Return the path of one data file, if any, without listing the whole table."""
        return (
            next(self._files_in(self._path), None)
            if self._files.exists(self._path)
            else None
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed swap, without modifying any files."""
        if not self._is_in_swap():
            return self._spark.read.parquet(self._path)
        backup_parts = self._parts_in(self._undo)
        parts_by_root = {
            self._path: [part for part in self.parts() if part not in backup_parts],
            self._undo: list(filter(self._had_rows, backup_parts)),
        }
        dfs = [
            self._spark.read.option("basePath", root).parquet(
                *(f"{root}/{part}" for part in parts)
            )
            for root, parts in parts_by_root.items()
            if parts
        ]
        if not dfs:
            raise FileNotFoundError(f"No load into {self._path} has finished yet")
        return reduce(DataFrame.unionByName, dfs)

    def swap_in(self, staging_dir: str, parts_to_drop: Iterable[str] = ()) -> None:
        """Swap in the parts from ``staging_dir`` and remove any remaining ``parts_to_drop``."""
        staged_parts = set(self._parts_in(staging_dir))
        all_owned = True
        for part in sorted(staged_parts.union(parts_to_drop)):
            live_path = f"{self._path}/{part}"
            if self._files.exists(live_path):
                all_owned &= self._files.is_own(live_path)
                self._files.move_into_place(live_path, f"{self._undo}/{part}")
            else:
                self._files.make_folder(f"{self._undo}/{part}")
            if part in staged_parts:
                self._files.move_into_place(f"{staging_dir}/{part}", live_path)
                self._files.claim(live_path)
        if self._is_in_swap():
            self._files.retire(self._undo, self._path, all_owned)

    def roll_back(self) -> None:
        """Roll back an incomplete swap, if any. Safe to retry if the rollback is interrupted."""
        if not self._is_in_swap():
            return
        for part in self._parts_in(self._undo):
            live_path = f"{self._path}/{part}"
            if self._files.exists(live_path):
                self._files.retire(live_path, self._path, self._files.is_own(live_path))
            if self._had_rows(part):
                self._files.move_into_place(f"{self._undo}/{part}", live_path)
        self._files.retire(self._undo, self._path)

    def _is_in_swap(self) -> bool:
        is_folder = self._files.exists(self._path) and self._files.is_folder(self._path)
        return is_folder and self._files.exists(self._undo)

    def _had_rows(self, part: str) -> bool:
        backup_path = f"{self._undo}/{part}"
        return not self._files.is_folder(backup_path) or any(
            self._files.children(backup_path)
        )

    def _files_in(self, path: str) -> Iterator[str]:
        if not self._files.is_folder(path):
            return iter([path])
        return (
            file
            for child in self._files.children(path)
            for file in self._files_in(child)
        )

    def _parts_in(self, folder: str) -> list[str]:
        parts = []
        for name in self._names_in(folder):
            has_subpartitions = "=" in name and "=" in next(
                self._names_in(f"{folder}/{name}"), ""
            )
            subpartitions = (
                self._parts_in(f"{folder}/{name}") if has_subpartitions else []
            )
            parts += [f"{name}/{part}" for part in subpartitions] or [name]
        return parts

    def _names_in(self, folder: str) -> Iterator[str]:
        return (child.rpartition("/")[2] for child in self._files.children(folder))
