"""Parquet output tables with idempotent updates.

Each table supports one writer at a time. Updates are staged next to the table and then swapped in
atomically, so a failed or interrupted update leaves the table unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chaincrew.sources import files
from chaincrew.sources.schemas import SchemaError
from chaincrew.sources.swaps import TableFolder

SEASON_PARTITION_COLUMNS = ("season",)

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Target file size for compaction. A partition is compacted when its file count exceeds four times
# the number needed at this size, plus SPARE_FILES.
COMPACTED_FILE_BYTES = 32 << 20
SPARE_FILES = 64


@dataclass
class StoredTable:
    """A writer's handle to a Parquet table partitioned by integer columns such as season.

    On first use, it rolls back any interrupted update and validates the stored schema.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = SEASON_PARTITION_COLUMNS
    _columns_agree: bool = field(default=False, init=False, repr=False)

    @classmethod
    def like(
        cls,
        rows: DataFrame,
        path: str,
        partition_by: Sequence[str] = SEASON_PARTITION_COLUMNS,
    ) -> StoredTable:
        """Return a handle to the table at ``path``, using the schema of ``rows``."""
        return cls(rows.sparkSession, path, rows.schema, partition_by)

    @classmethod
    def starting_as(cls, rows: DataFrame, path: str) -> StoredTable:
        """Return the table at ``path``, creating it from ``rows`` if it does not exist."""
        table = cls.like(rows, path)
        if not table.exists():
            table.create(rows)
        return table

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has no data files."""
        if self._open().any_file() is None:
            return self._no_rows()
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def create(self, rows: DataFrame, **options: str | int) -> None:
        """Create the table atomically. It must not already exist."""
        file_system = files.FileSystem(self.spark, self.path)
        with file_system.staging_folder(self.path.rpartition("/")[0]) as staging_dir:
            replace(self, path=staging_dir)._write(rows, "error", **options)
            file_system.move_into_place(staging_dir, self.path)
        self._columns_agree = True

    def append(self, rows: DataFrame) -> None:
        self._open()
        self._write(rows, "append")

    def replace_partitions(
        self, rows: DataFrame, covering: Iterable[tuple] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving the others unchanged.

        Partitions listed in ``covering`` are dropped if ``rows`` has no data for them.
        """
        self._swap_in(rows, self._open(), list(map(self._folder_of, covering)))

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the whole table regardless of its old schema. It stays readable throughout."""
        folder = _recover_table_folder(self.spark, self.path)
        self._swap_in(rows, folder, folder.parts())
        self._columns_agree = True

    def compact(self, partition: tuple, sort_by: Sequence[str]) -> None:
        """Compact a partition if it has too many small files, sorting the output by ``sort_by``.

        The file count threshold grows with partition size, bounding the amortized cost per file.
        """
        self._open()
        folder = f"{self.path}/{self._folder_of(partition)}"
        file_system = files.FileSystem(self.spark, folder)
        if not file_system.exists(folder):
            return
        n_target_files = math.ceil(
            file_system.count_bytes(folder) / COMPACTED_FILE_BYTES
        )
        if file_system.count_files(folder) > 4 * n_target_files + SPARE_FILES:
            rows = (
                self.spark.read.schema(self.schema)
                .option("basePath", self.path)
                .parquet(folder)
            )
            compacted = rows.repartitionByRange(n_target_files, *sort_by)
            self.replace_partitions(
                compacted.sortWithinPartitions(*self.partition_by, *sort_by)
            )

    def partitions(self) -> list[tuple[int, ...]]:
        return [
            tuple(
                int(segment.partition("=")[2]) for segment in partition_path.split("/")
            )
            for partition_path in self._open().parts()
        ]

    def _folder_of(self, partition: tuple) -> str:
        values = (NULL_PARTITION if value is None else value for value in partition)
        return "/".join(
            f"{name}={value}" for name, value in zip(self.partition_by, values)
        )

    def _open(self) -> TableFolder:
        if not self._columns_agree and (
            mismatched := ", ".join(self._differing_columns())
        ):
            raise SchemaError(
                f"The table at {self.path} differs from this job's in: {mismatched}"
            )
        self._columns_agree = True
        return _recover_table_folder(self.spark, self.path)

    def _differing_columns(self) -> list[str]:
        def get_data_columns(schema: StructType) -> set[tuple[str, str]]:
            data_fields = (
                column for column in schema if column.name not in self.partition_by
            )
            return {
                (column.name, column.dataType.simpleString()) for column in data_fields
            }

        actual = read_file_schema(self.spark, self.path) or self.schema
        return sorted(
            {
                name
                for name, _ in get_data_columns(actual) ^ get_data_columns(self.schema)
            }
        )

    def _swap_in(
        self, rows: DataFrame, folder: TableFolder, parts_to_drop: list[str]
    ) -> None:
        file_system = files.FileSystem(self.spark, self.path)
        with file_system.staging_folder(self.path.rpartition("/")[0]) as staging_dir:
            replace(self, path=staging_dir)._write(rows, "error")
            file_system.make_folder(self.path)
            folder.swap_in(staging_dir, parts_to_drop)

    def _write(self, rows: DataFrame, mode: str, **options: str | int) -> None:
        writer = rows.select(*self.schema.names).write.mode(mode).options(**options)
        writer.partitionBy(*self.partition_by).parquet(self.path)

    def _no_rows(self) -> DataFrame:
        # limit(0) tells the optimizer the DataFrame is empty, so it can eliminate joins with it.
        return self.spark.createDataFrame([], self.schema).limit(0)


def read_file_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return a table's file schema, which excludes partition columns, or None if it has no files."""
    file = _recover_table_folder(spark, path).any_file()
    return spark.read.parquet(file).schema if file else None


def overwrite_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = SEASON_PARTITION_COLUMNS
) -> DataFrame:
    """Create or overwrite the table at ``path`` with ``rows``, then read it back."""
    table = StoredTable.like(rows, path, partition_by)
    if table.exists():
        table.replace_all(rows)
    else:
        table.create(rows)
    return table.read()


def _recover_table_folder(spark: SparkSession, path: str) -> TableFolder:
    folder = TableFolder(spark, path)
    folder.roll_back()
    return folder
