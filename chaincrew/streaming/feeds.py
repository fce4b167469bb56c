"""Helpers for reading input tables as streams and writing streams to stored tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from chaincrew.sources.files import FileSystem, exists
from chaincrew.sources.schemas import InputTable
from chaincrew.sources.stored import StoredTable

# Split a backlog into about this many micro-batches, so a restart reprocesses only part of it.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 2_000
MAX_ROWS_PER_DELIVERY = 200_000


def open_input_stream(
    spark: SparkSession,
    data_dir: str,
    table: InputTable,
    out_dir: str,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Stream ``columns`` from an input table, validated against its declared schema.

    A directory is streamed directly. A single-file table is updated by overwriting the file, which
    Spark's file source would not detect. Each version is therefore split into landing files under
    ``out_dir``: all rows for the first version, and only previously unseen rows for later ones.
    """
    path = table.path(data_dir)
    raw_df = spark.read.parquet(path)
    df = table.conform(raw_df).select(*columns)
    if (version := get_file_version(spark, data_dir, table)) is None:
        return table.conform(
            _build_stream_reader(spark, raw_df.schema, path).parquet(path)
        ).select(*columns)
    landing_dir = f"{out_dir}/deliveries/{table.name}"
    landing_table = StoredTable.like(df, f"{landing_dir}/{version}", partition_by=())
    if not landing_table.exists():
        rows_per_file = min(
            math.ceil(df.count() / BACKLOG_BATCHES), MAX_ROWS_PER_DELIVERY
        )
        reader = spark.read.schema(df.schema).option("recursiveFileLookup", True)
        new_rows = (
            df.subtract(reader.parquet(landing_dir))
            if exists(spark, landing_dir)
            else df
        )
        landing_table.create(new_rows, maxRecordsPerFile=rows_per_file)
    return (
        _build_stream_reader(spark, df.schema, landing_dir)
        .option("recursiveFileLookup", True)
        .parquet(landing_dir)
    )


def get_file_version(
    spark: SparkSession, data_dir: str, table: InputTable
) -> str | None:
    """Return the version identifier of a single-file table, or None for a directory."""
    path = table.path(data_dir)
    file_system = FileSystem(spark, path)
    return None if file_system.is_folder(path) else file_system.version(path)


def run_until_caught_up(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Resume from ``checkpoint_dir`` and block until all available data has been processed."""
    (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def with_state_partitions(spark: SparkSession, n_partitions: int) -> SparkSession:
    """Return a copy of the session whose streams use ``n_partitions`` state store partitions."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        "spark.sql.shuffle.partitions": n_partitions,
    }.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _build_stream_reader(
    spark: SparkSession, schema: StructType, folder: str
) -> DataStreamReader:
    files_per_batch = max(
        1, FileSystem(spark, folder).count_files(folder) // BACKLOG_BATCHES
    )
    reader = spark.readStream.schema(schema)
    return reader.option(
        "maxFilesPerTrigger", min(files_per_batch, MAX_FILES_PER_BATCH)
    )
