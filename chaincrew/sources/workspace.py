"""Scratch directories on storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from chaincrew.session import is_local
from chaincrew.sources.files import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder, which on a
    cluster would be a different one on every machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chaincrew-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/chaincrew/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a temporary Parquet table in the shared folder and read it back.

    This truncates lineage, and the result survives executor loss. Spark also gets accurate size
    statistics, so later joins broadcast it only if it really is small. The table is private to
    this run and is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_folder_path(spark, prefix)
    df.write.parquet(path)
    FileSystem(spark, path).discard_on_exit(path)
    return spark.read.schema(df.schema).parquet(path)
