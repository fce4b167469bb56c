"""Write the inputs as bucketed tables so that downstream jobs can avoid a shuffle.

Nearly every job starts by shuffling on the play key to deduplicate, count rows in related tables or
join charting. Bucketing by that key incurs the shuffle once, at load time. Each bucket is read by a
single task, so this is best for data without heavy skew from duplicate plays.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chaincrew.concurrency import run_concurrently
from chaincrew.plans.loading.raw import JOIN_KEYS, SEASONAL_TABLES
from chaincrew.sources import files
from chaincrew.sources.inputs import CATALOG_PREFIX, read_table
from chaincrew.sources.schemas import GAMES, TEAMS, InputTable


def load_bucketed_tables(
    spark: SparkSession, data_dir: str, database: str, buckets: int
) -> str:
    """Copy the report input tables into a catalog database that does not already contain them.

    Returns the value to pass to jobs as ``data_dir``. Choose ``buckets`` so that each plays bucket
    is a few hundred megabytes. The schedule is also copied if present. Existing tables are never
    dropped: use a new database for each load, and drop the old one once no job reads it.
    """
    tables = [*SEASONAL_TABLES.values(), TEAMS]
    if files.exists(spark, GAMES.path(data_dir)):
        tables.append(GAMES)
    if any(spark.catalog.tableExists(f"{database}.{table.name}") for table in tables):
        raise ValueError(
            f"The database {database} holds a copy already; give a new one"
        )
    save_tasks = [
        partial(
            _save_table, read_table(spark, data_dir, table), table, database, buckets
        )
        for table in tables
    ]
    run_concurrently(spark, *save_tasks)
    return CATALOG_PREFIX + database


def _save_table(
    rows: DataFrame, table: InputTable, database: str, buckets: int
) -> None:
    writer = rows.write
    if table.name in SEASONAL_TABLES:
        join_key = JOIN_KEYS[table.name]
        # Repartition to one task per bucket so that each season has one file per bucket.
        writer = rows.repartition(buckets, *join_key).write.partitionBy("season")
        writer = writer.bucketBy(buckets, *join_key).sortBy(*join_key)
    writer.saveAsTable(f"{database}.{table.name}", format="parquet")
