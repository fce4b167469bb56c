"""Load raw source data into tables partitioned by season."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from chaincrew.concurrency import run_concurrently
from chaincrew.functions.aggregates import sum_or_zero
from chaincrew.functions.predicates import all_not_null
from chaincrew.sources.files import FileSystem
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import CHARTING, PARTICIPATION, PLAYS, TEAMS, InputTable
from chaincrew.sources.stored import SEASON_PARTITION_COLUMNS, StoredTable
from chaincrew.sources.workspace import new_folder_path

SEASONAL_TABLES = {table.name: table for table in (PLAYS, PARTICIPATION, CHARTING)}

JOIN_KEYS = {
    PLAYS.name: ["game_id", "play_id"],
    PARTICIPATION.name: ["old_game_id", "play_id"],
    CHARTING.name: ["game_id", "play_id"],
    TEAMS.name: ["team_abbr"],
}


def load_raw_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load plays, participation, charting and teams, and return their row and key counts.

    All four schemas are validated before any write, and each table is fully overwritten.
    ``out_dir`` can then be used as the ``data_dir`` of any job that reads these tables.
    """
    out_dir = out_dir or new_folder_path(spark, "tables")
    validate_output_dir(spark, data_dir, out_dir)
    tables = [*SEASONAL_TABLES.values(), TEAMS]
    load_tasks = [
        partial(_load_table, read_table(spark, data_dir, table), table, out_dir)
        for table in tables
    ]
    loaded_dfs = run_concurrently(spark, *load_tasks)
    return reduce(DataFrame.unionByName, map(_summarize_table, loaded_dfs, tables))


def validate_output_dir(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    if FileSystem(spark, out_dir).is_same(out_dir, data_dir):
        raise ValueError(
            "The stored tables would replace the raw ones; choose another out_dir"
        )


def _load_table(rows: DataFrame, table: InputTable, out_dir: str) -> DataFrame:
    partition_columns = (
        SEASON_PARTITION_COLUMNS if table.name in SEASONAL_TABLES else ()
    )
    target = StoredTable.like(rows, table.path(out_dir), partition_columns)
    target.replace_all(rows)
    return target.read()


def _summarize_table(rows: DataFrame, table: InputTable) -> DataFrame:
    join_key = JOIN_KEYS[table.name]
    partition_columns = ["season"] if table.name in SEASONAL_TABLES else []
    has_key = all_not_null(*join_key)
    n_epa = count("epa") if table is PLAYS else lit(None).cast("long")
    return (
        rows.groupBy(*partition_columns, *join_key)
        .agg(count("*").alias("n_rows"), n_epa.alias("n_epa"))
        .groupBy(*partition_columns)
        .agg(
            sum_or_zero("n_rows").alias("n_rows"),
            sum_or_zero(when(~has_key, col("n_rows"))).alias("n_null_key"),
            count_if(has_key).alias("n_keys"),
            F.sum("n_epa").alias("n_epa"),
        )
        .select(
            lit(table.name).alias("dataset"),
            *(partition_columns or [lit(None).cast("int").alias("season")]),
            "n_rows",
            "n_null_key",
            "n_keys",
            "n_epa",
        )
    )
