"""Ingest provider season files, with each dataset on its own schedule.

Providers publish one full snapshot per season, without a season column. The latest file is stored
next to its table in the data directory as ``<dataset>_file.parquet``.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructType

from chaincrew.arguments import lookup_choice
from chaincrew.concurrency import run_concurrently
from chaincrew.plans.charts import catalog
from chaincrew.plans.charts.inputs import ChartInputs
from chaincrew.plans.charts.publishing import publish
from chaincrew.plans.loading.raw import JOIN_KEYS, SEASONAL_TABLES, validate_output_dir
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import (
    CHARTING,
    INT,
    PARTICIPATION,
    PLAYS,
    TEAMS,
    InputTable,
)
from chaincrew.sources.stored import StoredTable, read_file_schema
from chaincrew.sources.workspace import new_folder_path

CURRENT_SEASON = 2023
RECORD_SCHEMA = (
    "season int, chart string, position int, name string, x double, y double, r double"
)

# Chart shapes that depend on each dataset. A full refresh processes the datasets in this order.
CHART_SHAPES_BY_DATASET = {
    CHARTING.name: {catalog.BUBBLE},
    PARTICIPATION.name: {catalog.SCATTER},
    PLAYS.name: {catalog.BUBBLE, catalog.SCATTER},
}


def ingest_season(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Overwrite one season of plays, participation and charting from the provider files.

    The stored tables are initialized from ``data_dir``. Returns post-load statistics per dataset,
    season and game: row count, distinct play count, null value count and total EPA.
    """
    out_dir = out_dir or new_folder_path(spark, "tables")
    _initialize_tables(spark, data_dir, out_dir)
    load_tasks = (
        partial(
            load_season,
            spark,
            _provider_file_path(data_dir, dataset),
            dataset,
            season,
            out_dir,
        )
        for dataset in SEASONAL_TABLES
    )
    loaded_dfs = run_concurrently(spark, *load_tasks)
    return reduce(
        DataFrame.unionByName,
        map(_summarize_table, loaded_dfs, SEASONAL_TABLES.values()),
    )


def refresh_changed_charts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Ingest each provider file sequentially and republish only the charts that depend on it.

    The first call initializes the stored tables from ``data_dir`` and publishes all charts. Returns
    the records published by each ``run`` of `deliver_season`.
    """
    out_dir = out_dir or new_folder_path(spark, "tables")
    stale_datasets = _get_stale_datasets_table(spark, out_dir)
    if not stale_datasets.exists():
        _initialize_tables(spark, data_dir, out_dir)
        teams = read_table(spark, data_dir, TEAMS)
        StoredTable.like(teams, TEAMS.path(out_dir), partition_by=()).replace_all(teams)
        publish(
            _build_chart_inputs(spark, out_dir),
            catalog.get_charts_by_name(catalog.PUBLISHED_CHARTS),
            _site_path(out_dir),
        )
        stale_datasets.create(stale_datasets.read())
    run_records = (
        deliver_season(
            spark, _provider_file_path(data_dir, dataset), dataset, season, out_dir
        ).select(lit(run).alias("run"), lit(dataset).alias("dataset"), "*")
        for run, dataset in enumerate(CHART_SHAPES_BY_DATASET, 1)
    )
    return reduce(DataFrame.unionByName, run_records)


def load_season(
    spark: SparkSession, source: str, dataset: str, season: int, out_dir: str
) -> DataFrame:
    """Overwrite one season partition with the Parquet data at ``source`` and return the table.

    Rows are conformed to the stored schema, or the table is created if it does not exist. The
    partition is left unchanged if the source is empty, unreadable or missing a stored column.
    """
    target, rows = _conform_to_stored_schema(spark, source, dataset, season, out_dir)
    target.replace_partitions(rows)
    return target.read()


def deliver_season(
    spark: SparkSession, source: str, dataset: str, season: int, out_dir: str
) -> DataFrame:
    """Load a season as in `load_season` and republish its dependent charts to ``out_dir/charts``.

    Returns the records read back from the published files. The dataset is marked stale before the
    load and cleared after publishing, so the next run for that season recovers from an interrupted
    one.
    """
    target, rows = _conform_to_stored_schema(spark, source, dataset, season, out_dir)
    stale_datasets = _get_stale_datasets_table(spark, out_dir)
    if not rows.isEmpty():
        marker = {"season": lit(season), "dataset": lit(dataset)}
        stale_datasets.append(spark.range(1, numPartitions=1).withColumns(marker))
        target.replace_partitions(rows)
    markers = stale_datasets.read().filter(col("season") == season)
    shapes = {
        shape
        for row in markers.distinct().collect()
        for shape in CHART_SHAPES_BY_DATASET[row.dataset]
    }
    if not shapes:
        return spark.createDataFrame([], RECORD_SCHEMA)
    charts = [
        chart
        for chart in catalog.get_charts_by_name(catalog.PUBLISHED_CHARTS)
        if chart.shape in shapes
    ]
    records = publish(
        _build_chart_inputs(spark, out_dir, season), charts, _site_path(out_dir)
    ).numbered()
    stale_datasets.replace_partitions(markers.limit(0), covering=[(season,)])
    return records.select(*StructType.fromDDL(RECORD_SCHEMA).names)


def _provider_file_path(data_dir: str, dataset: str) -> str:
    return f"{data_dir}/{dataset}_file.parquet"


def _site_path(out_dir: str) -> str:
    return f"{out_dir}/charts"


def _get_stale_datasets_table(spark: SparkSession, out_dir: str) -> StoredTable:
    schema = StructType.fromDDL("season int, dataset string")
    return StoredTable(spark, f"{out_dir}/stale_datasets", schema)


def _initialize_tables(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    validate_output_dir(spark, data_dir, out_dir)
    init_tasks = [
        partial(
            StoredTable.starting_as,
            read_table(spark, data_dir, table),
            table.path(out_dir),
        )
        for table in SEASONAL_TABLES.values()
    ]
    run_concurrently(spark, *init_tasks)


def _with_stored_schema(
    spark: SparkSession, table: InputTable, out_dir: str
) -> InputTable | None:
    """Return a table definition requiring exactly the stored columns, or None if no files exist."""
    file_schema = read_file_schema(spark, table.path(out_dir))
    columns = {field.name: field.dataType for field in file_schema or ()}
    return (
        replace(table, required={"season": INT, **columns}, optional={})
        if file_schema
        else None
    )


def _conform_to_stored_schema(
    spark: SparkSession, source: str, dataset: str, season: int, out_dir: str
) -> tuple[StoredTable, DataFrame]:
    table = lookup_choice("dataset", dataset, SEASONAL_TABLES)
    rows = spark.read.parquet(source).withColumn("season", lit(season))
    stored_spec = _with_stored_schema(spark, table, out_dir)
    rows = (
        stored_spec.conform(rows).select(*stored_spec.required)
        if stored_spec
        else table.conform(rows)
    )
    return StoredTable.like(rows, table.path(out_dir)), rows


def _build_chart_inputs(
    spark: SparkSession, out_dir: str, season: int | None = None
) -> ChartInputs:
    def read_stored_table(table: InputTable) -> DataFrame:
        schema = (_with_stored_schema(spark, table, out_dir) or table).schema()
        rows = StoredTable(spark, table.path(out_dir), schema).read()
        return rows if season is None else rows.filter(col("season") == season)

    readers = {
        name: partial(read_stored_table, table)
        for name, table in SEASONAL_TABLES.items()
    }
    return ChartInputs(
        {**readers, TEAMS.name: partial(read_table, spark, out_dir, TEAMS)}
    )


def _summarize_table(rows: DataFrame, table: InputTable) -> DataFrame:
    game_column, play_column = JOIN_KEYS[table.name]
    n_nulls = reduce(add, (rows[name].isNull().cast("long") for name in rows.columns))
    epa = col("epa") if table is PLAYS else lit(None).cast("double")
    return rows.groupBy(
        lit(table.name).alias("dataset"), "season", rows[game_column].alias("game")
    ).agg(
        count("*").alias("n_rows"),
        count_distinct(play_column).alias("n_plays"),
        F.sum(n_nulls).alias("n_nulls"),
        F.sum(epa).alias("epa_sum"),
    )
