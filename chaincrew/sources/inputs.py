"""Reader for the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chaincrew.arguments import require_non_empty_distinct
from chaincrew.sources.schemas import InputTable
from chaincrew.sources.swaps import TableFolder

CATALOG_PREFIX = "catalog:"


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: InputTable,
    seasons: Iterable[int] | None = None,
) -> DataFrame:
    """Read a table, conform it to its declared schema and optionally filter it to ``seasons``.

    ``data_dir`` may contain raw input files or tables written by the load jobs. The latter are
    partitioned by season, so partition pruning skips the other seasons' files. Use
    ``catalog:<database>`` to read from the session catalog instead, e.g. for bucketed tables.
    """
    if str(data_dir).startswith(CATALOG_PREFIX):
        source_df = spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{table.name}")
    else:
        source_df = TableFolder(spark, table.path(data_dir)).read()
    conformed_df = table.conform(source_df)
    if seasons is None:
        return conformed_df
    return conformed_df.filter(
        col("season").isin(require_non_empty_distinct("seasons", seasons))
    )
