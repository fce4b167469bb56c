"""Read and publish the static site's data: one JSON file per season and chart.

Team charts are stored at ``<season>/general/<chart>.json`` and the quarterback chart at
``<season>/players/qb/qb_pa.json``.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    explode,
    format_string,
    left,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    substr,
    url_encode,
    when,
)

from chaincrew.sources.files import FileSystem

PASSER_CHART = "qb_pa"
PASSER_FOLDER = "players/qb"
TEAM_FOLDER = "general"

# Capture groups: season and chart name.
FILE_PATTERN = rf"/(-?[0-9]+)/(?:{TEAM_FOLDER}|{PASSER_FOLDER})/([^/]*)\.json$"


def chart_path(site_dir: str, season: int, chart: str) -> str:
    folder = PASSER_FOLDER if chart == PASSER_CHART else TEAM_FOLDER
    return f"{site_dir}/{season}/{folder}/{chart}.json"


def publish_records(
    records: DataFrame, seasons: Sequence[int], charts: Sequence[str], site_dir: str
) -> None:
    """Publish a JSON array for each season and chart.

    ``records`` must have season, chart, a 1-based position and the JSON string ``record``. A chart
    without records becomes an empty array. Records are written one per line, so each document is
    streamed to its file and never assembled in memory.
    """
    position = col("position")
    record_lines = records.select(
        "season",
        "chart",
        position.cast("double").alias("place"),
        concat(when(position > 1, ",").otherwise(" "), "record").alias("line"),
    )
    brackets = create_map(lit(float("-inf")), lit("["), lit(float("inf")), lit("]"))
    bracket_lines = (
        records.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(seasons)).cast("array<int>")).alias("season"))
        .withColumn("chart", explode(lit(list(charts))))
        .select("season", "chart", explode(brackets).alias("place", "line"))
    )
    _publish_lines(record_lines.unionByName(bracket_lines), site_dir)


def publish_bodies(documents: DataFrame, site_dir: str) -> None:
    """Publish already serialized documents from the season, chart and body columns."""
    _publish_lines(
        documents.withColumns({"place": lit(0), "line": col("body")}), site_dir
    )


def read_documents(
    spark: SparkSession, site_dir: str, seasons: Sequence[int], charts: Sequence[str]
) -> DataFrame:
    """Read the published files for the given seasons and charts as (season, chart, body) rows."""
    files = _read_text(spark, site_dir, seasons, charts, wholetext=True)
    return files.select("season", "chart", col("value").alias("body"))


def read_lines(
    spark: SparkSession, site_dir: str, seasons: Sequence[int], charts: Sequence[str]
) -> DataFrame:
    """Read the output of `publish_records` line by line, without loading whole files into memory.

    Returns season, chart, the per-file sort key ``place``, the raw line as ``value``, and the
    JSON string ``record``, which is null for bracket lines.
    """
    line = col("value")
    is_record = left(line, lit(2)).isin(" {", ",{") & line.endswith("}")
    lines = _read_text(spark, site_dir, seasons, charts, wholetext=False)
    return lines.withColumn("record", when(is_record, substr(line, lit(2))))


def _read_text(
    spark: SparkSession,
    site_dir: str,
    seasons: Sequence[int],
    charts: Sequence[str],
    wholetext: bool,
) -> DataFrame:
    path = col("_metadata.file_path")
    sort_key = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("line")
    )
    return spark.read.text(
        [f"{site_dir}/{season}" for season in seasons],
        wholetext=wholetext,
        recursiveFileLookup=True,
        pathGlobFilter=f"{{{','.join(charts)}}}.json",
    ).select(
        regexp_extract(path, FILE_PATTERN, 1).cast("int").alias("season"),
        regexp_extract(path, FILE_PATTERN, 2).alias("chart"),
        sort_key.alias("place"),
        "value",
    )


def _relative_path() -> Column:
    """Build a chart file's path relative to the site directory.

    Chart names can come from input data, so they are URL-encoded to prevent path traversal.
    """
    folder = when(col("chart") == PASSER_CHART, PASSER_FOLDER).otherwise(TEAM_FOLDER)
    return format_string("%d/%s/%s.json", "season", folder, url_encode("chart"))


def _publish_lines(lines: DataFrame, site_dir: str) -> None:
    """Write files from executors to a hidden staging folder, then rename each to its final path."""
    file_system = FileSystem(lines.sparkSession, site_dir)
    with file_system.staging_folder(site_dir) as staging_dir:
        (
            lines.select(_relative_path().alias("target"), "place", "line")
            .repartition(lines.sparkSession.sparkContext.defaultParallelism, "target")
            .sortWithinPartitions("target", "place")
            .drop("place")
            .write.partitionBy("target")
            .options(maxRecordsPerFile=0, compression="none")
            .text(staging_dir)
        )
        for partition_dir in file_system.children(staging_dir):
            (part_file,) = file_system.children(partition_dir)
            target = unquote(partition_dir.rpartition("/target=")[2])
            file_system.move_into_place(part_file, f"{site_dir}/{target}")
