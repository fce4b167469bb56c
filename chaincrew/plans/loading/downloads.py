"""Read the log of download attempts for season play-by-play files, and the downloaded rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lit, row_number, when

from chaincrew.operators.dedupe import get_latest_per_key
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import (
    DOWNLOADS,
    PLAY_FACTS,
    PLAY_KEY,
    PLAY_RELOADS,
    PLAYS,
)

FETCH_ORDER = ["fetched_at", "download_id"]
HTTP_OK = 200
REPLACED = "replaced"
FAILED = "failed"
EMPTY = "empty"

# Columns shared by the original plays and all subsequent downloads.
PLAY_COLUMNS = [*PLAY_KEY, *PLAY_FACTS]


@dataclass(frozen=True)
class DownloadLog:
    """Download attempts and their rows.

    The log has one row per attempt regardless of play count, so IDs are safe to collect.
    """

    log: DataFrame
    reloads: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> DownloadLog:
        return cls(
            *(read_table(spark, data_dir, table) for table in (DOWNLOADS, PLAY_RELOADS))
        )

    def outcomes(self) -> DataFrame:
        """Return each attempt's ``outcome``, with a per-season ``version`` for valid downloads.

        A download is valid if it succeeded and is non-empty. Rows of failed downloads are ignored.
        """
        row_counts = self.reloads.groupBy("download_id").agg(count("*").alias("n_rows"))
        outcome = (
            when(~col("http_status").eqNullSafe(HTTP_OK), FAILED)
            .when(col("n_rows").isNull(), EMPTY)
            .otherwise(REPLACED)
        )
        version = row_number().over(
            Window.partitionBy("season", "outcome").orderBy(*FETCH_ORDER)
        )
        return (
            self.log.join(row_counts, "download_id", "left")
            .select("download_id", "season", "fetched_at", outcome.alias("outcome"))
            .withColumn("version", when(col("outcome") == REPLACED, version))
        )

    def good(self) -> DataFrame:
        """Return the ID, season and fetch time of each successful, non-empty download."""
        succeeded = self.log.filter(col("http_status") == HTTP_OK)
        non_empty_ids = self.reloads.select("download_id").distinct()
        return succeeded.join(non_empty_ids, "download_id").select(
            "season", *FETCH_ORDER
        )

    def newest_good(self) -> dict[int, int]:
        """Map each season to the ID of its latest valid download."""
        latest = get_latest_per_key(self.good(), ["season"], FETCH_ORDER)
        return {row.season: row.download_id for row in latest.collect()}

    def as_delivered(self, download_ids: Sequence[int]) -> DataFrame:
        """Return raw rows for the given downloads, with the season and fetch time from the log."""
        rows = self.reloads.filter(col("download_id").isin(list(download_ids))).drop(
            "season"
        )
        return rows.join(self.log, "download_id").select(*PLAY_COLUMNS, *FETCH_ORDER)

    def plays(self, download_ids: Sequence[int]) -> DataFrame:
        """Return the rows from `as_delivered`, cast to the plays schema."""
        return PLAYS.conform(self.as_delivered(download_ids))


def read_original_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the original plays with the schema of `DownloadLog.plays`.

    Their download metadata is null, so they sort before all downloads.
    """
    return read_table(spark, data_dir, PLAYS).select(
        *PLAY_COLUMNS,
        lit(None).cast("timestamp").alias("fetched_at"),
        lit(None).cast("long").alias("download_id"),
    )


def collect_download_ids(downloads: DataFrame) -> list[int]:
    return [row.download_id for row in downloads.select("download_id").collect()]
