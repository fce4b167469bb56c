"""Overwrite season partitions of the plays table with newer downloads."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    equal_null,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from chaincrew.concurrency import run_concurrently
from chaincrew.operators.dedupe import deduplicate_plays
from chaincrew.plans.charts import catalog
from chaincrew.plans.charts.inputs import ChartInputs
from chaincrew.plans.charts.publishing import publish
from chaincrew.plans.loading.downloads import (
    FETCH_ORDER,
    REPLACED,
    DownloadLog,
    collect_download_ids,
    read_original_plays,
)
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import PLAY_FACTS, PLAY_KEY, PLAYS
from chaincrew.sources.stored import StoredTable
from chaincrew.sources.workspace import materialize, new_folder_path

CHART_VERSION_SCHEMA = (
    "season int, version int, team string, download_id bigint, x double, y double"
)


def replace_seasons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite each season with its latest valid download and return the stored plays.

    Seasons without one are unchanged. Failed, empty and already applied downloads are skipped.
    """
    downloads = DownloadLog.from_folder(spark, data_dir)
    plays_table = _get_or_create_plays_table(
        spark, data_dir, out_dir or new_folder_path(spark, "seasons")
    )
    latest_by_season, applied_ids = run_concurrently(
        spark,
        downloads.newest_good,
        lambda: collect_download_ids(
            plays_table.read().select("download_id").distinct()
        ),
    )
    if pending_ids := set(latest_by_season.values()) - set(applied_ids):
        plays_table.replace_partitions(downloads.plays(sorted(pending_ids)))
    return plays_table.read()


def reload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays that each season's latest valid download would add, remove or change."""
    downloads = DownloadLog.from_folder(spark, data_dir)
    latest_by_season = downloads.newest_good()
    old_plays = read_table(spark, data_dir, PLAYS).filter(
        col("season").isin(list(latest_by_season))
    )
    # Compare raw values: a distance of 2.5 counts as a change even if the stored value is null.
    new_plays = downloads.as_delivered(list(latest_by_season.values()))
    old_df = deduplicate_plays(old_plays).select(
        *PLAY_KEY, struct(*PLAY_FACTS).alias("old")
    )
    new_df = deduplicate_plays(new_plays).select(
        *PLAY_KEY, struct(*PLAY_FACTS).alias("new")
    )

    is_added = col("old").isNull()
    is_removed = col("new").isNull()
    diff_conditions = {
        name: ~equal_null(f"old.{name}", f"new.{name}") for name in PLAY_FACTS
    }
    is_matched = ~is_added & ~is_removed
    changed_columns = array(
        *(when(is_matched & differs, name) for name, differs in diff_conditions.items())
    )
    change_type = (
        when(is_added, "added").when(is_removed, "removed").otherwise("changed")
    )
    return (
        old_df.join(new_df, PLAY_KEY, "full")
        .filter(~is_matched | greatest(*diff_conditions.values()))
        .select(
            *PLAY_KEY,
            change_type.alias("change"),
            array_compact(changed_columns).alias("changed_columns"),
            col("old.epa").alias("old_epa"),
            col("new.epa").alias("new_epa"),
        )
    )


def reload_and_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    charts: Iterable[str] = (),
) -> DataFrame:
    """Run the scheduled job: apply new downloads in order and republish charts after each.

    The EPA chart is always republished, along with any others named in ``charts``. Returns the EPA
    chart for every version of every season; version 0 is the original plays. A download is logged
    only after it is processed, and processing is idempotent, so an interrupted run resumes at the
    first unlogged download. If an older download arrives late, the subsequent versions no longer
    match the log and are reprocessed.
    """
    out_dir = out_dir or new_folder_path(spark, "reload")
    downloads = DownloadLog.from_folder(spark, data_dir)
    outcomes = materialize(downloads.outcomes(), "downloads")
    log_table = StoredTable.like(outcomes, f"{out_dir}/download_log", partition_by=())
    plays_table = _get_or_create_plays_table(spark, data_dir, out_dir)
    chart = _VersionedChart.open(spark, data_dir, out_dir, charts)
    if not log_table.exists():
        chart.refresh(plays_table.read(), version=0, download_id=None)
        log_table.create(outcomes.limit(0))

    unlogged_ids = []
    for download in outcomes.subtract(log_table.read()).sort(*FETCH_ORDER).collect():
        unlogged_ids.append(download.download_id)
        if download.outcome == REPLACED:
            plays_table.replace_partitions(downloads.plays([download.download_id]))
            chart.refresh(
                plays_table.read(),
                download.version,
                download.download_id,
                download.season,
            )
            log_table.append(outcomes.filter(col("download_id").isin(unlogged_ids)))
            unlogged_ids = []
    if unlogged_ids:
        log_table.append(outcomes.filter(col("download_id").isin(unlogged_ids)))

    current_versions = outcomes.groupBy("season").agg(F.max("version").alias("current"))
    return (
        chart.versions.read()
        .join(current_versions, "season", "left")
        .withColumn("is_current", col("version") == zeroifnull("current"))
        .drop("current")
    )


@dataclass(frozen=True)
class _VersionedChart:
    """Publishes charts and stores the EPA chart's version history for each season."""

    inputs: ChartInputs
    charts: Sequence[catalog.Chart]
    site_dir: str
    versions: StoredTable

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, out_dir: str, charts: Iterable[str]
    ) -> _VersionedChart:
        schema = StructType.fromDDL(CHART_VERSION_SCHEMA)
        return cls(
            ChartInputs.from_folder(spark, data_dir),
            catalog.get_charts_by_name(["epa", *charts]),
            f"{out_dir}/charts",
            StoredTable(
                spark, f"{out_dir}/chart_versions", schema, ["season", "version"]
            ),
        )

    def refresh(
        self,
        plays: DataFrame,
        version: int,
        download_id: int | None,
        season: int | None = None,
    ) -> None:
        """Republish charts for one or all seasons and store the EPA records under ``version``."""
        partitions = []
        if season is not None:
            plays = plays.filter(col("season") == season)
            partitions = [(season, version)]
        published_records = publish(
            self.inputs.with_plays(plays), self.charts, self.site_dir
        ).records
        epa_records = published_records.filter(col("chart") == "epa").withColumns(
            {"version": lit(version), "download_id": lit(download_id).cast("long")}
        )
        self.versions.replace_partitions(epa_records, partitions)


def _get_or_create_plays_table(
    spark: SparkSession, data_dir: str, out_dir: str
) -> StoredTable:
    """Return the plays table in ``out_dir``, seeded with the original plays on the first run."""
    original_plays = read_original_plays(spark, data_dir).drop("fetched_at")
    return StoredTable.starting_as(original_plays, PLAYS.path(out_dir))
