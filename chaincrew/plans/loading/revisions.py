"""Merge downloads by play to maintain each play's latest state and EPA history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lag, lead, lit, row_number

from chaincrew.operators.dedupe import deduplicate_plays, get_latest_per_key
from chaincrew.plans.loading.downloads import (
    FETCH_ORDER,
    DownloadLog,
    collect_download_ids,
    read_original_plays,
)
from chaincrew.sources.stored import StoredTable
from chaincrew.sources.workspace import materialize, new_folder_path

# A download can move a play to another season, so the merge key excludes the season.
PLAY_IDENTITY = ["game_id", "play_id"]
OBSERVATION_COLUMNS = ["season", *PLAY_IDENTITY, "epa", *FETCH_ORDER]


def upsert_plays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert plays from successful, non-empty downloads and return the stored table.

    Each stored row records its source download and is only replaced by a later one. This allows
    all pending downloads to be merged in one pass and makes replays idempotent.
    """
    out_dir = out_dir or new_folder_path(spark, "upsert")
    original = deduplicate_plays(read_original_plays(spark, data_dir)).withColumn(
        "is_new", lit(False)
    )
    target = StoredTable.starting_as(original, f"{out_dir}/current_plays")

    downloads = DownloadLog.from_folder(spark, data_dir)
    valid_downloads = downloads.good()
    applied = StoredTable.like(
        valid_downloads, f"{out_dir}/current_plays_downloads", partition_by=()
    )
    pending = materialize(
        valid_downloads.join(applied.read(), "download_id", "left_anti"), "downloads"
    )
    if pending_ids := collect_download_ids(pending):
        incoming = downloads.plays(pending_ids).withColumn("is_new", lit(True))
        seasons, existing = _get_affected_seasons(target, incoming)
        versions = existing.unionByName(incoming)
        latest = get_latest_per_key(
            versions, PLAY_IDENTITY, FETCH_ORDER, is_new=bool_and("is_new")
        )
        target.replace_partitions(latest, covering=seasons)
        applied.append(pending)
    return target.read().drop("fetched_at")


def play_epa_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update and return each play's EPA history with validity intervals (SCD Type 2).

    Only observations that change the EPA are stored. A late-arriving download therefore triggers a
    replay of all downloads from its fetch time onward, so that no changes are lost.
    """
    out_dir = out_dir or new_folder_path(spark, "history")
    initial_versions = (
        deduplicate_plays(read_original_plays(spark, data_dir))
        .select(*OBSERVATION_COLUMNS)
        .withColumns({"version": lit(1), "valid_to": lit(None).cast("timestamp")})
    )
    history = StoredTable.starting_as(initial_versions, f"{out_dir}/epa_history")

    downloads = DownloadLog.from_folder(spark, data_dir)
    valid_downloads = materialize(downloads.good(), "downloads")
    applied = StoredTable.like(
        valid_downloads, f"{out_dir}/epa_history_downloads", partition_by=()
    )
    pending = valid_downloads.join(applied.read(), "download_id", "left_anti")
    replay_start = pending.agg(F.min("fetched_at")).scalar()
    if replay_ids := collect_download_ids(
        valid_downloads.filter(col("fetched_at") >= replay_start)
    ):
        _update_history(
            history, downloads.plays(replay_ids).select(*OBSERVATION_COLUMNS)
        )
        applied.append(pending)
    return history.read().select(
        *PLAY_IDENTITY,
        "version",
        "epa",
        col("fetched_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def _get_affected_seasons(
    table: StoredTable, incoming: DataFrame
) -> tuple[list[Row], DataFrame]:
    """Return the incoming plays' new and stored seasons, and the existing rows in those seasons."""
    existing = table.read()
    play_keys = incoming.select(*PLAY_IDENTITY).distinct()
    incoming_seasons = incoming.select("season").distinct().collect()
    moved_plays = existing.filter(~_in_seasons(incoming_seasons)).join(
        play_keys, PLAY_IDENTITY, "left_semi"
    )
    seasons = incoming_seasons + moved_plays.select("season").distinct().collect()
    return seasons, existing.filter(_in_seasons(seasons))


def _in_seasons(seasons: list[Row]) -> Column:
    return col("season").isin([row.season for row in seasons])


def _update_history(history: StoredTable, observations: DataFrame) -> None:
    """Recompute the versions of the affected plays from their stored and new observations."""
    seasons, existing = _get_affected_seasons(history, observations)
    play_keys = observations.select(*PLAY_IDENTITY).distinct()
    affected, unchanged = (
        existing.join(play_keys, PLAY_IDENTITY, how)
        for how in ("left_semi", "left_anti")
    )
    versions = _build_versions(
        affected.select(*OBSERVATION_COLUMNS).unionByName(observations)
    )
    history.replace_partitions(unchanged.unionByName(versions), covering=seasons)


def _build_versions(observations: DataFrame) -> DataFrame:
    """Assign a version to each EPA change, keeping at most one per play and download."""
    play_window = Window.partitionBy(*PLAY_IDENTITY).orderBy(*FETCH_ORDER)
    is_first = row_number().over(play_window) == 1
    return (
        observations.dropDuplicates([*PLAY_IDENTITY, "download_id"])
        .withColumn(
            "opens", is_first | ~col("epa").eqNullSafe(lag("epa").over(play_window))
        )
        .filter("opens")
        .select(
            *OBSERVATION_COLUMNS,
            row_number().over(play_window).alias("version"),
            lead("fetched_at").over(play_window).alias("valid_to"),
        )
    )
