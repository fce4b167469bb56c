"""Streaming jobs that ingest plays and join them to charting data as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, unix_micros

from chaincrew.concurrency import run_concurrently
from chaincrew.sources.ledger import BatchBounds, AppendOnlyTable
from chaincrew.sources.schemas import CHARTING, PLAY_KEY, PLAYS, TAG_COLUMNS
from chaincrew.sources.workspace import new_folder_path
from chaincrew.streaming.feeds import open_input_stream, run_until_caught_up

MICROSECONDS_PER_SECOND = 1_000_000
CHARTING_DEADLINE_SECONDS = 7 * 24 * 3600

SNAP_COLUMNS = [*PLAY_KEY, "posteam", "epa", "time_of_day"]
CHARTING_COLUMNS = [*PLAY_KEY, "charting_id", *TAG_COLUMNS.values(), "date_pulled"]


def stream_ingest_plays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest and deduplicate plays, keeping all columns and accepting late arrivals."""
    out_dir = out_dir or new_folder_path(spark, "stream")
    play_stream = open_input_stream(spark, data_dir, PLAYS, f"{out_dir}/ingest")
    table = AppendOnlyTable.like(play_stream, PLAYS.path(out_dir), PLAY_KEY)
    run_until_caught_up(
        play_stream,
        f"{out_dir}/ingest/checkpoint",
        lambda batch, _: table.add(batch, BatchBounds.of(batch)),
    )
    return table.read().select(
        "game_id",
        "play_id",
        "season",
        "week",
        "posteam",
        "defteam",
        "pass",
        "rush",
        "epa",
        "time_of_day",
    )


def stream_charting_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join plays to charting pulled within a week after the snap, regardless of arrival order."""
    out_dir = f"{out_dir or new_folder_path(spark, 'stream')}/charting_join"
    snap_stream = open_input_stream(spark, data_dir, PLAYS, out_dir, SNAP_COLUMNS)
    charting_stream = open_input_stream(
        spark, data_dir, CHARTING, out_dir, CHARTING_COLUMNS
    )
    snaps = AppendOnlyTable.like(snap_stream, f"{out_dir}/snaps", PLAY_KEY)
    charting = AppendOnlyTable.like(
        charting_stream, f"{out_dir}/looks", ["charting_id"]
    )
    joined = AppendOnlyTable.like(
        _join_snaps_to_charting(snaps.read(), charting.read()),
        f"{out_dir}/pairs",
        ["charting_id"],
    )
    is_charting = col("charting_id").isNotNull()

    def process_batch(batch: DataFrame, _: int) -> None:
        bounds = BatchBounds.of(batch)
        run_concurrently(
            spark,
            lambda: snaps.add(batch.filter(~is_charting), bounds),
            lambda: charting.add(batch.filter(is_charting), bounds),
        )
        snaps.compact(bounds)
        charting.compact(bounds)
        joined.add(
            _join_snaps_to_charting(snaps.within(bounds), charting.within(bounds)),
            bounds,
        )

    combined_stream = snap_stream.dropna(subset="time_of_day").unionByName(
        charting_stream.dropna(subset=[*PLAY_KEY, "date_pulled"]),
        allowMissingColumns=True,
    )
    run_until_caught_up(combined_stream, f"{out_dir}/checkpoint", process_batch)
    return joined.read()


def _join_snaps_to_charting(snaps: DataFrame, charting: DataFrame) -> DataFrame:
    lag = (
        unix_micros("date_pulled") - unix_micros("time_of_day")
    ) / MICROSECONDS_PER_SECOND
    return (
        snaps.join(charting, PLAY_KEY)
        .filter(lag.between(0, CHARTING_DEADLINE_SECONDS))
        .select(
            "charting_id",
            *PLAY_KEY,
            "posteam",
            "epa",
            *TAG_COLUMNS.values(),
            floor(lag).alias("lag_seconds"),
        )
    )
