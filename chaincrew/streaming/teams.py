"""Streaming team metrics: season efficiency, windowed in-game EPA and scoreboards."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    nullifzero,
    signum,
    window,
    zeroifnull,
)

from chaincrew.functions.aggregates import last_play_value, success_rate
from chaincrew.functions.predicates import (
    all_not_null,
    is_scrimmage_with_epa,
    is_success,
)
from chaincrew.operators.joins import join_team_attributes
from chaincrew.operators.ordered import OrderedGroups, lag_over_window
from chaincrew.operators.sides import explode_by_side
from chaincrew.operators.skew import join_summary
from chaincrew.sources.inputs import read_table
from chaincrew.sources.ledger import BatchBounds, AppendOnlyTable
from chaincrew.sources.schemas import PLAY_KEY, PLAYS, TEAMS
from chaincrew.sources.stored import StoredTable
from chaincrew.sources.workspace import materialize, new_folder_path
from chaincrew.streaming.feeds import (
    get_file_version,
    open_input_stream,
    run_until_caught_up,
    with_state_partitions,
)
from chaincrew.streaming.revisions import RevisedTable

# Plays are partially aggregated before the shuffle, so a few state stores suffice on any cluster.
TEAM_STATE_PARTITIONS = 4

WINDOW_LENGTH = "20 minutes"
WINDOW_KEY = ["game_id", "team", "window_start"]
GAME_SITUATION = [
    "qtr",
    "game_seconds_remaining",
    "total_home_score",
    "total_away_score",
]


def stream_team_efficiency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each team's season EPA and success rate. Duplicates are counted, as in the charts.

    The running aggregates are one row per season, side and team, so they fit in the state store.
    An overwritten single-file input repeats earlier rows, so each file version gets fresh state.
    """
    out_dir = f"{out_dir or new_folder_path(spark, 'stream')}/team_efficiency"
    version = get_file_version(spark, data_dir, PLAYS)
    state_dir = f"{out_dir}/{version}" if version else out_dir
    session = with_state_partitions(spark, TEAM_STATE_PARTITIONS)
    columns = ["season", "posteam", "defteam", "pass", "rush", "epa"]
    metrics = (
        explode_by_side(
            open_input_stream(session, data_dir, PLAYS, state_dir, columns).filter(
                is_scrimmage_with_epa()
            )
        )
        .groupBy("season", "side", "team")
        .agg(
            count("*").alias("n_plays"),
            avg("epa").alias("epa"),
            success_rate().alias("success_rate"),
        )
    )
    enriched = join_team_attributes(
        metrics, read_table(session, data_dir, TEAMS), "left", color="team_color"
    )
    schema = enriched.select(*metrics.columns, "color").schema
    table = StoredTable(spark, f"{out_dir}/teams", schema)
    run_until_caught_up(
        enriched,
        f"{state_dir}/checkpoint",
        lambda batch, _: table.replace_all(batch),
        output_mode="complete",
    )
    return table.read()


def stream_window_epa(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate EPA per game and offense in 20-minute tumbling windows, including late plays."""
    out_dir = f"{out_dir or new_folder_path(spark, 'stream')}/window_epa"
    columns = [*PLAY_KEY, "posteam", "pass", "rush", "epa", "time_of_day"]
    plays = (
        open_input_stream(spark, data_dir, PLAYS, out_dir, columns)
        .filter(is_scrimmage_with_epa() & all_not_null("posteam", "time_of_day"))
        .select(
            *PLAY_KEY,
            col("posteam").alias("team"),
            window("time_of_day", WINDOW_LENGTH)["start"].alias("window_start"),
            "epa",
        )
    )
    return _maintain_group_summaries(
        plays, WINDOW_KEY, _aggregate_window_totals, out_dir
    )


def stream_game_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each game's scoreboard and lead changes. Late plays never overwrite newer scores."""
    out_dir = f"{out_dir or new_folder_path(spark, 'stream')}/game_state"
    plays = open_input_stream(
        spark, data_dir, PLAYS, out_dir, [*PLAY_KEY, *GAME_SITUATION]
    )
    return _maintain_group_summaries(plays, ["game_id"], _build_scoreboards, out_dir)


def _maintain_group_summaries(
    plays: DataFrame,
    key: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
    out_dir: str,
) -> DataFrame:
    """Recompute the groups affected by each batch from all of their deduplicated plays.

    Each summary records the ``seasons`` of its plays, so other season partitions can be pruned.
    """
    play_table = AppendOnlyTable.like(plays, f"{out_dir}/plays", PLAY_KEY)
    summaries = RevisedTable.like(
        summarize(play_table.read().limit(0)), f"{out_dir}/revisions", key
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        bounds = BatchBounds.of(batch)
        play_table.add(batch, bounds)
        play_table.compact(bounds)
        stored_seasons = (
            summaries.table.read().filter(bounds.has_game()).select(explode("seasons"))
        )
        seasons = {
            *bounds.seasons,
            *(season for (season,) in stored_seasons.distinct().collect()),
        }
        candidates = play_table.within(replace(bounds, seasons=sorted(seasons)))
        affected_plays = join_summary(
            candidates, batch.select(*key).distinct(), key, "left_semi"
        )
        # Materialize to avoid skew: the join partitions by game, putting a hot game in one task.
        summaries.revise(summarize(materialize(affected_plays, "touched-plays")))

    run_until_caught_up(plays, f"{out_dir}/checkpoint", process_batch)
    return summaries.current().drop("seasons")


def _aggregate_window_totals(plays: DataFrame) -> DataFrame:
    return plays.groupBy(*WINDOW_KEY).agg(
        count("*").alias("n_plays"),
        count_if(is_success()).alias("n_success"),
        F.sum("epa").alias("epa_sum"),
        collect_set("season").alias("seasons"),
    )


def _build_scoreboards(plays: DataFrame) -> DataFrame:
    """Aggregate plays into one scoreboard row per game.

    A lead change is counted when the leader differs from the previous leader, ignoring ties.
    """
    margin = col("total_home_score").cast("long") - col("total_away_score")
    leader = nullifzero(signum(margin))
    plays = plays.withColumns({"leader": leader, "has_leader": leader.isNotNull()})
    return (
        OrderedGroups.by_play_id(plays, ["game_id", "has_leader"])
        .looking_back(1, last_leader=lag_over_window("leader"))
        .rows.groupBy("game_id")
        .agg(
            count("*").alias("n_plays"),
            F.max("play_id").alias("last_play_id"),
            *(last_play_value(name).alias(name) for name in GAME_SITUATION),
            count_if(col("leader") != col("last_leader"))
            .cast("int")
            .alias("lead_changes"),
            zeroifnull(F.max(F.abs(margin))).try_cast("int").alias("largest_lead"),
            collect_set("season").alias("seasons"),
        )
    )
