"""Reports based on in-game win probability.

The reports are retrospective, so their win probability model is trained on all seasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from chaincrew.functions.aggregates import sum_or_zero
from chaincrew.functions.predicates import has_epa
from chaincrew.functions.totals import TotalsAggregator, epa_totals
from chaincrew.operators.dedupe import deduplicate_plays
from chaincrew.operators.ordered import OrderedGroups, lag_over_window
from chaincrew.operators.sides import explode_by_side
from chaincrew.plans.models.predictions import (
    WIN_MODEL,
    has_valid_situation,
    with_result,
    with_venue,
)
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import GAMES, PLAYS
from chaincrew.sources.workspace import materialize, new_folder_path


def competitive_team_epa(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    least_chance: float = 0.1,
) -> DataFrame:
    """Compare team efficiency on competitive plays with efficiency on all plays.

    A play is competitive if both teams have a win probability of at least ``least_chance``. In
    garbage time, defenses concede yards to run down the clock, inflating trailing offenses' EPA.
    """
    is_competitive = col("p_win").between(least_chance, 1 - least_chance)
    overall_totals = TotalsAggregator()
    competitive_totals = TotalsAggregator(col("is_open"))
    return (
        explode_by_side(
            _with_win_probability(spark, data_dir, out_dir).filter(has_epa())
        )
        .groupBy("season", "side", "team", is_competitive.alias("is_open"))
        .agg(*epa_totals())
        .groupBy("season", "side", "team")
        .agg(
            overall_totals.n_plays.alias("n_plays"),
            overall_totals.mean_epa.alias("epa"),
            competitive_totals.n_plays.alias("n_competitive"),
            competitive_totals.mean_epa.alias("competitive_epa"),
            competitive_totals.success_rate.alias("competitive_success_rate"),
        )
    )


def game_excitement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize each game's win probability swings and each team's minimum win probability."""
    p_home = when(col("is_home"), col("p_win")).otherwise(1 - col("p_win"))
    snaps = _with_win_probability(spark, data_dir, out_dir).dropna(subset="is_home")
    # Materialize to avoid skew: the games join partitions by game, putting a hot key in one task.
    probabilities = materialize(
        snaps.select("game_id", "play_id", p_home.alias("p_home")), "chances"
    )
    wp_swing = F.abs(col("p_home") - col("p_before"))
    return (
        OrderedGroups.by_play_id(probabilities, ["game_id"])
        .looking_back(1, p_before=lag_over_window("p_home"))
        .rows.groupBy("game_id")
        .agg(
            count("*").alias("n_snaps"),
            sum_or_zero(wp_swing).alias("excitement"),
            F.max(wp_swing).alias("largest_swing"),
            F.min("p_home").alias("home_lowest_chance"),
            (1 - F.max("p_home")).alias("away_lowest_chance"),
        )
    )


def _with_win_probability(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Return snaps with a valid game situation, adding the offense's win probability ``p_win``."""
    situations = deduplicate_plays(
        read_table(spark, data_dir, PLAYS), has_valid_situation()
    )
    games = read_table(spark, data_dir, GAMES)
    models_dir = f"{out_dir or new_folder_path(spark, 'models')}/all_seasons"
    p_win = WIN_MODEL.train(with_result(situations, games), col("label"), models_dir)
    return with_venue(situations, games).withColumn("p_win", p_win)
