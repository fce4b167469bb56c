"""Approximate player metrics from small, mergeable sketches. No play-level rows are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from chaincrew.functions.aggregates import sum_or_zero
from chaincrew.functions.predicates import (
    all_not_null,
    is_dropback_with_passer,
    is_finite,
)
from chaincrew.functions.text import player_ids
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import PARTICIPATION, PLAYS
from chaincrew.sources.stored import overwrite_table
from chaincrew.sources.workspace import new_folder_path

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# A percentile's rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 1000

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14


def approx_epa_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate EPA percentiles of each season's dropbacks, per passer and league-wide."""
    passer_column = "passer_player_id"
    estimates = percentile_approx(
        "epa", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, PLAYS)
        .filter(is_dropback_with_passer() & is_finite("epa"))
        .groupingSets([["season", passer_column], ["season"]], "season", passer_column)
        .agg(
            when(grouping(passer_column) == 1, "league")
            .otherwise("passer")
            .alias("scope"),
            count("*").alias("n_plays"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
        .select("season", "scope", passer_column, "n_plays", *PERCENTILES)
    )


def approx_distinct_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct offensive player counts per team-season, team, season and overall.

    One sketch is stored per team and season; rollups are unions of the stored sketches.
    """
    sketches = overwrite_table(
        read_table(spark, data_dir, PARTICIPATION)
        .filter(all_not_null("possession_team"))
        .select(
            "season",
            col("possession_team").alias("team"),
            posexplode(player_ids("offense_players")).alias("place", "player_id"),
        )
        .groupBy("season", "team")
        .agg(
            count_if(col("place") == 0).alias("n_rows"),
            hll_sketch_agg("player_id", SKETCH_BITS).alias("players"),
        ),
        f"{out_dir or new_folder_path(spark, 'sketches')}/player_sketches",
    )
    estimates = [
        sum_or_zero("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("players")).alias("n_players"),
    ]
    scope = (
        when(grouping("team") == 1, "season")
        .when(grouping("season") == 1, "team")
        .otherwise("team_season")
    )
    grouped = sketches.groupingSets(
        [["season", "team"], ["team"], ["season"]], "season", "team"
    )
    return (
        grouped.agg(scope.alias("scope"), *estimates)
        .unionByName(sketches.agg(lit("all").alias("scope"), *estimates), True)
        .select("scope", "season", "team", "n_rows", "n_players")
    )
