"""Plays rolled up into series, drives and games.

First and last plays are selected by aggregation rather than sorting, so groups of any size are
partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from chaincrew.functions import predicates
from chaincrew.functions.aggregates import (
    first_play_value,
    last_play_value,
    safe_divide,
    rate_where,
    success_rate,
    sum_or_zero,
)
from chaincrew.functions.predicates import all_not_null, null_as_false, is_flag_set
from chaincrew.operators.dedupe import deduplicate_plays_by_game
from chaincrew.operators.sides import explode_by_side
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import GAMES, PLAYS

GAIN_COLUMNS = ["game_id", "play_id", "posteam", "yards_gained", "epa"]
RED_ZONE_YARDS = 20

# Expected win rate is for**e / (for**e + against**e). This is the exponent e used for football.
PYTHAGOREAN_EXPONENT = 2.37


def team_games(games: DataFrame) -> DataFrame:
    """Explode each game into two rows, one for the home team and one for the away team."""

    def build_team_struct(team_prefix: str, opponent_prefix: str) -> Column:
        return struct(
            lit(team_prefix == "home").alias("is_home"),
            col(f"{team_prefix}_team").alias("team"),
            col(f"{opponent_prefix}_team").alias("opponent"),
            col(f"{team_prefix}_score").alias("points"),
            col(f"{opponent_prefix}_score").alias("points_allowed"),
        )

    team_structs = array(
        build_team_struct("home", "away"), build_team_struct("away", "home")
    )
    return games.select("game_id", "season", "week", inline(team_structs))


def game_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team and scheduled game with result, volume, turnovers and efficiency."""
    count_exprs = {
        "n_plays": count("*"),
        "yards": F.sum("yards_gained"),
        "sacks": count_if(is_flag_set("sack")),
        "turnovers": count_if(predicates.is_turnover()),
    }
    plays_df = read_table(spark, data_dir, PLAYS).filter(predicates.is_scrimmage())
    offense_stats_df = (
        deduplicate_plays_by_game(
            plays_df.select(*GAIN_COLUMNS, "sack", "interception", "fumble_lost")
        )
        .groupBy("game_id", col("posteam").alias("team"))
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            avg("epa").alias("epa"),
            success_rate().alias("success_rate"),
        )
    )
    points = col("points")
    points_allowed = col("points_allowed")
    outcome = (
        when(points > points_allowed, "win")
        .when(points < points_allowed, "loss")
        .when(points == points_allowed, "tie")
    )
    return (
        team_games(read_table(spark, data_dir, GAMES))
        .join(offense_stats_df, ["game_id", "team"], "left")
        .select(
            "game_id",
            "is_home",
            "season",
            "week",
            "team",
            "opponent",
            "points",
            outcome.alias("outcome"),
            *(zeroifnull(name).alias(name) for name in count_exprs),
            "epa",
            "success_rate",
        )
    )


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's regular-season record and Pythagorean expected wins.

    ``luck`` is actual wins (ties count as half) minus expected wins. It tends to regress to zero.
    """
    points = col("points")
    points_allowed = col("points_allowed")
    scored_term, allowed_term = (
        F.pow(F.sum(column), PYTHAGOREAN_EXPONENT)
        for column in (points, points_allowed)
    )
    regular_season_df = read_table(spark, data_dir, GAMES).filter(
        ~null_as_false(col("game_type") == "POST")
    )
    return (
        team_games(regular_season_df)
        .filter(
            all_not_null("points", "points_allowed") & (col("team") != col("opponent"))
        )
        .groupBy("season", "team")
        .agg(
            count_if(points > points_allowed).alias("wins"),
            count_if(points < points_allowed).alias("losses"),
            count_if(points == points_allowed).alias("ties"),
            F.sum(points).alias("points_for"),
            F.sum(points_allowed).alias("points_against"),
            (count("*") * safe_divide(scored_term, scored_term + allowed_term)).alias(
                "expected_wins"
            ),
        )
        .withColumn("luck", col("wins") + col("ties") / 2 - col("expected_wins"))
    )


def drive_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each drive's start, length, duration and outcome, excluding kickoffs and tries."""
    outcome = (
        when(is_flag_set("touchdown"), "touchdown")
        .when(predicates.is_turnover(), "turnover")
        .when(predicates.is_made_field_goal(), "field_goal")
        .when(all_not_null("field_goal_result"), "missed_field_goal")
        .when(col("play_type") == "punt", "punt")
        .when(col("down") == 4, "downs")
        .otherwise("other")
    )
    clock_col = "game_seconds_remaining"
    snaps_df = (
        read_table(spark, data_dir, PLAYS)
        .filter(all_not_null("drive", "posteam", "down"))
        .select(
            *GAIN_COLUMNS, "drive", "yardline_100", clock_col, outcome.alias("ending")
        )
    )
    return (
        deduplicate_plays_by_game(snaps_df)
        .groupBy("game_id", "drive", col("posteam").alias("team"))
        .agg(
            first_play_value("yardline_100").alias("start_yardline"),
            try_subtract(first_play_value(clock_col), last_play_value(clock_col)).alias(
                "seconds"
            ),
            count("*").alias("n_plays"),
            sum_or_zero("yards_gained").alias("yards"),
            sum_or_zero("epa").alias("epa_sum"),
            last_play_value("ending").alias("outcome"),
        )
    )


def series_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute series conversion rates by whether the first play was a dropback or a rush."""
    first_play_kind = when(
        first_play_value(predicates.is_dropback()), "dropback"
    ).otherwise("rush")
    return (
        explode_by_side(
            read_table(spark, data_dir, PLAYS).filter(predicates.is_scrimmage())
        )
        .groupBy("season", "side", "team", "game_id", "series")
        .agg(
            first_play_kind.alias("opener"),
            first_play_value("series_success").alias("converted"),
        )
        .groupBy("season", "side", "team", "opener")
        .agg(count("*").alias("n_series"), avg("converted").alias("conversion_rate"))
    )


def red_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often drives with a red zone snap end in a touchdown or a field goal."""
    in_red_zone = col("down").isNotNull() & col("yardline_100").between(
        1, RED_ZONE_YARDS
    )
    event_flags = {
        "is_trip": null_as_false(in_red_zone),
        "has_touchdown": null_as_false(is_flag_set("touchdown")),
        "has_field_goal": null_as_false(predicates.is_made_field_goal()),
    }
    has_drive_event = col("drive").isNotNull() & greatest(*event_flags.values())
    has_touchdown = col("has_touchdown")
    return (
        explode_by_side(read_table(spark, data_dir, PLAYS).filter(has_drive_event))
        .groupBy("season", "side", "team", "game_id", "drive")
        .agg(*(bool_or(flag).alias(name) for name, flag in event_flags.items()))
        .filter("is_trip")
        .groupBy("season", "side", "team")
        .agg(
            count("*").alias("n_trips"),
            count_if(has_touchdown).alias("n_touchdowns"),
            count_if(col("has_field_goal") & ~has_touchdown).alias("n_field_goals"),
            rate_where(has_touchdown).alias("touchdown_rate"),
        )
    )
