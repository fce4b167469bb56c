"""Season-level team efficiency: rankings, weekly trends and opponent context."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    covar_pop,
    desc,
    grouping,
    lead,
    rank,
    stddev_pop,
    when,
)

from chaincrew.functions import predicates
from chaincrew.functions.aggregates import (
    safe_divide,
    rate_where,
    success_rate,
    sum_excluding_current_row,
)
from chaincrew.functions.totals import TotalsAggregator, epa_totals
from chaincrew.operators.dedupe import deduplicate_play_columns
from chaincrew.operators.joins import join_team_attributes
from chaincrew.operators.sides import DEFENSE, OFFENSE, explode_by_side, is_side
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import PLAYS, TEAMS

CUBE_DIMENSIONS = ["team", "down", "kind", "distance"]
FORM_WEEKS = 4
MIN_PAIRS_FOR_CORRELATION = 3


def efficiency_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EPA and success rate for every combination of team, down, play kind and distance.

    Plays are pre-aggregated at the finest grain, so only totals expand into the 16 grouping sets.
    """
    totals_df = (
        _read_plays_by_side(spark, data_dir, "pass", "down", "ydstogo")
        .withColumns(
            {"kind": predicates.play_kind(), "distance": predicates.distance_band()}
        )
        .groupBy("season", "side", *CUBE_DIMENSIONS)
        .agg(*epa_totals())
    )
    grouping_sets = [
        ["season", "side", *subset]
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for subset in combinations(CUBE_DIMENSIONS, size)
    ]
    grouped_by = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in CUBE_DIMENSIONS)
    )
    return (
        totals_df.groupingSets(grouping_sets, "season", "side", *CUBE_DIMENSIONS)
        .agg(
            when(grouped_by == "", "none").otherwise(grouped_by).alias("grouped_by"),
            TotalsAggregator().n_plays.alias("n_plays"),
            TotalsAggregator().mean_epa.alias("epa"),
            TotalsAggregator().success_rate.alias("success_rate"),
        )
        .select(
            "season",
            "side",
            "grouped_by",
            *CUBE_DIMENSIONS,
            "n_plays",
            "epa",
            "success_rate",
        )
    )


def weekly_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly, rolling four-week and season-to-date EPA for each offense and defense."""
    week_window = Window.partitionBy("season", "side", "team").orderBy(
        col("week").cast("long")
    )
    rolling_window = week_window.rangeBetween(1 - FORM_WEEKS, Window.currentRow)
    cumulative_window = week_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    per_play_metrics = {
        "epa_last4": ("epa_sum", rolling_window),
        "epa_to_date": ("epa_sum", cumulative_window),
        "success_to_date": ("n_success", cumulative_window),
    }
    return (
        _read_plays_by_side(spark, data_dir, "week")
        .groupBy("season", "side", "team", "week")
        .agg(*epa_totals())
        .select(
            "season",
            "side",
            "team",
            "week",
            "n_plays",
            safe_divide("epa_sum", "n_plays").alias("epa"),
            *(
                safe_divide(
                    F.sum(total_col).over(window), F.sum("n_plays").over(window)
                ).alias(name)
                for name, (total_col, window) in per_play_metrics.items()
            ),
        )
    )


def team_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by offensive, defensive and net EPA league-wide, and by net EPA per division."""
    team_epa_df = (
        _read_plays_by_side(spark, data_dir)
        .groupBy("season", "team")
        .agg(
            _mean_epa(is_side(OFFENSE)).alias("off_epa"),
            _mean_epa(is_side(DEFENSE)).alias("def_epa"),
        )
        .filter(predicates.all_not_null("off_epa", "def_epa"))
        .withColumn("net_epa", col("off_epa") - col("def_epa"))
    )
    league_window = Window.partitionBy("season")
    division_rank = rank().over(
        Window.partitionBy("season", "division").orderBy(desc("net_epa"))
    )
    teams_df = read_table(spark, data_dir, TEAMS)
    return join_team_attributes(
        team_epa_df, teams_df, "left", division="team_division"
    ).select(
        "season",
        "team",
        "division",
        "off_epa",
        "def_epa",
        "net_epa",
        rank().over(league_window.orderBy(desc("off_epa"))).alias("off_rank"),
        rank().over(league_window.orderBy("def_epa")).alias("def_rank"),
        rank().over(league_window.orderBy(desc("net_epa"))).alias("net_rank"),
        when(col("division").isNotNull(), division_rank).alias("division_rank"),
    )


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's EPA with its opponents' EPA against all other teams."""
    matchups_df = (
        _read_plays_by_side(spark, data_dir)
        .filter(col("posteam") != col("defteam"))
        .groupBy("season", "side", "team", "opponent")
        .agg(*epa_totals())
    )
    opponent_window = Window.partitionBy("season", "side", "opponent").orderBy("team")
    benchmark = safe_divide(
        sum_excluding_current_row("epa_sum", opponent_window),
        sum_excluding_current_row("n_plays", opponent_window),
    )
    n_benchmarked_plays = TotalsAggregator(col("benchmark").isNotNull()).n_plays
    return (
        matchups_df.withColumn("benchmark", benchmark)
        .groupBy("season", "side", "team")
        .agg(
            TotalsAggregator().n_plays.alias("n_plays"),
            count("*").alias("n_opponents"),
            TotalsAggregator().mean_epa.alias("epa"),
            safe_divide(
                F.sum(col("benchmark") * col("n_plays")), n_benchmarked_plays
            ).alias("opponent_epa"),
        )
    )


def metric_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each team metric between consecutive seasons."""
    metrics = {
        "epa": avg("epa"),
        "dropback_epa": _mean_epa(predicates.is_dropback()),
        "rush_epa": _mean_epa(predicates.is_rush()),
        "success_rate": success_rate(),
        "pass_rate": rate_where(predicates.is_dropback()),
    }
    season_window = Window.partitionBy("side", "team", "metric").orderBy("season")
    has_next_season = lead("season").over(season_window) - 1 == col("season")
    season_pairs_df = (
        _read_plays_by_side(spark, data_dir, "pass", "rush")
        .groupBy("season", "side", "team")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .unpivot(["season", "side", "team"], list(metrics), "metric", "earlier")
        .withColumn("later", when(has_next_season, lead("earlier").over(season_window)))
        .filter(predicates.all_not_null("earlier", "later"))
    )
    is_correlation_defined = (
        (count("*") >= MIN_PAIRS_FOR_CORRELATION)
        & (F.min("earlier") < F.max("earlier"))
        & (F.min("later") < F.max("later"))
    )
    stddev_product = stddev_pop("earlier") * stddev_pop("later")
    return season_pairs_df.groupBy("side", "metric").agg(
        count("*").alias("n_pairs"),
        when(
            is_correlation_defined,
            safe_divide(covar_pop("earlier", "later"), stddev_product),
        ).alias("correlation"),
    )


def _read_plays_by_side(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated scrimmage plays with EPA and ``columns``, one row per play and side."""
    plays_df = read_table(spark, data_dir, PLAYS)
    value_cols = ("posteam", "defteam", "epa", *columns)
    return explode_by_side(
        deduplicate_play_columns(
            plays_df, predicates.is_scrimmage_with_epa(), *value_cols
        )
    )


def _mean_epa(condition: Column) -> Column:
    return avg(when(condition, col("epa")))
