"""Team metrics underlying the charts, and drill-down reports that explain them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    inline,
    lit,
    nullifzero,
    struct,
    when,
)

from chaincrew.functions import predicates
from chaincrew.functions.aggregates import first_play_value
from chaincrew.functions.totals import TotalsAggregator
from chaincrew.operators.dedupe import deduplicate_plays_by_game
from chaincrew.operators.joins import looks_with, join_team_attributes
from chaincrew.operators.sides import DEFENSE, OFFENSE, value_for_side, is_side
from chaincrew.plans.charts.catalog import (
    BUBBLE,
    DESIGN_TAGS,
    PLAY_FLAGS,
    SIDE_PREFIXES,
)
from chaincrew.plans.charts.inputs import ChartInputs
from chaincrew.plans.charts.records import REQUIRED_TEAM_COLUMNS, TEAM_BRANDING
from chaincrew.plans.charts.summaries import design_totals, play_totals
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import PLAY_KEY, PLAYS


def team_epa(
    spark: SparkSession,
    data_dir: str,
    side: str | None = None,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Return each team's mean EPA per scrimmage play on offense, defense or both."""
    return epa_by_team(ChartInputs.from_folder(spark, data_dir, seasons), side)


def team_success(
    spark: SparkSession,
    data_dir: str,
    side: str | None = None,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Return successful and failed play counts and the success rate for each offense and defense.

    As in the charts, a zero count is returned as null and makes the success rate null.
    """
    return success_by_team(ChartInputs.from_folder(spark, data_dir, seasons), side)


def epa_by_team(inputs: ChartInputs, side: str | None = None) -> DataFrame:
    """Compute `team_epa` from caller-supplied plays and participation DataFrames."""
    return (
        _filter_by_side(play_totals(inputs), side)
        .groupBy("season", "side", "team")
        .agg(TotalsAggregator().mean_epa.alias("epa"))
    )


def success_by_team(inputs: ChartInputs, side: str | None = None) -> DataFrame:
    """Compute `team_success` from caller-supplied plays and participation DataFrames."""
    return (
        _filter_by_side(play_totals(inputs), side)
        .groupBy("season", "side", "team")
        .agg(
            nullifzero(TotalsAggregator().n_success).alias("positive_plays"),
            nullifzero(TotalsAggregator().n_failure).alias("negative_plays"),
            TotalsAggregator().chart_success_rate.alias("success_rate"),
        )
        .dropna(how="all", subset=["positive_plays", "negative_plays"])
    )


def pooled_seasons_report(
    spark: SparkSession,
    data_dir: str,
    seasons: Sequence[int] = (2019, 2022, 2023),
    downs: Sequence[int] = (2, 3, 4),
) -> DataFrame:
    """Return team efficiency on the given downs, aggregated across the given seasons."""
    inputs = ChartInputs.from_folder(spark, data_dir, seasons)
    filtered_inputs = inputs.with_plays(
        inputs.plays.filter(predicates.is_on_down(downs))
    )
    return (
        play_totals(filtered_inputs)
        .groupBy("side", "team")
        .agg(
            count_distinct("season").alias("n_seasons"),
            TotalsAggregator().n_plays.alias("n_plays"),
            TotalsAggregator().mean_epa.alias("epa"),
            TotalsAggregator().chart_success_rate.alias("success_rate"),
        )
    )


def short_yardage_series(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return each series with a short-yardage play, with attributes from the first such play."""
    is_eligible = (
        predicates.is_scrimmage()
        & predicates.is_short_yardage()
        & col("posteam").isNotNull()
    )
    first_play_columns = ("defteam", "down", "ydstogo", "series_success")
    plays = read_table(spark, data_dir, PLAYS, seasons).filter(is_eligible)
    plays = plays.select(*PLAY_KEY, "posteam", "series", "epa", *first_play_columns)
    return (
        deduplicate_plays_by_game(plays)
        .groupBy("season", "game_id", col("posteam").alias("team"), "series")
        .agg(
            F.min("play_id").alias("first_play_id"),
            *(first_play_value(name).alias(name) for name in first_play_columns),
            count("*").alias("n_plays"),
            avg("epa").alias("epa"),
        )
    )


def chart_exclusions(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return teams that played but are excluded from a play-design chart, with the reason."""
    inputs = ChartInputs.from_folder(spark, data_dir, seasons)
    is_complete = predicates.all_not_null(
        *REQUIRED_TEAM_COLUMNS, *TEAM_BRANDING[BUBBLE].values()
    )
    teams = inputs.teams.withColumn("is_complete", is_complete)
    tag_reasons = [
        struct(lit(tag).alias("tag"), _missing_data_reason(tag).alias("gap"))
        for tag in DESIGN_TAGS
    ]
    candidates = (
        design_totals(inputs, [*PLAY_FLAGS, *map(looks_with, DESIGN_TAGS)])
        .groupBy("season", "side", "team")
        .agg(array(*tag_reasons).alias("gaps"))
        .select("season", "side", "team", inline("gaps"))
    )
    prefix = value_for_side(lit(SIDE_PREFIXES[OFFENSE]), lit(SIDE_PREFIXES[DEFENSE]))
    reason = (
        when(col("is_complete").isNull(), "unknown_team")
        .when(~col("is_complete"), "incomplete_team")
        .otherwise(col("gap"))
    )
    return (
        join_team_attributes(candidates, teams, "left", is_complete="is_complete")
        .withColumns({"chart": concat_ws("_", prefix, "tag"), "reason": reason})
        .dropna(subset="reason")
        .select("season", "chart", "team", "reason")
    )


def _missing_data_reason(tag: str) -> Column:
    """Return the first reason a team lacks data for the tag's chart, or null if none applies."""
    tagged_totals = TotalsAggregator(times=looks_with(tag))
    return (
        when(tagged_totals.n_with_epa == 0, "no_tagged_epa")
        .when(tagged_totals.n_success == 0, "no_success")
        .when(tagged_totals.n_failure == 0, "no_failure")
        .when(TotalsAggregator(predicates.is_scrimmage()).n_plays == 0, "no_scrimmage")
    )


def _filter_by_side(rows: DataFrame, side: str | None) -> DataFrame:
    return rows if side is None else rows.filter(is_side(side))
