"""Aggregate plays into the EPA totals used by the charts.

All 27 charts need four scans in total: scrimmage plays, short-yardage series, tagged plays and
passers. Plays are aggregated per offense/defense matchup, so one scan covers both sides.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaincrew.functions.aggregates import first_play_value
from chaincrew.functions.predicates import all_not_null, is_scrimmage, is_short_yardage
from chaincrew.functions.totals import TOTAL_COLUMNS, epa_totals
from chaincrew.operators.joins import (
    PLAY_AND_WEEK_KEY,
    looks_with,
    aggregate_with_participation,
    join_charting_counts,
)
from chaincrew.operators.sides import explode_by_side
from chaincrew.plans.charts.inputs import ChartInputs
from chaincrew.sources.schemas import TAG_COLUMNS

MATCHUP_KEY = ["season", "posteam", "defteam"]
PASSER_KEY = ["season", "passer_player_id", "name"]


def play_totals(inputs: ChartInputs, splits: Sequence[str] = ()) -> DataFrame:
    """Aggregate scrimmage plays by season, side, team and the ``splits`` columns."""
    plays = inputs.plays.filter(is_scrimmage())
    return explode_by_side(
        aggregate_with_participation(
            plays, inputs.participation, [*MATCHUP_KEY, *splits]
        )
    )


def design_totals(inputs: ChartInputs, splits: Sequence[str]) -> DataFrame:
    """Aggregate all plays, as kicks can be tagged too. ``splits`` may include charting counts."""
    plays = inputs.plays.filter(all_not_null("posteam") | all_not_null("defteam"))
    tags = [tag for tag in TAG_COLUMNS if looks_with(tag) in splits]
    plays_with_counts = join_charting_counts(
        plays, inputs.looks, tags, inputs.hot_plays()
    )
    return explode_by_side(
        plays_with_counts.groupBy(*MATCHUP_KEY, *splits).agg(*epa_totals())
    )


@dataclass(frozen=True)
class ShortSeriesTotals:
    """Aggregate scrimmage plays with at most ``max_yards`` to go by series.

    ``series_success`` comes from the first qualifying play. Plays with a null series number are
    grouped into one series per game and team.
    """

    max_yards: int

    def __call__(self, inputs: ChartInputs, splits: Sequence[str] = ()) -> DataFrame:
        plays = inputs.plays.filter(is_scrimmage() & is_short_yardage(self.max_yards))
        series_key = ["game_id", "series", *splits]
        first_play_id = F.min("play_id").alias("play_id")
        series_success = first_play_value("series_success").alias("series_success")
        matchup_totals = aggregate_with_participation(
            plays,
            inputs.participation,
            [*MATCHUP_KEY, *series_key],
            first_play_id,
            series_success,
        )
        sum_exprs = (F.sum(column).alias(column) for column in TOTAL_COLUMNS)
        return (
            explode_by_side(matchup_totals)
            .groupBy("season", "side", "team", *series_key)
            .agg(*sum_exprs, series_success)
        )


def aggregate_passer_totals(inputs: ChartInputs) -> DataFrame:
    """Aggregate by season, passer, team (including null), dropback flag and charting counts.

    A passer is identified by both ID and name. The join key includes the week, so a charting row
    with an incorrect week matches no play.
    """
    plays = inputs.plays.withColumnsRenamed(
        {"passer_player_name": "name", "posteam": "team"}
    )
    passer_plays = plays.filter(all_not_null(*PASSER_KEY))
    hot_plays = inputs.hot_plays()
    return (
        join_charting_counts(
            passer_plays, inputs.looks, ["play_action"], hot_plays, PLAY_AND_WEEK_KEY
        )
        .groupBy(*PASSER_KEY, "team", "pass", "n_looks", looks_with("play_action"))
        .agg(*epa_totals())
    )
