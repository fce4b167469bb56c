"""Build records for any set of charts, scanning the plays once per summary."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    desc_nulls_last,
    inline,
    inline_outer,
    lit,
    row_number,
    struct,
    when,
)

from chaincrew.functions.predicates import is_dropback
from chaincrew.functions.totals import TotalsAggregator
from chaincrew.operators.joins import looks_with, join_team_attributes
from chaincrew.operators.ordered import OrderedGroups
from chaincrew.plans.charts.catalog import (
    BUBBLE,
    SCATTER,
    Chart,
    PasserChart,
    TeamChart,
)
from chaincrew.plans.charts.inputs import ChartInputs
from chaincrew.plans.charts.summaries import PASSER_KEY, aggregate_passer_totals
from chaincrew.sources.workspace import materialize

AXES = {SCATTER: ["x", "y"], BUBBLE: ["x", "y", "r"]}

# Branding columns for each chart shape, as {output column: teams table column}.
TEAM_BRANDING = {
    SCATTER: {"logo": "team_logo_espn", "color": "team_color"},
    BUBBLE: {"primary_color": "team_color", "secondary_color": "team_color2"},
}

# These must also be non-null for a team to be charted, even if the chart does not display them.
REQUIRED_TEAM_COLUMNS = ["team_name", "team_logo_espn"]


def build_chart_records(inputs: ChartInputs, charts: Sequence[Chart]) -> DataFrame:
    """Return one row per season, chart and point, with ``position`` giving the publication order.

    Columns vary by chart shape and are null where they do not apply.
    """
    team_charts = defaultdict(list)
    record_dfs = []
    for chart in charts:
        if isinstance(chart, PasserChart):
            record_dfs.append(_build_passer_records(inputs, chart))
        else:
            team_charts[chart.summary, chart.shape].append(chart)
    record_dfs += [
        _build_team_records(inputs, chart_group) for chart_group in team_charts.values()
    ]
    return union_records(record_dfs)


def union_records(record_dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), record_dfs)


def _build_team_records(inputs: ChartInputs, charts: Sequence[TeamChart]) -> DataFrame:
    """Build charts sharing a summary and shape in one aggregation, dropping incomplete teams."""
    summary = charts[0].summary
    shape = charts[0].shape
    axes, branding = AXES[shape], TEAM_BRANDING[shape]
    splits = sorted({column for chart in charts for column in chart.splits})
    points = [
        struct(
            lit(chart.name).alias("chart"),
            *(getattr(chart, axis).alias(axis) for axis in axes),
        )
        for chart in charts
    ]
    metrics = (
        summary(inputs, splits)
        .groupBy("season", "team")
        .agg(array(*points).alias("points"))
        .select("season", "team", inline("points"))
        .dropna(subset=axes)
    )
    complete_teams = inputs.teams.dropna(
        subset=[*REQUIRED_TEAM_COLUMNS, *branding.values()]
    )
    # After the inner join, each window partition has at most one row per team in the teams table.
    position = row_number().over(Window.partitionBy("season", "chart").orderBy("team"))
    return join_team_attributes(metrics, complete_teams, "inner", **branding).select(
        "season", "chart", "team", position.alias("position"), *axes, *branding
    )


def _build_passer_records(inputs: ChartInputs, chart: PasserChart) -> DataFrame:
    """Build passer records, with x per passer and team, and y and r per season across teams.

    Rows with nulls are kept: a passer with no play-action plays has null team, x and colors.
    """
    play_action = TotalsAggregator(times=looks_with("play_action"))
    per_team = (
        aggregate_passer_totals(inputs)
        .groupBy(*PASSER_KEY, "team")
        .agg(
            TotalsAggregator(is_dropback(), times="n_looks").n_plays.alias("dropbacks"),
            play_action.n_plays.alias("n_plays"),
            play_action.n_success.alias("n_success"),
            play_action.n_failure.alias("n_failure"),
            play_action.mean_epa.alias("x"),
        )
    )
    has_team_play_action = col("team").isNotNull() & (col("n_plays") > 0)
    bubbles = (
        per_team.groupBy(*PASSER_KEY)
        .agg(
            collect_list(when(has_team_play_action, struct("team", "x"))).alias(
                "teams"
            ),
            TotalsAggregator().chart_success_rate.alias("y"),
            F.sum("dropbacks").cast("double").alias("r"),
        )
        .filter(col("r") > chart.more_dropbacks_than)
        .select(*PASSER_KEY, inline_outer("teams"), "y", "r")
    )
    branding = TEAM_BRANDING[BUBBLE]
    sort_order = [
        desc_nulls_last("x"),
        "passer_player_id",
        asc_nulls_last("team"),
        "name",
    ]
    bubbles = materialize(bubbles, "passers")
    ranked = (
        OrderedGroups.by_range(bubbles, ["season"], sort_order).ranked("position").rows
    )
    return join_team_attributes(ranked, inputs.teams, "left", **branding).select(
        "season",
        lit(chart.name).alias("chart"),
        "passer_player_id",
        "name",
        "team",
        col("position").cast("int"),
        *AXES[BUBBLE],
        *branding,
    )
