"""Incrementally updated weekly team totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from chaincrew.functions.predicates import is_scrimmage
from chaincrew.functions.totals import epa_totals
from chaincrew.operators.dedupe import deduplicate_plays
from chaincrew.operators.sides import explode_by_side
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import PLAYS
from chaincrew.sources.stored import StoredTable
from chaincrew.sources.workspace import new_folder_path

WEEK_KEY = ["season", "week"]


def incremental_team_weeks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Build the weekly totals in ``runs`` batches of consecutive weeks and return the stored table.

    The totals are additive, so they can be rolled up by season without rescanning the plays.
    """
    out_dir = out_dir or new_folder_path(spark, "team-weeks")
    plays = read_table(spark, data_dir, PLAYS)
    weeks = _collect_weeks(plays)
    for run in range(runs):
        if batch_weeks := weeks[
            run * len(weeks) // runs : (run + 1) * len(weeks) // runs
        ]:
            _replace_weeks(
                plays.filter(_is_between(batch_weeks[0], batch_weeks[-1])),
                batch_weeks,
                out_dir,
            )
    return _get_team_weeks_table(aggregate_team_weeks(plays), out_dir).read()


def update_team_weeks(plays: DataFrame, out_dir: str) -> None:
    """Overwrite the totals for only the weeks in ``plays``, which must contain complete weeks."""
    _replace_weeks(plays, _collect_weeks(plays), out_dir)


def aggregate_team_weeks(plays: DataFrame) -> DataFrame:
    """Aggregate EPA over deduplicated scrimmage plays by season, week, side and team."""
    return (
        explode_by_side(deduplicate_plays(plays, is_scrimmage()))
        .groupBy(*WEEK_KEY, "side", "team")
        .agg(*epa_totals())
    )


def _replace_weeks(plays: DataFrame, weeks: Sequence[Row], out_dir: str) -> None:
    weekly_totals = aggregate_team_weeks(plays)
    parallelism = plays.sparkSession.sparkContext.defaultParallelism
    _get_team_weeks_table(weekly_totals, out_dir).replace_partitions(
        weekly_totals.repartition(parallelism, *WEEK_KEY), weeks
    )


def _collect_weeks(plays: DataFrame) -> list[Row]:
    return sorted(plays.select(*WEEK_KEY).distinct().collect())


def _is_between(start: Row, end: Row) -> Column:
    """Match an inclusive week range, comparing columns separately to allow predicate pushdown."""
    season, week = col("season"), col("week")
    return (
        season.between(start.season, end.season)
        & ((season > start.season) | (week >= start.week))
        & ((season < end.season) | (week <= end.week))
    )


def _get_team_weeks_table(weekly_totals: DataFrame, out_dir: str) -> StoredTable:
    return StoredTable.like(weekly_totals, f"{out_dir}/team_weeks", WEEK_KEY)
