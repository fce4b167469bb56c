"""Compute individual reports without publishing them. Each function is named after its chart.

Intended for notebooks and previews. For multiple charts, use `build_chart_records`, which shares
scans of the plays table between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chaincrew.functions.predicates import EARLY_DOWNS, LATE_DOWNS
from chaincrew.operators.sides import DEFENSE, OFFENSE
from chaincrew.plans.charts import catalog
from chaincrew.plans.charts.inputs import ChartInputs
from chaincrew.plans.charts.records import build_chart_records
from chaincrew.plans.charts.tables import team_epa, team_success


def preview(
    spark: SparkSession,
    data_dir: str,
    chart: catalog.Chart,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Return the records that publishing ``chart`` would write, optionally filtered by season."""
    return build_chart_records(
        ChartInputs.from_folder(spark, data_dir, seasons), [chart]
    ).drop("chart")


def off_epa(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return mean EPA per scrimmage play for each offense."""
    return team_epa(spark, data_dir, OFFENSE, seasons).drop("side")


def def_epa(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return mean EPA per scrimmage play allowed by each defense."""
    return team_epa(spark, data_dir, DEFENSE, seasons).drop("side")


def off_succ(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return successful and failed play counts and success rate for each offense."""
    return team_success(spark, data_dir, OFFENSE, seasons).drop("side")


def def_succ(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return successful and failed play counts and success rate against each defense."""
    return team_success(spark, data_dir, DEFENSE, seasons).drop("side")


def epa(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return offensive EPA per play vs. EPA per play allowed."""
    return preview(spark, data_dir, catalog.epa(), seasons)


def succ(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return offensive success rate vs. success rate allowed."""
    return preview(spark, data_dir, catalog.success(), seasons)


def off_dropback(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return offensive EPA and success rate on dropbacks."""
    return preview(spark, data_dir, catalog.play_type(OFFENSE, "dropback"), seasons)


def def_dropback(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return EPA and success rate allowed on dropbacks."""
    return preview(spark, data_dir, catalog.play_type(DEFENSE, "dropback"), seasons)


def off_rush(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return offensive EPA and success rate on rushes."""
    return preview(spark, data_dir, catalog.play_type(OFFENSE, "rush"), seasons)


def def_rush(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return EPA and success rate allowed on rushes."""
    return preview(spark, data_dir, catalog.play_type(DEFENSE, "rush"), seasons)


def off_dropback_rush(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return offensive EPA per dropback vs. EPA per rush."""
    return preview(spark, data_dir, catalog.dropback_and_rush(OFFENSE), seasons)


def def_dropback_rush(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return EPA allowed per dropback vs. EPA allowed per rush."""
    return preview(spark, data_dir, catalog.dropback_and_rush(DEFENSE), seasons)


def off_succ_epa(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return offensive EPA and success rate on all scrimmage plays."""
    return preview(spark, data_dir, catalog.success_and_epa(OFFENSE), seasons)


def def_succ_epa(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return EPA and success rate allowed on all scrimmage plays."""
    return preview(spark, data_dir, catalog.success_and_epa(DEFENSE), seasons)


def off_early_downs(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return offensive EPA and success rate on first and second down."""
    return preview(spark, data_dir, catalog.on_downs(OFFENSE, EARLY_DOWNS), seasons)


def def_early_downs(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return EPA and success rate allowed on first and second down."""
    return preview(spark, data_dir, catalog.on_downs(DEFENSE, EARLY_DOWNS), seasons)


def off_late_downs(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return offensive EPA and success rate on third and fourth down."""
    return preview(spark, data_dir, catalog.on_downs(OFFENSE, LATE_DOWNS), seasons)


def def_late_downs(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return EPA and success rate allowed on third and fourth down."""
    return preview(spark, data_dir, catalog.on_downs(DEFENSE, LATE_DOWNS), seasons)


def off_short(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return offensive EPA and series conversion rate in short yardage."""
    return preview(spark, data_dir, catalog.short_yardage(OFFENSE), seasons)


def def_short(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return EPA and series conversion rate allowed in short yardage."""
    return preview(spark, data_dir, catalog.short_yardage(DEFENSE), seasons)


def off_screen(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return offensive EPA, success rate and usage rate for screen passes."""
    return preview(spark, data_dir, catalog.play_design(OFFENSE, "screen"), seasons)


def def_screen(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return EPA and success rate allowed on screen passes, and how often they are faced."""
    return preview(spark, data_dir, catalog.play_design(DEFENSE, "screen"), seasons)


def off_trick(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return offensive EPA, success rate and usage rate for trick plays."""
    return preview(spark, data_dir, catalog.play_design(OFFENSE, "trick"), seasons)


def def_trick(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return EPA and success rate allowed on trick plays, and how often they are faced."""
    return preview(spark, data_dir, catalog.play_design(DEFENSE, "trick"), seasons)


def off_motion(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return offensive EPA, success rate and usage rate for pre-snap motion."""
    return preview(spark, data_dir, catalog.play_design(OFFENSE, "motion"), seasons)


def def_motion(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return EPA and success rate allowed against pre-snap motion, and how often it is faced."""
    return preview(spark, data_dir, catalog.play_design(DEFENSE, "motion"), seasons)


def off_no_huddle(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return offensive EPA, success rate and usage rate for no-huddle snaps."""
    return preview(spark, data_dir, catalog.play_design(OFFENSE, "no_huddle"), seasons)


def def_no_huddle(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return EPA and success rate allowed on no-huddle snaps, and how often they are faced."""
    return preview(spark, data_dir, catalog.play_design(DEFENSE, "no_huddle"), seasons)


def off_rpo(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return offensive EPA, success rate and usage rate for run-pass options."""
    return preview(spark, data_dir, catalog.play_design(OFFENSE, "rpo"), seasons)


def def_rpo(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return EPA and success rate allowed on run-pass options, and how often they are faced."""
    return preview(spark, data_dir, catalog.play_design(DEFENSE, "rpo"), seasons)


def qb_pa(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Return play-action EPA and success rate for qualified passers, with their dropback counts."""
    return preview(spark, data_dir, catalog.PasserChart(), seasons)
