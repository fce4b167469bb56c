"""Play-level tables that are built once and shared by ad hoc analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaincrew.functions import predicates
from chaincrew.operators.joins import (
    PLAY_AND_WEEK_KEY,
    join_charting,
    join_participation,
)
from chaincrew.operators.sides import explode_by_side
from chaincrew.sources.inputs import CATALOG_PREFIX, read_table
from chaincrew.sources.schemas import (
    CHARTING,
    PARTICIPATION,
    PLAY_KEY,
    PLAYS,
    TAG_COLUMNS,
)
from chaincrew.sources.stored import overwrite_table
from chaincrew.sources.workspace import new_folder_path

PLAY_SUMMARY_COLUMNS = ["posteam", "defteam", "pass", "rush", "epa"]
FORMATION_COLUMNS = [
    "offense_formation",
    "offense_personnel",
    "defense_personnel",
    "defenders_in_box",
    "number_of_pass_rushers",
]


def plays_with_participation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join all plays to participation, write all columns and return the main ones."""
    # Catalog participation tables are already bucketed by play and need no shuffle.
    by_game = not str(data_dir).startswith(CATALOG_PREFIX)
    joined = join_participation(
        read_table(spark, data_dir, PLAYS),
        read_table(spark, data_dir, PARTICIPATION),
        by_game,
    )
    return _write_output_table(joined, out_dir, "plays_with_participation").select(
        *PLAY_KEY, "old_game_id", *PLAY_SUMMARY_COLUMNS, "matched", *FORMATION_COLUMNS
    )


def plays_with_charting(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join plays to their design tags, write all columns and return the main ones.

    The full outer join keeps both uncharted plays and unmatched charting rows.
    """
    joined = join_charting(
        read_table(spark, data_dir, PLAYS), read_table(spark, data_dir, CHARTING)
    )
    return _write_output_table(joined, out_dir, "plays_with_charting").select(
        *PLAY_KEY,
        "found_in",
        "week",
        *PLAY_SUMMARY_COLUMNS,
        "charting_id",
        "charting_week",
        *TAG_COLUMNS.values(),
    )


def plays_with_play_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterback chart's source rows: plays joined to their play-action tags.

    The join key includes the week, so a charting row with an incorrect week and its play appear as
    separate, unmatched rows.
    """
    passing_columns = [
        "posteam",
        "passer_player_id",
        "passer_player_name",
        "pass",
        "epa",
    ]
    plays = read_table(spark, data_dir, PLAYS).select(
        *PLAY_AND_WEEK_KEY, *passing_columns
    )
    tags = read_table(spark, data_dir, CHARTING).select(
        *PLAY_AND_WEEK_KEY, "is_play_action"
    )
    return join_charting(plays, tags, PLAY_AND_WEEK_KEY)


def play_side_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per play and side, with the shared report predicates as boolean columns."""
    flags = {
        "is_dropback": predicates.is_dropback(),
        "is_rush": predicates.is_rush(),
        "is_scrimmage": predicates.is_scrimmage(),
        "is_early_down": predicates.is_on_down(predicates.EARLY_DOWNS),
        "is_late_down": predicates.is_on_down(predicates.LATE_DOWNS),
        "is_short": predicates.is_short_yardage(),
    }
    facts = explode_by_side(read_table(spark, data_dir, PLAYS)).select(
        "season",
        "week",
        "game_id",
        "play_id",
        "side",
        "team",
        "opponent",
        "epa",
        *(
            predicates.null_as_false(condition).alias(name)
            for name, condition in flags.items()
        ),
        predicates.is_success().alias("is_success"),
    )
    return _write_output_table(facts, out_dir, "play_side_facts")


def _write_output_table(rows: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    return overwrite_table(
        rows, f"{out_dir or new_folder_path(rows.sparkSession, 'tables')}/{name}"
    )
