"""Validate plays and split them into clean and quarantine tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, equal_null, greatest, when

from chaincrew.concurrency import run_concurrently
from chaincrew.functions import predicates
from chaincrew.functions.predicates import null_as_false
from chaincrew.operators.dedupe import deduplicate_plays
from chaincrew.operators.sides import TEAM_COLUMNS
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import PLAYS, TEAMS
from chaincrew.sources.stored import overwrite_table
from chaincrew.sources.workspace import new_folder_path


def validate_plays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid plays to separate tables; return the invalid ones with reasons.

    Validation runs before deduplication, so each row is shuffled for only one output table.
    """
    out_dir = out_dir or new_folder_path(spark, "validation")
    plays = read_table(spark, data_dir, PLAYS)
    enriched_plays = _with_team_lookups(plays, read_table(spark, data_dir, TEAMS))
    rules = _build_validation_rules()
    is_invalid = null_as_false(greatest(*rules.values()))
    reasons = array_compact(array(*(when(rule, name) for name, rule in rules.items())))
    valid_plays = enriched_plays.filter(~is_invalid).select(*plays.columns)
    invalid_plays = enriched_plays.filter(is_invalid).select(
        *plays.columns, reasons.alias("reasons")
    )
    _, quarantined = run_concurrently(
        spark,
        lambda: overwrite_table(
            deduplicate_plays(valid_plays), f"{out_dir}/clean_plays"
        ),
        lambda: overwrite_table(
            deduplicate_plays(invalid_plays), f"{out_dir}/quarantined_plays"
        ),
    )
    return quarantined.select("game_id", "play_id", "season", "reasons")


def _with_team_lookups(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``listed_posteam`` and ``listed_defteam`` from ``teams``; null if there is no match."""
    for column in TEAM_COLUMNS.values():
        team_lookup = teams.select(col("team_abbr").alias(f"listed_{column}"))
        plays = plays.join(team_lookup, col(column) == col(f"listed_{column}"), "left")
    return plays


def _build_validation_rules() -> dict[str, Column]:
    """Map each rule name to its failure condition, in the order that reasons are reported."""
    flags_are_binary = null_as_false(col("pass").isin(0, 1) & col("rush").isin(0, 1))
    is_unknown_offense, is_unknown_defense = (
        ~equal_null(column, f"listed_{column}") for column in TEAM_COLUMNS.values()
    )
    return {
        "bad_flags": ~flags_are_binary
        | (predicates.is_dropback() & predicates.is_rush()),
        "missing_team": predicates.is_scrimmage()
        & ~predicates.all_not_null("posteam", "defteam"),
        "same_team": col("posteam") == col("defteam"),
        "unknown_team": is_unknown_offense | is_unknown_defense,
        "missing_epa": predicates.is_scrimmage()
        & ~null_as_false(predicates.is_finite("epa")),
        "bad_down": ~predicates.has_legal_down(),
        "bad_distance": (col("ydstogo") < 0) | ~predicates.is_in_field(),
    }
