"""Predicates for classifying plays. Nulls propagate, and filters treat a null result as false."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from chaincrew.arguments import require_non_empty_distinct, lookup_choice
from chaincrew.sources.schemas import TAG_COLUMNS

PLAY_TYPE_FLAGS = {"dropback": "pass", "rush": "rush"}
EARLY_DOWNS = (1, 2)
LATE_DOWNS = (3, 4)
SHORT_MAX_YARDS = 3
MEDIUM_MAX_YARDS = 6


def null_as_false(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false."""
    return coalesce(condition, lit(False))


def all_not_null(*columns: str) -> Column:
    """Return whether all of the columns are non-null."""
    return reduce(and_, (col(column).isNotNull() for column in columns))


def is_flag_set(flag_col: str) -> Column:
    """Return whether a 0/1 indicator column such as ``sack`` equals 1."""
    return col(flag_col) == 1


def is_finite(column: Column | str) -> Column:
    return F.abs(column) < float("inf")


def is_play_type(play_type: str) -> Column:
    return is_flag_set(lookup_choice("play type", play_type, PLAY_TYPE_FLAGS))


def is_dropback() -> Column:
    return is_play_type("dropback")


def is_rush() -> Column:
    return is_play_type("rush")


def is_scrimmage() -> Column:
    return is_dropback() | is_rush()


def has_epa() -> Column:
    return col("epa").isNotNull()


def is_scrimmage_with_epa() -> Column:
    """Match scrimmage plays with non-null expected points added (EPA)."""
    return is_scrimmage() & has_epa()


def is_dropback_with_passer() -> Column:
    """Match dropbacks with a passer ID, which excludes scrambles and nullified plays."""
    return is_dropback() & col("passer_player_id").isNotNull()


def is_success() -> Column:
    return col("epa") > 0


def is_failure() -> Column:
    """Match plays with zero or negative EPA. Null EPA is neither a success nor a failure."""
    return col("epa") <= 0


def is_on_down(downs: Iterable[int]) -> Column:
    return col("down").isin(require_non_empty_distinct("downs", downs))


def has_legal_down() -> Column:
    return col("down").between(1, 4)


def is_in_field() -> Column:
    return col("yardline_100").between(1, 99)


def is_short_yardage(max_yards: int = SHORT_MAX_YARDS) -> Column:
    return col("ydstogo") <= max_yards


def is_turnover() -> Column:
    return is_flag_set("interception") | is_flag_set("fumble_lost")


def is_made_field_goal() -> Column:
    return col("field_goal_result") == "made"


def has_tag(tag: str) -> Column:
    return col(lookup_choice("tag", tag, TAG_COLUMNS))


def play_kind() -> Column:
    """Classify a scrimmage play as 'dropback' or 'rush'. The dropback flag takes precedence."""
    return when(is_dropback(), "dropback").otherwise("rush")


def distance_band() -> Column:
    """Bin yards to go into 'short', 'medium' or 'long', or return null if unknown."""
    yards = col("ydstogo")
    return (
        when(yards <= SHORT_MAX_YARDS, "short")
        .when(yards <= MEDIUM_MAX_YARDS, "medium")
        .when(yards > MEDIUM_MAX_YARDS, "long")
    )


def gains_first_down() -> Column:
    return (col("yards_gained") >= col("ydstogo")) & ~null_as_false(is_turnover())


def fourth_down_choice() -> Column:
    """Classify a play as 'go', 'punt' or 'field_goal'; null for kneels, nullified plays, etc."""
    play_type = col("play_type")
    is_kick = play_type.isin("punt", "field_goal")
    return when(play_type.isin("pass", "run"), "go").when(is_kick, play_type)


def is_fourth_down_decision() -> Column:
    return (
        (col("down") == 4)
        & all_not_null("posteam")
        & (col("ydstogo") >= 1)
        & is_in_field()
        & fourth_down_choice().isNotNull()
    )
