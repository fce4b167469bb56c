"""Reshape plays into one row per side: offense and defense."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from chaincrew.arguments import lookup_choice

OFFENSE = "offense"
DEFENSE = "defense"
TEAM_COLUMNS = {OFFENSE: "posteam", DEFENSE: "defteam"}


def explode_by_side(df: DataFrame, side: str | None = None) -> DataFrame:
    """Emit each row for both sides, or the given one, adding ``side``, ``team`` and ``opponent``.

    Rows with a null ``team`` are dropped. EPA keeps its sign, so lower is better for a defense.
    """
    if side is None:
        df = df.withColumn("side", explode(lit(list(TEAM_COLUMNS))))
    else:
        lookup_choice("side", side, TEAM_COLUMNS)
        df = df.withColumn("side", lit(side))
    offense = col("posteam")
    defense = col("defteam")
    team_exprs = {
        "team": value_for_side(offense, defense),
        "opponent": value_for_side(defense, offense),
    }
    return df.withColumns(team_exprs).filter(col("team").isNotNull())


def is_side(side: str) -> Column:
    lookup_choice("side", side, TEAM_COLUMNS)
    return col("side") == side


def value_for_side(offense_value: Column, defense_value: Column) -> Column:
    """Select the offense or defense value based on the row's ``side``."""
    return when(is_side(OFFENSE), offense_value).otherwise(defense_value)
