"""Rushing performance adjusted for the defensive front."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from chaincrew.functions.aggregates import safe_divide
from chaincrew.functions.predicates import all_not_null, distance_band, is_rush
from chaincrew.functions.totals import TotalsAggregator, epa_totals
from chaincrew.operators.dedupe import deduplicate_play_columns
from chaincrew.operators.skew import with_group_totals
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import PARTICIPATION, PARTICIPATION_KEY, PLAYS

STACKED_BOX = 8


def rushing_over_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rusher's season totals and yards over the league mean on similar carries.

    Carries are similar if they share season, distance band and number of defenders in the box;
    null is its own category. When participation rows conflict, the highest box count is used.
    """
    box_counts = (
        read_table(spark, data_dir, PARTICIPATION)
        .groupBy(*PARTICIPATION_KEY)
        .agg(F.max("defenders_in_box").alias("box"))
    )
    is_carry = is_rush() & all_not_null("rusher_player_id", "yards_gained")
    columns = ("old_game_id", "rusher_player_id", "ydstogo", "yards_gained", "epa")
    totals_by_front = (
        deduplicate_play_columns(read_table(spark, data_dir, PLAYS), is_carry, *columns)
        .join(box_counts, PARTICIPATION_KEY, "left")
        .withColumn("front", struct(distance_band().alias("distance"), "box"))
        .groupBy("season", "rusher_player_id", "front")
        .agg(*epa_totals(), F.sum("yards_gained").alias("yards"))
    )
    league_mean = F.sum("yards") / F.sum("n_plays")
    box_count = col("front.box")
    carry_totals = TotalsAggregator()
    stacked_rate = safe_divide(
        TotalsAggregator(box_count >= STACKED_BOX).n_plays,
        TotalsAggregator(box_count.isNotNull()).n_plays,
    )
    return (
        with_group_totals(totals_by_front, ["season", "front"], league_mean=league_mean)
        .withColumn("expected_yards", col("n_plays") * col("league_mean"))
        .groupBy("season", "rusher_player_id")
        .agg(
            carry_totals.n_plays.alias("carries"),
            F.sum("yards").alias("yards"),
            (F.sum("yards") - F.sum("expected_yards")).alias("yards_over_expected"),
            stacked_rate.alias("stacked_box_rate"),
            carry_totals.mean_epa.alias("epa"),
            carry_totals.success_rate.alias("success_rate"),
        )
    )
