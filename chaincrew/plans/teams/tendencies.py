"""Scouting reports on team tendencies: play calling, personnel, pace and penalties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    lpad,
    struct,
    unix_micros,
    when,
)

from chaincrew.functions import predicates, text
from chaincrew.functions.aggregates import (
    safe_divide,
    rate_where,
    sum_or_zero,
    sum_excluding_current_row,
)
from chaincrew.functions.predicates import (
    all_not_null,
    null_as_false,
    is_dropback,
    is_scrimmage_with_epa,
    is_scrimmage,
)
from chaincrew.operators.dedupe import deduplicate_play_columns
from chaincrew.operators.joins import join_tags
from chaincrew.operators.ordered import OrderedGroups, lag_over_window
from chaincrew.operators.quantiles import SortedValues
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import (
    CHARTING,
    PARTICIPATION,
    PARTICIPATION_KEY,
    PLAY_KEY,
    PLAYS,
)

CLOSE_GAME_POINTS = 8
MAX_GAP_SECONDS = 120
MICROSECONDS_PER_SECOND = 1_000_000

# Fourth downs are compared within field position bands, with all long distances in a single bin.
FIELD_BAND_YARDS = 10
LONG_FOURTH_DOWN = 10


def down_distance_vs_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each offense's close-game pass rate and EPA with all others, by down and distance."""
    is_eligible_play = (
        is_scrimmage_with_epa()
        & all_not_null("posteam", "ydstogo")
        & predicates.has_legal_down()
        & col("score_differential").between(-CLOSE_GAME_POINTS, CLOSE_GAME_POINTS)
    )
    league_window = Window.partitionBy("season", "down", "distance").orderBy("team")
    n_other_plays = sum_excluding_current_row("n_plays", league_window)
    value_cols = ("posteam", "down", "ydstogo", "pass", "epa")
    return (
        deduplicate_play_columns(
            read_table(spark, data_dir, PLAYS), is_eligible_play, *value_cols
        )
        .withColumns({"team": col("posteam"), "distance": predicates.distance_band()})
        .groupBy("season", "team", "down", "distance")
        .agg(
            count("*").alias("n_plays"),
            count_if(is_dropback()).alias("n_dropbacks"),
            F.sum("epa").alias("epa_sum"),
        )
        .select(
            "season",
            "team",
            "down",
            "distance",
            "n_plays",
            safe_divide("n_dropbacks", "n_plays").alias("pass_rate"),
            safe_divide("epa_sum", "n_plays").alias("epa"),
            safe_divide(
                sum_excluding_current_row("n_dropbacks", league_window), n_other_plays
            ).alias("others_pass_rate"),
            safe_divide(
                sum_excluding_current_row("epa_sum", league_window), n_other_plays
            ).alias("others_epa"),
        )
    )


def fourth_down_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's fourth-down go rate with the league's in the same situations."""
    choice = predicates.fourth_down_choice()
    count_conditions = {
        "n_go": choice == "go",
        "n_punts": choice == "punt",
        "n_kicks": choice == "field_goal",
        "n_converted": (choice == "go") & predicates.gains_first_down(),
    }
    plays_df = read_table(spark, data_dir, PLAYS).withColumns(count_conditions)
    value_cols = ("posteam", "ydstogo", "yardline_100", *count_conditions)
    situations_df = (
        deduplicate_play_columns(
            plays_df, predicates.is_fourth_down_decision(), *value_cols
        )
        .groupBy(
            "season",
            col("posteam").alias("team"),
            least("ydstogo", lit(LONG_FOURTH_DOWN)).alias("distance"),
            floor(col("yardline_100") / FIELD_BAND_YARDS).alias("band"),
        )
        .agg(
            count("*").alias("n_decisions"),
            *(count_if(name).alias(name) for name in count_conditions),
        )
    )
    league_window = Window.partitionBy("season", "distance", "band")
    league_go_rate = F.sum("n_go").over(league_window) / F.sum("n_decisions").over(
        league_window
    )
    return (
        situations_df.withColumn("expected_goes", league_go_rate * col("n_decisions"))
        .groupBy("season", "team")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            (F.sum("n_go") / F.sum("n_decisions")).alias("go_rate"),
            (F.sum("expected_goes") / F.sum("n_decisions")).alias("expected_go_rate"),
        )
    )


def personnel_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offense's usage, pass rate and EPA by personnel grouping, such as '11' or '21'.

    A play's grouping is 'unknown' if its participation rows have no grouping or conflicting ones.
    """
    # Cast to int so Spark can use hash aggregation instead of sort aggregation.
    grouping = text.personnel_grouping("offense_personnel").cast("int")
    unique_grouping = when(F.min("grouping") == F.max("grouping"), F.min("grouping"))
    groupings_df = (
        read_table(spark, data_dir, PARTICIPATION)
        .withColumn("grouping", grouping)
        .groupBy(*PARTICIPATION_KEY)
        .agg(lpad(unique_grouping.cast("string"), 2, "0").alias("personnel"))
    )
    n_team_plays = F.sum("n_plays").over(Window.partitionBy("season", "team"))
    plays_df = read_table(spark, data_dir, PLAYS)
    value_cols = ("old_game_id", "posteam", "pass", "epa")
    return (
        deduplicate_play_columns(
            plays_df, is_scrimmage_with_epa() & all_not_null("posteam"), *value_cols
        )
        .join(groupings_df, PARTICIPATION_KEY, "left")
        .fillna("unknown", subset="personnel")
        .groupBy("season", col("posteam").alias("team"), "personnel")
        .agg(
            count("*").alias("n_plays"),
            rate_where(is_dropback()).alias("pass_rate"),
            avg("epa").alias("epa"),
        )
        .withColumn("usage", col("n_plays") / n_team_plays)
        .select("season", "team", "personnel", "n_plays", "usage", "pass_rate", "epa")
    )


def play_call_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass rate and EPA by the drive's previous two calls ('RP' is a run, then a pass)."""
    calls_df = (
        read_table(spark, data_dir, PLAYS)
        .filter(is_scrimmage() & all_not_null("posteam", "drive"))
        .withColumns(
            {"team": col("posteam"), "call": when(is_dropback(), "P").otherwise("R")}
        )
        .select(*PLAY_KEY, "drive", "team", "call", "epa")
    )
    return (
        OrderedGroups.by_play_id(calls_df, ["season", "game_id", "drive", "team"])
        .looking_back(
            2, older=lag_over_window("call", 2), newer=lag_over_window("call")
        )
        .rows.fillna("-", subset=["older", "newer"])
        .groupBy("season", "team", concat("older", "newer").alias("previous_calls"))
        .agg(
            count("*").alias("n_plays"),
            rate_where(col("call") == "P").alias("pass_rate"),
            avg("epa").alias("epa"),
        )
    )


def offense_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and exact median wall-clock seconds between snaps, with and without a huddle.

    Only consecutive scrimmage plays in the same drive count. Any event between them, including a
    timeout, excludes the gap.
    """
    is_timed_snap = is_scrimmage() & all_not_null("posteam", "drive", "time_of_day")
    snap = struct("posteam", "drive", unix_micros("time_of_day").alias("micros"))
    plays_df = read_table(spark, data_dir, PLAYS)
    snaps_df = plays_df.select(*PLAY_KEY, when(is_timed_snap, snap).alias("snap"))
    gaps_df = (
        OrderedGroups.by_play_id(snaps_df, ["game_id"])
        .looking_back(1, before=lag_over_window("snap"))
        .rows.filter(col("snap.posteam") == col("before.posteam"))
        .filter(col("snap.drive") == col("before.drive"))
        .withColumn(
            "seconds",
            (col("snap.micros") - col("before.micros")) / MICROSECONDS_PER_SECOND,
        )
        .filter((col("seconds") > 0) & (col("seconds") <= MAX_GAP_SECONDS))
        .select(*PLAY_KEY, col("snap.posteam").alias("team"), "seconds")
    )
    no_huddle_df = read_table(spark, data_dir, CHARTING).filter("is_no_huddle")
    tagged_gaps_df = join_tags(gaps_df, no_huddle_df, "left").withColumn(
        "is_no_huddle", null_as_false(col("is_no_huddle"))
    )
    seconds = SortedValues.of(
        tagged_gaps_df, ["season", "team", "is_no_huddle"], "seconds"
    )
    return seconds.summarize(
        n_gaps=seconds.count(),
        mean_seconds=seconds.mean(),
        median_seconds=seconds.quantile(0.5),
    )


def penalties_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse play descriptions to total each team's accepted and declined penalties and yards."""
    mentions_penalty = col("description").rlike(text.PENALTY_OPENING)
    return (
        deduplicate_play_columns(
            read_table(spark, data_dir, PLAYS), mentions_penalty, "description"
        )
        .select("season", explode(text.penalty_clauses("description")).alias("clause"))
        .select("season", *text.penalty_fields("clause"))
        .groupBy("season", "team", "foul")
        .agg(
            count("yards").alias("n_accepted"),
            count_if(col("yards").isNull()).alias("n_declined"),
            sum_or_zero("yards").alias("yards"),
        )
    )
