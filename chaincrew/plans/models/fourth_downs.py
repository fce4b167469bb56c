"""Fourth-down recommendations based on the win probability of each choice.

Each choice has one or two outcomes. Three models estimate their probabilities and resulting field
position, and the win probability model scores the next game state. All four are trained on all
seasons, since the goal is to evaluate past decisions rather than to forecast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from chaincrew.concurrency import run_concurrently
from chaincrew.functions import predicates
from chaincrew.functions.aggregates import first_play_value, rate_where
from chaincrew.functions.predicates import all_not_null
from chaincrew.operators.dedupe import deduplicate_plays
from chaincrew.operators.skew import with_group_totals
from chaincrew.plans.models.predictions import (
    FIELD_GOAL_POINTS,
    SITUATION_COLUMNS,
    TOUCHDOWN_POINTS,
    WIN_MODEL,
    has_valid_situation,
    with_result,
    with_venue,
)
from chaincrew.plans.models.rate_model import (
    RateModel,
    piecewise_linear_features,
    indicator,
    ramp,
)
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import GAMES, PLAY_KEY, PLAYS
from chaincrew.sources.workspace import new_folder_path

CHOICES = ("go", "punt", "field_goal")
SECONDS_PER_PLAY = 6
FIRST_DOWN_YARDS = 10

# Yards to the goal line after a kickoff, and the maximum after a missed field goal.
KICKOFF_YARDLINE = 75
MISSED_KICK_YARDLINE = 80

# A field goal is kicked from 7 yards behind the line of scrimmage.
HOLD_YARDS = 7

# A leading team can kneel out at least one play clock, or three if no timeouts are called.
KNEELING_SECONDS = (40, 120)

CONVERSION_MODEL = RateModel(
    "conversion",
    ["ydstogo", "yardline_100"],
    lambda: [
        *piecewise_linear_features("ydstogo", 1, 4, 10, 30),
        ramp("yardline_100", 1, 20),
    ],
)
FIELD_GOAL_MODEL = RateModel(
    "field_goal", ["yardline_100"], lambda: [col("yardline_100") / 40], 0.1
)
PUNT_MODEL = RateModel(
    "punt",
    ["yardline_100"],
    lambda: piecewise_linear_features("yardline_100", 35, 60, 99),
    0.1,
)


def fourth_down_advice(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each fourth-down decision with per-choice win probabilities and a recommendation.

    ``wp_lost`` is the win probability lost by the actual choice, and ``season_wp_lost`` is the
    team's season total. The recommendation is null if the clock or score is missing.
    """
    recommendations = _compute_recommendations(spark, data_dir, out_dir)
    with_totals = with_group_totals(
        recommendations, ["season", "team"], season_wp_lost=F.sum("wp_lost")
    )
    return with_totals.select(*recommendations.columns, "season_wp_lost")


def fourth_down_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize agreement with the recommendations and win probability lost by team and season."""
    return (
        _compute_recommendations(spark, data_dir, out_dir)
        .filter(all_not_null("recommended"))
        .groupBy("season", "team")
        .agg(
            count("*").alias("n_decisions"),
            rate_where(col("choice") == "go").alias("go_rate"),
            rate_where(col("recommended") == "go").alias("recommended_go_rate"),
            rate_where(col("choice") == col("recommended")).alias("agreement_rate"),
            F.sum("wp_lost").alias("wp_lost"),
        )
    )


def _compute_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    plays = read_table(spark, data_dir, PLAYS)
    games = read_table(spark, data_dir, GAMES)
    models_dir = out_dir or new_folder_path(spark, "models")
    p_win, p_convert, p_make, punt_field_fraction = _train_models(
        plays, games, f"{models_dir}/all_seasons"
    )
    fourth_downs = deduplicate_plays(plays, predicates.is_fourth_down_decision())
    decisions = with_venue(fourth_downs, games).withColumns(
        {
            "team": col("posteam"),
            "choice": predicates.fourth_down_choice(),
            "p_convert": p_convert,
            "p_make": p_make,
            "punt_yardline": 100 * punt_field_fraction,
        }
    )
    decision_columns = ["team", *SITUATION_COLUMNS[1:], "choice"]
    outcomes = decisions.select(
        *PLAY_KEY,
        struct(*decision_columns).alias("decision"),
        inline(_build_outcomes()),
    )
    is_leading = col("score_differential") > 0
    p_cannot_kneel_out = when(
        is_leading, ramp("game_seconds_remaining", *KNEELING_SECONDS)
    ).otherwise(1)
    p_lose = (1 - p_win) * p_cannot_kneel_out
    team_wp = when(col("keeps_ball"), 1 - p_lose).otherwise(p_lose)
    weighted_wp = when(all_not_null(*SITUATION_COLUMNS), col("likelihood") * team_wp)
    scored_decisions = (
        outcomes.withColumn("worth", weighted_wp)
        .groupBy(*PLAY_KEY, *(f"decision.{name}" for name in decision_columns))
        .agg(
            *(
                F.sum(when(col("option") == option, col("worth"))).alias(f"wp_{option}")
                for option in CHOICES
            )
        )
    )
    wp_by_option = {option: col(f"wp_{option}") for option in CHOICES}
    best_wp = greatest(*wp_by_option.values())
    recommended = coalesce(
        *(when(wp == best_wp, option) for option, wp in wp_by_option.items())
    )
    chosen_wp = coalesce(
        *(when(col("choice") == option, wp) for option, wp in wp_by_option.items())
    )
    return scored_decisions.withColumns(
        {"recommended": recommended, "wp_lost": best_wp - chosen_wp}
    )


def _train_models(plays: DataFrame, games: DataFrame, models_dir: str) -> list[Column]:
    """Train the win, conversion, field goal and punt models and return their prediction columns."""
    choice = predicates.fourth_down_choice()
    # Include third downs as conversion attempts: they share the objective and are far more common.
    is_attempt = predicates.is_on_down(predicates.LATE_DOWNS) & (choice == "go")
    attempts = deduplicate_plays(
        plays, is_attempt & all_not_null("yards_gained", *CONVERSION_MODEL.inputs)
    )
    kicks = deduplicate_plays(
        plays, all_not_null("field_goal_result") & predicates.is_in_field()
    )
    situations = with_result(deduplicate_plays(plays, has_valid_situation()), games)
    is_converted = predicates.gains_first_down()
    is_made = predicates.is_made_field_goal()
    return run_concurrently(
        plays.sparkSession,
        lambda: WIN_MODEL.train(situations, col("label"), models_dir),
        lambda: CONVERSION_MODEL.train(attempts, indicator(is_converted), models_dir),
        lambda: FIELD_GOAL_MODEL.train(kicks, indicator(is_made), models_dir),
        lambda: PUNT_MODEL.train(
            _get_punts(plays), col("next_yardline") / 100, models_dir
        ),
    )


def _get_punts(plays: DataFrame) -> DataFrame:
    """Return punts with ``next_yardline``, the receiving team's starting field position."""
    drive_starts = (
        plays.filter(predicates.has_legal_down() & predicates.is_in_field())
        .groupBy("game_id", (col("drive").cast("long") - 1).alias("drive"), "posteam")
        .agg(first_play_value("yardline_100").alias("next_yardline"))
        .withColumnRenamed("posteam", "defteam")
    )
    punts = deduplicate_plays(
        plays, (col("play_type") == "punt") & predicates.is_in_field()
    )
    return punts.join(drive_starts, ["game_id", "drive", "defteam"])


def _build_outcomes() -> Column:
    """Build an array of possible outcomes, each with its option, probability and next game state."""
    yardline = col("yardline_100")
    yards_to_go = col("ydstogo")
    p_convert = col("p_convert")
    p_make = col("p_make")
    kickoff_yardline = lit(KICKOFF_YARDLINE)
    spot_of_kick = greatest(100 - yardline - HOLD_YARDS, lit(1))
    missed_kick_yardline = least(spot_of_kick, lit(MISSED_KICK_YARDLINE))
    touchdown = _first_down_outcome(
        "go", p_convert, kickoff_yardline, points=TOUCHDOWN_POINTS
    )
    conversion = _first_down_outcome(
        "go", p_convert, yardline - yards_to_go, keeps_ball=True
    )
    return array(
        when(yards_to_go >= yardline, touchdown).otherwise(conversion),
        _first_down_outcome("go", 1 - p_convert, 100 - yardline),
        _first_down_outcome("punt", lit(1.0), col("punt_yardline")),
        _first_down_outcome(
            "field_goal", p_make, kickoff_yardline, points=FIELD_GOAL_POINTS
        ),
        _first_down_outcome("field_goal", 1 - p_make, missed_kick_yardline),
    )


def _first_down_outcome(
    option: str,
    probability: Column,
    yardline: Column,
    points: int = 0,
    keeps_ball: bool = False,
) -> Column:
    """Build an outcome struct, with the game state relative to the team that has possession next."""
    score_diff = col("score_differential").cast("long") + points
    seconds_remaining = col("game_seconds_remaining").cast("long") - SECONDS_PER_PLAY
    return struct(
        lit(option).alias("option"),
        probability.alias("likelihood"),
        lit(keeps_ball).alias("keeps_ball"),
        lit(1).alias("down"),
        least(yardline, lit(FIRST_DOWN_YARDS)).cast("double").alias("ydstogo"),
        yardline.cast("double").alias("yardline_100"),
        seconds_remaining.alias("game_seconds_remaining"),
        (score_diff if keeps_ball else -score_diff).alias("score_differential"),
        (col("is_home") == keeps_ball).alias("is_home"),
    )
