"""Models that train on earlier seasons and score every play of the latest season.

Each job saves its model to ``out_dir`` and scores with the saved model. Predictions are null only
when there is no earlier season to train on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, pmod, signum, sqrt, when

from chaincrew.functions import predicates
from chaincrew.functions.predicates import (
    all_not_null,
    has_legal_down,
    null_as_false,
    is_dropback,
)
from chaincrew.operators.dedupe import deduplicate_plays
from chaincrew.operators.joins import join_tags
from chaincrew.operators.skew import join_summary
from chaincrew.plans.models.rate_model import (
    RateModel,
    piecewise_linear_features,
    indicator,
    ramp,
)
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import CHARTING, GAMES, PLAYS
from chaincrew.sources.workspace import new_folder_path

SITUATION_COLUMNS = [
    "down",
    "ydstogo",
    "yardline_100",
    "game_seconds_remaining",
    "score_differential",
]
GAME_SECONDS = 3600
HALF_SECONDS = 1800
TOUCHDOWN_POINTS = 7
FIELD_GOAL_POINTS = 3
MAX_POINTS_PER_SCORE = 8
END_GAME_SECONDS = 300


def _down_and_distance_features() -> list[Column]:
    """Build yards-to-go features, with a separate intercept and slope for each of downs 2-4."""
    distance = sqrt(ramp("ydstogo", 0, 20))
    down_indicators = [indicator(col("down") == down) for down in (2, 3, 4)]
    return [
        *piecewise_linear_features("ydstogo", 1, 3, 6, 10, 20),
        *down_indicators,
        *(down * distance for down in down_indicators),
    ]


def _end_of_half_features() -> list[Column]:
    return piecewise_linear_features(
        pmod(col("game_seconds_remaining") - 1.0, HALF_SECONDS), 0, 120, 240
    )


def _scaled_lead(limit: int) -> Column:
    """Clamp the offense's lead to plus or minus ``limit`` points and scale it to [-1, 1]."""
    return 2 * ramp("score_differential", -limit, limit) - 1


def _pass_features() -> list[Column]:
    late_game_weight = 1 - ramp("game_seconds_remaining", 0, HALF_SECONDS)
    return [
        *_down_and_distance_features(),
        *_end_of_half_features(),
        *piecewise_linear_features("yardline_100", 1, 10, 99),
        _scaled_lead(21),
        _scaled_lead(21) * late_game_weight,
        _scaled_lead(1) * late_game_weight * late_game_weight,
    ]


def _effective_lead() -> Column:
    """Return the lead in points, blended in the final minutes toward the scores needed to tie."""
    lead = col("score_differential").cast("double")
    touchdown_points = ceil(F.abs(lead) / MAX_POINTS_PER_SCORE) * TOUCHDOWN_POINTS
    points_needed = when(F.abs(lead) <= FIELD_GOAL_POINTS, F.abs(lead)).otherwise(
        touchdown_points
    )
    lead_weight = ramp("game_seconds_remaining", END_GAME_SECONDS / 5, END_GAME_SECONDS)
    return lead_weight * lead + (1 - lead_weight) * signum(lead) * points_needed


def _win_features() -> list[Column]:
    """Build win probability features.

    Scores drift like a random walk, so advantages are divided by the square root of the time left.
    """
    time_left = ramp("game_seconds_remaining", 0, GAME_SECONDS)
    time_weight = 1 / sqrt(time_left + 0.02)
    lead = 2 * ramp(_effective_lead(), -35, 35) - 1
    features = [
        lead,
        ramp("yardline_100", 1, 99),
        ramp("down", 1, 4),
        ramp("ydstogo", 1, 20),
    ]
    # A game's plays repeat one observation of home advantage, so scale it down to regularize more.
    venue = 0.02 * (indicator(col("is_home")) - indicator(~col("is_home")))
    return [
        time_weight,
        *(feature * time_weight for feature in features),
        venue * sqrt(time_left),
    ]


def _completion_features() -> list[Column]:
    return [
        *piecewise_linear_features("air_yards", -10, 5, 20, 60),
        ramp("yardline_100", 1, 20),
        ramp("ydstogo", 1, 20),
        indicator(predicates.is_on_down(predicates.LATE_DOWNS)),
    ]


def _points_features() -> list[Column]:
    return [
        *_down_and_distance_features(),
        *_end_of_half_features(),
        *piecewise_linear_features("yardline_100", 1, 10, 35, 65, 99),
    ]


def _play_action_features() -> list[Column]:
    return [
        *_down_and_distance_features(),
        *_end_of_half_features(),
        *piecewise_linear_features("air_yards", 0, 15, 40),
        indicator(col("air_yards").isNull()),
        indicator(col("down").isNull()),
    ]


PASS_MODEL = RateModel("expected_pass", SITUATION_COLUMNS, _pass_features)
WIN_MODEL = RateModel("win_probability", [*SITUATION_COLUMNS, "is_home"], _win_features)
POINTS_MODEL = RateModel("expected_points", SITUATION_COLUMNS[:-1], _points_features)
COMPLETION_MODEL = RateModel(
    "completion", ["air_yards", "down", "ydstogo", "yardline_100"], _completion_features
)
PLAY_ACTION_MODEL = RateModel(
    "play_action",
    ["down", "ydstogo", "game_seconds_remaining", "air_yards"],
    _play_action_features,
)


def has_valid_situation() -> Column:
    return (
        predicates.is_scrimmage() & has_legal_down() & all_not_null(*SITUATION_COLUMNS)
    )


def with_venue(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Add the final score and ``is_home`` to each play; null where schedule data is missing."""
    schedule = games.select(
        "game_id", "home_team", "away_team", "home_score", "away_score"
    )
    is_home, is_away = (
        col("posteam") == col(team) for team in ("home_team", "away_team")
    )
    # Some providers repeat these columns on every play; the schedule is the source of truth.
    joined = plays.drop(*schedule.columns[1:]).join(schedule, "game_id", "left")
    return joined.withColumn("is_home", when(is_home != is_away, is_home))


def with_result(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Keep plays from games with a winner; add ``is_home`` and ``label`` (1 if the offense won)."""
    home_score = col("home_score")
    away_score = col("away_score")
    decided = with_venue(plays, games).filter(
        (home_score != away_score) & all_not_null("is_home")
    )
    return decided.withColumn(
        "label", (col("is_home") == (home_score > away_score)).cast("int")
    )


def expected_pass_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each play's dropback probability and compute pass rate over expected."""
    plays = read_table(spark, data_dir, PLAYS)
    label = null_as_false(is_dropback()).cast("int")
    examples = deduplicate_plays(plays, has_valid_situation()).withColumn(
        "label", label
    )
    return _score_latest_season(PASS_MODEL, examples, plays, out_dir).select(
        "game_id",
        "play_id",
        col("posteam").alias("team"),
        "label",
        col("prediction").alias("p_pass"),
        (col("label") - col("prediction")).alias("pass_over_expected"),
    )


def win_probability_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the offense's win probability before each snap."""
    plays = read_table(spark, data_dir, PLAYS)
    games = read_table(spark, data_dir, GAMES)
    examples = with_result(deduplicate_plays(plays, has_valid_situation()), games)
    return _score_latest_season(WIN_MODEL, examples, plays, out_dir).select(
        "game_id",
        "play_id",
        col("posteam").alias("team"),
        "label",
        col("prediction").alias("p_win"),
    )


def completion_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each pass attempt's completion probability, independent of the passer."""
    plays = read_table(spark, data_dir, PLAYS)
    is_pass_attempt = (
        col("complete_pass").isin(0, 1)
        & has_legal_down()
        & all_not_null(*COMPLETION_MODEL.inputs)
    )
    examples = deduplicate_plays(plays, is_pass_attempt).withColumn(
        "label", col("complete_pass")
    )
    return _score_latest_season(COMPLETION_MODEL, examples, plays, out_dir).select(
        "game_id",
        "play_id",
        "passer_player_id",
        "label",
        col("prediction").alias("p_complete"),
        (col("label") - col("prediction")).alias("over_expected"),
    )


def expected_points_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a drive's expected points from each situation, independent of the supplied EPA."""
    plays = read_table(spark, data_dir, PLAYS)
    drive_key = ["game_id", "drive", "posteam"]
    is_touchdown = predicates.is_flag_set("touchdown")
    points = when(is_touchdown, TOUCHDOWN_POINTS).otherwise(FIELD_GOAL_POINTS)
    scoring_drives = (
        plays.filter(is_touchdown | predicates.is_made_field_goal())
        .groupBy(*drive_key)
        .agg(F.max(points).alias("label"))
    )
    situations = deduplicate_plays(
        plays, has_valid_situation() & all_not_null(*drive_key)
    )
    examples = join_summary(situations, scoring_drives, drive_key, "left").fillna(
        0, subset="label"
    )
    scored = _score_latest_season(
        POINTS_MODEL, examples, plays, out_dir, scale=TOUCHDOWN_POINTS
    )
    return scored.select(
        "game_id", "play_id", "label", col("prediction").alias("expected_points")
    )


def play_action_imputation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each dropback's play-action probability, for use until charting data arrives."""
    plays = read_table(spark, data_dir, PLAYS)
    examples = join_tags(
        deduplicate_plays(plays, is_dropback()),
        read_table(spark, data_dir, CHARTING),
        "left",
    ).withColumn("label", predicates.has_tag("play_action").cast("int"))
    return _score_latest_season(PLAY_ACTION_MODEL, examples, plays, out_dir).select(
        "game_id", "play_id", "label", col("prediction").alias("p_play_action")
    )


def _score_latest_season(
    model: RateModel,
    examples: DataFrame,
    plays: DataFrame,
    out_dir: str | None,
    scale: int = 1,
) -> DataFrame:
    """Train on earlier seasons and return the latest with a ``prediction`` from 0 to ``scale``."""
    latest_season = lit(plays.agg(F.max("season")).first()[0])
    training_data = examples.filter(
        (col("season") < latest_season) & all_not_null("label")
    )
    models_dir = out_dir or new_folder_path(plays.sparkSession, "models")
    rate = model.train(training_data, col("label") / scale, models_dir)
    return examples.filter(col("season") == latest_season).withColumn(
        "prediction", rate * scale
    )
