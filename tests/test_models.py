"""Test the ML models for holdout accuracy, data leakage and sensible recommendations."""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chaincrew.jobs import JOBS
from chaincrew.plans.models.fourth_downs import (
    FIELD_GOAL_MODEL,
    fourth_down_advice,
    fourth_down_scorecard,
)
from chaincrew.plans.models.game_flow import competitive_team_epa, game_excitement
from chaincrew.plans.models.predictions import (
    COMPLETION_MODEL,
    WIN_MODEL,
    completion_model,
)
from chaincrew.plans.models.styles import offense_style_clusters
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import GAMES, PLAYS
from tests.comparing import assert_same_rows, query, to_sorted_rows
from tests.league import make_play, write_table

PLAY_KEY = ["game_id", "play_id"]
SITUATIONS_SQL = """(
    FROM scrimmage_plays
    WHERE down BETWEEN 1 AND 4
        AND ydstogo + yardline_100 + game_seconds_remaining + score_differential IS NOT NULL
)"""


@dataclass(frozen=True)
class ModelExpectation:
    prediction: str
    least_gain: float
    examples: str
    highest: int = 1


MODEL_EXPECTATIONS = {
    "expected_pass_model": ModelExpectation(
        "p_pass", 0.08, f"SELECT *, if(pass = 1, 1, 0) AS label FROM {SITUATIONS_SQL}"
    ),
    "win_probability_model": ModelExpectation(
        "p_win",
        0.15,
        f"""
        SELECT p.*, ((posteam = home_team) = (home_score > away_score))::INT AS label
        FROM {SITUATIONS_SQL} AS p JOIN games USING (game_id)
        WHERE home_score <> away_score AND (posteam = home_team) <> (posteam = away_team)
        """,
    ),
    "completion_model": ModelExpectation(
        "p_complete",
        0.03,
        """
        SELECT *, complete_pass AS label FROM distinct_plays
        WHERE complete_pass IN (0, 1) AND down BETWEEN 1 AND 4
            AND air_yards + ydstogo + yardline_100 IS NOT NULL
        """,
    ),
    "expected_points_model": ModelExpectation(
        "expected_points",
        0.10,
        f"""
        FROM {SITUATIONS_SQL} JOIN (
            SELECT game_id, drive, posteam,
                if(bool_or(touchdown = 1), 7, if(bool_or(field_goal_result = 'made'), 3, 0))
                    AS label
            FROM plays GROUP BY ALL
        ) USING (game_id, drive, posteam)
        """,
        highest=7,
    ),
    "play_action_imputation": ModelExpectation(
        "p_play_action",
        0.04,
        """
        SELECT season, game_id, play_id, bool_or(is_play_action)::INT AS label
        FROM plays LEFT JOIN looks USING (season, game_id, play_id) WHERE pass = 1 GROUP BY ALL
        """,
    ),
}


def score_and_check_rows(spark, job_name: str, data_dir: str):
    """Run the job, validate its output, and return the scored rows and mean training label."""
    expectation = MODEL_EXPECTATIONS[job_name]
    examples = query(expectation.examples, data_dir).set_index(PLAY_KEY).sort_index()
    is_holdout = examples.season == query("FROM plays", data_dir).season.max()
    scored = JOBS[job_name](spark, data_dir).toPandas().set_index(PLAY_KEY).sort_index()
    assert list(scored.index) == list(examples.index[is_holdout])
    assert np.array_equal(scored.label, examples.label[is_holdout], equal_nan=True)
    assert scored[expectation.prediction].between(0, expectation.highest).all()
    return scored, examples.label[~is_holdout].mean()


@pytest.mark.parametrize("name", MODEL_EXPECTATIONS)
def test_model_beats_mean_baseline_on_holdout_season(spark, sample_dir, name):
    scored, training_mean = score_and_check_rows(spark, name, sample_dir)
    model_mse = (
        (scored[MODEL_EXPECTATIONS[name].prediction] - scored.label) ** 2
    ).mean()
    baseline_mse = ((training_mean - scored.label) ** 2).mean()
    assert 1 - model_mse / baseline_mse >= MODEL_EXPECTATIONS[name].least_gain


@pytest.mark.parametrize("name", MODEL_EXPECTATIONS)
def test_model_scores_every_eligible_play_in_messy_data(spark, messy_dir, name):
    score_and_check_rows(spark, name, messy_dir)


def make_pass_attempts(season: int, caught: int, count: int) -> list[dict]:
    pass_fields = {
        "season": season,
        "game_id": f"G{season}",
        "air_yards": 5,
        "yardline_100": 50,
    }
    return [
        make_play(play_id, complete_pass=caught, **pass_fields)
        for play_id in range(count)
    ]


def test_training_excludes_holdout_season_and_saved_model_reproduces_predictions(
    spark, league, out_dir
):
    data_dir = league(
        plays=make_pass_attempts(2022, caught=1, count=20)
        + make_pass_attempts(2023, caught=0, count=200)
    )
    ((p_complete,),) = set(
        to_sorted_rows(completion_model(spark, data_dir, out_dir), "p_complete")
    )
    assert p_complete > 0.9

    plays = read_table(spark, data_dir, PLAYS)
    assert set(
        to_sorted_rows(plays.select(COMPLETION_MODEL.saved_prediction(out_dir)))
    ) == {(p_complete,)}


def test_predictions_are_null_without_a_training_season(spark, league):
    scored = completion_model(
        spark, league(plays=make_pass_attempts(2023, caught=1, count=1))
    )
    assert to_sorted_rows(scored) == [("G2023", 0, None, 1, None, None)]


def compute_reference_kmeans_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    for _ in range(50):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = squared_distances.argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in set(assignments)
            ]
        )
    return squared_distances.min(axis=1).sum()


def test_style_clusters_have_correct_rates_and_low_kmeans_cost(spark, data_dir):
    expected = query(
        """
        SELECT game_id, posteam, count(DISTINCT play_id), avg(if(pass = 1, 1, 0)),
            avg(used) FILTER (tag = 'screen'), avg(used) FILTER (tag = 'motion'),
            avg(used) FILTER (tag = 'no_huddle'), avg(used) FILTER (tag = 'rpo'),
            avg(used) FILTER (tag = 'play_action')
        FROM scrimmage_plays
        JOIN (SELECT *, if(is_tagged, 1, 0) AS used FROM play_tags) USING (season, game_id, play_id)
        WHERE posteam IS NOT NULL GROUP BY ALL HAVING count(DISTINCT play_id) >= 20 ORDER BY ALL
        """,
        data_dir,
    )

    actual = offense_style_clusters(spark, data_dir).sort("game_id", "team").toPandas()

    rates = actual.filter(like="_rate")
    assert np.array_equal(actual.iloc[:, :3], expected.iloc[:, :3])
    assert np.allclose(rates, expected.iloc[:, 3:])
    assert set(actual["style"]) == {0, 1, 2, 3}
    centroids = rates.groupby(actual["style"]).mean().to_numpy()
    squared_distances = ((rates.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == actual["style"]).mean() >= 0.98
    best_cost = min(
        compute_reference_kmeans_cost(rates.to_numpy(), seed) for seed in range(10)
    )
    assert squared_distances[actual.index, actual["style"]].sum() <= 1.2 * best_cost


def test_fourth_down_advice_maximizes_win_probability_and_reports_wp_lost(
    spark, data_dir
):
    decisions = query(
        """
        FROM distinct_plays
        WHERE down = 4 AND posteam NOT NULL AND ydstogo >= 1 AND yardline_100 BETWEEN 1 AND 99
            AND play_type IN ('pass', 'run', 'punt', 'field_goal')
        ORDER BY game_id, play_id
        """,
        data_dir,
    )

    advice = fourth_down_advice(spark, data_dir).sort(*PLAY_KEY).toPandas()

    assert np.array_equal(advice[PLAY_KEY], decisions[PLAY_KEY])
    has_game_state = (
        decisions.game_seconds_remaining + decisions.score_differential
    ).notna()
    assert (advice.recommended.notna() == has_game_state).all()
    advice = advice[has_game_state]
    win_probs = advice[["wp_go", "wp_punt", "wp_field_goal"]]
    assert win_probs.stack().between(0, 1).all()
    assert (win_probs.idxmax(axis=1) == "wp_" + advice.recommended).all()
    chosen_win_probs = [getattr(row, f"wp_{row.choice}") for row in advice.itertuples()]
    assert np.allclose(advice.wp_lost, win_probs.max(axis=1) - chosen_win_probs)
    totals = advice.groupby(["season", "team"]).wp_lost.transform("sum")
    assert np.allclose(advice.season_wp_lost, totals)


def test_fourth_down_advice_is_plausible_and_matches_scorecard_totals(
    spark, sample_dir
):
    advice = fourth_down_advice(spark, sample_dir).toPandas()

    def get_most_common_advice(condition: str) -> str:
        return advice.query(condition).recommended.mode()[0]

    assert get_most_common_advice("ydstogo == 1 and 35 < yardline_100 < 60") == "go"
    assert get_most_common_advice("ydstogo >= 12 and yardline_100 > 65") == "punt"
    assert get_most_common_advice("ydstogo >= 10 and yardline_100 < 25") == "field_goal"
    league_totals = fourth_down_scorecard(spark, sample_dir).agg(
        F.sum("n_decisions"), F.sum("wp_lost")
    )
    assert league_totals.first() == pytest.approx(
        (advice.recommended.count(), advice.wp_lost.sum())
    )


def test_recommends_going_for_it_when_late_touchdown_is_needed(
    spark, sample_dir, tmp_path, out_dir
):
    scenarios = product(
        (-4, -7, -8), (9, 31), (15, 40, 80), (2, 12), ("punt", "field_goal")
    )
    columns = (
        "score_differential",
        "game_seconds_remaining",
        "yardline_100",
        "ydstogo",
        "play_type",
    )
    late_game_plays = [
        make_play(n, down=4, **dict(zip(columns, scenario)))
        for n, scenario in enumerate(scenarios)
    ]
    write_table(tmp_path / "plays.parquet" / "added.parquet", "plays", late_game_plays)
    (tmp_path / "plays.parquet" / "sample.parquet").symlink_to(PLAYS.path(sample_dir))
    (tmp_path / "games.parquet").symlink_to(GAMES.path(sample_dir))

    advice = (
        fourth_down_advice(spark, str(tmp_path), out_dir)
        .where("game_id = 'G1'")
        .toPandas()
    )

    assert (
        list(advice.recommended) == ["go"] * len(late_game_plays)
        and (advice.wp_go > 0).all()
    )
    win_probs_by_situation = advice.groupby(list(columns[:-1]))[
        ["wp_go", "wp_punt", "wp_field_goal"]
    ]
    assert (win_probs_by_situation.nunique(dropna=False) == 1).all(axis=None)
    yardlines = spark.createDataFrame([(15,), (45,), (60,), (95,)], "yardline_100 int")
    p_make = FIELD_GOAL_MODEL.saved_prediction(f"{out_dir}/all_seasons")
    (p_from_15,), (p_from_45,), (p_from_60,), (p_from_95,) = yardlines.select(
        p_make
    ).collect()
    assert p_from_15 > 0.8 > p_from_45 > 2 * p_from_60 > 0.01 > p_from_95


def score_snaps_with_saved_model(spark, data_dir: str, out_dir: str) -> pd.DataFrame:
    snaps = query(
        f"""
        SELECT p.* EXCLUDE (time_of_day),
            if((posteam = home_team) <> (posteam = away_team), posteam = home_team, NULL) AS is_home
        FROM {SITUATIONS_SQL} AS p LEFT JOIN games USING (game_id)
        """,
        data_dir,
    )
    p_win = WIN_MODEL.saved_prediction(f"{out_dir}/all_seasons")
    scored = spark.createDataFrame(pa.table(snaps)).withColumn("p_win", p_win)
    return scored.toPandas().sort_values("play_id")


def test_competitive_epa_excludes_garbage_time(spark, data_dir, out_dir):
    actual = (
        competitive_team_epa(spark, data_dir, out_dir)
        .where("side = 'defense'")
        .drop("side")
    )

    snaps = score_snaps_with_saved_model(spark, data_dir, out_dir).dropna(subset="epa")
    expected = []
    for (season, team), plays in snaps.groupby(["season", "defteam"]):
        competitive_epa = plays.epa[plays.p_win.between(0.1, 0.9)]
        metrics = (
            (competitive_epa.mean(), (competitive_epa > 0).mean())
            if len(competitive_epa)
            else (None, None)
        )
        expected.append(
            (
                int(season),
                team,
                len(plays),
                plays.epa.mean(),
                len(competitive_epa),
                *metrics,
            )
        )
    assert_same_rows(to_sorted_rows(actual), expected)


def test_excitement_sums_win_probability_swings_between_snaps(spark, data_dir, out_dir):
    actual = game_excitement(spark, data_dir, out_dir)

    snaps = score_snaps_with_saved_model(spark, data_dir, out_dir).dropna(
        subset="is_home"
    )
    p_home = snaps.p_win.where(snaps.is_home.astype(bool), 1 - snaps.p_win)
    expected = []
    for game_id, win_probs in p_home.groupby(snaps.game_id):
        swings = win_probs.diff().abs()
        min_win_probs = win_probs.min(), 1 - win_probs.max()
        expected.append(
            (game_id, len(win_probs), swings.sum(), swings.max(), *min_win_probs)
        )
    assert_same_rows(to_sorted_rows(actual), expected)
