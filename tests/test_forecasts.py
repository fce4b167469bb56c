"""Test forecasts and playoff odds against reference calculations and check for data leakage."""

import os
from collections import Counter
from itertools import permutations, product
from math import prod

import pyarrow.parquet as pq
import pytest

from chaincrew.definitions import with_shared_ctes
from chaincrew.plans.models.forecasts import game_forecasts, playoff_odds
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.league import team

NET_RATINGS_SQL = """
SELECT game_id, nets[1], nets[2], home_score - away_score, has_past
FROM (
    SELECT g.*, (
        SELECT list_transform([home_team, away_team], lambda code:
            list_avg([p.epa FOR p IN known IF p.posteam = code])
            - list_avg([p.epa FOR p IN known IF p.defteam = code]))
        FROM (
            SELECT list(struct_pack(posteam, defteam, epa)) AS known FROM rated_plays
            WHERE isfinite(epa) AND (season = g.season - 1 OR season = g.season AND week < g.week)
        )
    ) AS nets, EXISTS (
        FROM games WHERE [season, week] < [g.season, g.week] AND home_score + away_score NOT NULL
    ) AS has_past
    FROM games AS g
)
"""


def test_net_ratings_use_previous_season_and_prior_weeks(spark, data_dir):
    forecasts = game_forecasts(spark, data_dir).selectExpr(
        "game_id", "home_net", "away_net", "margin", "predicted_margin IS NOT NULL"
    )
    assert_same_rows(
        to_sorted_rows(forecasts),
        to_sorted_rows(run_sql(with_shared_ctes(NET_RATINGS_SQL), data_dir)),
    )


def test_forecasts_beat_zero_margin_baseline(spark):
    games = game_forecasts(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    ).toPandas()
    eval_games = games[games.season > games.season.min()].dropna(subset="margin")
    assert ((eval_games.predicted_margin - eval_games.margin) ** 2).mean() < 0.98 * (
        eval_games.margin**2
    ).mean()


def test_changing_one_week_affects_only_later_forecasts(spark, messy_dir, league):
    def read_with_week_overrides(table_name: str, **overrides) -> list[dict]:
        rows = pq.read_table(f"{messy_dir}/{table_name}.parquet").to_pylist()
        return [
            row | overrides if (row["season"], row["week"]) == (2022, 4) else row
            for row in rows
        ]

    modified_dir = league(
        plays=read_with_week_overrides("plays", epa=3.0),
        games=read_with_week_overrides("games", home_score=50),
    )
    before, after = (
        to_sorted_rows(
            game_forecasts(spark, input_dir),
            "game_id",
            "season",
            "week",
            "predicted_margin",
        )
        for input_dir in (messy_dir, modified_dir)
    )
    affected_weeks = [
        old[1:3] for old, new in zip(before, after) if old != pytest.approx(new)
    ]
    assert affected_weeks and min(affected_weeks) > (2022, 4)


def test_playoff_odds_match_exhaustive_enumeration(spark, league):
    divisions = {
        "A": "East",
        "B": "East",
        "C": "East",
        "D": "West",
        "E": "West",
        "F": "West",
    }
    results = {"AB": (7, 0), "CD": (3, 3), "EF": (0, 3)}
    remaining_games = ["AC", "AC", "BD", "EX", "FA", "DE", "BE"]
    schedule = [(1, matchup, score) for matchup, score in results.items()]
    schedule += [(2, matchup, (9, 0)) for matchup in remaining_games[1:]] + [
        (1, "AC", (None, 3))
    ]
    columns = ("week", "home_team", "away_team", "home_score", "away_score")
    games = [
        dict(
            zip(columns, (week, *matchup, *score)),
            game_id=f"G{n}",
            season=2023,
            game_type="REG",
        )
        for n, (week, matchup, score) in enumerate(schedule)
    ]
    teams = [
        team(code, team_conf="One", team_division=division)
        for code, division in divisions.items()
    ]
    data_dir = league(games=games, teams=teams)

    odds = playoff_odds(spark, data_dir)

    elo = Counter(A=10, B=-10, E=-10, F=10)
    n_games = Counter("".join([*results, *remaining_games]))
    expected_wins = Counter()
    division_probs = Counter()
    playoff_probs = Counter()
    tiebreak_orders = list(permutations(divisions))
    for outcome in product(*([matchup, matchup[::-1]] for matchup in remaining_games)):
        probability = prod(
            1 / (1 + 10 ** ((elo[loser] - elo[winner]) / 400))
            for winner, loser in outcome
        )
        wins = Counter(A=1, C=0.5, D=0.5, F=1) + Counter(
            winner for winner, _ in outcome
        )
        expected_wins.update(
            {code: probability * count for code, count in wins.items()}
        )
        for tiebreak_order in tiebreak_orders:
            standings = sorted(
                tiebreak_order, key=lambda code: wins[code] / n_games[code]
            )
            division_winners = {divisions[code]: code for code in standings}.values()
            wild_cards = [code for code in standings if code not in division_winners][
                -3:
            ]
            division_probs.update(
                dict.fromkeys(division_winners, probability / len(tiebreak_orders))
            )
            playoff_probs.update(
                dict.fromkeys(
                    [*division_winners, *wild_cards], probability / len(tiebreak_orders)
                )
            )
    first_week = {row.team: row for row in odds.where("week = 1").collect()}
    for code, row in first_week.items():
        expected_probs = (
            (division_probs[code], playoff_probs[code])
            if code in divisions
            else (None, None)
        )
        assert row.n_open == "".join(remaining_games).count(code)
        assert row.expected_wins == pytest.approx(expected_wins[code])
        assert (row.p_division, row.p_playoffs) == pytest.approx(
            expected_probs, abs=0.02
        )
    assert first_week.keys() == n_games.keys()
    assert_same_rows(
        to_sorted_rows(playoff_odds(spark, data_dir)), to_sorted_rows(odds)
    )


def test_division_probabilities_sum_to_one_each_week(spark, sample_dir):
    teams = pq.read_table(f"{sample_dir}/teams.parquet").to_pandas()
    odds = playoff_odds(spark, sample_dir, simulations=500).toPandas()
    odds_with_teams = odds.merge(teams, left_on="team", right_on="team_abbr")
    totals = odds_with_teams.groupby(
        ["season", "week", "team_division"]
    ).p_division.sum()
    assert list(totals) == pytest.approx([1] * len(totals)) != []
    assert not (odds.p_playoffs < odds.p_division).any()
