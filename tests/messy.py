"""Generate a small synthetic league with all the data quality issues the input tables allow.

All data, including the malformed documents, is synthetic test data. Any optional value may be
null, games span multiple weeks and seasons, gaps in play ids are large enough to split games into
several blocks, and join keys are duplicated on every side.
"""

from __future__ import annotations

import json
from random import Random

from chaincrew.sources.schemas import DOWNLOAD_FLOAT_COLUMNS, TAG_COLUMNS
from tests.league import after_kickoff, make_download, team

NAN = float("nan")
SEASONS = (2021, 2022, 2023)

# Case, accents and non-BMP Unicode characters all affect equality and sort order.
TEAM_CODES = ("A", "A", "A", "B", "b", "Ö", "ｚ", "🏈", "NOLOGO", "UNLISTED")
PASSERS = (
    (("q1", "A.One"),) * 8 + (("q2", "A.One"),) * 2 + (("q1", "A. One"), ("q3", None))
)
PERSONNEL = (
    "1 RB, 1 TE, 3 WR",
    "3 wr,1 te,1 rb ",
    " 2  RB, 1 RB, 2 WR",
    "6 OL, 5 WR",
    "11 RB, 2 TE",
    "1 RBs, 2 DL",
    "unknown",
    "",
)
DESCRIPTIONS = (
    "A.One throws\tleft.\nNo flag.",
    "PENALTY on A-J.Ñu Jr., False Start, 5 yards. Penalty on B, Holding, declined",
    "penalty on B, Roughing\nthe Passer, 15 yards, pEnAlTy ON A, Taunting, 015 yards",
    "PENALTY on a, Holding, 5 yards; PENALTY on B, Holding, 1000 yards",
)


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = _MessyValueGenerator(seed)
    games = [_generate_game(rng, game_index) for game_index in range(24)]
    plays = [row for game in games[:-2] for row in _generate_plays(rng, game)]
    downloads = [
        make_download(5, day=1),
        make_download(2, day=2, season=2022),
        make_download(3, day=3, status=500),
        make_download(4, day=4),
        make_download(1, day=4),
        make_download(6, day=5),
        make_download(7, day=6, season=2024),
        make_download(8, day=7, season=2021, status=None),
    ]
    reloads = [
        row
        for download_id in (1, 2, 3, 4, 5, 7, 8)
        for row in _generate_reloaded_plays(rng, plays, download_id)
    ]
    tables = {
        "plays": rng.with_copies(plays),
        "participation": rng.with_copies(
            [_generate_participation_row(rng, row) for row in rng.some(plays)]
        ),
        "charting": rng.with_copies(
            [
                _generate_charting_row(rng, row, i)
                for i, row in enumerate(rng.some(plays))
            ]
        ),
        "teams": [
            *(team(code, team_division="East") for code in ("A", "B", "Ö", "ｚ")),
            team("🏈"),
            team("b", team_color2=None, team_division="West"),
            team("NOLOGO", team_logo_espn=None, team_division="West"),
            team("IDLE"),
        ],
        "games": games[1:],
        "downloads": downloads,
        "play_reloads": rng.with_copies(reloads),
        "chart_files": [_generate_chart_file(rng, file_id) for file_id in range(70)],
    }
    return tables | {
        "plays_file": rng.with_copies(_generate_reloaded_plays(rng, plays, 0)),
        "participation_file": rng.with_copies(
            [_generate_participation_row(rng, row) for row in plays[:400]]
        ),
        "charting_file": [
            _generate_charting_row(rng, row, i)
            for i, row in enumerate(rng.some(plays[:400]))
        ],
    }


class _MessyValueGenerator(Random):
    def holes(self, values: dict, rate: float = 0.04) -> dict:
        return {
            name: None if self.random() < rate else value
            for name, value in values.items()
        }

    def mostly(self, default: object, *edge_cases: object) -> object:
        return self.choice(edge_cases) if self.random() < 0.06 else default

    def some(self, rows: list[dict]) -> list[dict]:
        """Return the rows with a small fraction randomly dropped or duplicated."""
        return [row for row in rows for _ in range(self.mostly(1, 0, 2, 3))]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 30
        )
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def epa(self) -> float:
        """Return a random EPA. Multiples of 1/8 sum exactly in any order and make ties common."""
        return self.mostly(self.randint(-20, 20) / 8, NAN, -0.0, 12.0)


def _generate_game(rng: _MessyValueGenerator, game_index: int) -> dict:
    scores = {"home_score": rng.choice((0, 3, 7)), "away_score": rng.choice((0, 3, 7))}
    return {
        "game_id": f"{rng.choice('Ggé')}{game_index}",
        "season": SEASONS[game_index % len(SEASONS)],
        "week": rng.choice((1, 2, 4, 9)),
        "game_type": ("REG", "REG", "REG", None, "POST")[game_index % 5],
        "home_team": rng.choice(TEAM_CODES),
        "away_team": rng.choice(TEAM_CODES),
        **rng.holes(scores, rate=0.1),
    }


def _generate_plays(rng: _MessyValueGenerator, game: dict) -> list[dict]:
    rows = []
    play_id = rng.randint(-50, 5)
    elapsed_seconds = 0.0
    for play_index in range(70):
        play_id += rng.mostly(rng.randint(1, 30), 70_000, 2**40)
        elapsed_seconds += rng.choice((0, 20, 20, 35.5, 120, 121))
        offense, defense = (game["home_team"], game["away_team"])[
            :: 1 if play_index // 7 % 2 else -1
        ]
        passer_id, passer_name = rng.choice(PASSERS)
        is_pass = rng.random() < 0.7
        values = {
            "old_game_id": rng.mostly(f"old-{game['game_id']}", "old-shared"),
            "posteam": rng.mostly(offense, defense),
            "defteam": defense,
            "pass": rng.mostly(int(is_pass), 0, 1, 2),
            "rush": rng.mostly(int(not is_pass), 0, 1),
            "epa": rng.epa(),
            "down": rng.mostly(rng.randint(1, 4), 0, 5),
            "ydstogo": rng.mostly(rng.randint(1, 10), -1, 0, 30),
            "series": play_index // 4,
            "series_success": rng.randint(0, 1),
            "passer_player_id": passer_id,
            "passer_player_name": passer_name,
            "receiver_player_id": rng.choice(("r1", "r2", "R1")),
            "rusher_player_id": ("b1", "b2")[play_index % 2],
            "time_of_day": after_kickoff(seconds=rng.mostly(elapsed_seconds, -90_000)),
            "qtr": play_index // 18 + 1,
            "game_seconds_remaining": 3600 - 50 * play_index,
            "drive": play_index // 7,
            "yardline_100": rng.mostly(rng.randint(1, 99), 0, 20, 110),
            "play_type": rng.choice(("pass", "run", "punt", "field_goal", "no_play")),
            "yards_gained": rng.randint(-5, 15),
            "air_yards": rng.randint(-3, 40),
            "complete_pass": rng.randint(0, 1),
            **{
                flag: rng.mostly(0, 1)
                for flag in ("sack", "interception", "fumble_lost")
            },
            "touchdown": rng.choice((0, 0, 0, 0, 1)),
            "field_goal_result": rng.choice((None,) * 6 + ("made", "blocked")),
            "score_differential": rng.randint(-10, 10),
            "total_home_score": rng.choice((0, 3, 7)),
            "total_away_score": rng.choice((0, 3, 7)),
            "description": rng.choice(DESCRIPTIONS),
        }
        season_week = {
            "season": rng.mostly(game["season"], 2022),
            "week": rng.mostly(game["week"], 3),
        }
        rows.append(
            {
                "game_id": game["game_id"],
                "play_id": play_id,
                **season_week,
                **rng.holes(values),
            }
        )
    return rows


def _generate_participation_row(rng: _MessyValueGenerator, play: dict) -> dict:
    def generate_player_list(prefix: str) -> str:
        player_ids = [
            f"{prefix}{i}" for i in (*range(10), rng.choice((10, 10, 11, 12)))
        ]
        rng.shuffle(player_ids)
        joined_ids = ";".join(player_ids)
        padded_ids = f" {' ; '.join(player_ids)};"
        return rng.mostly(
            joined_ids, "", " ; ", padded_ids, f"{joined_ids};{player_ids[0]}", "x y"
        )

    values = {
        "old_game_id": play["old_game_id"],
        "play_id": rng.mostly(play["play_id"], 7),
        "possession_team": play["posteam"],
        "offense_personnel": rng.choice(PERSONNEL),
        "defenders_in_box": 5 + play["play_id"] % 4,
        "number_of_pass_rushers": rng.randint(3, 6),
        "offense_players": generate_player_list("o"),
        "defense_players": generate_player_list(rng.choice("do")),
    }
    return {"season": rng.mostly(play["season"], 2019), **rng.holes(values)}


def _generate_charting_row(
    rng: _MessyValueGenerator, play: dict, charting_id: int
) -> dict:
    week_in_seconds = 7 * 24 * 3600
    lag = rng.choice(
        (-0.5, 0, 3600.75, 3600.75, week_in_seconds, week_in_seconds + 0.5)
    )
    values = {
        "nflverse_game_id": rng.mostly(play["game_id"], "nowhere"),
        "nflverse_play_id": play["play_id"],
        "week": rng.mostly(play["week"], 22),
        "date_pulled": (play["time_of_day"] or after_kickoff())
        + (after_kickoff(seconds=lag) - after_kickoff()),
        **{column: rng.random() < 0.3 for column in TAG_COLUMNS.values()},
        "is_trick_play": rng.random() < 0.03,
    }
    return {"charting_id": charting_id, "season": play["season"], **rng.holes(values)}


def _generate_reloaded_plays(
    rng: _MessyValueGenerator, plays: list[dict], download_id: int
) -> list[dict]:
    """Generate reloaded plays from any season, so that downloads also move plays between seasons."""
    return [
        {
            **play,
            **{
                column: rng.mostly(play[column], NAN, 2.5, 2.0**31)
                for column in DOWNLOAD_FLOAT_COLUMNS
            },
            "download_id": download_id,
            "game_id": rng.mostly(play["game_id"], f"new-{play['game_id']}"),
            "epa": rng.choice((play["epa"], play["epa"], 1.0, None, NAN)),
        }
        for play in rng.sample(plays[:400], 200)
    ]


def _generate_chart_file(rng: _MessyValueGenerator, file_id: int) -> dict:
    def generate_record() -> dict:
        name = rng.choice(("A", "B", "é", "NaN", 'say "NaN" \\', None))
        data = {"x": rng.choice((0.25, 1, -0.5, NAN, None)), "y": 0.5}
        if rng.random() < 0.5:
            return {"data": data, "name": name, "logo": "a.png", "color": "#1"}
        colors = {"primary color": rng.choice(("#1", NAN)), "secondary color": "#2"}
        return {"data": {**data, "r": 3, "name": name}, **colors}

    body = json.dumps(
        [generate_record() for _ in range(rng.randint(0, 6))],
        indent=rng.choice((None, 2)),
    )
    malformed_bodies = (
        None,
        " ",
        body[:-1],
        f"{body}]",
        f"{body} []",
        "[1]",
        "[null]",
        "{}",
        "<html>",
    )
    return {
        "file_id": file_id,
        "chart": rng.choice(("epa", "EPA", "qb_pa")),
        "season": rng.choice(SEASONS[1:]),
        "written_at": after_kickoff(days=rng.randint(0, 5)),
        "body": rng.choice(malformed_bodies) if rng.random() < 0.35 else body,
    }
