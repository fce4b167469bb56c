"""Tests for chart metrics, using datasets small enough to verify by hand."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from chaincrew.definitions import load_definition_sql
from chaincrew.operators.skew import ROWS_PER_PARTITION
from chaincrew.plans.charts import catalog, previews, publishing, tables
from chaincrew.plans.charts.inputs import ChartInputs
from chaincrew.plans.charts.records import build_chart_records
from chaincrew.sources.schemas import PLAYS
from tests.ahead import prefetch_test_results
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    to_sorted_rows,
)
from tests.league import (
    make_charting_row,
    make_participation_row,
    make_play,
    make_rush_play,
    team,
    write_league,
)

NAN = float("nan")
KICK = {"pass": 0, "rush": 0}
TEAM_B_POSSESSION = {"posteam": "B", "defteam": "A"}

SINGLE_GAME_PLAYS = [
    make_play(1, epa=0.5, series=1, series_success=1),
    make_rush_play(2, epa=0.0, down=2, ydstogo=3, series=1, series_success=1),
    make_rush_play(3, epa=2.0, down=3, ydstogo=1, series=1, series_success=1),
    make_play(4, epa=NAN, series=2, series_success=0),
    make_play(5, epa=-1.0, down=3, ydstogo=2, series=2, series_success=0),
    make_play(6, epa=-2.0, down=4, ydstogo=2, series=2, series_success=0, **KICK),
    make_play(7, epa=0.25, series=3, series_success=1, **TEAM_B_POSSESSION),
    make_rush_play(
        8, epa=1.0, down=2, ydstogo=4, series=3, series_success=1, **TEAM_B_POSSESSION
    ),
    make_play(9, epa=2.0, down=None, ydstogo=0, posteam=None, defteam=None),
]
MOTION_CHARTING_ROWS = [
    make_charting_row(play_id, is_motion=play_id in (1, 2, 4, 6, 7))
    for play_id in (1, 2, 3, 4, 6, 7, 8, 9)
]


@pytest.fixture(scope="module")
def game_dir(tmp_path_factory):
    return write_league(
        tmp_path_factory.mktemp("game"),
        plays=SINGLE_GAME_PLAYS,
        charting=MOTION_CHARTING_ROWS,
    )


@pytest.fixture(scope="module")
def game_records(spark, game_dir):
    charts = catalog.get_charts_by_name(catalog.PUBLISHED_CHARTS)
    return build_chart_records(
        ChartInputs.from_folder(spark, game_dir), charts
    ).collect()


@pytest.mark.parametrize(
    ("chart", "points"),
    [
        ("epa", [("A", 0.375, 0.625, None), ("B", 0.625, 0.375, None)]),
        ("succ", []),
        ("off_dropback", [("A", -0.25, 0.5, None)]),
        ("def_rush", [("B", 1.0, 0.5, None)]),
        ("off_dropback_rush", [("A", -0.25, 1.0, None), ("B", 0.25, 1.0, None)]),
        ("off_succ_epa", [("A", 0.375, 0.5, None)]),
        ("off_early_downs", [("A", 0.25, 0.5, None)]),
        ("off_late_downs", [("A", 0.5, 0.5, None)]),
        ("off_short", [("A", 1 / 3, 0.5, None)]),
        ("def_short", [("B", 1 / 3, 0.5, None)]),
        ("off_motion", [("A", -0.5, 1 / 3, 0.6)]),
        ("def_motion", [("B", -0.5, 1 / 3, 0.6)]),
        ("off_screen", []),
    ],
)
def test_chart_points_for_single_game(game_records, chart, points):
    actual_points = [
        (row.team, row.x, row.y, row.r) for row in game_records if row.chart == chart
    ]
    assert_same_rows(actual_points, points)


def test_success_rate_is_null_for_team_without_failures(spark, game_dir):
    assert to_sorted_rows(previews.off_succ(spark, game_dir)) == [
        (2023, "A", 2, 2, 0.5),
        (2023, "B", 2, None, None),
    ]


def test_each_duplicate_play_counts_once_per_matching_participation_row(spark, league):
    data_dir = league(
        plays=[
            make_play(1, epa=1.0),
            make_play(1, epa=1.0),
            make_play(2, epa=0.0, old_game_id=None),
        ],
        participation=[make_participation_row(1)] * 2
        + [make_participation_row(2, old_game_id=None)] * 3,
    )
    assert to_sorted_rows(previews.off_epa(spark, data_dir)) == [(2023, "A", 0.8)]


def test_play_flagged_as_pass_and_rush_counts_on_both_axes(spark, league):
    data_dir = league(
        plays=[
            make_play(1, rush=1, epa=1.0),
            make_play(2, epa=0.0),
            make_rush_play(3, epa=2.0),
        ]
    )
    assert to_sorted_rows(previews.off_dropback_rush(spark, data_dir), "x", "y") == [
        (0.5, 1.5)
    ]
    assert to_sorted_rows(previews.off_epa(spark, data_dir), "epa") == [(1.0,)]


def test_skewed_join_key_is_salted_without_losing_rows(spark, league):
    n_duplicates = 3 * ROWS_PER_PARTITION
    charting_rows = [
        make_charting_row(1, charting_id=n, is_rpo=n < 30) for n in range(100)
    ]
    data_dir = league(
        plays=[make_play(1, epa=1.0), make_play(2, epa=0.0)],
        charting=[*charting_rows, make_charting_row(2, charting_id=100, is_rpo=True)],
    )
    path = PLAYS.path(data_dir)
    pq.write_table(pq.read_table(path).take([0] * n_duplicates + [1]), path)

    chart_df = previews.off_rpo(spark, data_dir)

    n_tagged = 30 * n_duplicates + 1
    success_rate = (n_tagged - 1) / n_tagged
    assert to_sorted_rows(chart_df, "y", "r") == [
        (success_rate, n_tagged / (100 * n_duplicates + 1))
    ]
    assert "salt" in "".join(
        re.findall(r"hashpartitioning\(.*", get_query_plan(chart_df))
    )


def test_incomplete_teams_are_dropped_and_the_reason_is_reported(spark, league):
    teams = [team("A"), team("B", team_name=None), team("C", team_color2=None)]
    offenses = ["A", "B", "C", "D"] * 2
    data_dir = league(
        plays=[
            make_play(n, posteam=code, epa=n - 3.5) for n, code in enumerate(offenses)
        ],
        charting=[make_charting_row(n, is_rpo=True) for n in range(len(offenses))],
        teams=teams,
    )
    assert to_sorted_rows(previews.off_succ_epa(spark, data_dir), "team") == [
        ("A",),
        ("C",),
    ]
    assert to_sorted_rows(previews.off_rpo(spark, data_dir), "team") == [("A",)]
    excluded_df = tables.chart_exclusions(spark, data_dir).filter(
        col("chart") == "off_rpo"
    )
    assert to_sorted_rows(excluded_df, "team", "reason") == [
        ("B", "incomplete_team"),
        ("C", "incomplete_team"),
        ("D", "unknown_team"),
    ]


def test_downs_and_short_yardage_are_configurable(spark, game_dir):
    charts = [
        catalog.on_downs("offense", [3, 1, 2]),
        catalog.short_yardage("offense", max_yards=2),
    ]
    records_df = build_chart_records(ChartInputs.from_folder(spark, game_dir), charts)
    assert to_sorted_rows(records_df, "chart", "team", "x", "y") == [
        ("off_downs_1_2_3", "A", 0.375, 0.5),
        ("off_short_2", "A", 0.5, 0.5),
    ]


def test_builds_charts_from_caller_supplied_dataframes(spark, game_dir):
    stored_inputs = ChartInputs.from_folder(spark, game_dir)
    inputs = ChartInputs.from_frames(
        plays=stored_inputs.plays.filter("down = 1"),
        participation=stored_inputs.participation,
        teams=stored_inputs.teams,
    )
    assert to_sorted_rows(
        build_chart_records(inputs, [catalog.epa()]), "team", "x", "y"
    ) == [
        ("A", 0.5, 0.25),
        ("B", 0.25, 0.5),
    ]
    with pytest.raises(ValueError, match="charting"):
        build_chart_records(inputs, catalog.get_charts_by_name(["off_rpo"]))


def test_quarterback_chart(spark, league):
    def make_dropbacks(passer_id: str, n_dropbacks: int) -> list[dict]:
        """Build a passer's dropbacks. All passers are named Q.Same and must be distinguished by id."""
        return [
            make_play(
                n,
                game_id=passer_id,
                passer_player_id=passer_id,
                passer_player_name="Q.Same",
            )
            for n in range(n_dropbacks)
        ]

    traded_plays = make_dropbacks("traded", 91)
    traded_plays[1] |= {"epa": -1.0}
    traded_plays[2] |= {"epa": 3.0, "posteam": "B"}
    traded_plays[3] |= {"epa": -3.0, "posteam": None}
    play_action_rows = [
        make_charting_row(n, "traded", is_play_action=True) for n in range(4)
    ]
    wrong_week_row = make_charting_row(4, "traded", week=2, is_play_action=True)
    data_dir = league(
        plays=traded_plays
        + make_dropbacks("plain", 91)
        + make_dropbacks("one short", 90),
        charting=[
            *play_action_rows,
            wrong_week_row,
            make_charting_row(5, "one short", is_play_action=True),
        ],
    )
    assert previews.qb_pa(spark, data_dir).drop("season", "name").sort(
        "position"
    ).collect() == [
        ("traded", "B", 1, 3.0, 0.5, 91.0, "#B1", "#B2"),
        ("traded", "A", 2, -0.25, 0.5, 91.0, "#A1", "#A2"),
        ("plain", None, 3, None, None, 91.0, None, None),
    ]


PREVIEW_FAMILIES = {
    "epa": publishing.chart_epa,
    "succ": publishing.chart_succ,
    "dropback": publishing.chart_play_type,
    "rush": publishing.chart_play_type,
    "dropback_rush": publishing.chart_dropback_rush,
    "succ_epa": publishing.chart_succ_epa,
    "early_downs": publishing.chart_downs,
    "late_downs": publishing.chart_downs,
    "short": publishing.chart_short_yardage,
    **dict.fromkeys(catalog.DESIGN_TAGS, publishing.chart_play_design),
}


@pytest.fixture(scope="module")
def previewed(request, spark, sample_dir):
    yield from prefetch_test_results(
        request, lambda name: getattr(previews, name)(spark, sample_dir).toArrow()
    )


@pytest.mark.parametrize(
    ("preview", "both_sides", "side"),
    [
        (previews.off_epa, tables.team_epa, "offense"),
        (previews.def_epa, tables.team_epa, "defense"),
        (previews.off_succ, tables.team_success, "offense"),
        (previews.def_succ, tables.team_success, "defense"),
    ],
)
def test_preview_matches_full_table_filtered_by_side(
    spark, sample_dir, preview, both_sides, side
):
    sql = f"SELECT * EXCLUDE (side) FROM ({load_definition_sql(both_sides)}) WHERE side = '{side}'"
    assert_matches_sql(preview(spark, sample_dir), sql, sample_dir)


@pytest.mark.parametrize(
    ("job", "options", "message"),
    [
        (tables.team_epa, {"side": "special"}, "offense, defense"),
        (tables.team_success, {"side": "Offense"}, "offense, defense"),
        (tables.pooled_seasons_report, {"seasons": []}, "seasons is empty"),
        (tables.pooled_seasons_report, {"downs": []}, "downs is empty"),
        (publishing.chart_downs, {"side": "both"}, "offense, defense"),
        (publishing.chart_play_type, {"play_type": "short"}, "dropback, rush"),
        (publishing.chart_play_design, {"tag": "play_action"}, "screen, trick, motion"),
        (
            publishing.refresh_chart_on_request,
            {"chart": "../epa"},
            "epa, succ, off_dropback",
        ),
        (publishing.refresh_all_charts, {"charts": []}, "charts is empty"),
    ],
)
def test_invalid_arguments_raise_descriptive_errors(
    spark, game_dir, job, options, message
):
    with pytest.raises(ValueError, match=message):
        job(spark, game_dir, **options)
