"""Tests for publishing, reading and restoring chart JSON documents."""

import json
from collections import defaultdict
from pathlib import Path
from statistics import fmean

import pytest

from chaincrew.definitions import load_definition_sql
from chaincrew.jobs import JOBS
from chaincrew.plans.charts import archive, catalog, publishing
from chaincrew.sources.files import FileSystem
from chaincrew.sources.site import chart_path
from tests.comparing import to_sorted_rows, run_sql
from tests.interruptions import Stopped, read_file_contents, crash_before_call
from tests.league import after_kickoff, make_play

PLAYS_FOR_BOTH_TEAMS = [
    make_play(1, epa=1.0),
    make_play(2, epa=-0.5, posteam="B", defteam="A"),
]


def parse_strict_json(text: str) -> list:
    def reject_constant(token: str) -> None:
        raise ValueError(f"{token} is not JSON")

    return json.loads(text, parse_constant=reject_constant)


def read_published_chart(site_dir: str, season: int, chart: str) -> list:
    return parse_strict_json(
        Path(chart_path(site_dir, season, chart)).read_text(encoding="utf-8")
    )


def compute_expected_documents(data_dir: str) -> dict[tuple[int, str], list[dict]]:
    """Compute expected records per (season, chart) from each chart family's SQL definition."""
    families = [
        name for name in vars(publishing) if name.startswith("chart_") and name in JOBS
    ]
    documents = defaultdict(list)
    for family in families:
        sql = f"{load_definition_sql(JOBS[family])} ORDER BY position"
        for row in run_sql(sql, data_dir).to_pylist():
            point, name = {"x": row["x"], "y": row["y"]}, row.get("name", row["team"])
            if "r" in row:
                record = {
                    "data": {**point, "r": row["r"], "name": name},
                    "primary color": row["primary_color"],
                    "secondary color": row["secondary_color"],
                }
            else:
                record = {
                    "data": point,
                    "name": name,
                    "logo": row["logo"],
                    "color": row["color"],
                }
            documents[row["season"], row.get("chart", "qb_pa")].append(record)
    return documents


def summarize_records(records: list[dict]) -> tuple:
    names = [record.get("name") or record["data"]["name"] for record in records] or [
        None
    ]
    points = [record["data"] for record in records]
    axis_values = (
        [point[axis] for point in points if point.get(axis) is not None]
        for axis in "xyr"
    )
    return (
        len(records),
        names[0],
        names[-1],
        *(fmean(values) if values else None for values in axis_values),
    )


def test_on_demand_refresh_overwrites_and_returns_only_requested_chart(
    spark, league, out_dir
):
    prior_season_plays = [
        {**row, "season": 2022, "game_id": "G0"} for row in PLAYS_FOR_BOTH_TEAMS
    ]
    publishing.refresh_all_charts(
        spark,
        league(plays=PLAYS_FOR_BOTH_TEAMS + prior_season_plays),
        out_dir,
        charts=["epa", "succ"],
    )
    files_before = read_file_contents(out_dir)

    updated_dir = league(
        plays=[*PLAYS_FOR_BOTH_TEAMS, make_play(3, epa=3.0), make_play(4, season=2022)]
    )
    result_df = publishing.refresh_chart_on_request(
        spark, updated_dir, out_dir, seasons=[2023]
    )

    (row,) = result_df.collect()
    assert row[:4] == (2023, "epa", 2, ["A", "B"])
    assert parse_strict_json(row.body)[0]["data"] == {"x": 2.0, "y": -0.5}
    assert read_file_contents(out_dir) == {
        **files_before,
        "2023/general/epa.json": row.body.encode(),
    }


def test_published_records_read_back_unchanged(spark, messy_dir, out_dir):
    written_df = publishing.chart_epa(spark, messy_dir, out_dir).filter("season = 2022")
    read_back_df = publishing.read_published(spark, out_dir, 2022, "epa")
    columns = ["position", "x", "y", "logo", "color"]
    assert (
        to_sorted_rows(read_back_df, "name", *columns)
        == to_sorted_rows(written_df, "team", *columns)
        != []
    )


def test_missing_and_infinite_values_are_written_as_null(spark, league, out_dir):
    passer = {"passer_player_id": "q", "passer_player_name": 'Q."Ñ"\n'}
    dropbacks = [
        make_play(play_id, epa=float("inf"), **passer) for play_id in range(3, 94)
    ]
    data_dir = league(plays=PLAYS_FOR_BOTH_TEAMS + dropbacks)
    publishing.refresh_all_charts(spark, data_dir, out_dir, charts=["epa", "qb_pa"])
    assert read_published_chart(out_dir, 2023, "epa")[0]["data"] == {
        "x": None,
        "y": -0.5,
    }
    assert read_published_chart(out_dir, 2023, "qb_pa") == [
        {
            "data": {"x": None, "y": None, "r": 91.0, "name": 'Q."Ñ"\n'},
            "primary color": None,
            "secondary color": None,
        }
    ]


def test_interrupted_refresh_leaves_no_partial_files_and_completes_on_retry(
    spark, league, out_dir
):
    data_dir = league(plays=PLAYS_FOR_BOTH_TEAMS)
    with crash_before_call(FileSystem, "move_into_place", 3), pytest.raises(Stopped):
        publishing.chart_downs(spark, data_dir, out_dir)
    assert [
        parse_strict_json(body) for body in read_file_contents(out_dir).values()
    ] == [[]] * 2

    publishing.chart_downs(spark, data_dir, out_dir)
    assert [
        parse_strict_json(body) for body in read_file_contents(out_dir).values()
    ] == [[]] * 4


def make_archived_chart_row(file_id: int, body: str | None, chart: str = "epa") -> dict:
    return {
        "file_id": file_id,
        "chart": chart,
        "season": 2023,
        "written_at": after_kickoff(),
        "body": body,
    }


def test_only_a_single_complete_json_array_of_objects_is_readable(spark, league):
    # The malformed documents below are synthetic test data.
    expected_statuses = {
        " [\n] ": "empty",
        "[{}]": "ok",
        '[{"data": 5, "name": "wrong type"}]': "ok",
        '[{"name": "A"},]': "unreadable",
        '[{"name": "A"}] trailing': "unreadable",
        '[{"name": "A"}, {"name": "cut': "unreadable",
        "[{'name': 'A'}]": "unreadable",
        '[{"data": {"x": Infinity}}]': "unreadable",
        '[{"data": {"x": -NaN}}]': "unreadable",
        '[], "seal": 0}': "unreadable",
        '[],"a":1': "unreadable",
        '[{"name":"A"}],"records":[]': "unreadable",
        "[],[]": "unreadable",
        "[]],[[]": "unreadable",
        "null": "unreadable",
        "[[]]": "unreadable",
        "[NaN]": "unreadable",
        '{"name": "A"}': "unreadable",
    }
    data_dir = league(
        chart_files=[
            make_archived_chart_row(n, body) for n, body in enumerate(expected_statuses)
        ]
    )
    rows = archive.read_chart_files(spark, data_dir).sort("file_id").collect()
    assert (
        dict(zip(expected_statuses, (row.status for row in rows), strict=True))
        == expected_statuses
    )


def test_large_document_is_parsed_without_truncation(spark, league):
    records = [
        {"name": 'NaN \\" ' * 20_000},
        *({"data": {"x": n}} for n in range(20_000)),
    ]
    body = json.dumps([*records, {"name": "last", "color": float("nan")}])
    result_df = archive.read_chart_files(
        spark, league(chart_files=[make_archived_chart_row(1, body)])
    )
    assert to_sorted_rows(
        result_df.dropna(subset="name"), "position", "name", "color"
    ) == [
        (1, records[0]["name"], None),
        (20_002, "last", None),
    ]


def test_restore_uses_latest_readable_document(spark, data_dir, out_dir):
    expected = {}
    for file in run_sql(
        "FROM chart_files ORDER BY written_at, file_id", data_dir
    ).to_pylist():
        key = file["chart"], file["season"]
        try:
            records = json.loads(file["body"] or "", parse_constant=lambda _: None)
        except json.JSONDecodeError:
            records = None
        if isinstance(records, list) and all(
            isinstance(record, dict) for record in records
        ):
            expected[key] = [
                file["file_id"],
                file["written_at"],
                len(records),
                0,
                records,
            ]
        elif key in expected:
            expected[key][3] += 1

    restored_rows = to_sorted_rows(
        archive.current_chart_documents(spark, data_dir, out_dir)
    )

    assert {
        row[:2]: [*row[2:-1], parse_strict_json(row[-1])] for row in restored_rows
    } == expected
    for (chart, season), (*_, records) in expected.items():
        assert read_published_chart(out_dir, season, chart) == records


def test_restored_document_is_readable_with_its_original_formatting(
    spark, league, out_dir
):
    data_dir = league(
        chart_files=[make_archived_chart_row(1, '[{"name": "A"},\n {"name": "B"}\n]')]
    )
    archive.current_chart_documents(spark, data_dir, out_dir)
    restored_df = publishing.read_published(spark, out_dir, 2023, "epa")
    assert to_sorted_rows(restored_df, "position", "name") == [(1, "A"), (2, "B")]


def test_archived_chart_name_is_escaped_to_prevent_path_traversal(
    spark, league, out_dir
):
    data_dir = league(chart_files=[make_archived_chart_row(1, "[]", chart="../../x")])
    archive.current_chart_documents(spark, data_dir, out_dir)
    assert list(read_file_contents(out_dir)) == ["2023/general/..%2F..%2Fx.json"]
