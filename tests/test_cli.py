"""Tests for the command-line interface."""

import pytest

from chaincrew.cli import main
from chaincrew.jobs import JOBS
from tests.comparing import to_sorted_rows
from tests.interruptions import read_file_contents
from tests.league import make_play


def test_list_prints_all_job_names(capsys):
    main(["list"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_run_passes_options_and_saves_the_result(spark, league, out_dir, tmp_path):
    data_dir = league(plays=[make_play(1), make_play(2, season=2022)])
    save_path = str(tmp_path / "saved")
    options = ["chart=off_rush", "seasons=[2023]", "--data", data_dir]
    main(
        [
            "run",
            "refresh_chart_on_request",
            *options,
            "--out",
            out_dir,
            "--save",
            save_path,
        ]
    )
    assert list(read_file_contents(out_dir)) == ["2023/general/off_rush.json"]
    assert to_sorted_rows(spark.read.parquet(save_path), "season", "chart") == [
        (2023, "off_rush")
    ]


def test_ingest_stores_a_season(spark, league, out_dir, capsys):
    source_path = f"{league(plays=[make_play(1), make_play(2)])}/plays.parquet"
    main(["ingest", "plays", "2024", source_path, "--out", out_dir])
    assert "plays now has 2 rows for 2024" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("option", "message"),
    [
        ("sides=offense", "its options: side"),
        ("side=both", "choose from: offense, defense"),
    ],
)
def test_invalid_options_are_reported_without_a_traceback(
    spark, league, capsys, option, message
):
    with pytest.raises(SystemExit):
        main(["run", "team_epa", option, "--data", league()])
    assert message in capsys.readouterr().err
