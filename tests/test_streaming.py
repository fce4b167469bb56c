"""Tests that streaming results are independent of batching, arrival order and restarts."""

import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chaincrew.jobs import JOBS_BY_TOPIC
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import PLAYS
from chaincrew.sources.stored import StoredTable
from chaincrew.streaming.feeds import with_state_partitions
from chaincrew.streaming.ingest import stream_ingest_plays
from chaincrew.streaming.revisions import RevisedTable
from chaincrew.streaming.teams import stream_game_state
from tests.ahead import prefetch_test_results
from tests.comparing import (
    assert_matches_definition,
    capture_executed_plans,
    to_sorted_rows,
)
from tests.interruptions import read_file_contents, crash_after_call
from tests.league import make_play, write_table
from tests.messy import generate_messy_tables

STREAMING_JOBS = JOBS_BY_TOPIC["streaming"]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_recovers_from_mid_batch_crash_and_processes_late_files(
    spark, tmp_path, out_dir, name
):
    tables = generate_messy_tables(seed=2)
    data_dir = tmp_path / "landing"

    def write_input_files(part: int) -> None:
        for table in ("plays", "charting"):
            path = data_dir / f"{table}.parquet" / f"{part}.parquet"
            write_table(path, table, tables[table][part::2])

    write_table(data_dir / "teams.parquet", "teams", tables["teams"])
    write_input_files(0)
    with crash_after_call(StoredTable, "_write", 1), pytest.raises(
        StreamingQueryException
    ):
        STREAMING_JOBS[name](spark, str(data_dir), out_dir)
    write_input_files(1)
    assert_matches_definition(
        STREAMING_JOBS[name](spark, str(data_dir), out_dir),
        STREAMING_JOBS[name],
        data_dir,
    )


@pytest.fixture(scope="module")
def after_file_grew(request, spark, tmp_path_factory):
    tables = generate_messy_tables(seed=3)
    base_dir = tmp_path_factory.mktemp("growing")

    def run_twice(name):
        data_dir = base_dir / name
        out_dir = str(base_dir / f"{name}-out")
        write_table(data_dir / "teams.parquet", "teams", tables["teams"])
        for row_limit in (2, None):
            for table in ("plays", "charting"):
                write_table(
                    data_dir / f"{table}.parquet", table, tables[table][:row_limit]
                )
            result_df = STREAMING_JOBS[name](spark, str(data_dir), out_dir)
        return result_df, data_dir

    yield from prefetch_test_results(request, run_twice)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_handles_single_file_overwritten_with_more_rows(after_file_grew, name):
    result_df, data_dir = after_file_grew[name].result()
    assert_matches_definition(result_df, STREAMING_JOBS[name], data_dir)


def test_state_partitions_are_set_in_a_copy_of_the_session(spark_at_scale):
    session = with_state_partitions(spark_at_scale, 3)
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert spark_at_scale.conf.get("spark.sql.shuffle.partitions") == "4"


def test_accumulated_revisions_are_compacted(spark, out_dir):
    def make_update_df(revision: int):
        return spark.sql(f"SELECT {revision % 7} AS key, {revision} AS value")

    table = RevisedTable.like(make_update_df(0), out_dir, ["key"])
    for revision in range(1, 18):
        table.revise(make_update_df(revision))
    assert sorted(table.table.partitions()) == [(16,), (17,)]
    assert to_sorted_rows(table.current()) == sorted(
        (revision % 7, revision) for revision in range(11, 18)
    )


def test_accumulated_play_state_files_are_compacted(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr("chaincrew.sources.stored.SPARE_FILES", 0)
    for play_id in range(1, 7):
        plays = [
            make_play(n, total_home_score=3 * n, total_away_score=7)
            for n in (1, play_id)
        ]
        write_table(tmp_path / "plays.parquet" / f"{play_id}.parquet", "plays", plays)
        scoreboard_df = stream_game_state(spark, str(tmp_path), out_dir)
        assert len(list(Path(out_dir).glob("game_state/plays/season=*/*.parquet"))) <= 4
    assert to_sorted_rows(scoreboard_df, "n_plays", "last_play_id", "lead_changes") == [
        (6, 6, 1)
    ]


def test_single_file_is_fully_ingested_exactly_once_across_batches(
    spark, messy_dir, out_dir
):
    stream_ingest_plays(spark, messy_dir, out_dir)
    assert list(read_file_contents(f"{out_dir}/ingest/checkpoint/commits")) == [
        "0",
        "1",
        "2",
    ]
    plays_df = read_table(spark, messy_dir, PLAYS)
    assert to_sorted_rows(
        read_table(spark, out_dir, PLAYS), *plays_df.columns
    ) == to_sorted_rows(plays_df.distinct())

    files_before_rerun = read_file_contents(PLAYS.path(out_dir))
    stream_ingest_plays(spark, messy_dir, out_dir)
    assert read_file_contents(PLAYS.path(out_dir)) == files_before_rerun


def test_batch_scans_only_affected_season_partitions(spark, tmp_path, out_dir):
    def process_season(season: int) -> None:
        plays = [make_play(1, season=season, game_id=f"G{season}")]
        write_table(tmp_path / "plays.parquet" / f"{season}.parquet", "plays", plays)
        stream_game_state(spark, str(tmp_path), out_dir)

    process_season(2022)
    plans = "".join(capture_executed_plans(spark, lambda: process_season(2023)))
    scans = re.findall(r"Location: .*/game_state/plays\]\n(.*)", plans)
    assert scans and all(
        re.match(r"PartitionFilters: .* = 2023\)", scan) for scan in scans
    )


def test_late_arriving_play_updates_lead_changes_but_not_score(
    spark, tmp_path, out_dir
):
    def process_scores(file_stem: str, *scores: tuple[int, int, int]) -> list[tuple]:
        plays = [
            make_play(n, total_home_score=home, total_away_score=away)
            for n, home, away in scores
        ]
        write_table(tmp_path / "plays.parquet" / f"{file_stem}.parquet", "plays", plays)
        scoreboard_df = stream_game_state(spark, str(tmp_path), out_dir)
        return to_sorted_rows(
            scoreboard_df, "last_play_id", "total_home_score", "lead_changes"
        )

    assert process_scores("on-time", (1, 3, 0), (9, 10, 7)) == [(9, 10, 0)]
    assert process_scores("late", (5, 3, 7)) == [(9, 10, 2)]
