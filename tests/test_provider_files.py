"""Tests for ingesting provider season files and refreshing the affected charts."""

from collections import defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chaincrew.plans.charts import catalog
from chaincrew.plans.charts.publishing import refresh_all_charts
from chaincrew.plans.loading import provider_files
from chaincrew.plans.loading.provider_files import (
    deliver_season,
    ingest_season,
    load_season,
    refresh_changed_charts,
)
from chaincrew.plans.loading.raw import load_raw_tables
from chaincrew.plans.loading.timetable import refresh_timetable
from chaincrew.sources.schemas import SchemaError
from tests.comparing import assert_matches_definition, assert_same_rows, to_sorted_rows
from tests.interruptions import Stopped, read_file_contents, crash_before_call
from tests.league import make_charting_row, make_participation_row, make_play
from tests.test_publishing import PLAYS_FOR_BOTH_TEAMS, read_published_chart

GAME_COLUMNS = {
    "charting": "nflverse_game_id",
    "participation": "old_game_id",
    "plays": "game_id",
}


def get_stored_rows(
    data_dir: str, dataset: str, replace_season: bool = True
) -> list[dict]:
    table = pq.read_table(f"{data_dir}/{dataset}.parquet")
    rows = table.to_pylist()
    if replace_season:
        provider_rows = pq.read_table(f"{data_dir}/{dataset}_file.parquet").to_pylist()
        rows = [row for row in rows if row["season"] != 2023]
        rows += [row | {"season": 2023} for row in provider_rows]

    def normalize_value(column: str, value: object) -> object:
        if isinstance(value, float) and table.field(column).type == "int32":
            return (
                int(value) if value.is_integer() and -(2**31) <= value < 2**31 else None
            )
        return None if value != value else value

    return [
        {column: normalize_value(column, value) for column, value in row.items()}
        for row in rows
    ]


def test_ingest_summary_matches_tables_after_season_overwrite(spark, data_dir):
    rows_by_game, expected = defaultdict(list), []
    for dataset, game_column in GAME_COLUMNS.items():
        for row in get_stored_rows(data_dir, dataset):
            rows_by_game[dataset, row["season"], row[game_column]].append(row)
    for key, rows in rows_by_game.items():
        play_ids = {row.get("play_id", row.get("nflverse_play_id")) for row in rows} - {
            None
        }
        n_nulls = sum(value is None for row in rows for value in row.values())
        epa_values = [row["epa"] for row in rows if row.get("epa") is not None]
        expected.append(
            (
                *key,
                len(rows),
                len(play_ids),
                n_nulls,
                sum(epa_values) if epa_values else None,
            )
        )
    assert_same_rows(to_sorted_rows(ingest_season(spark, data_dir)), expected)


def test_missing_column_raises_schema_error_with_column_name(spark, league, out_dir):
    data_dir = league(plays=PLAYS_FOR_BOTH_TEAMS, plays_file=PLAYS_FOR_BOTH_TEAMS)
    load_raw_tables(spark, data_dir, out_dir)
    source_path = f"{data_dir}/plays_file.parquet"
    files_before = read_file_contents(out_dir)
    pq.write_table(pq.read_table(source_path).drop_columns("air_yards"), source_path)
    with pytest.raises(SchemaError, match="air_yards"):
        load_season(spark, source_path, "plays", 2023, out_dir)
    assert read_file_contents(out_dir) == files_before


def test_charts_left_stale_by_crash_are_published_on_next_ingest(
    spark, league, out_dir
):
    plays = [*PLAYS_FOR_BOTH_TEAMS, make_play(3, epa=4.0)]
    data_dir = league(plays=plays, participation_file=[make_participation_row(3)] * 2)
    load_raw_tables(spark, data_dir, out_dir)

    def ingest_and_publish(dataset: str) -> int:
        source_path = f"{data_dir}/{dataset}_file.parquet"
        return deliver_season(spark, source_path, dataset, 2023, out_dir).count()

    with crash_before_call(provider_files, "publish", 1), pytest.raises(Stopped):
        ingest_and_publish("participation")
    assert ingest_and_publish("charting") > 0
    assert read_published_chart(f"{out_dir}/charts", 2023, "epa")[0]["data"]["x"] == 3.0
    assert len(list(Path(out_dir, "charts").rglob("*.json"))) == 16

    files_before_rerun = read_file_contents(out_dir)
    assert ingest_and_publish("charting") == 0
    assert read_file_contents(out_dir) == files_before_rerun


def test_timetable_handles_offseason_gaps_and_dst_in_any_session_time_zone(
    spark, league
):
    datetime_parts = [
        (2023, 9, 10, 20, 0),
        (2023, 9, 10, 20, 0, 0, 1),
        (2023, 3, 1, 2, 41),
    ]
    datetime_parts += [(2019, 2, 17, 1, 50), (2018, 11, 4, 2, 50)]
    timestamps = [datetime(*parts, tzinfo=UTC) for parts in datetime_parts]
    data_dir = league(
        plays=[
            make_play(n, time_of_day=timestamp)
            for n, timestamp in enumerate(timestamps)
        ],
        charting=[
            make_charting_row(n, date_pulled=timestamp)
            for n, timestamp in enumerate(timestamps)
        ],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_matches_definition(
        refresh_timetable(session, data_dir), refresh_timetable, data_dir
    )
