"""Builders for small test input tables. All teams, players and games are fictional."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type

from chaincrew.sources import schemas

TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.InputTable)
}
PROVIDER_FILES = ("plays_file", "participation_file", "charting_file")
KICKOFF = datetime(2023, 9, 10, 17, tzinfo=UTC)


def after_kickoff(**elapsed: float) -> datetime:
    return KICKOFF + timedelta(**elapsed)


def make_play(play_id: int, **overrides) -> dict:
    """Build a play row, defaulting to a first-and-ten dropback by team A against team B."""
    game_id = overrides.get("game_id", "G1")
    return {
        "season": 2023,
        "week": 1,
        "game_id": game_id,
        "old_game_id": f"old-{game_id}",
        "play_id": play_id,
        "posteam": "A",
        "defteam": "B",
        "pass": 1,
        "rush": 0,
        "epa": 0.5,
        "down": 1,
        "ydstogo": 10,
        **overrides,
    }


def make_rush_play(play_id: int, **overrides) -> dict:
    return make_play(play_id, **{"pass": 0, "rush": 1, **overrides})


def make_participation_row(play_id: int | None, **overrides) -> dict:
    return {"season": 2023, "old_game_id": "old-G1", "play_id": play_id, **overrides}


def make_charting_row(
    play_id: int | None, game_id: str | None = "G1", **overrides
) -> dict:
    return {
        "charting_id": play_id,
        "season": 2023,
        "week": 1,
        "nflverse_game_id": game_id,
        "nflverse_play_id": play_id,
        **overrides,
    }


def team(abbr: str, **overrides) -> dict:
    return {
        "team_abbr": abbr,
        "team_name": f"Team {abbr}",
        "team_logo_espn": f"{abbr}.png",
        "team_color": f"#{abbr}1",
        "team_color2": f"#{abbr}2",
        **overrides,
    }


def make_download(
    download_id: int, day: int, season: int = 2023, status: int | None = 200
) -> dict:
    return {
        "download_id": download_id,
        "season": season,
        "fetched_at": after_kickoff(days=day),
        "http_status": status,
    }


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet with the table's full schema, filling missing columns with null.

    Provider files omit ``season``, reverse the column order and store int32 columns as float64.
    """
    table = TABLES[table_name.removesuffix("_file")]
    raw_names = {renamed: raw for raw, renamed in table.renames.items()}
    schema = pa.schema(
        (raw_names.get(column, column), to_arrow_type(data_type))
        for column, data_type in {**table.required, **table.optional}.items()
    )
    if table_name in PROVIDER_FILES:
        schema = pa.schema(
            field.with_type(pa.float64()) if field.type == pa.int32() else field
            for field in reversed(schema)
            if field.name != "season"
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_league(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables. Teams default to A and B; other tables default to empty."""
    tables.setdefault("teams", [team("A"), team("B")])
    for table_name in (*TABLES, *PROVIDER_FILES):
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)
