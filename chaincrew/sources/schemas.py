"""Input table schemas, with validation and type casting for incoming data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nanvl, rint, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """An input is missing a required column, or a stored table has an unexpected schema."""


@dataclass(frozen=True)
class InputTable:
    """An input table's required columns, optional columns and renames to apply on load."""

    name: str
    required: Mapping[str, DataType]
    optional: Mapping[str, DataType] = field(default_factory=dict)
    renames: Mapping[str, str] = field(default_factory=dict)

    def path(self, data_dir: str) -> str:
        """Return the path of the table's Parquet file or directory in ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def schema(self) -> StructType:
        """Return a schema containing only the required columns."""
        return StructType([StructField(*column) for column in self.required.items()])

    def conform(self, rows: DataFrame) -> DataFrame:
        """Apply renames, validate required columns and cast declared columns to their types.

        NaN becomes null in declared numeric columns. Undeclared columns pass through unchanged.
        """
        if self.renames:
            rows = rows.withColumnsRenamed(dict(self.renames))
        source_types = {column.name: column.dataType for column in rows.schema}
        self._check_required(source_types)
        return rows.withColumns(
            {
                name: safe_cast(col(name), source_types[name], dtype)
                for name, dtype in {**self.required, **self.optional}.items()
                if name in source_types
                and (source_types[name] != dtype or dtype == DOUBLE)
            }
        )

    def _check_required(self, source_types: Mapping[str, DataType]) -> None:
        raw_names = {new: raw for raw, new in self.renames.items()}
        missing = [
            raw_names.get(name, name)
            for name in self.required
            if name not in source_types
        ]
        if missing:
            raise SchemaError(
                f"Table {self.name} lacks required columns: {', '.join(missing)}"
            )


def safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a column, returning null for NaN and for numbers an integer target cannot hold exactly.

    NaN must be removed here because Spark sorts it above every number and propagates it into means.
    """
    if target_type == DOUBLE:
        return nanvl(value.cast(DOUBLE), lit(None).cast(DOUBLE))
    if isinstance(target_type, IntegralType) and isinstance(
        source_type, FractionalType
    ):
        return when(value == rint(value), value.try_cast(target_type))
    if isinstance(target_type, IntegralType) and isinstance(source_type, IntegralType):
        return value.try_cast(target_type)
    return value.cast(target_type)


# Play columns required by the charts, in addition to the season and play key.
PLAY_FACTS = {
    "old_game_id": TEXT,
    "week": INT,
    "posteam": TEXT,
    "defteam": TEXT,
    "pass": INT,
    "rush": INT,
    "epa": DOUBLE,
    "down": INT,
    "ydstogo": INT,
    "series": INT,
    "series_success": INT,
    "passer_player_id": TEXT,
    "passer_player_name": TEXT,
}

# Maps each play design tag to its boolean charting column.
TAG_COLUMNS = {
    "screen": "is_screen_pass",
    "trick": "is_trick_play",
    "motion": "is_motion",
    "no_huddle": "is_no_huddle",
    "rpo": "is_rpo",
    "play_action": "is_play_action",
}

# Join keys for a play: plays and charting use game_id, while participation uses old_game_id.
PLAY_KEY = ["season", "game_id", "play_id"]
PARTICIPATION_KEY = ["season", "old_game_id", "play_id"]

PLAYS = InputTable(
    "plays",
    required={"season": INT, "game_id": TEXT, "play_id": LONG, **PLAY_FACTS},
    optional={
        "receiver_player_id": TEXT,
        "rusher_player_id": TEXT,
        "time_of_day": TIMESTAMP,
        "qtr": INT,
        "game_seconds_remaining": INT,
        "drive": INT,
        "yardline_100": INT,
        "play_type": TEXT,
        "yards_gained": INT,
        "air_yards": INT,
        "complete_pass": INT,
        "sack": INT,
        "interception": INT,
        "fumble_lost": INT,
        "touchdown": INT,
        "field_goal_result": TEXT,
        "score_differential": INT,
        "total_home_score": INT,
        "total_away_score": INT,
        "description": TEXT,
    },
)

PARTICIPATION = InputTable(
    "participation",
    required={"season": INT, "old_game_id": TEXT, "play_id": LONG},
    optional={
        "possession_team": TEXT,
        "offense_formation": TEXT,
        "offense_personnel": TEXT,
        "defense_personnel": TEXT,
        "defenders_in_box": INT,
        "number_of_pass_rushers": INT,
        "offense_players": TEXT,
        "defense_players": TEXT,
    },
)

CHARTING = InputTable(
    "charting",
    required={
        "season": INT,
        "game_id": TEXT,
        "play_id": LONG,
        "week": INT,
        **dict.fromkeys(TAG_COLUMNS.values(), BOOLEAN),
    },
    optional={"charting_id": LONG, "qb_location": TEXT, "date_pulled": TIMESTAMP},
    renames={"nflverse_game_id": "game_id", "nflverse_play_id": "play_id"},
)

TEAMS = InputTable(
    "teams",
    required={
        "team_abbr": TEXT,
        "team_name": TEXT,
        "team_logo_espn": TEXT,
        "team_color": TEXT,
        "team_color2": TEXT,
    },
    optional={"team_conf": TEXT, "team_division": TEXT},
)

GAMES = InputTable(
    "games",
    required={
        "game_id": TEXT,
        "season": INT,
        "week": INT,
        "home_team": TEXT,
        "away_team": TEXT,
        "home_score": INT,
        "away_score": INT,
    },
    optional={"old_game_id": TEXT, "game_type": TEXT, "kickoff": TIMESTAMP},
)

DOWNLOADS = InputTable(
    "downloads",
    required={
        "download_id": LONG,
        "season": INT,
        "fetched_at": TIMESTAMP,
        "http_status": INT,
    },
)

# These integer columns arrive as floats in downloads. The season comes from the download log.
DOWNLOAD_FLOAT_COLUMNS = ("pass", "rush", "down", "ydstogo", "series", "series_success")

PLAY_RELOADS = InputTable(
    "play_reloads",
    required={
        "download_id": LONG,
        "game_id": TEXT,
        "play_id": LONG,
        **PLAY_FACTS,
        **dict.fromkeys(DOWNLOAD_FLOAT_COLUMNS, DOUBLE),
    },
)

CHART_FILES = InputTable(
    "chart_files",
    required={
        "file_id": LONG,
        "chart": TEXT,
        "season": INT,
        "written_at": TIMESTAMP,
        "body": TEXT,
    },
)
