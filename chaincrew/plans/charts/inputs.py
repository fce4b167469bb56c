"""The four input tables used to compute charts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chaincrew.concurrency import memoize
from chaincrew.operators.joins import (
    PLAY_AND_WEEK_KEY,
    sum_charting_counts,
    to_charting_counts,
)
from chaincrew.operators.skew import HotKeys
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import (
    CHARTING,
    PARTICIPATION,
    PLAY_KEY,
    PLAYS,
    TEAMS,
    InputTable,
)
from chaincrew.sources.workspace import materialize

CHARTING_COUNTS = "looks"


class ChartInputs:
    """Lazily loaded plays, participation, charting and teams tables."""

    def __init__(self, loaders: dict[str, Callable[[], DataFrame]]) -> None:
        self._openers = {name: memoize(loader) for name, loader in loaders.items()}
        self.hot_plays = memoize(lambda: HotKeys.find(self.plays, None, PLAY_KEY))

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
    ) -> ChartInputs:
        """Create inputs from the tables in ``data_dir``, optionally filtered to ``seasons``."""
        loaders = {
            table.name: partial(read_table, spark, data_dir, table, seasons)
            for table in (PLAYS, PARTICIPATION, CHARTING)
        }
        return cls({**loaders, TEAMS.name: partial(read_table, spark, data_dir, TEAMS)})

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> ChartInputs:
        """Create inputs from DataFrames keyed by table name, e.g. regular-season plays only."""
        return cls(
            {
                table.name: partial(table.conform, frames[table.name])
                for table in (PLAYS, PARTICIPATION, CHARTING, TEAMS)
                if table.name in frames
            }
        )

    def with_plays(self, plays: DataFrame) -> ChartInputs:
        return ChartInputs({**self._openers, PLAYS.name: partial(PLAYS.conform, plays)})

    def with_shared_looks(self) -> ChartInputs:
        """Return inputs that aggregate and materialize charting counts on first use, for reuse."""

        def materialize_counts() -> DataFrame:
            return materialize(
                sum_charting_counts(self.looks, PLAY_AND_WEEK_KEY), CHARTING_COUNTS
            )

        return ChartInputs({**self._openers, CHARTING_COUNTS: materialize_counts})

    @property
    def plays(self) -> DataFrame:
        return self._open(PLAYS)

    @property
    def participation(self) -> DataFrame:
        return self._open(PARTICIPATION)

    @property
    def charting(self) -> DataFrame:
        return self._open(CHARTING)

    @property
    def looks(self) -> DataFrame:
        """The charting table converted to record counts."""
        return (
            self._openers[CHARTING_COUNTS]()
            if CHARTING_COUNTS in self._openers
            else to_charting_counts(self.charting)
        )

    @property
    def teams(self) -> DataFrame:
        return self._open(TEAMS)

    def _open(self, table: InputTable) -> DataFrame:
        if table.name not in self._openers:
            raise ValueError(
                f"These charts need the table {table.name}, which was not given"
            )
        return self._openers[table.name]()
