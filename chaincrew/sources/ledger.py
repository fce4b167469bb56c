"""Append-only tables that store each ingested row exactly once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from chaincrew.sources.stored import StoredTable


@dataclass(frozen=True)
class BatchBounds:
    """The seasons and game id range covered by a batch.

    Game ids start with season and week, so a live batch has a narrow range and Parquet statistics
    let scans skip the files of other weeks. Other id formats are slower but still correct.
    """

    seasons: Sequence[int]
    first_game: str | None
    last_game: str | None

    @classmethod
    def of(cls, batch_df: DataFrame) -> BatchBounds:
        bounds_df = batch_df.agg(
            collect_set("season"), F.min("game_id"), F.max("game_id")
        )
        return cls(*bounds_df.first())

    def has_season(self) -> Column:
        return col("season").isin(list(self.seasons))

    def has_game(self) -> Column:
        """Return a predicate for the game id range. Null game ids always match."""
        game_id = col("game_id")
        if self.first_game is None:
            return game_id.isNull()
        return game_id.between(self.first_game, self.last_game) | game_id.isNull()


@dataclass(frozen=True)
class AppendOnlyTable:
    """A season-partitioned table that only appends rows whose ``key`` is not already stored.

    Rows with the same key must be identical. Batches are deduplicated against the table itself, so
    there is no watermark or executor state, and an interrupted `add` is safe to retry.
    """

    table: StoredTable
    key: Sequence[str]

    @classmethod
    def like(cls, df: DataFrame, path: str, key_cols: Sequence[str]) -> AppendOnlyTable:
        return cls(StoredTable.like(df, path), key_cols)

    def add(self, batch_df: DataFrame, bounds: BatchBounds) -> None:
        """Deduplicate a batch and append its new rows. The batch must lie within ``bounds``."""
        key_cols = list(self.key)
        existing_keys_df = self.within(bounds).select(*key_cols)
        self.table.append(
            batch_df.dropDuplicates(key_cols).join(
                existing_keys_df, key_cols, "left_anti"
            )
        )

    def compact(self, bounds: BatchBounds) -> None:
        """Compact the small files left by appends in the season partitions of ``bounds``.

        Do not use this on a streaming source: the stream would read the compacted files as new.
        """
        for season in bounds.seasons:
            self.table.compact((season,), ["game_id", *self.key])

    def within(self, bounds: BatchBounds) -> DataFrame:
        return self.read().filter(bounds.has_season() & bounds.has_game())

    def read(self) -> DataFrame:
        return self.table.read()
