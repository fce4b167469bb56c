"""Deduplication operators. All of them aggregate map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, inline, max_by, shiftright, struct

from chaincrew.sources.schemas import PLAY_KEY

BLOCK_COLUMN = "_block"

# A block spans 8,192 consecutive ids, which fits a real game and caps the plays per block.
PLAY_ID_BLOCK_BITS = 13


def play_id_block() -> Column:
    return shiftright("play_id", PLAY_ID_BLOCK_BITS)


def deduplicate_plays(plays: DataFrame, condition: Column | None = None) -> DataFrame:
    """Return one row for each play that satisfies ``condition``.

    Rows with the same play key are exact duplicates, so any one can be kept and the filter can be
    pushed down to the scan. Only columns used downstream are shuffled, and the result is already
    partitioned for a join with charting.
    """
    return (plays if condition is None else plays.filter(condition)).dropDuplicates(
        PLAY_KEY
    )


def deduplicate_play_columns(
    plays: DataFrame, condition: Column, *columns: str
) -> DataFrame:
    """Deduplicate plays, keeping only the play key and ``columns``.

    Prefer this to `deduplicate_plays` when no join on the key follows. A whole-row distinct uses
    hash aggregation, whereas picking a string column per key forces a sort.
    """
    return plays.filter(condition).select(*PLAY_KEY, *columns).distinct()


def deduplicate_plays_by_game(
    plays: DataFrame, keys: Sequence[str] = ("game_id",)
) -> DataFrame:
    """Deduplicate plays, co-locating each game, or subgroup of a game, in one partition.

    Downstream operations on games or drives then avoid a second shuffle. Games are grouped in
    blocks of play ids, identified by `BLOCK_COLUMN`, which bounds task memory regardless of game
    size. All columns are shuffled, so select the required ones first.
    """
    value_columns = [name for name in plays.columns if name not in keys]
    return (
        plays.withColumn(BLOCK_COLUMN, play_id_block())
        .groupBy(*keys, BLOCK_COLUMN)
        .agg(collect_set(struct(*value_columns)).alias("plays"))
        .select(*keys, BLOCK_COLUMN, inline("plays"))
    )


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row for each key when sorted by ``order``, with nulls first.

    ``aggregates`` are computed over all rows of the key and replace columns of the same name.
    """
    value_columns = [
        name for name in df.columns if name not in key and name not in aggregates
    ]
    return (
        df.groupBy(*key)
        .agg(
            max_by(struct(*value_columns), struct(*order)).alias("latest"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(*key, "latest.*", *aggregates)
    )
