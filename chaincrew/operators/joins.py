"""Join plays to participation, charting and teams.

Neither participation nor charting is guaranteed to be unique per play. The row-level joins keep
every matching pair. Reports only need the number of pairs, so their joins pre-aggregate the right
side to counts. This avoids join fan-out: a play with a million duplicates and a million matches
produces a million rows rather than their Cartesian product. Null keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from chaincrew.functions.predicates import all_not_null, has_tag
from chaincrew.functions.totals import TOTAL_COLUMNS, epa_totals
from chaincrew.operators.dedupe import BLOCK_COLUMN, play_id_block
from chaincrew.operators.membership import flag_possible_matches
from chaincrew.operators.skew import ROWS_PER_PARTITION, HotKeys, salted_join
from chaincrew.sources.schemas import PARTICIPATION_KEY, PLAY_KEY, TAG_COLUMNS

PLAY_AND_WEEK_KEY = [*PLAY_KEY, "week"]

# Identifies a game in the participation table, or one block of play ids in a very large game.
GAME_BLOCK_KEY = ["season", "old_game_id", BLOCK_COLUMN]
# Many games share a partition, so a game counts as a hot key well before it would fill one.
ROWS_PER_GAME_PARTITION = ROWS_PER_PARTITION // 10


def join_participation(
    plays: DataFrame, participation: DataFrame, by_game: bool = False
) -> DataFrame:
    """Left join plays to participation, adding a ``matched`` flag.

    With ``by_game``, rows are partitioned by game. A game's rows repeat the same teams and players,
    so they compress better than rows partitioned by play.
    """
    right = _prefix_shared_columns(
        participation, "participation", plays, PARTICIPATION_KEY
    )
    right = right.withColumn("matched", lit(True))
    if by_game:
        joined = salted_join(
            _with_block(plays),
            _with_block(right),
            [*PARTICIPATION_KEY, BLOCK_COLUMN],
            "left",
            group=GAME_BLOCK_KEY,
            rows_per_group=ROWS_PER_GAME_PARTITION,
        ).drop(BLOCK_COLUMN)
    else:
        joined = salted_join(plays, right, PARTICIPATION_KEY, "left")
    return joined.withColumn("matched", col("matched").isNotNull())


def find_hot_games(
    plays: DataFrame, rows_per_partition: int = ROWS_PER_GAME_PARTITION
) -> HotKeys:
    """Find the `GAME_BLOCK_KEY` values that have too many plays for one task."""
    return HotKeys.find(_with_block(plays), None, GAME_BLOCK_KEY, rows_per_partition)


def join_by_game(plays: DataFrame, right: DataFrame, hot_games: HotKeys) -> DataFrame:
    """Inner join plays to ``right``, keeping each game in one partition.

    ``right`` must be unique on the participation key. When many games share an ``old_game_id``,
    they are split by ``game_id``. Partitions are kept small to leave headroom for the per-game
    aggregations that follow in the same tasks.
    """
    plays = _with_block(plays)
    right = _with_block(right)
    key = [*PARTICIPATION_KEY, BLOCK_COLUMN]
    joined = hot_games.join(
        plays, right, key, "inner", GAME_BLOCK_KEY, split_by="game_id", headroom=3
    )
    return joined.drop(BLOCK_COLUMN)


def join_charting(
    plays: DataFrame, charting: DataFrame, key: Sequence[str] = PLAY_KEY
) -> DataFrame:
    """Full outer join plays to charting, recording each row's source in ``found_in``."""
    right = _prefix_shared_columns(charting, "charting", plays, key).withColumn(
        "in_charting", lit(True)
    )
    found_in = (
        when(col("in_charting").isNull(), "plays")
        .when(col("in_plays").isNull(), "charting")
        .otherwise("both")
    )
    joined = salted_join(plays.withColumn("in_plays", lit(True)), right, key, "full")
    return joined.withColumn("found_in", found_in).drop("in_plays", "in_charting")


def find_duplicate_participation_keys(participation: DataFrame) -> DataFrame:
    """Return duplicate participation keys, usually a small fraction, with counts in ``n_rows``."""
    return (
        participation.filter(all_not_null(*PARTICIPATION_KEY))
        .groupBy(*PARTICIPATION_KEY)
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )


def aggregate_with_participation(
    plays: DataFrame, participation: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """EPA totals of the rows that `with_participation` makes, in several parts per ``keys``.

    Plays are totalled before they are shuffled. Only the few that may have repeated participation
    stay apart, to be multiplied. The further ``aggregates`` are computed per part. The ``keys``
    must include the season.
    """
    duplicate_keys = find_duplicate_participation_keys(participation)
    may_have_duplicates = col("_may_repeat")
    multiplier = coalesce("n_rows", lit(1))
    game = when(may_have_duplicates, col("old_game_id"))
    # Unflagged totals have a null game and never match; the hash spreads them across partitions.
    play = when(may_have_duplicates, col("play_id")).otherwise(xxhash64(*keys))
    join_key = ["season", "_game", "_play"]
    return (
        flag_possible_matches(plays, duplicate_keys, "_may_repeat", *PARTICIPATION_KEY)
        .groupBy(*keys, game.alias("_game"), play.alias("_play"))
        .agg(*epa_totals(), *aggregates)
        .join(duplicate_keys.toDF(*join_key, "n_rows"), join_key, "left")
        .withColumns({total: col(total) * multiplier for total in TOTAL_COLUMNS})
        .drop("_game", "_play", "n_rows")
    )


def to_charting_counts(charting: DataFrame) -> DataFrame:
    """Convert charting to additive counts: ``n_looks`` and `looks_with` per tag (null if absent)."""
    tag_counts = (when(has_tag(tag), 1).alias(looks_with(tag)) for tag in TAG_COLUMNS)
    return charting.select(*PLAY_AND_WEEK_KEY, lit(1).alias("n_looks"), *tag_counts)


def sum_charting_counts(charting_counts: DataFrame, key: Sequence[str]) -> DataFrame:
    count_columns = ["n_looks", *map(looks_with, TAG_COLUMNS)]
    return charting_counts.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def join_charting_counts(
    plays: DataFrame,
    charting_counts: DataFrame,
    tags: Sequence[str],
    hot_plays: HotKeys,
    key: Sequence[str] = PLAY_KEY,
) -> DataFrame:
    """Add ``n_looks``, the number of rows that `join_charting` would produce for each play.

    For each of the ``tags``, the column named by `looks_with` counts the rows with that tag. A
    single charting row with none of the tags is equivalent to no match, so it is not joined.
    """
    tag_columns = list(map(looks_with, tags))
    needs_join = reduce(or_, map(isnotnull, tag_columns), col("n_looks") > 1)
    counts = (
        sum_charting_counts(charting_counts, key)
        .filter(needs_join)
        .select(*key, "n_looks", *tag_columns)
    )
    joined = hot_plays.join(plays, counts, key, "left")
    return joined.withColumn("n_looks", coalesce("n_looks", lit(1)))


def looks_with(tag: str) -> str:
    return f"n_{tag}_looks"


def join_tags(plays: DataFrame, charting: DataFrame, how: str = "inner") -> DataFrame:
    """Join one flag per tag to each play: the OR of its non-null charting values, if any."""
    tag_flags = [bool_or(column).alias(column) for column in TAG_COLUMNS.values()]
    return plays.join(charting.groupBy(*PLAY_KEY).agg(*tag_flags), PLAY_KEY, how)


def join_team_attributes(
    rows: DataFrame, teams: DataFrame, how: str, **attributes: str
) -> DataFrame:
    """Join columns from ``teams`` on ``team``. ``attributes`` maps aliases to source columns."""
    team_columns = [col(column).alias(name) for name, column in attributes.items()]
    return rows.join(
        teams.select(col("team_abbr").alias("team"), *team_columns), "team", how
    )


def _with_block(rows: DataFrame) -> DataFrame:
    return rows.withColumn(BLOCK_COLUMN, play_id_block())


def _prefix_shared_columns(
    right: DataFrame, prefix: str, plays: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefix the non-key columns of ``right`` whose names also appear in ``plays``."""
    shared = set(right.columns) & set(plays.columns) - set(key)
    return right.withColumnsRenamed({name: f"{prefix}_{name}" for name in shared})
