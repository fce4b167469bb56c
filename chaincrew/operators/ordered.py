"""Window functions over groups too large for one task.

A standard window sends a whole group to one task, and one passer or one mis-keyed game can account
for a third of all rows. This module splits each group into consecutive blocks. Windows run within
the blocks in parallel, and only a total or a few boundary rows per block are shuffled to a single
task to combine the results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    rank,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from chaincrew.operators.dedupe import (
    BLOCK_COLUMN,
    deduplicate_plays_by_game,
    play_id_block,
)
from chaincrew.sources.workspace import materialize

# A group's boundary rows all go to one task, so cap the number of blocks that play ids may span.
MAX_ID_BLOCKS = 4096


class BoundaryCount(Enum):
    """Known upper bound on the number of block boundaries."""

    NONE = auto()
    FEWER_THAN_PARTITIONS = auto()
    ANY = auto()


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and split into consecutive blocks by ``order``.

    Rows that tie in ``order`` share a block and a rank. Calculations other than ranking are
    deterministic only if the order has no ties.
    """

    blocks: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    cuts: BoundaryCount
    blocks_descend: bool = False

    @classmethod
    def by_range(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedGroups:
        """Range-partition rows into evenly sized blocks for any sort order.

        Spark picks range boundaries by sampling, so the blocks are materialized: every downstream
        stage and retry must see the same boundaries. For the same reason, materialize ``df`` first
        if it is ordered by a floating-point aggregate, whose last digit can change on retry.
        """
        blocks = df.repartitionByRange(*keys, *order).withColumn(
            BLOCK_COLUMN, spark_partition_id()
        )
        return cls(
            materialize(blocks, "ordered"),
            keys,
            order,
            BoundaryCount.FEWER_THAN_PARTITIONS,
        )

    @classmethod
    def by_play_id(
        cls, plays: DataFrame, keys: Sequence[str], backwards: bool = False
    ) -> OrderedGroups:
        """Deduplicate plays and order them by play id within each game, or subgroup of a game.

        A scan of the ids usually shows that they fit in one block, so no group is split. Widely
        spaced ids would each get their own block, so they fall back to `by_range`.
        """
        min_block, max_block = plays.agg(
            F.min(play_id_block()), F.max(play_id_block())
        ).first()
        boundary_count = (
            BoundaryCount.NONE if min_block == max_block else BoundaryCount.ANY
        )
        blocks = deduplicate_plays_by_game(plays, keys)
        order = desc("play_id") if backwards else "play_id"
        if (
            boundary_count is BoundaryCount.ANY
            and max_block - min_block >= MAX_ID_BLOCKS
        ):
            return cls.by_range(blocks.drop(BLOCK_COLUMN), keys, [order])
        return cls(blocks, keys, [order], boundary_count, backwards)

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop(BLOCK_COLUMN)

    def running_sums(self, **values: Column) -> OrderedGroups:
        """Add the inclusive cumulative sum of each non-null expression within its group."""
        window = self._in_block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        block_exprs = {
            name: F.sum(value).over(window) for name, value in values.items()
        }
        return self._plus_earlier_blocks(block_exprs, values)

    def ranked(self, name: str) -> OrderedGroups:
        """Add each row's 1-based rank within its group, with gaps after ties."""
        block_exprs = {name: rank().over(self._in_block())}
        return self._plus_earlier_blocks(block_exprs, {name: lit(1)})

    def looking_back(
        self, max_lag: int, **window_fns: Callable[[WindowSpec], Column]
    ) -> OrderedGroups:
        """Add window expressions that read the current row and at most ``max_lag`` preceding rows.

        Only the first ``max_lag`` rows of a block depend on earlier blocks. They are computed in a
        second window that also includes the last ``max_lag`` rows of every block.
        """
        block_window = self._in_block()
        block_exprs = {name: fn(block_window) for name, fn in window_fns.items()}
        if self.cuts is BoundaryCount.NONE:
            return replace(self, blocks=self.blocks.withColumns(block_exprs))
        group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        flagged = self.blocks.withColumns(
            {
                "_near_start": row_number().over(block_window) <= max_lag,
                "_near_end": lead(BLOCK_COLUMN, max_lag).over(block_window).isNull(),
            }
        )
        interior_rows = flagged.withColumns(block_exprs).filter(~col("_near_start"))
        leading_rows = (
            flagged.filter(col("_near_start") | col("_near_end"))
            .withColumns({name: fn(group_window) for name, fn in window_fns.items()})
            .filter("_near_start")
        )
        blocks = interior_rows.unionByName(leading_rows).drop(
            "_near_start", "_near_end"
        )
        return replace(self, blocks=blocks)

    def _in_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(*self.order)

    def _plus_earlier_blocks(
        self, block_exprs: dict[str, Column], values: dict[str, Column]
    ) -> OrderedGroups:
        """Add the ``block_exprs`` columns, offset by the sums of ``values`` over preceding blocks.

        Only groups that span a block boundary need an offset, so there is at most one offset row
        per boundary. Range partitioning has fewer boundaries than shuffle partitions, which makes
        these rows safe to broadcast.
        """
        block_order = desc(BLOCK_COLUMN) if self.blocks_descend else BLOCK_COLUMN
        preceding = Window.partitionBy(*self.keys).orderBy(block_order)
        preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
        # A struct join key makes the join null-safe for group keys.
        block_key = struct(*self.keys, BLOCK_COLUMN)
        block_offsets = (
            self.blocks.groupBy(*self.keys, BLOCK_COLUMN)
            .agg(*(F.sum(value).alias(name) for name, value in values.items()))
            .select(
                block_key.alias("_block_key"),
                count("*").over(preceding).alias("_earlier_blocks"),
                struct(
                    *(F.sum(name).over(preceding).alias(name) for name in values)
                ).alias("_in"),
            )
            .filter(col("_earlier_blocks") > 0)
        )
        if self.cuts is BoundaryCount.FEWER_THAN_PARTITIONS:
            block_offsets = broadcast(block_offsets)
        blocks = (
            self.blocks.withColumns({**block_exprs, "_block_key": block_key})
            .join(block_offsets, "_block_key", "left")
            .withColumns(
                {name: col(name) + zeroifnull(f"_in.{name}") for name in values}
            )
            .drop(*block_offsets.columns)
        )
        return replace(self, blocks=blocks)


def lag_over_window(
    column: Column | str, offset: int = 1
) -> Callable[[WindowSpec], Column]:
    """Build a lag of ``offset`` rows for `OrderedGroups.looking_back`, defaulting to null."""
    return lambda window: lag(column, offset).over(window)
