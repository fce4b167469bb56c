"""Skew-resistant joins for data where a single key accounts for a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from chaincrew.functions.predicates import all_not_null
from chaincrew.operators.membership import flag_possible_matches
from chaincrew.sources.workspace import materialize

# A key with more rows than this on one side of a join is salted into partitions of about this size.
ROWS_PER_PARTITION = 200_000
SAMPLED_ROWS_PER_PARTITION = 50
SALT_COLUMNS = ["_left_salt", "_right_salt"]
# Partitioning by group is less balanced than by full key, so grouped joins get extra partitions.
GROUP_HEADROOM = 1.25


@dataclass(frozen=True)
class HotKeys:
    """Partition counts per hot key for each side of a join. ``parts`` is None if no key is hot."""

    parts: DataFrame | None

    @classmethod
    def find(
        cls,
        left: DataFrame,
        right: DataFrame | None,
        join_keys: Sequence[str],
        rows_per_part: int = ROWS_PER_PARTITION,
    ) -> HotKeys:
        """Detect hot keys by sampling both sides. Pass None for ``right`` if its keys are unique."""
        right = left.limit(0) if right is None else right
        partition_counts = materialize(
            _estimate_hot_key_partitions(left, right, list(join_keys), rows_per_part),
            "hot-keys",
        )
        return cls(None if partition_counts.isEmpty() else partition_counts)

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        join_keys: Sequence[str],
        how: str,
        group: Sequence[str] = (),
        split_by: str | None = None,
        headroom: float = GROUP_HEADROOM,
    ) -> DataFrame:
        """Join on ``join_keys``, which must include the sampled columns, salting the hot keys.

        Rows with the same values for ``group``, a subset of the join keys, are co-located unless
        their key is hot. Hot left rows are salted by the ``split_by`` column if given, otherwise
        per row. A grouped join scales the number of shuffle partitions by ``headroom``.
        """
        join_keys = list(join_keys)
        if self.parts is None:
            if group:
                return _join_partitioned_by_group(
                    left, right, join_keys, how, group, headroom
                )
            return left.join(right, join_keys, how)
        left = _add_salts(left, self.parts, join_keys, "_left", "_right", split_by)
        right = _add_salts(right, self.parts, join_keys, "_right", "_left")
        join_keys += SALT_COLUMNS
        if group:
            joined = _join_partitioned_by_group(
                left, right, join_keys, how, [*group, *SALT_COLUMNS], headroom
            )
        else:
            # Repartition explicitly, or Spark may reuse a partitioning that ignores the salt.
            joined = left.repartition(*join_keys).join(
                right.repartition(*join_keys), join_keys, how
            )
        # Drop unmatched replicas: a row is only replicated if its key exists on the other side.
        replica_count_cols = ["_left_visits", "_right_visits"]
        return joined.filter(
            all_not_null(*replica_count_cols) | (coalesce(*replica_count_cols) == 1)
        ).drop(*SALT_COLUMNS, *replica_count_cols)


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate over the same ``keys`` without forcing a hot key into one task.

    The aggregate would normally share a stage with the join. A separate stage gives AQE its size
    first, so Spark can broadcast it if it is small and otherwise split skewed partitions.
    """
    return rows.join(summary.repartition(xxhash64(*keys)), list(keys), how)


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level ``aggregates`` to each row. The grouping ``keys`` must not be null.

    Unlike a window, which processes each group in a single task, this join distributes a large
    group across tasks. ``rows`` is computed only once.
    """
    rows = materialize(rows, "grouped")
    totals = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_summary(rows, totals, keys)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    rows_per_part: int = ROWS_PER_PARTITION,
    group: Sequence[str] = (),
    rows_per_group: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Return the same rows as ``left.join(right, join_keys, how)``, salting the hot keys.

    Spark never splits skewed partitions on the nullable side of an outer join. Instead, hot keys
    (including nulls) are detected by sampling, their rows are salted, and the other side's rows
    are replicated for each salt. Sampling affects only the partitioning, never the result.

    Rows with the same values for ``group``, a subset of the join keys, are co-located. A group
    larger than ``rows_per_group`` is partitioned by the full key instead. When ``group`` is given,
    the join keys must have the same types on both sides.
    """
    if not group:
        return HotKeys.find(left, right, join_keys, rows_per_part).join(
            left, right, join_keys, how
        )
    hot_groups = HotKeys.find(left, right, group, min(rows_per_group, rows_per_part))
    if hot_groups.parts is None:
        return hot_groups.join(left, right, join_keys, how, group)
    hot_keys = HotKeys.find(left, right, join_keys, rows_per_part)
    partition_hash = when(col("_is_hot"), F.hash(*join_keys)).otherwise(F.hash(*group))
    left, right = (
        flag_possible_matches(df, hot_groups.parts.select("_key.*"), "_is_hot", *group)
        .withColumn("_group", partition_hash)
        .drop("_is_hot")
        for df in (left, right)
    )
    return hot_keys.join(left, right, [*join_keys, "_group"], how, ["_group"]).drop(
        "_group"
    )


def _join_partitioned_by_group(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    how: str,
    group: Sequence[str],
    headroom: float,
) -> DataFrame:
    """Join with both sides partitioned only by ``group``, a subset of ``join_keys``.

    By default, Spark overrides a plain repartition on a subset of the join keys, but it preserves
    a repartition by ID.
    """
    n_partitions = _get_group_partition_count(left.sparkSession, headroom)
    left, right = (
        df.withColumn("_task", pmod(F.hash(*group), n_partitions)).repartitionById(
            n_partitions, "_task"
        )
        for df in (left, right)
    )
    return left.join(right, [*join_keys, "_task"], how).drop("_task")


def _get_group_partition_count(spark: SparkSession, headroom: float) -> int:
    """Return the session's shuffle partition count scaled by ``headroom``.

    Scaling never crosses the bypass merge threshold, above which Spark buffers shuffle rows in
    memory to sort them.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    scaled = math.ceil(headroom * shuffle_partitions)
    return (
        scaled
        if shuffle_partitions > bypass_threshold
        else min(scaled, bypass_threshold)
    )


def _estimate_hot_key_partitions(
    left: DataFrame, right: DataFrame, join_keys: list[str], rows_per_part: int
) -> DataFrame:
    fraction = min(1.0, SAMPLED_ROWS_PER_PARTITION / rows_per_part)

    def estimate_partition_count(on_side: Column) -> Column:
        return greatest(ceil(count_if(on_side) / (fraction * rows_per_part)), lit(1))

    return (
        left.select(*join_keys, lit(True).alias("is_left"))
        .union(right.select(*join_keys, lit(False)))
        .sample(fraction, seed=0)
        .groupBy(struct(*join_keys).alias("_key"))
        .agg(
            estimate_partition_count(col("is_left")).alias("_left_parts"),
            estimate_partition_count(~col("is_left")).alias("_right_parts"),
        )
        .filter(greatest("_left_parts", "_right_parts") > 1)
    )


def _add_salts(
    rows: DataFrame,
    partition_counts: DataFrame,
    join_keys: list[str],
    side: str,
    other_side: str,
    split_by: str | None = None,
) -> DataFrame:
    """Assign each row a salt for its own side and replicate it for every salt of the other side.

    Duplicate rows differ only by their position in the table, which is stable across scan retries.
    """
    salt_source = col(split_by) if split_by else monotonically_increasing_id()
    sampled_key = struct(*partition_counts.schema["_key"].dataType.names)
    n_salts = coalesce(f"{side}_parts", lit(1))
    n_replicas = coalesce(
        when(all_not_null(*join_keys), col(f"{other_side}_parts")), lit(1)
    )
    return (
        rows.withColumns({"_key": sampled_key, "_place": salt_source})
        .join(partition_counts, "_key", "left")
        .withColumns(
            {
                f"{side}_salt": pmod(F.hash("_place"), n_salts),
                f"{side}_visits": n_replicas,
            }
        )
        .withColumn(
            f"{other_side}_salt", explode(sequence(lit(0).cast("long"), n_replicas - 1))
        )
        .drop("_place", *partition_counts.columns)
    )
