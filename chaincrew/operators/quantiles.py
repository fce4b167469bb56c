"""Exact quantiles for groups of any size.

Spark's built-in exact percentile holds all of a group's values in one buffer. This module instead
counts each distinct value, runs a distributed sort, and looks up quantiles by cumulative count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from chaincrew.operators.ordered import OrderedGroups
from chaincrew.operators.skew import join_summary


@dataclass(frozen=True)
class SortedValues:
    """Counts of a column's non-null values, sorted by value within each group."""

    ordered: OrderedGroups
    value: str

    @classmethod
    def of(cls, df: DataFrame, groups: Sequence[str], value: str) -> SortedValues:
        """Build sorted value counts, dropping rows with a null value or group key."""
        counts = df.dropna(subset=[*groups, value]).groupBy(*groups, value).count()
        return cls(OrderedGroups.by_range(counts, groups, [value]), value)

    @property
    def counts(self) -> DataFrame:
        """Each group's distinct values with their ``count``."""
        return self.ordered.rows

    def summarize(self, **aggregates: Column) -> DataFrame:
        """Return one row per group with ``aggregates`` built from `count`, `mean` and `quantile`."""
        groups = list(self.ordered.keys)
        group_sizes = self.counts.groupBy(*groups).agg(F.sum("count").alias("_size"))
        cumulative_counts = self.ordered.running_sums(_end=col("count")).rows
        return (
            join_summary(cumulative_counts, group_sizes, groups)
            .groupBy(*groups)
            .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        )

    def count(self) -> Column:
        return F.sum("count")

    def mean(self) -> Column:
        return F.sum(col(self.value) * col("count")) / F.sum("count")

    def quantile(self, fraction: float) -> Column:
        """Return the quantile, linearly interpolated at zero-based index ``fraction * (n - 1)``."""
        index = fraction * (col("_size") - 1)
        lower = self._at(floor(index))
        upper = self._at(ceil(index))
        return lower + (upper - lower) * F.max(index - floor(index))

    def _at(self, index: Column) -> Column:
        return F.min(when(col("_end") > index, col(self.value)))
