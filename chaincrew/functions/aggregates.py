"""Aggregate expressions over plays."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from chaincrew.functions.predicates import is_success


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Perform true division, returning null instead of raising on a zero denominator."""
    return try_divide(numerator, denominator)


def rate_where(condition: Column) -> Column:
    """Return the fraction of the group's rows matching ``condition``, treating null as false."""
    return safe_divide(count_if(condition), count("*"))


def success_rate() -> Column:
    """Return the success rate over plays with non-null EPA, or null if there are none."""
    return safe_divide(count_if(is_success()), count("epa"))


def sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def first_play_value(column: Column | str) -> Column:
    """Return the value at the group's lowest ``play_id``, even if it is null."""
    return min_by(column, "play_id")


def last_play_value(column: Column | str) -> Column:
    """Return the value at the group's highest ``play_id``, even if it is null."""
    return max_by(column, "play_id")


def weighted_mode(value_col: str, count_col: str) -> Column:
    """Return the most frequent non-null value of ``value_col``, weighted by ``count_col``.

    Ties go to the value that sorts first.
    """
    candidate = when(col(value_col).isNotNull(), struct(-col(count_col), value_col))
    return F.min(candidate)[value_col]


def sum_excluding_current_row(column: str, window: WindowSpec) -> Column:
    """Sum ``column`` over an ordered window, excluding the current row.

    The preceding and following rows are summed separately. Subtracting the current row from the
    partition total would propagate its rounding error or infinite value into the result.
    """
    preceding_sum = F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    following_sum = F.sum(column).over(window.rowsBetween(1, Window.unboundedFollowing))
    return zeroifnull(preceding_sum) + zeroifnull(following_sum)
