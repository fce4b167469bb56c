"""Additive EPA totals and the efficiency metrics derived from them.

Any set of plays is summarized by ``n_plays``, ``n_success``, ``n_failure`` and ``epa_sum``. These
measures are additive, so a job aggregates the plays once at the finest grain it needs and rolls up
all coarser metrics from that small table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, least, when

from chaincrew.functions.aggregates import safe_divide, sum_or_zero
from chaincrew.functions.predicates import is_failure, is_success

TOTAL_COLUMNS = ("n_plays", "n_success", "n_failure", "epa_sum")


def epa_totals() -> list[Column]:
    """Return the aggregate expressions that compute ``TOTAL_COLUMNS`` from plays."""
    totals = (
        count("*"),
        count_if(is_success()),
        count_if(is_failure()),
        sum_or_zero("epa"),
    )
    return [total.alias(name) for name, total in zip(TOTAL_COLUMNS, totals)]


class TotalsAggregator:
    """Aggregate expressions that roll up pre-aggregated totals, optionally filtered by ``where``.

    ``times`` names an optional frequency weight column. Rows with a null weight are ignored.
    """

    def __init__(self, where: Column | None = None, times: str | None = None) -> None:
        self._where = where
        self._times = times

    @cached_property
    def n_plays(self) -> Column:
        return self._add("n_plays")

    @cached_property
    def n_success(self) -> Column:
        return self._add("n_success")

    @cached_property
    def n_failure(self) -> Column:
        return self._add("n_failure")

    @cached_property
    def n_with_epa(self) -> Column:
        return self.n_success + self.n_failure

    @property
    def mean_epa(self) -> Column:
        return safe_divide(self._add("epa_sum"), self.n_with_epa)

    @property
    def success_rate(self) -> Column:
        return safe_divide(self.n_success, self.n_with_epa)

    @property
    def chart_success_rate(self) -> Column:
        """Success rate for charts; null unless there is at least one success and one failure."""
        return when(least(self.n_success, self.n_failure) > 0, self.success_rate)

    def _add(self, column: str) -> Column:
        weighted = (
            col(column) if self._times is None else col(column) * col(self._times)
        )
        return sum_or_zero(
            weighted if self._where is None else when(self._where, weighted)
        )
