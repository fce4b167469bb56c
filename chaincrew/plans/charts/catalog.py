"""Chart definitions.

Each factory defines one kind of chart, and `PUBLISHED_CHARTS` lists the 27 that a refresh
publishes. Definitions are declarative; `build_chart_records` evaluates any number of them together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, when

from chaincrew.arguments import require_non_empty_distinct, lookup_choice
from chaincrew.functions import predicates
from chaincrew.functions.aggregates import safe_divide
from chaincrew.functions.totals import TotalsAggregator
from chaincrew.operators.joins import looks_with
from chaincrew.operators.sides import DEFENSE, OFFENSE, is_side
from chaincrew.plans.charts.inputs import ChartInputs
from chaincrew.plans.charts.summaries import (
    ShortSeriesTotals,
    design_totals,
    play_totals,
)
from chaincrew.sources.schemas import TAG_COLUMNS
from chaincrew.sources.site import PASSER_CHART

SCATTER = "scatter"
BUBBLE = "bubble"

SIDE_PREFIXES = {OFFENSE: "off", DEFENSE: "def"}
DOWN_GROUPS = {
    predicates.EARLY_DOWNS: "early_downs",
    predicates.LATE_DOWNS: "late_downs",
}
DESIGN_TAGS = {
    tag: column for tag, column in TAG_COLUMNS.items() if tag != "play_action"
}
PLAY_FLAGS = tuple(predicates.PLAY_TYPE_FLAGS.values())

# A passer needs more dropbacks than this in a season to be charted.
QUALIFYING_DROPBACKS = 90


@dataclass(frozen=True, eq=False)
class TeamChart:
    """A chart with one point per team.

    The axes are aggregate expressions over ``summary`` and reference its ``splits`` columns.
    """

    name: str
    x: Column
    y: Column
    r: Column | None = None
    splits: tuple[str, ...] = ()
    summary: Callable[[ChartInputs, Sequence[str]], DataFrame] = play_totals

    @property
    def shape(self) -> str:
        return SCATTER if self.r is None else BUBBLE


@dataclass(frozen=True)
class PasserChart:
    """A bubble chart of play-action EPA and success rate per passer and team, sized by dropbacks."""

    more_dropbacks_than: int = QUALIFYING_DROPBACKS
    name = PASSER_CHART
    shape = BUBBLE


Chart = TeamChart | PasserChart


def epa() -> TeamChart:
    """Define a chart of offensive EPA per play vs. EPA per play allowed."""
    offense = TotalsAggregator(is_side(OFFENSE))
    defense = TotalsAggregator(is_side(DEFENSE))
    return TeamChart("epa", x=offense.mean_epa, y=defense.mean_epa)


def success() -> TeamChart:
    """Define a chart of offensive success rate vs. success rate allowed."""
    offense = TotalsAggregator(is_side(OFFENSE))
    defense = TotalsAggregator(is_side(DEFENSE))
    return TeamChart("succ", x=offense.chart_success_rate, y=defense.chart_success_rate)


def success_and_epa(side: str) -> TeamChart:
    """Define a chart of EPA per play vs. success rate on all scrimmage plays."""
    return _build_efficiency_chart(_build_chart_name(side, "succ_epa"), is_side(side))


def play_type(side: str, kind: str) -> TeamChart:
    """Define a chart of EPA per play vs. success rate on 'dropback' or 'rush' plays."""
    return _build_efficiency_chart(
        _build_chart_name(side, kind),
        is_side(side) & predicates.is_play_type(kind),
        PLAY_FLAGS,
    )


def dropback_and_rush(side: str) -> TeamChart:
    """Define a chart of EPA per dropback vs. EPA per rush. A play with both flags counts in both."""
    return TeamChart(
        _build_chart_name(side, "dropback_rush"),
        x=TotalsAggregator(is_side(side) & predicates.is_dropback()).mean_epa,
        y=TotalsAggregator(is_side(side) & predicates.is_rush()).mean_epa,
        splits=PLAY_FLAGS,
    )


def on_downs(side: str, downs: Iterable[int]) -> TeamChart:
    """Define a chart of EPA per play vs. success rate on the given downs."""
    sorted_downs = tuple(sorted(require_non_empty_distinct("downs", downs)))
    label = DOWN_GROUPS.get(sorted_downs, "downs_" + "_".join(map(str, sorted_downs)))
    return _build_efficiency_chart(
        _build_chart_name(side, label),
        is_side(side) & predicates.is_on_down(sorted_downs),
        ("down",),
    )


def short_yardage(side: str, max_yards: int = predicates.SHORT_MAX_YARDS) -> TeamChart:
    """Define a chart of EPA per short-yardage play vs. the conversion rate of those series."""
    label = "short" if max_yards == predicates.SHORT_MAX_YARDS else f"short_{max_yards}"
    return TeamChart(
        _build_chart_name(side, label),
        x=TotalsAggregator(is_side(side)).mean_epa,
        y=avg(when(is_side(side), col("series_success"))),
        summary=ShortSeriesTotals(max_yards),
    )


def play_design(side: str, tag: str) -> TeamChart:
    """Define a bubble chart of EPA vs. success rate on plays with a design tag, sized by usage.

    Usage is the number of tagged plays with an EPA value (including kicks) divided by the number
    of scrimmage plays, so it can exceed 1.
    """
    lookup_choice("tag", tag, DESIGN_TAGS)
    tagged = TotalsAggregator(is_side(side), times=looks_with(tag))
    scrimmage = TotalsAggregator(
        is_side(side) & predicates.is_scrimmage(), times="n_looks"
    )
    return TeamChart(
        _build_chart_name(side, tag),
        x=tagged.mean_epa,
        y=tagged.chart_success_rate,
        r=safe_divide(tagged.n_with_epa, scrimmage.n_plays),
        splits=(*PLAY_FLAGS, "n_looks", looks_with(tag)),
        summary=design_totals,
    )


def _build_efficiency_chart(
    name: str, play_filter: Column, splits: tuple[str, ...] = ()
) -> TeamChart:
    totals = TotalsAggregator(play_filter)
    return TeamChart(
        name, x=totals.mean_epa, y=totals.chart_success_rate, splits=splits
    )


def _build_chart_name(side: str, label: str) -> str:
    return f"{lookup_choice('side', side, SIDE_PREFIXES)}_{label}"


_SIDE_CHART_FACTORIES: dict[str, Callable[[str], TeamChart]] = {
    **{kind: partial(play_type, kind=kind) for kind in predicates.PLAY_TYPE_FLAGS},
    "dropback_rush": dropback_and_rush,
    "succ_epa": success_and_epa,
    **{label: partial(on_downs, downs=downs) for downs, label in DOWN_GROUPS.items()},
    "short": short_yardage,
    **{tag: partial(play_design, tag=tag) for tag in DESIGN_TAGS},
}

PUBLISHED_CHARTS: dict[str, Callable[[], Chart]] = {
    "epa": epa,
    "succ": success,
    **{
        _build_chart_name(side, label): partial(factory, side)
        for label, factory in _SIDE_CHART_FACTORIES.items()
        for side in SIDE_PREFIXES
    },
    PASSER_CHART: PasserChart,
}


def get_charts_by_name(names: Iterable[str]) -> list[Chart]:
    """Look up published chart definitions by name."""
    return [
        lookup_choice("chart", name, PUBLISHED_CHARTS)()
        for name in require_non_empty_distinct("charts", names)
    ]


def get_charts_for_sides(labels: Iterable[str], side: str | None = None) -> list[Chart]:
    """Look up published charts by label (e.g. 'rush') for ``side``, or for both sides if None."""
    sides = list(SIDE_PREFIXES) if side is None else [side]
    return get_charts_by_name(
        _build_chart_name(side, label) for label in labels for side in sides
    )
