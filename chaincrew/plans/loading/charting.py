"""Maintain a table of the latest charting record per play to avoid double counting."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from chaincrew.concurrency import run_concurrently
from chaincrew.functions.predicates import all_not_null
from chaincrew.operators.dedupe import get_latest_per_key
from chaincrew.operators.skew import join_summary
from chaincrew.plans.loading.team_weeks import WEEK_KEY
from chaincrew.sources.inputs import read_table
from chaincrew.sources.ledger import BatchBounds, AppendOnlyTable
from chaincrew.sources.schemas import CHARTING, PLAY_KEY, TAG_COLUMNS
from chaincrew.sources.stored import StoredTable
from chaincrew.sources.workspace import materialize, new_folder_path

CHARTING_RECORD_KEY = ["charting_id"]
CHARTING_COLUMNS = [
    *PLAY_KEY,
    "charting_id",
    "date_pulled",
    "week",
    *TAG_COLUMNS.values(),
]
VERSION_ORDER = ["date_pulled", "charting_id"]


def merge_charting(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Merge the charting table in batches and return the latest tags for each play.

    The ``date_pulled`` range is split into ``deliveries`` periods. Each is committed separately to
    simulate regular incremental loads.
    """
    out_dir = out_dir or new_folder_path(spark, "charting")
    charting = read_table(spark, data_dir, CHARTING)
    for period_filter in _build_period_filters(charting, deliveries):
        merge_delivery(charting.filter(period_filter), out_dir)
    return latest_charting(charting, out_dir).read()


def merge_delivery(batch: DataFrame, out_dir: str) -> None:
    """Merge one batch of charting rows into the tables in ``out_dir``.

    The batch's plays are recomputed from an append-only history of all charting records, so merges
    are idempotent and order-independent. Only week partitions containing those plays before or
    after the merge are rewritten. Rows with a null in the play key are quarantined.
    """
    batch = materialize(batch, "delivery")
    bounds = BatchBounds.of(batch)
    has_key = all_not_null(*PLAY_KEY)
    valid_rows = batch.filter(has_key).select(*CHARTING_COLUMNS)
    history = AppendOnlyTable.like(
        valid_rows, f"{out_dir}/charting_looks", CHARTING_RECORD_KEY
    )
    quarantine = AppendOnlyTable.like(
        batch, f"{out_dir}/charting_quarantine", CHARTING_RECORD_KEY
    )
    run_concurrently(
        batch.sparkSession,
        lambda: history.add(valid_rows, bounds),
        lambda: quarantine.add(batch.filter(~has_key), bounds),
    )
    target = latest_charting(batch, out_dir)
    batch_keys = valid_rows.select(*PLAY_KEY).distinct()
    affected_history = join_summary(
        history.within(bounds), batch_keys, PLAY_KEY, "left_semi"
    )
    merged = materialize(_get_latest_charting(affected_history), "latest-looks")
    existing = target.read().filter(bounds.has_season())
    superseded = existing.filter(bounds.has_game()).join(merged, PLAY_KEY, "left_semi")
    weeks = merged.unionByName(superseded).select(*WEEK_KEY).distinct().collect()
    unchanged = existing.filter(_in_weeks(weeks)).join(merged, PLAY_KEY, "left_anti")
    target.replace_partitions(
        unchanged.unionByName(merged).hint("rebalance", *WEEK_KEY), weeks
    )


def latest_charting(like: DataFrame, out_dir: str) -> StoredTable:
    """Return the table of latest tags in ``out_dir``, deriving its schema from ``like``."""
    return StoredTable.like(
        _get_latest_charting(like), f"{out_dir}/latest_charting", WEEK_KEY
    )


def _build_period_filters(charting: DataFrame, count: int) -> list[Column]:
    """Build filters for equal time periods, using simple range predicates for file skipping."""
    date_pulled = col("date_pulled")
    min_ts, max_ts = charting.agg(
        F.min(unix_seconds(date_pulled)), F.max(unix_seconds(date_pulled))
    ).first()
    min_ts, duration = min_ts or 0, (max_ts or 0) + 1 - (min_ts or 0)
    bounds = [
        timestamp_seconds(lit(min_ts + duration * n // count)) for n in range(count + 1)
    ]
    first_filter, *other_filters = (
        (date_pulled >= start) & (date_pulled < end) for start, end in pairwise(bounds)
    )
    return [first_filter | date_pulled.isNull(), *other_filters]


def _in_weeks(weeks: list[Row]) -> Column:
    """Match the given season/week partitions. A null week is valid, as charting may omit it."""
    week = coalesce(col("week").cast("string"), lit(str(None)))
    return concat_ws("/", "season", week).isin(
        [f"{row.season}/{row.week}" for row in weeks]
    )


def _get_latest_charting(charting: DataFrame) -> DataFrame:
    return get_latest_per_key(
        charting.select(*CHARTING_COLUMNS),
        PLAY_KEY,
        VERSION_ORDER,
        n_versions=F.count("*"),
    )
