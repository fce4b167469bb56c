"""Streaming job that records when each passer qualifies for the quarterback chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from chaincrew.functions.predicates import all_not_null, is_dropback
from chaincrew.operators.dedupe import deduplicate_plays, get_latest_per_key
from chaincrew.plans.charts.catalog import QUALIFYING_DROPBACKS
from chaincrew.plans.charts.summaries import PASSER_KEY
from chaincrew.sources.ledger import BatchBounds
from chaincrew.sources.schemas import PLAY_KEY, PLAYS
from chaincrew.sources.stored import StoredTable
from chaincrew.sources.workspace import new_folder_path
from chaincrew.streaming.feeds import open_input_stream, run_until_caught_up

SEASON_ORDER = ["week", "game_id", "play_id"]
DECIDING_DROPBACK = QUALIFYING_DROPBACKS + 1


def stream_passer_qualification(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each passer's qualifying play per season, with the mean EPA through that play.

    State is limited to each passer's earliest 91 dropbacks. A late-arriving play can evict one and
    update the qualification event, but an evicted dropback can never affect the result again.
    """
    out_dir = f"{out_dir or new_folder_path(spark, 'stream')}/passer_qualification"
    passer_columns = ["passer_player_id", "passer_player_name"]
    columns = [*PLAY_KEY, "week", *passer_columns, "posteam", "pass", "epa"]
    dropbacks = (
        open_input_stream(spark, data_dir, PLAYS, out_dir, columns)
        .withColumnsRenamed({"passer_player_name": "name", "posteam": "team"})
        .filter(is_dropback() & all_not_null(*PASSER_KEY))
        .select(*PASSER_KEY, *SEASON_ORDER, "team", "epa")
    )
    state_table = StoredTable.like(dropbacks, f"{out_dir}/earliest_dropbacks")
    event_table = StoredTable.like(dropbacks, f"{out_dir}/announcements")

    def process_batch(batch: DataFrame, _: int) -> None:
        season_filter = BatchBounds.of(batch).has_season()
        candidates = state_table.read().filter(season_filter).unionByName(batch)
        state_table.replace_partitions(_get_earliest_dropbacks(candidates))
        event_table.replace_partitions(
            _get_qualification_events(state_table.read().filter(season_filter))
        )

    run_until_caught_up(dropbacks, f"{out_dir}/checkpoint", process_batch)
    return event_table.read()


def _get_earliest_dropbacks(dropbacks: DataFrame) -> DataFrame:
    """Return each passer's first ``DECIDING_DROPBACK`` distinct dropbacks per season.

    Spark applies the limit in each task before the shuffle, which prevents skew on any one passer.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*PASSER_KEY).orderBy(*SEASON_ORDER)
    )
    ranked = deduplicate_plays(dropbacks).withColumn("number", row_number)
    return ranked.filter(col("number") <= DECIDING_DROPBACK)


def _get_qualification_events(earliest_dropbacks: DataFrame) -> DataFrame:
    latest = get_latest_per_key(
        earliest_dropbacks, PASSER_KEY, SEASON_ORDER, epa=avg("epa"), count=count("*")
    )
    return latest.filter(col("count") == DECIDING_DROPBACK)
