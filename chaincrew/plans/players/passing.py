"""Season and career reports for passers and receivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    lit,
    max_by,
    min_by,
    row_number,
    stddev_pop,
    struct,
    when,
)

from chaincrew.functions.aggregates import (
    weighted_mode,
    safe_divide,
    rate_where,
    sum_or_zero,
)
from chaincrew.functions.predicates import (
    all_not_null,
    has_epa,
    is_dropback_with_passer,
    is_dropback,
    is_finite,
    is_flag_set,
    is_success,
)
from chaincrew.functions.totals import TotalsAggregator, epa_totals
from chaincrew.operators.dedupe import (
    BLOCK_COLUMN,
    deduplicate_play_columns,
    deduplicate_plays_by_game,
)
from chaincrew.operators.neighbors import nearest_neighbors
from chaincrew.operators.ordered import OrderedGroups, lag_over_window
from chaincrew.operators.skew import with_group_totals
from chaincrew.plans.charts.catalog import QUALIFYING_DROPBACKS
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import PLAYS
from chaincrew.sources.workspace import materialize

PASSER = "passer_player_id"
CAREER_ORDER = ["season", "week", "game_id", "play_id"]
ROLLING_DROPBACKS = 100
PROFILE_DROPBACKS = 30


def passer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, outcomes and EPA rank for each season's qualified passers.

    Passers are grouped by ID and labeled with the most frequent spelling of their name.
    """
    counts = {
        "completions": count_if(is_flag_set("complete_pass")),
        "yards": sum_or_zero(when(is_flag_set("complete_pass"), col("yards_gained"))),
        "touchdowns": count_if(is_flag_set("touchdown")),
        "interceptions": count_if(is_flag_set("interception")),
        "sacks": count_if(is_flag_set("sack")),
    }
    outcome_columns = (
        "complete_pass",
        "yards_gained",
        "touchdown",
        "interception",
        "sack",
    )
    qualified = (
        _read_dropbacks(spark, data_dir, "passer_player_name", *outcome_columns)
        .groupBy("season", PASSER, "passer_player_name")
        .agg(*epa_totals(), *(count.alias(name) for name, count in counts.items()))
        .groupBy("season", PASSER)
        .agg(
            weighted_mode("passer_player_name", "n_plays").alias("name"),
            TotalsAggregator().n_plays.alias("dropbacks"),
            *(F.sum(name).alias(name) for name in counts),
            TotalsAggregator().mean_epa.alias("epa"),
            TotalsAggregator().success_rate.alias("success_rate"),
        )
        .filter(col("dropbacks") > QUALIFYING_DROPBACKS)
    )
    qualified = materialize(qualified, "passers")
    ranked = (
        OrderedGroups.by_range(qualified, ["season"], [desc("epa")])
        .ranked("epa_rank")
        .rows
    )
    return ranked.withColumn("epa_rank", when(has_epa(), col("epa_rank").cast("int")))


def passer_rolling_epa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the passer's 100-dropback rolling and career-to-date mean EPA at each dropback."""
    dropbacks = _read_dropbacks(spark, data_dir, "week").filter(has_epa())
    lookback = ROLLING_DROPBACKS - 1
    careers = (
        OrderedGroups.by_range(dropbacks, [PASSER], CAREER_ORDER)
        .running_sums(dropback_number=lit(1), epa_so_far=col("epa"))
        .looking_back(
            lookback,
            recent=lambda window: avg("epa").over(window.rowsBetween(-lookback, 0)),
        )
    )
    return careers.rows.select(
        "game_id",
        "play_id",
        PASSER,
        "dropback_number",
        when(col("dropback_number") >= ROLLING_DROPBACKS, col("recent")).alias(
            "rolling_epa"
        ),
        (col("epa_so_far") / col("dropback_number")).alias("career_epa"),
    )


def passer_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each passer's continuous team stints. Returning to a team starts a new stint."""
    team_changed = ~col("team").eqNullSafe(col("team_before"))
    plays = read_table(spark, data_dir, PLAYS).withColumnRenamed("posteam", "team")
    dropbacks = plays.filter(is_dropback_with_passer() & all_not_null("team"))
    game_stints = (
        OrderedGroups.by_range(
            _aggregate_game_stints(dropbacks), [PASSER], CAREER_ORDER
        )
        .looking_back(1, team_before=lag_over_window("team"))
        .running_sums(stint=team_changed.cast("int"))
    )
    sort_key = struct(*CAREER_ORDER)
    return game_stints.rows.groupBy(
        PASSER, col("stint").cast("int").alias("stint"), "team"
    ).agg(
        min_by("game_id", sort_key).alias("first_game_id"),
        max_by("game_id", sort_key).alias("last_game_id"),
        count_distinct("game_id").alias("n_games"),
        TotalsAggregator().n_plays.alias("dropbacks"),
        TotalsAggregator().mean_epa.alias("epa"),
    )


def similar_passers(
    spark: SparkSession, data_dir: str, per_season: int = 5
) -> DataFrame:
    """Find each passer season's exact nearest neighbors among other passers' seasons.

    Features are EPA and success, completion and sack rates, each scaled by its standard deviation.
    """
    metrics = {
        "epa": avg("epa"),
        "success_rate": rate_where(is_success()),
        "completion_rate": rate_where(is_flag_set("complete_pass")),
        "sack_rate": rate_where(is_flag_set("sack")),
    }
    profiles = materialize(
        _read_dropbacks(spark, data_dir, "complete_pass", "sack")
        .filter(is_finite("epa"))
        .groupBy(col(PASSER).alias("owner"), col("season").alias("item"))
        .agg(
            F.count("*").alias("dropbacks"),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
        .filter(col("dropbacks") >= PROFILE_DROPBACKS),
        "profiles",
    )
    stddevs = profiles.agg(
        *(
            when(F.min(name) < F.max(name), stddev_pop(name)).alias(name)
            for name in metrics
        )
    ).first()
    scaled = [
        col(name) / stddevs[name] if stddevs[name] else lit(0.0) for name in metrics
    ]
    neighbors = nearest_neighbors(
        profiles.withColumn("at", array(*scaled)), len(metrics), per_season
    )
    return neighbors.withColumnsRenamed(
        {
            "owner": PASSER,
            "item": "season",
            "other_owner": "similar_passer_id",
            "other_item": "similar_season",
        }
    )


def receiver_target_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each receiver's team target share, catches, air yards, EPA and primary passer."""
    is_target = is_dropback() & all_not_null("receiver_player_id", "posteam")
    receiver_key = ["season", "team", "receiver_player_id"]
    columns = (
        "posteam",
        "receiver_player_id",
        PASSER,
        "complete_pass",
        "air_yards",
        "epa",
    )
    receivers = (
        deduplicate_play_columns(
            read_table(spark, data_dir, PLAYS), is_target, *columns
        )
        .withColumnRenamed("posteam", "team")
        .groupBy(*receiver_key, PASSER)
        .agg(
            *epa_totals(),
            count_if(is_flag_set("complete_pass")).alias("catches"),
            F.sum("air_yards").alias("air_yards"),
            F.count("air_yards").alias("n_measured"),
        )
        .groupBy(*receiver_key)
        .agg(
            TotalsAggregator().n_plays.alias("targets"),
            F.sum("catches").alias("catches"),
            safe_divide(F.sum("air_yards"), F.sum("n_measured")).alias(
                "mean_air_yards"
            ),
            TotalsAggregator().mean_epa.alias("epa"),
            weighted_mode(PASSER, "n_plays").alias("main_passer_id"),
        )
    )
    return with_group_totals(
        receivers, ["season", "team"], team_targets=F.sum("targets")
    ).select(
        *receiver_key,
        "targets",
        "catches",
        (col("targets") / col("team_targets")).alias("target_share"),
        "mean_air_yards",
        "epa",
        "main_passer_id",
    )


def _read_dropbacks(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated dropbacks with their passer, EPA and ``columns``."""
    plays = read_table(spark, data_dir, PLAYS)
    return deduplicate_play_columns(
        plays, is_dropback_with_passer(), PASSER, "epa", *columns
    )


def _aggregate_game_stints(dropbacks: DataFrame) -> DataFrame:
    """Pre-aggregate a passer's consecutive dropbacks per team and game to reduce the rows sorted.

    Uses gaps and islands: the per-game and per-team row numbers differ by a constant within a run.
    """
    game_key = [PASSER, "season", "week", "game_id"]
    game_row_number, team_row_number = (
        row_number().over(Window.partitionBy(*key, BLOCK_COLUMN).orderBy("play_id"))
        for key in (game_key, [*game_key, "team"])
    )
    return (
        deduplicate_plays_by_game(
            dropbacks.select(*game_key, "play_id", "team", "epa"), game_key
        )
        .withColumn("run", game_row_number - team_row_number)
        .groupBy(*game_key, BLOCK_COLUMN, "team", "run")
        .agg(F.min("play_id").alias("play_id"), *epa_totals())
        .drop(BLOCK_COLUMN, "run")
    )
