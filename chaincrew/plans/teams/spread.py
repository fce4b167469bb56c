"""Play-level EPA per team: distributions, top plays, samples and confidence intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, row_number, when, xxhash64

from chaincrew.functions.aggregates import sum_or_zero
from chaincrew.functions.predicates import (
    all_not_null,
    is_finite,
    is_scrimmage_with_epa,
    is_scrimmage,
    play_kind,
)
from chaincrew.operators.bootstrap import bootstrap_mean
from chaincrew.operators.dedupe import deduplicate_play_columns
from chaincrew.operators.quantiles import SortedValues
from chaincrew.operators.sides import OFFENSE, explode_by_side, value_for_side
from chaincrew.operators.skew import join_summary
from chaincrew.operators.top import top_n_distinct
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import PLAYS

# Tukey's rule: a value more than this many interquartile ranges outside [Q1, Q3] is an outlier.
IQR_MULTIPLIER = 1.5


def epa_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of EPA per offense and play kind."""
    group_cols = ["season", "team", "kind"]
    plays_df = explode_by_side(
        _read_finite_epa_plays(spark, data_dir), OFFENSE
    ).withColumn("kind", play_kind())
    epa = SortedValues.of(plays_df, group_cols, "epa")
    quartiles_df = epa.summarize(
        n_plays=epa.count(),
        q1=epa.quantile(0.25),
        median=epa.quantile(0.5),
        q3=epa.quantile(0.75),
    )
    outlier_margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_inlier = col("epa").between(
        col("q1") - outlier_margin, col("q3") + outlier_margin
    )
    return (
        join_summary(epa.counts, quartiles_df, group_cols)
        .groupBy(*quartiles_df.columns)
        .agg(
            F.min(when(is_inlier, col("epa"))).alias("whisker_low"),
            F.max(when(is_inlier, col("epa"))).alias("whisker_high"),
            sum_or_zero(when(~is_inlier, col("count"))).alias("n_outliers"),
        )
    )


def top_plays(spark: SparkSession, data_dir: str, per_team: int = 10) -> DataFrame:
    """Return each offense's and defense's best plays by EPA per season, with descriptions."""
    plays_df = explode_by_side(
        read_table(spark, data_dir, PLAYS).filter(is_scrimmage_with_epa())
    )
    return top_n_distinct(
        plays_df,
        groups=["season", "side", "team"],
        identity=["game_id", "play_id"],
        score=value_for_side(col("epa"), -col("epa")),
        limit=per_team,
    ).select(
        "season",
        "side",
        "team",
        "position",
        "game_id",
        "play_id",
        "week",
        "epa",
        "description",
    )


def sample_plays_per_team(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` plays per offense and season, with sampling weights.

    Plays are ordered by a hash of their key, so reruns and task retries produce the same sample.
    """
    group_cols = ["season", "team"]
    plays_df = _read_finite_epa_plays(spark, data_dir).filter(all_not_null("posteam"))
    plays_df = plays_df.select(
        "game_id", "play_id", "season", col("posteam").alias("team"), "epa"
    )
    key_hash = xxhash64("game_id", "play_id", lit(seed))
    # Spark applies the rank limit before the shuffle, so no task receives all of a team's plays.
    sample_rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(key_hash, "game_id", "play_id")
    )
    n_plays = count("epa")
    weights_df = plays_df.groupBy(*group_cols).agg(
        (n_plays / least(n_plays, lit(size))).alias("weight")
    )
    return (
        plays_df.withColumn("draw", sample_rank)
        .filter(col("draw") <= size)
        .join(weights_df, group_cols)
        .select(*plays_df.columns, "weight")
    )


def bootstrap_epa_intervals(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compute each offense's and defense's mean EPA with a 95% bootstrap confidence interval."""
    return bootstrap_mean(
        explode_by_side(_read_finite_epa_plays(spark, data_dir)),
        groups=["season", "side", "team"],
        value="epa",
        row_seed=xxhash64("game_id", "play_id", lit(seed)),
    ).withColumnsRenamed({"count": "n_plays", "mean": "epa"})


def _read_finite_epa_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    plays_df = read_table(spark, data_dir, PLAYS)
    value_cols = ("posteam", "defteam", "pass", "epa")
    return deduplicate_play_columns(
        plays_df, is_scrimmage() & is_finite("epa"), *value_cols
    )
