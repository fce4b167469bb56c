"""Efficiency of charted play designs: individually, in combination and against the blitz."""

from __future__ import annotations

from functools import reduce
from operator import add, mul

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    explode,
    lit,
    sequence,
    sqrt,
    var_samp,
    when,
)

from chaincrew.functions.aggregates import safe_divide, rate_where
from chaincrew.functions.predicates import (
    all_not_null,
    has_tag,
    is_dropback,
    is_scrimmage_with_epa,
    is_flag_set,
)
from chaincrew.functions.totals import TotalsAggregator, epa_totals
from chaincrew.operators.dedupe import deduplicate_plays
from chaincrew.operators.joins import join_tags
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import (
    CHARTING,
    PARTICIPATION,
    PARTICIPATION_KEY,
    PLAYS,
    TAG_COLUMNS,
)

BLITZ_RUSHERS = 5

# A set of tags is encoded as a bitmask with one bit per tag.
TAG_BITS = {tag: 1 << index for index, tag in enumerate(TAG_COLUMNS)}
ALL_TAGS = sum(TAG_BITS.values())


def tag_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offense's EPA with and without each tag, and the difference's standard error.

    Plays with no charted value for a tag are excluded from both groups.
    """
    tag_flags = [has_tag(tag).alias(tag) for tag in TAG_COLUMNS]
    epa_with_tag = when(col("has"), col("epa"))
    epa_without_tag = when(~col("has"), col("epa"))
    variance = sum(
        safe_divide(var_samp(epa), count(epa))
        for epa in (epa_with_tag, epa_without_tag)
    )
    return (
        _read_charted_plays(
            spark, data_dir, is_scrimmage_with_epa() & all_not_null("posteam")
        )
        .withColumnRenamed("posteam", "team")
        .unpivot(["season", "team", "epa"], tag_flags, "tag", "has")
        .dropna(subset="has")
        .groupBy("season", "team", "tag")
        .agg(
            count(epa_with_tag).alias("n_with"),
            count(epa_without_tag).alias("n_without"),
            avg(epa_with_tag).alias("epa_with"),
            avg(epa_without_tag).alias("epa_without"),
            sqrt(variance).alias("std_error"),
        )
    )


def tag_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EPA, support (share of plays) and lift for every set of co-occurring tags.

    Plays are pre-aggregated by their exact tag set, which leaves at most 64 rows per season.
    Subset counts are then derived from those rows.
    """
    tag_mask = reduce(
        add, (when(has_tag(tag), bit).otherwise(0) for tag, bit in TAG_BITS.items())
    )
    mask_totals_df = (
        _read_charted_plays(spark, data_dir, is_scrimmage_with_epa())
        .groupBy("season", tag_mask.alias("held"))
        .agg(*epa_totals())
    )
    subsets_df = (
        mask_totals_df.withColumn("subset", explode(sequence(lit(0), lit(ALL_TAGS))))
        .filter(col("held").bitwiseAND(col("subset")) == col("subset"))
        .groupBy("season", "subset")
        .agg(
            TotalsAggregator().n_plays.alias("n_plays"),
            TotalsAggregator().mean_epa.alias("epa"),
        )
    )

    def count_plays_with_tags(subset_mask: int) -> Column:
        n_subset_plays = when(col("subset") == subset_mask, col("n_plays"))
        return F.max(n_subset_plays).over(Window.partitionBy("season"))

    # The empty tag set matches every play, so its count is the season total.
    n_season_plays = count_plays_with_tags(0)
    tag_membership = {
        tag: col("subset").bitwiseAND(bit) != 0 for tag, bit in TAG_BITS.items()
    }
    single_tag_supports = [
        when(
            tag_membership[tag], count_plays_with_tags(bit) / n_season_plays
        ).otherwise(1.0)
        for tag, bit in TAG_BITS.items()
    ]
    support = col("n_plays") / n_season_plays
    return subsets_df.select(
        "season",
        concat_ws(
            "+", *(when(is_member, tag) for tag, is_member in tag_membership.items())
        ).alias("tags"),
        "n_plays",
        "epa",
        support.alias("support"),
        (support / reduce(mul, single_tag_supports)).alias("lift"),
    ).filter(col("tags") != "")


def play_action_vs_pass_rush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each defense's sack rate and EPA allowed, split by blitz and play-action."""
    pass_rush_df = (
        read_table(spark, data_dir, PARTICIPATION)
        .filter(all_not_null("number_of_pass_rushers"))
        .groupBy(*PARTICIPATION_KEY)
        .agg((F.max("number_of_pass_rushers") >= BLITZ_RUSHERS).alias("is_blitz"))
    )
    return (
        _read_charted_plays(spark, data_dir, is_dropback() & all_not_null("defteam"))
        .filter(all_not_null("is_play_action"))
        .join(pass_rush_df, PARTICIPATION_KEY)
        .groupBy("season", col("defteam").alias("team"), "is_blitz", "is_play_action")
        .agg(
            count("*").alias("n_plays"),
            rate_where(is_flag_set("sack")).alias("sack_rate"),
            avg("epa").alias("epa"),
        )
    )


def _read_charted_plays(spark: SparkSession, data_dir: str, where: Column) -> DataFrame:
    plays_df = deduplicate_plays(read_table(spark, data_dir, PLAYS), where)
    return join_tags(plays_df, read_table(spark, data_dir, CHARTING))
