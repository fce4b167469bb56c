"""Consistency audits across plays, their side tables and the schedule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_set,
    count_if,
    equal_null,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType

from chaincrew.functions.aggregates import last_play_value, safe_divide, sum_or_zero
from chaincrew.functions.predicates import all_not_null, null_as_false
from chaincrew.operators.dedupe import deduplicate_plays
from chaincrew.sources import schemas
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import (
    CHARTING,
    GAMES,
    PARTICIPATION,
    PARTICIPATION_KEY,
    PLAY_KEY,
    PLAYS,
)

PROFILED_COLUMNS = {
    name: dtype for name, dtype in PLAYS.required.items() if name != "season"
}


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how missing, duplicate and orphaned keys affect joins, per side table and season."""
    plays = read_table(spark, data_dir, PLAYS)
    participation_audit, charting_audit = (
        _audit_keys(plays, read_table(spark, data_dir, table), table.name, key)
        for table, key in ((PARTICIPATION, PARTICIPATION_KEY), (CHARTING, PLAY_KEY))
    )
    return participation_audit.unionByName(charting_audit)


def game_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile scheduled and loaded games, and count each game's plays with side table rows."""
    participation_keys = (
        read_table(spark, data_dir, PARTICIPATION)
        .select(*PARTICIPATION_KEY)
        .distinct()
        .withColumn("has_participation", lit(True))
    )
    charted_plays = (
        read_table(spark, data_dir, CHARTING)
        .groupBy(*PLAY_KEY)
        .agg(collect_set("week").alias("charted_weeks"))
    )
    counts = {
        "n_plays": F.count("*"),
        "n_with_participation": F.count("has_participation"),
        "n_charted": F.count("charted_weeks"),
        "n_wrong_week": count_if(~array_contains("charted_weeks", col("week"))),
    }
    loaded_games = (
        deduplicate_plays(read_table(spark, data_dir, PLAYS))
        .join(charted_plays, PLAY_KEY, "left")
        .join(participation_keys, PARTICIPATION_KEY, "left")
        .groupBy("game_id")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            last_play_value("total_home_score").alias("last_home"),
            last_play_value("total_away_score").alias("last_away"),
        )
    )
    schedule = read_table(spark, data_dir, GAMES).withColumn("is_scheduled", lit(True))
    scores_match = equal_null("last_home", "home_score") & equal_null(
        "last_away", "away_score"
    )
    status = (
        when(~null_as_false(col("is_scheduled")), "unscheduled")
        .when(col("n_plays").isNull(), "no_plays")
        .when(~all_not_null("home_score", "away_score"), "no_result")
        .when(~scores_match, "score_differs")
        .otherwise("ok")
    )
    return schedule.join(loaded_games, "game_id", "full").select(
        "game_id",
        status.alias("status"),
        *(zeroifnull(name).alias(name) for name in counts),
    )


def charting_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each tag's inter-rater reliability on plays that were charted more than once.

    ``agreement`` is the probability that two ratings of a play match. ``kappa`` (Fleiss, 1971)
    rescales it to 1 for perfect agreement and 0 for chance agreement, which is high for a rare tag.
    """
    tag_counts = [
        struct(
            lit(tag).alias("tag"),
            count_if(column).alias("yes"),
            count_if(~col(column)).alias("no"),
        )
        for tag, column in schemas.TAG_COLUMNS.items()
    ]
    n_yes, n_no = col("yes"), col("no")
    n_ratings = n_yes + n_no
    agreement = avg(
        (n_yes * (n_yes - 1.0) + n_no * (n_no - 1.0)) / (n_ratings * (n_ratings - 1.0))
    )
    tag_rate = avg(n_yes / n_ratings)
    chance_agreement = tag_rate**2 + (1 - tag_rate) ** 2
    return (
        read_table(spark, data_dir, CHARTING)
        .dropna(subset=PLAY_KEY)
        .dropDuplicates(["charting_id"])
        .groupBy(*PLAY_KEY)
        .agg(array(*tag_counts).alias("tallies"))
        .select("season", inline("tallies"))
        .filter(n_ratings > 1)
        .groupBy("season", "tag")
        .agg(
            F.count("*").alias("n_plays"),
            tag_rate.alias("tag_rate"),
            agreement.alias("agreement"),
            safe_divide(agreement - chance_agreement, 1 - chance_agreement).alias(
                "kappa"
            ),
        )
    )


def profile_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, exact distinct count and range of each required column by season.

    A single scan computes value counts for every column. Most columns have low cardinality, so the
    shuffle consists mostly of the distinct EPA values.
    """
    value_structs = [
        _to_typed_struct(name, dtype) for name, dtype in PROFILED_COLUMNS.items()
    ]
    value_counts = (
        read_table(spark, data_dir, PLAYS)
        .select("season", inline(array(*value_structs)))
        .groupBy("season", "column_name", "text", "whole", "real")
        .agg(F.count("*").alias("n_rows"))
    )
    numeric_value = coalesce(col("whole").cast("double"), "real")
    is_missing = col("text").isNull() & numeric_value.isNull()
    return value_counts.groupBy("season", "column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        _sum_where(is_missing, "n_rows").alias("n_missing"),
        count_if(~is_missing).alias("n_distinct"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )


def _audit_keys(
    plays: DataFrame, side: DataFrame, name: str, key: Sequence[str]
) -> DataFrame:
    """Count both tables' rows per join key to get the join's cardinality without running it."""
    key_rows = plays.select(*key, lit(True).alias("is_play")).union(
        side.select(*key, lit(False))
    )
    key_counts = key_rows.groupBy(*key).agg(
        count_if("is_play").alias("plays"), count_if(~col("is_play")).alias("side_rows")
    )
    has_complete_key = all_not_null(*key)
    n_matches = when(has_complete_key, col("side_rows")).otherwise(0)
    return key_counts.groupBy(lit(name).alias("side_table"), "season").agg(
        F.sum("plays").alias("n_plays"),
        _sum_where(n_matches == 0, "plays").alias("n_unmatched"),
        _sum_where(n_matches > 1, "plays").alias("n_multiplied"),
        F.sum("side_rows").alias("n_side_rows"),
        _sum_where(~has_complete_key, "side_rows").alias("n_null_key"),
        _sum_where(has_complete_key & (col("plays") == 0), "side_rows").alias(
            "n_orphans"
        ),
        F.sum(col("plays") * greatest(n_matches, lit(1))).alias("n_joined"),
    )


def _to_typed_struct(name: str, kind: DataType) -> Column:
    """Wrap a column in a struct, storing its value in the field that matches its type.

    Integers get their own field because casting to double could make distinct IDs collide.
    """
    field_types = {"text": schemas.TEXT, "whole": schemas.LONG, "real": schemas.DOUBLE}
    target_type = schemas.LONG if kind == schemas.INT else kind
    values = [
        (col(name) if field_type == target_type else lit(None))
        .cast(field_type)
        .alias(field)
        for field, field_type in field_types.items()
    ]
    return struct(lit(name).alias("column_name"), *values)


def _sum_where(condition: Column, count: str) -> Column:
    return sum_or_zero(when(condition, col(count)))
