"""Reports built from per-play player participation data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    lit,
    log2,
    map_from_entries,
    map_values,
    map_zip_with,
    posexplode,
    rint,
    signum,
    size,
    sort_array,
    struct,
    when,
)

from chaincrew.functions.aggregates import safe_divide, rate_where, success_rate
from chaincrew.functions.predicates import (
    all_not_null,
    is_dropback,
    is_finite,
    is_scrimmage_with_epa,
    is_scrimmage,
)
from chaincrew.operators.dedupe import deduplicate_play_columns
from chaincrew.operators.joins import find_hot_games
from chaincrew.operators.lineups import LINEUP_FACTS, LINEUP_SIZE, with_players
from chaincrew.operators.partners import find_top_partners
from chaincrew.operators.sides import DEFENSE, OFFENSE, explode_by_side, value_for_side
from chaincrew.operators.skew import HotKeys, with_group_totals
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import PARTICIPATION, PLAYS


def player_snap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's snaps per game and share of the team's plays that list players."""
    unit_key = ["game_id", "side", "team"]
    hot_games = find_hot_games(
        read_table(spark, data_dir, PLAYS).filter(is_scrimmage())
    )
    # The join co-locates a game's plays, so the 22 exploded rows per play are aggregated locally.
    plays = _read_plays_with_players(
        spark, data_dir, is_scrimmage(), OFFENSE, DEFENSE, hot_games=hot_games
    )
    snaps = (
        _explode_players(plays)
        .groupBy(*unit_key, "player_id")
        .agg(count("*").alias("snaps"))
    )
    return _with_unit_totals(snaps, unit_key, "snaps").select(
        *unit_key,
        "player_id",
        "snaps",
        (col("snaps") / col("unit_snaps")).alias("snap_share"),
    )


def player_on_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team EPA per play by season with each player on and off the field."""
    unit_key = ["season", "side", "team"]
    plays = _read_plays_with_players(
        spark, data_dir, is_scrimmage_with_epa(), OFFENSE, DEFENSE
    )
    totals = (
        _explode_players(plays.withColumn("band", _magnitude_band(col("epa"))))
        .groupBy(*unit_key, "player_id", "band")
        .agg(count("*").alias("n_plays"), F.sum("epa").alias("epa_sum"))
        .groupBy(*unit_key, "player_id")
        .agg(
            collect_list(struct("band", struct("n_plays", "epa_sum"))).alias("bands"),
            F.sum("n_plays").alias("n_plays"),
            F.sum("epa_sum").alias("epa_sum"),
        )
    )
    n_off = col("unit_n_plays") - col("n_plays")
    return _with_unit_totals(totals, unit_key, "n_plays", "bands").select(
        *unit_key,
        "player_id",
        col("n_plays").alias("n_on"),
        n_off.alias("n_off"),
        safe_divide("epa_sum", "n_plays").alias("epa_on"),
        safe_divide(_epa_sum_excluding("unit_bands", "bands"), n_off).alias("epa_off"),
    )


def lineup_efficiency(
    spark: SparkSession, data_dir: str, min_plays: int = 10
) -> DataFrame:
    """Compute usage and efficiency per full offensive lineup with at least ``min_plays`` plays."""
    lineup = array_join(sort_array(OFFENSE), ";")
    return (
        _read_plays_with_players(
            spark, data_dir, is_scrimmage_with_epa() & all_not_null("posteam"), OFFENSE
        )
        .filter(size(OFFENSE) == LINEUP_SIZE)
        .groupBy("season", col("posteam").alias("team"), lineup.alias("lineup"))
        .agg(
            count("*").alias("n_plays"),
            count_distinct("game_id").alias("n_games"),
            rate_where(is_dropback()).alias("pass_rate"),
            avg("epa").alias("epa"),
            success_rate().alias("success_rate"),
        )
        .filter(col("n_plays") >= min_plays)
    )


def teammate_pairs(
    spark: SparkSession, data_dir: str, per_player: int = 3
) -> DataFrame:
    """Find each defender's top teammates by shared plays, with mean EPA allowed on those plays."""
    defenses = _read_plays_with_players(
        spark, data_dir, is_scrimmage_with_epa(), DEFENSE
    ).select("season", col(DEFENSE).alias("members"), col("epa").alias("value"))
    return find_top_partners(defenses, ["season"], per_player).select(
        "season",
        col("member").alias("player_id"),
        "position",
        col("partner").alias("partner_id"),
        col("count").alias("n_shared"),
        safe_divide("total", "count").alias("epa"),
    )


def _read_plays_with_players(
    spark: SparkSession,
    data_dir: str,
    where: Column,
    *sides: str,
    hot_games: HotKeys | None = None,
) -> DataFrame:
    plays = deduplicate_play_columns(
        read_table(spark, data_dir, PLAYS), where, *LINEUP_FACTS
    )
    return with_players(
        plays, read_table(spark, data_dir, PARTICIPATION), *sides, hot_games=hot_games
    )


def _explode_players(plays: DataFrame) -> DataFrame:
    """Explode to one row per play, side and ``player_id``, plus a null-player row for unit totals.

    A side with no listed players produces no rows.
    """
    return (
        explode_by_side(plays)
        .withColumn("players", value_for_side(col(OFFENSE), col(DEFENSE)))
        .select(
            "*", posexplode(array_append("players", None)).alias("place", "player_id")
        )
        .filter(col("player_id").isNotNull() | (col("place") > 0))
    )


def _with_unit_totals(
    totals: DataFrame, unit_key: Sequence[str], *columns: str
) -> DataFrame:
    """Add unit totals as ``unit_<name>`` to player totals aggregated from `_explode_players`."""
    is_unit_row = col("player_id").isNull()
    unit_totals = {
        f"unit_{name}": F.max(when(is_unit_row, col(name))) for name in columns
    }
    return with_group_totals(totals, unit_key, **unit_totals).filter(~is_unit_row)


def _magnitude_band(value: Column) -> Column:
    """Bucket by signed magnitude: 0 for typical values, then one band per factor of 4,096.

    Infinite values get an infinite band.
    """
    exponent = rint(log2(greatest(F.abs(value), lit(1.0))) / 12)
    return signum(value) * exponent + 0.0


def _epa_sum_excluding(whole: str, part: str) -> Column:
    """Sum EPA over the plays in ``whole`` but not in ``part``, using their per-band totals.

    Subtracting per band stops a huge or infinite value in ``part`` from corrupting the result.
    """

    def subtract_band(_: Column, whole_band: Column, part_band: Column) -> Column:
        return (
            when(whole_band["n_plays"] == part_band["n_plays"], 0.0)
            .when(
                is_finite(part_band["epa_sum"]),
                whole_band["epa_sum"] - part_band["epa_sum"],
            )
            .otherwise(whole_band["epa_sum"])
        )

    differences = map_zip_with(
        map_from_entries(whole), map_from_entries(part), subtract_band
    )
    return aggregate(map_values(differences), lit(0.0), lambda acc, value: acc + value)
