"""Find each member's most frequently co-occurring members across many small sets.

A set of eleven has 55 pairs, which are aggregated map-side and never materialized. However, a
mis-keyed feed can merge thousands of players into one set. Such large sets are not exploded into
all pairs: their members differ only by id, so a few representatives give the exact same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    zeroifnull,
)

from chaincrew.sources.workspace import materialize

LARGE_SET_THRESHOLD = 64


def find_top_partners(
    sets: DataFrame,
    groups: Sequence[str],
    limit: int,
    crowd_size: int = LARGE_SET_THRESHOLD,
) -> DataFrame:
    """Return each member's top ``limit`` partners within ``groups``, by co-occurrence count then id.

    ``sets`` has an array of distinct ``members`` and a ``value``. The result has ``member``,
    ``partner``, ``position``, and the ``count`` and value ``total`` of the sets that they share.
    """
    groups = list(groups)
    distinct_sets = materialize(
        sets.groupBy(*groups, sort_array("members").alias("members")).agg(
            count("*").alias("count"), F.sum("value").alias("total")
        ),
        "sets",
    )
    is_large_set = size("members") > crowd_size
    pairs = _count_pairs(distinct_sets.filter(~is_large_set), groups)
    large_sets = distinct_sets.filter(is_large_set)
    if not large_sets.isEmpty():
        pairs = _add_large_set_pairs(pairs, large_sets, groups, limit)
    rank_window = Window.partitionBy(*groups, "member").orderBy(
        desc("count"), "partner"
    )
    return pairs.withColumn("position", row_number().over(rank_window)).filter(
        col("position") <= limit
    )


def _count_pairs(sets: DataFrame, groups: list[str]) -> DataFrame:
    """Aggregate each unordered pair once, then emit it in both directions."""
    later_members = F.slice("members", col("place") + 2, size("members"))
    symmetric_pairs = create_map("first", "second", "second", "first")
    return (
        sets.select("*", posexplode("members").alias("place", "first"))
        .withColumn("second", explode(later_members))
        .groupBy(*groups, "first", "second")
        .agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
        .select(
            *groups,
            explode(symmetric_pairs).alias("member", "partner"),
            "count",
            "total",
        )
    )


def _add_large_set_pairs(
    pairs: DataFrame, large_sets: DataFrame, groups: list[str], limit: int
) -> DataFrame:
    """Add large-set counts and totals to ``pairs``, plus candidate pairs found only in large sets.

    Members of exactly the same large sets get identical contributions from them. Among those, only
    the lowest ids can rank on large sets alone, so ``limit`` representatives are kept, plus one
    more because self-pairs are excluded.
    """
    set_summary = struct(sha2(to_json("members"), 256).alias("id"), "count", "total")
    memberships = large_sets.withColumn("crowd", set_summary).select(
        *groups, "crowd", explode("members").alias("member")
    )
    sets_by_member = memberships.groupBy(*groups, "member").agg(
        sort_array(collect_list("crowd")).alias("crowds")
    )
    sets_by_partner = sets_by_member.withColumnsRenamed(
        {"member": "partner", "crowds": "theirs"}
    )
    partner_rank = row_number().over(
        Window.partitionBy(*groups, "theirs").orderBy("partner")
    )
    representatives = (
        sets_by_partner.withColumn("place", partner_rank)
        .filter(col("place") <= limit + 1)
        .select(*groups, "partner", explode("theirs").alias("crowd"))
    )
    candidate_pairs = (
        memberships.join(representatives, [*groups, "crowd"])
        .filter(col("member") != col("partner"))
        .select(*groups, "member", "partner")
        .distinct()
    )

    def add_shared_totals(name: str) -> Column:
        initial = zeroifnull(name)
        shared_sets = array_intersect("crowds", "theirs")
        return coalesce(
            aggregate(shared_sets, initial, lambda acc, x: acc + x[name]), initial
        )

    return (
        pairs.join(candidate_pairs, [*groups, "member", "partner"], "full")
        .join(sets_by_member, [*groups, "member"], "left")
        .join(sets_by_partner, [*groups, "partner"], "left")
        .withColumns({name: add_shared_totals(name) for name in ("count", "total")})
        .select(*pairs.columns)
    )
