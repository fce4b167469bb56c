"""Select the top N distinct rows per group without shuffling the full dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    get,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)

from chaincrew.sources.workspace import materialize

# With this many buckets per requested row, top rows rarely collide, so the threshold stays tight.
BUCKETS_PER_ROW = 8


def top_n_distinct(
    df: DataFrame,
    groups: Sequence[str],
    identity: Sequence[str],
    score: Column,
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows by ``score`` per group, with their rank in ``position``.

    Rows with the same ``identity`` must be exact duplicates. They are deduplicated, and
    ``identity`` breaks ties.

    The first scan hashes rows into buckets by identity and takes each bucket's maximum score. The
    maxima come from distinct rows, so the ``limit``-th highest is a lower bound for the top scores.
    The second scan keeps only the few rows at or above that threshold.
    """
    groups = list(groups)
    scored = df.withColumn("_score", score).filter(col("_score").isNotNull())
    bucket = pmod(xxhash64(*identity), limit * BUCKETS_PER_ROW)
    scores_desc = sort_array(collect_list("_score"), asc=False)
    thresholds = (
        scored.groupBy(*groups, bucket)
        .agg(F.max("_score").alias("_score"))
        .groupBy(*groups)
        .agg(get(scores_desc, limit - 1).alias("_bar"))
    )
    rank_window = Window.partitionBy(*groups).orderBy(desc("_score"), *identity)
    return (
        scored.join(materialize(thresholds, "top"), groups, "left")
        .filter(col("_bar").isNull() | (col("_score") >= col("_bar")))
        .dropDuplicates([*groups, *identity])
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= limit)
        .drop("_score", "_bar")
    )
