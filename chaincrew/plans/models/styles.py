"""Offensive styles, found by clustering game plans."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit

from chaincrew.concurrency import run_concurrently
from chaincrew.functions.aggregates import rate_where
from chaincrew.functions.predicates import (
    all_not_null,
    has_tag,
    is_dropback,
    is_scrimmage,
)
from chaincrew.operators.dedupe import deduplicate_plays
from chaincrew.operators.joins import join_tags
from chaincrew.sources.inputs import read_table
from chaincrew.sources.schemas import CHARTING, PLAYS
from chaincrew.sources.workspace import materialize

STYLE_TAGS = ("screen", "motion", "no_huddle", "rpo", "play_action")
MIN_CHARTED_PLAYS = 20

# k-means can converge to a poor local optimum, so keep the best of several restarts.
KMEANS_RESTARTS = 3
MAX_ITERATIONS = 50


def offense_style_clusters(
    spark: SparkSession, data_dir: str, styles: int = 4
) -> DataFrame:
    """Compute each offense's play-calling rates per game and assign them a k-means cluster."""
    rates = {
        "pass_rate": rate_where(is_dropback()),
        **{f"{tag}_rate": rate_where(has_tag(tag)) for tag in STYLE_TAGS},
    }
    is_eligible = is_scrimmage() & all_not_null("posteam")
    plays = deduplicate_plays(read_table(spark, data_dir, PLAYS), is_eligible)
    game_plans = materialize(
        join_tags(plays, read_table(spark, data_dir, CHARTING))
        .groupBy("game_id", col("posteam").alias("team"))
        .agg(
            count("*").alias("n_plays"),
            *(rate.alias(name) for name, rate in rates.items()),
        )
        .filter(col("n_plays") >= MIN_CHARTED_PLAYS),
        "game-plans",
    )
    if game_plans.isEmpty():
        return game_plans.withColumn("style", lit(0))
    vectors = game_plans.withColumn("features", array_to_vector(array(*rates)))
    make_kmeans = partial(
        KMeans, k=styles, maxIter=MAX_ITERATIONS, predictionCol="style"
    )
    estimators = [make_kmeans(seed=seed) for seed in range(KMEANS_RESTARTS)]
    models = run_concurrently(
        spark, *(partial(estimator.fit, vectors) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")
