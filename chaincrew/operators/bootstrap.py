"""Single-pass bootstrap confidence intervals for group means, without collecting any group.

In the Poisson bootstrap (Hanley and MacGibbon, 2006) every row gets an independent Poisson(1)
weight in each resample. Each task can therefore pre-aggregate its rows for all resamples at once,
and only those partial aggregates are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    greatest,
    least,
    posexplode,
    try_divide,
)
from pyspark.sql.types import StructType

TOTALS_SCHEMA = (
    "count bigint, total double, least double, greatest double,"
    " drawn array<double>, drawn_total array<double>"
)

# Each 64-bit random word is split into four 16-bit draws.
DRAWS_PER_WORD = 4


def bootstrap_mean(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    row_seed: Column,
    n_resamples: int = 256,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each group's ``count``, exact ``mean`` and percentile interval (``low``, ``high``).

    Group keys must not be null and values must be finite. A row's weights depend only on its 64-bit
    ``row_seed``, so neither partitioning nor task retries change the intervals.
    """
    groups = list(groups)
    seeded = df.select(*groups, col(value).alias("value"), row_seed.alias("seed"))
    schema = StructType(
        [*seeded.select(*groups).schema, *StructType.fromDDL(TOTALS_SCHEMA)]
    )
    per_resample = (
        seeded.mapInPandas(_make_resampler(groups, n_resamples), schema)
        .select("*", posexplode(arrays_zip("drawn", "drawn_total")))
        .groupBy(*groups, "pos")
        .agg(
            F.sum("count").alias("count"),
            (F.sum("total") / F.sum("count")).alias("mean"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
            # A resample of a very small group can be empty, in which case its mean is null.
            try_divide(F.sum("col.drawn_total"), F.sum("col.drawn")).alias(
                "resampled_mean"
            ),
        )
    )

    def clamp_percentile(fraction: float) -> Column:
        """Clamp to the observed range, since rounding can push a mean of equal values outside it."""
        percentile = F.percentile("resampled_mean", fraction)
        return least(greatest(percentile, F.min("least")), F.max("greatest"))

    tail_probability = (1 - confidence) / 2
    return per_resample.groupBy(*groups).agg(
        F.max("count").alias("count"),
        F.max("mean").alias("mean"),
        clamp_percentile(tail_probability).alias("low"),
        clamp_percentile(1 - tail_probability).alias("high"),
    )


def _make_resampler(
    groups: list[str], n_resamples: int
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the task closure. It is pickled by value, so executors need only NumPy and pandas."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(10)])
    poisson_table = np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(
        np.uint8
    )
    word_indices = np.arange(
        1, math.ceil(n_resamples / DRAWS_PER_WORD) + 1, dtype=np.uint64
    )

    def draw_weights(seeds: np.ndarray) -> np.ndarray:
        """Draw each row's Poisson weight for every resample, using SplitMix64."""
        words = seeds.astype(np.uint64)[:, None] + word_indices * np.uint64(
            0x9E3779B97F4A7C15
        )
        words = (words ^ (words >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        words = (words ^ (words >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        words ^= words >> np.uint64(31)
        return poisson_table[words.view(np.uint16)[:, :n_resamples]]

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        zero_sums = dict.fromkeys(["count", "total", "drawn", "drawn_total"], 0)
        partials = {}
        for batch in batches:
            batch_values = batch["value"].to_numpy()
            batch_weights = draw_weights(batch["seed"].to_numpy())
            for key, row_indices in batch.groupby(groups, sort=False).indices.items():
                values = batch_values[row_indices]
                weights = batch_weights[row_indices]
                if key not in partials:
                    key_values = {
                        name: batch[name].iloc[row_indices[0]] for name in groups
                    }
                    partials[key] = {
                        **key_values,
                        **zero_sums,
                        "least": np.inf,
                        "greatest": -np.inf,
                    }
                totals = partials[key]
                totals["count"] += len(values)
                totals["total"] += values.sum()
                totals["least"] = min(totals["least"], values.min())
                totals["greatest"] = max(totals["greatest"], values.max())
                totals["drawn"] += weights.sum(axis=0, dtype=np.float64)
                totals["drawn_total"] += np.einsum("i,ij->j", values, weights)
        if partials:
            yield pd.DataFrame(partials.values())

    return resample
