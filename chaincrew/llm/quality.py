"""Text quality classifier: a small calibrated MLP over pooled random-indexing word vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, isnotnull, when, xxhash64

from chaincrew.llm.arrays import list_array, iter_slice_bounds, slice_text_batches
from chaincrew.llm.corpus import select_id_and_text, sample_by_hash, text_or_empty
from chaincrew.llm.network import MlpClassifier, fit_mlp
from chaincrew.llm.word_vectors import (
    N_POOLED_FEATURES,
    SLOT_BITS,
    train_word_vectors,
    pool_word_vectors,
)

MIN_SCORE = 0.7


@dataclass(frozen=True)
class QualityClassifier:
    """Scores a text using only its tokens. The broadcast word vectors take 8 MB by default."""

    vectors: Broadcast[np.ndarray]
    network: MlpClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        slot_bits: int = SLOT_BITS,
    ) -> QualityClassifier:
        """Train word vectors on all ``docs`` and the MLP on ``labels`` (``doc_id``, ``quality``).

        The MLP is trained on at most ``max_examples`` labeled documents, sampled by id hash.
        Labels other than 0 and 1, labels with a null id and ids with conflicting labels are
        dropped, and duplicate rows count once. Unless both classes remain, every text is scored
        with the smoothed positive rate, which is 0.5 when there are no labels. Other columns of
        both tables are ignored.

        Tokens with the same shape share ``2 ** slot_bits`` vectors, so increase ``slot_bits`` for
        a large vocabulary. See `train_word_vectors` for the memory cost.
        """
        vectors = docs.sparkSession.sparkContext.broadcast(
            train_word_vectors(docs, slot_bits)
        )
        examples = _collect_training_examples(docs, labels, vectors, max_examples)
        features = (
            examples["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, N_POOLED_FEATURES)
        )
        return cls(vectors, fit_mlp(features, examples["quality"].to_numpy()))

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for every row.

        Null, empty and blank texts score 0. Null ids and duplicate rows are scored like any other
        row. Other columns are ignored, and empty input produces empty output.
        """
        return docs.select("doc_id", self._score().alias("score"))

    def accepted(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to rows that score at least ``min_score``, keeping all columns."""
        return docs.filter(self._score() >= min_score)

    def _score(self) -> Column:
        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for start, end in iter_slice_bounds(texts):
                pooled = pool_word_vectors(texts[start:end], self.vectors.value)
                scores[start:end] = self.network.probabilities(pooled)
            return pa.array(scores)

        return when(col("text").rlike(r"\S"), score(text_or_empty())).otherwise(0.0)


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, vectors: Broadcast, limit: int
) -> pa.Table:
    """Collect up to ``limit`` rows of ``quality`` and pooled ``features`` in deterministic order."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            pooled = pool_word_vectors(batch["text"], vectors.value)
            features = list_array(
                pooled.ravel(), np.arange(len(batch) + 1) * N_POOLED_FEATURES
            )
            yield batch.drop_columns("text").append_column("features", features)

    consistent_labels = (
        labels.select(col("doc_id").cast("long"), col("quality").cast("int"))
        .filter(isnotnull("doc_id") & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter(col("quality") == col("highest"))
        .drop("highest")
    )
    return (
        select_id_and_text(docs)
        .join(
            broadcast(sample_by_hash(consistent_labels, xxhash64("doc_id"), limit)),
            "doc_id",
        )
        .mapInArrow(extract_features, "doc_id long, quality int, features array<float>")
        .distinct()
        .orderBy(xxhash64("doc_id"), "features")
        .limit(limit)
        .toArrow()
    )
