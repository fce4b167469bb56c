"""PII detection and redaction using boosted trees over high-recall candidates.

Well-formed addresses and numbers are always redacted. In addition, the trees score overlapping
candidate spans by format and context, and a per-kind threshold on the calibrated score selects
which to redact. Detection runs in a single map-side pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rand, xxhash64

from chaincrew.llm.arrays import slice_text_batches
from chaincrew.llm.boosting import BoostedTrees
from chaincrew.llm.calibration import fit_temperature, sigmoid
from chaincrew.llm.corpus import select_id_and_text, sample_by_hash, text_or_empty
from chaincrew.llm.pii_examples import generate_examples
from chaincrew.llm.pii_spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_candidate_spans,
    features,
    in_reading_order,
)
from chaincrew.sources.workspace import materialize

CANDIDATES_PER_BATCH = 20_000
CALIBRATION_SPLIT_DIVISOR = 4
# Candidate decision thresholds; ties go to the one listed first.
THRESHOLDS = (0.5, 0.4, 0.6, 0.3, 0.7, 0.8, 0.9)

_RESULT_SCHEMA = (
    "doc_id long, spans array<struct<kind string, start long, end long, is_base boolean>>, "
    "redacted string"
)
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "is_base": pa.bool_()}
)


@dataclass(frozen=True)
class PiiModel:
    trees: BoostedTrees
    temperature: float
    thresholds: dict[str, float]

    @classmethod
    def fit(cls, annotated_docs: DataFrame, max_candidates: int = 200_000) -> PiiModel:
        """Train on ``text`` and its ground-truth ``spans`` (``kind``, ``start`` and ``end``).

        Candidate generation and feature extraction run on the executors. Training uses a random
        sample of at most ``max_candidates``, which must include both positive and negative
        candidates. Null spans are ignored.
        """

        def featurize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                row
                for batch in slice_text_batches(batches)
                for row in batch.to_pylist()
            ):
                true_spans = [
                    Span(*map(span.get, Span._fields))
                    for span in row["spans"] or ()
                    if span
                ]
                if records := list(_label_candidates([(row["text"], true_spans)])):
                    yield pa.RecordBatch.from_pylist(records)

        candidates = annotated_docs.select(
            text_or_empty().alias("text"), "spans"
        ).mapInArrow(
            featurize_batches, "kind string, features array<long>, is_true boolean"
        )
        keyed_candidates = materialize(
            candidates.withColumn("lot", xxhash64(rand(0))), "pii-candidates"
        )
        return cls._trained(
            sample_by_hash(keyed_candidates, col("lot"), max_candidates).toArrow()
        )

    @classmethod
    @cache
    def default(cls) -> PiiModel:
        """Return the default model, trained deterministically on synthetic sentences."""
        return cls._trained(
            pa.Table.from_pylist(list(_label_candidates(generate_examples())))
        )

    @classmethod
    def _trained(cls, candidates: pa.Table) -> PiiModel:
        """Fit the trees, then tune the temperature and thresholds on held-out candidates."""
        labels, kinds = candidates["is_true"].to_numpy(), candidates["kind"].to_numpy()
        if labels.all() or not labels.any():
            raise ValueError("Training needs both true and false candidates")
        feature_matrix = (
            candidates["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(labels), -1)
        )
        is_held_out = np.arange(len(labels)) % CALIBRATION_SPLIT_DIVISOR == 0
        trees = BoostedTrees.fit(feature_matrix[~is_held_out], labels[~is_held_out])
        log_odds, labels, kinds = (
            trees.log_odds(feature_matrix[is_held_out]),
            labels[is_held_out],
            kinds[is_held_out],
        )
        temperature = fit_temperature(log_odds, labels)
        scores = sigmoid(log_odds / temperature)
        thresholds = {
            kind: _select_threshold(scores[kinds == kind], labels[kinds == kind])
            for kind in KINDS
        }
        return cls(trees, temperature, thresholds)

    def chances(self, feature_matrix: np.ndarray) -> np.ndarray:
        return sigmoid(self.trees.log_odds(feature_matrix) / self.temperature)

    def select(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's candidates that meet their threshold, resolving overlaps by score."""
        candidates = (
            (i, span)
            for i, text in enumerate(texts)
            for span in find_candidate_spans(text)
        )
        accepted = [[] for _ in texts]
        while batch := list(islice(candidates, CANDIDATES_PER_BATCH)):
            scores = self.chances(
                np.array([features(texts[i], span) for i, span in batch])
            )
            for (i, span), score in zip(batch, scores.tolist()):
                if score >= self.thresholds[span.kind]:
                    accepted[i].append((score, span))
        return [
            _resolve_overlaps(scored_spans, len(text))
            for scored_spans, text in zip(accepted, texts)
        ]


def find_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Return ``doc_id``, the detected PII ``spans`` and the ``redacted`` text for each row.

    Each span has a ``kind`` (email, ip, card, phone or ssn), ``start`` and exclusive ``end`` offsets
    in code points, and an ``is_base`` flag for well-formed values matched without the model. Spans
    are sorted by start, then by kind in the order above. Redaction replaces them with ``[KIND]``.

    Null or empty text yields no spans and an empty redacted text. Null ids and duplicate rows are
    scanned like any other row. Other columns are ignored, and empty input produces empty output.
    """
    model = model or PiiModel.default()

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            may_contain_pii = pc.match_substring_regex(batch["text"], PREFILTER_PATTERN)
            texts = pc.if_else(may_contain_pii, batch["text"], "").to_pylist()
            spans = list(map(_merge_base_spans, texts, model.select(texts)))
            redacted = pa.array(map(_redact_spans, texts, spans), batch["text"].type)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                    "redacted": pc.if_else(may_contain_pii, redacted, batch["text"]),
                }
            )

    return select_id_and_text(docs).mapInArrow(scan_batches, _RESULT_SCHEMA)


def _label_candidates(examples: Iterable[tuple[str, list[Span]]]) -> Iterator[dict]:
    for text, spans in examples:
        true_spans = set(spans)
        for span in find_candidate_spans(text):
            feature_vector = list(map(int, features(text, span)))
            yield {
                "kind": span.kind,
                "features": feature_vector,
                "is_true": span in true_spans,
            }


def _select_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """Return the threshold with the fewest errors, counting false negatives twice."""
    return min(
        THRESHOLDS,
        key=lambda threshold: np.sum(((scores >= threshold) != labels) * (1 + labels)),
    )


def _resolve_overlaps(
    scored_spans: list[tuple[float, Span]], text_length: int
) -> list[Span]:
    is_covered = np.zeros(text_length, bool)
    selected = []
    for _, span in sorted(scored_spans, reverse=True):
        if not is_covered[span.start : span.end].any():
            is_covered[span.start : span.end] = True
            selected.append(span)
    return selected


def _merge_base_spans(
    text: str, selected: list[Span]
) -> list[tuple[str, int, int, bool]]:
    """Return all base spans plus any model-selected spans that they do not fully cover."""
    base_spans = set(find_base_spans(text))
    is_covered = np.zeros(len(text), bool)
    for span in base_spans:
        is_covered[span.start : span.end] = True
    model_spans = [
        span for span in selected if not is_covered[span.start : span.end].all()
    ]
    return [
        (*span, span in base_spans)
        for span in sorted([*base_spans, *model_spans], key=in_reading_order)
    ]


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, prev_end = [], 0
    for kind, start, end, _ in spans:
        if end > prev_end:
            parts += [text[prev_end:start], f"[{kind.upper()}]"]
            prev_end = end
    return "".join([*parts, text[prev_end:]])
