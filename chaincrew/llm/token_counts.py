"""Exact token counts in one map-side pass, using a two-tier lookup of counts per pre-token.

The first tier is a broadcast hash table of frequent pre-tokens. The second is a per-worker cache
in front of the tokenizer. Pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from chaincrew.llm.arrays import lengths_to_offsets, slice_text_batches
from chaincrew.llm.corpus import select_id_and_text
from chaincrew.llm.hash_table import MISSING, StringHashTable
from chaincrew.llm.pretokens import PretokenEncoder

MAX_SAMPLED_TEXT_BYTES = 16_384


class TokenCountLookup(NamedTuple):
    """Hash table of frequent pre-tokens and their token counts, indexed by table entry."""

    table: StringHashTable
    lengths: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, encoder: PretokenEncoder, max_entries: int
    ) -> TokenCountLookup:
        """Build a lookup of the top ``max_entries`` short, repeated pre-tokens by frequency."""
        distinct_pretokens, codes, _ = encoder.split(texts)
        counts = np.bincount(codes, minlength=len(distinct_pretokens))
        eligible = np.flatnonzero(
            (counts > 1) & StringHashTable.can_hold(distinct_pretokens)
        )
        top_pretokens = distinct_pretokens.take(
            eligible[np.argsort(-counts[eligible])[:max_entries]]
        )
        table = StringHashTable(len(top_pretokens))
        table.add(top_pretokens)
        return cls(
            table, _count_tokens_per_pretoken(top_pretokens, encoder).astype(np.uint8)
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = 100_000,
    sample_size: int = 4000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row.

    Counts match the tokenizer's output for the full text, without BOS, EOS or padding tokens.
    Special-token strings within a text follow the tokenizer's default handling. Null and empty
    texts have 0 bytes and 0 tokens. Null ids and duplicate rows are counted like any other row.
    Other columns are ignored, and empty input produces empty output.

    The broadcast table holds up to ``table_entries`` of the most frequent pre-tokens in a random
    sample of at most ``sample_size`` documents. Both limits affect only performance, not results.
    """
    texts = select_id_and_text(docs)
    encoder = PretokenEncoder.load(tokenizer_path)
    lookup = TokenCountLookup.of(
        _sample_texts(texts, sample_size), encoder, table_entries
    )
    broadcast_tiers = docs.sparkSession.sparkContext.broadcast((lookup, encoder))

    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": _count_tokens_per_text(
                        batch["text"], *broadcast_tiers.value
                    ),
                }
            )

    return texts.mapInArrow(compute_counts, "doc_id long, n_bytes long, n_tokens long")


def _sample_texts(texts: DataFrame, sample_size: int) -> pa.Array:
    sample = texts.sample(min(1.0, sample_size / max(texts.count(), 1)), seed=0)
    bounded_sample = sample.filter(
        octet_length("text") <= MAX_SAMPLED_TEXT_BYTES
    ).limit(sample_size)
    return bounded_sample.toArrow()["text"].combine_chunks()


def _count_tokens_per_text(
    texts: pa.Array, lookup: TokenCountLookup, encoder: PretokenEncoder
) -> np.ndarray:
    distinct_pretokens, codes, text_offsets = encoder.split(texts)
    entry_indices = lookup.table.find(distinct_pretokens)
    is_miss = entry_indices == MISSING
    lengths = np.empty(len(distinct_pretokens), np.int64)
    lengths[~is_miss] = lookup.lengths[entry_indices[~is_miss]]
    lengths[is_miss] = _count_tokens_per_pretoken(
        distinct_pretokens.filter(is_miss), encoder
    )
    return np.diff(lengths_to_offsets(lengths[codes])[text_offsets])


def _count_tokens_per_pretoken(
    pretokens: pa.Array, encoder: PretokenEncoder
) -> np.ndarray:
    return encoder.encode_pretokens(pretokens).value_lengths().to_numpy()
