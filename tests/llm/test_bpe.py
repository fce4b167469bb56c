import base64
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from chaincrew.llm import bpe, queries
from chaincrew.llm.corpus import resolve_tokenizer_path
from tests.llm.samples import to_multiset, create_docs_df

RANKS = resolve_tokenizer_path("byte_bpe_50k.tiktoken")


@cache
def library():
    lines = map(bytes.split, Path(RANKS).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_reference(text):
    return library().encode_ordinary(text or "")


@pytest.mark.parametrize(
    "chunking",
    [bpe.ChunkingStrategy(), bpe.ChunkingStrategy(40, 24), bpe.ChunkingStrategy(7, 6)],
)
def test_chunked_encoding_matches_reference_and_round_trips(spark, docs, chunking):
    decoded_df = bpe.decode(
        bpe.encode(create_docs_df(spark, docs), RANKS, chunking), RANKS
    )
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, encode_reference(text), (text or "").encode()) for doc_id, text in docs
    )


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_returns_reference_ids_and_original_bytes(spark, docs, packed):
    def get_expected_ids(text):
        return (
            np.array(encode_reference(text), "<u4").tobytes()
            if packed
            else encode_reference(text)
        )

    result_df = bpe.round_trip(
        create_docs_df(spark, docs), RANKS, bpe.ChunkingStrategy(40, 24), packed
    )
    expected = (
        (doc_id, get_expected_ids(text), (text or "").encode()) for doc_id, text in docs
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_handles_chunk_boundaries_in_contractions_whitespace_and_long_words(spark):
    suffix = "we'll!!'see it's  \n\n x\n\ny " * 3 + "z" * 70 + " they're done" * 5
    docs = [(offset, "a" * offset + suffix) for offset in range(33)]
    encoded_df = bpe.encode(
        create_docs_df(spark, docs), RANKS, bpe.ChunkingStrategy(16, 12)
    )
    assert to_multiset(encoded_df) == to_multiset(
        (doc_id, encode_reference(text)) for doc_id, text in docs
    )


def test_splits_long_text_into_multiple_chunks(spark):
    chunking = bpe.ChunkingStrategy(50, 20)
    docs_df = create_docs_df(spark, [(1, "some words " * 100)])
    chunks_df = bpe._pretokenize_chunks(docs_df.select("doc_id", "text"), chunking)
    assert bpe._trim_chunk_overlaps(chunks_df, chunking.stride).count() == 22


def test_encodes_very_long_whitespace_run():
    vocabulary = bpe.Vocabulary(Path(RANKS).read_bytes())
    text = " " * 1_100_000 + "the end"
    ids, _ = vocabulary.encode(pa.array([text]))
    decoded, _ = vocabulary.decode(ids)
    assert decoded.tobytes() == text.encode()
    assert ids[-3:].tolist() == encode_reference("  the end")


def test_decode_preserves_raw_bytes_and_replaces_unknown_ids(spark):
    partial_char_ids = encode_reference("😀")[:1]
    replacement_bytes = "�".encode()
    rows = [
        (1, partial_char_ids, "old"),
        (2, None, None),
        (3, [None, -1, 10**6], "old"),
    ]
    encoded_df = spark.createDataFrame(
        rows, "doc_id long, ids array<int>, decoded string"
    )
    decoded_df = bpe.decode(encoded_df, RANKS).select("doc_id", "decoded")
    assert dict(decoded_df.collect()) == {
        1: library().decode_bytes(partial_char_ids),
        2: b"",
        3: replacement_bytes * 3,
    }


def test_round_trip_matches_reference_on_sample_data(spark, sample_dir, sample_docs):
    def compute_count_and_digests(text):
        ids = np.array(encode_reference(text), "<u4")
        return (
            len(ids),
            sha256(ids).hexdigest(),
            sha256((text or "").encode()).hexdigest(),
        )

    expected = to_multiset(
        (doc_id, *compute_count_and_digests(text)) for doc_id, text in sample_docs
    )
    assert to_multiset(queries.bpe_round_trip(spark, sample_dir)) == expected
