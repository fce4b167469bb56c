from functools import cache
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from chaincrew.llm import pretokens, queries
from chaincrew.llm.corpus import resolve_tokenizer_path
from chaincrew.llm.hash_table import MISSING, StringHashTable
from chaincrew.llm.pretokens import PretokenEncoder
from chaincrew.llm.token_counts import count_tokens
from tests.llm.samples import to_multiset, create_docs_df, generate_edge_case_text

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]


@cache
def library(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def compute_reference_token_counts(docs, name):
    texts = [(doc_id, text or "") for doc_id, text in docs]
    return [
        (doc_id, len(text.encode()), len(library(name)(text))) for doc_id, text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pretoken_encoder_matches_reference_even_when_cache_fills(name, monkeypatch):
    monkeypatch.setattr(pretokens, "CACHED_PRETOKENS", 700)
    encoder = PretokenEncoder.load(resolve_tokenizer_path(name))
    rng = Random(2)
    for _ in range(20):
        texts = [generate_edge_case_text(rng, rng.randint(0, 20)) for _ in range(200)]
        assert encoder.encode(pa.array(texts)).to_pylist() == list(
            map(library(name), texts)
        )
    assert encoder.encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_context_dependent_tokenizer_is_rejected(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Prepend("x")
    tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="independently"):
        PretokenEncoder.load(str(tmp_path / "prefixing.json"))


def test_hash_table_distinguishes_keys_by_length_and_suffix():
    keys = ["a", "a\0", "a" * 15, "a" * 14 + "b", *map(str, range(500))]
    table = StringHashTable(len(keys))
    table.add(pa.array(keys))
    assert table.find(pa.array(keys)).tolist() == list(range(len(keys)))
    assert set(table.find(pa.array(["a\0\0", "a" * 16, "a" * 271, "500"]))) == {MISSING}


@pytest.mark.parametrize("name", TOKENIZERS[::2])
def test_token_counts_match_reference_tokenizer(spark, docs, name):
    counts_df = count_tokens(
        create_docs_df(spark, docs), resolve_tokenizer_path(name), table_entries=20
    )
    assert to_multiset(counts_df) == to_multiset(
        compute_reference_token_counts(docs, name)
    )


def test_token_counts_query_matches_reference_without_shuffle(
    spark, sample_dir, sample_docs
):
    counts_df = queries.token_counts(spark, sample_dir)
    assert to_multiset(counts_df) == to_multiset(
        (*row, row[2] > 2048)
        for row in compute_reference_token_counts(sample_docs, TOKENIZERS[0])
    )
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
