import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chaincrew.llm import queries
from chaincrew.llm.addressable_codes import (
    CHUNK_WIDTHS,
    decode_at,
    decode_levels,
    encode_levels,
)
from chaincrew.llm.arrays import list_array
from chaincrew.llm.corpus import resolve_tokenizer_path
from chaincrew.llm.token_files import (
    read_token_files,
    read_tokens_at,
    write_token_files,
)
from chaincrew.llm.token_shards import PAGE_BYTES, PagedArray, open_shard, write_shard
from tests.llm.samples import to_multiset, create_docs_df

TOKENIZER = resolve_tokenizer_path("byte_bpe_50k.json")


def stored(docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = []
    offset = 0
    for doc_id, text in sorted(
        docs, key=lambda doc: (doc[0] is not None, doc[0], doc[1] or "")
    ):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        rows.append((doc_id, offset, token_ids))
        offset += len(token_ids)
    return rows


@pytest.mark.parametrize("widths", [CHUNK_WIDTHS, (8,) * 4, (1, 1, 2, 4, 8, 8, 8)])
@pytest.mark.parametrize("size", [1, 511, 512, 513, 5000])
def test_addressable_codes_round_trip_in_bulk_and_by_random_access(widths, size):
    rng = np.random.default_rng(size)
    values = rng.integers(2**32, size=size) >> rng.integers(33, size=size)
    levels = encode_levels(values, widths)
    positions = rng.permutation(size)
    assert decode_levels(levels).tolist() == values.tolist()
    assert decode_at(levels, positions).tolist() == values[positions].tolist()


def test_single_token_lookup_reads_few_pages(tmp_path, monkeypatch):
    token_ids = np.arange(1_000_000, dtype=np.int32) % 50_000
    path = str(tmp_path / "shard.dac")
    write_shard(
        path, pa.array([1]), list_array(token_ids, [0, len(token_ids)]), CHUNK_WIDTHS
    )
    read_buffers, original_read = [], PagedArray._read
    monkeypatch.setattr(
        PagedArray,
        "_read",
        lambda *args: read_buffers.append(original_read(*args)) or read_buffers[-1],
    )
    with open_shard(path) as shard:
        assert shard.ids_at(np.array([749_999])).tolist() == [49_999]
    assert sum(buffer.nbytes for buffer in read_buffers) <= 7 * PAGE_BYTES


def test_token_files_store_all_rows_in_order_and_support_random_access(
    spark_at_scale, docs, out_dir
):
    spark, expected = spark_at_scale, stored(docs)
    manifest_df = write_token_files(
        create_docs_df(spark, docs), out_dir, TOKENIZER, end_id=2, shard_tokens=50
    )
    assert (manifest_df.count() > 1) == bool(docs)
    assert to_multiset(read_token_files(spark, out_dir)) == to_multiset(expected)

    all_tokens = [token for _, _, token_ids in expected for token in token_ids]
    valid_positions = [
        *range(0, len(all_tokens), 7),
        *(offset for _, offset, _ in expected),
    ]
    lookup_rows = [
        (position,) for position in (*valid_positions, None, -1, len(all_tokens))
    ]
    actual_df = read_tokens_at(
        spark.createDataFrame(lookup_rows, "position long"), out_dir
    )
    assert to_multiset(actual_df) == to_multiset(
        (position, all_tokens[position]) for position in valid_positions
    )


def test_orphaned_shards_are_ignored_and_committed_output_is_not_overwritten(
    spark, tmp_path
):
    docs = [(1, "one"), (2, "two")]
    out_dir = str(tmp_path / "token ids")
    Path(out_dir, "shards").mkdir(parents=True)
    Path(out_dir, "shards", "000000-0000-lost.dac").write_bytes(b"TOKD")
    write_token_files(create_docs_df(spark, docs), out_dir, TOKENIZER, end_id=2)
    with pytest.raises(FileExistsError):
        write_token_files(create_docs_df(spark, []), out_dir, TOKENIZER, end_id=2)
    assert to_multiset(read_token_files(spark, out_dir)) == to_multiset(stored(docs))


def test_token_id_files_query_round_trips_sample_data(spark, sample_dir, sample_docs):
    assert to_multiset(queries.token_id_files(spark, sample_dir)) == to_multiset(
        (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, offset, token_ids in stored(sample_docs)
    )
