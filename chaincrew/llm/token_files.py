"""Binary storage for a tokenized corpus, with random access to individual tokens.

The token ids of all documents form one global sequence in ``doc_id`` order. It is stored under
``shards`` as directly addressable codes, and the Parquet table ``manifest`` records each shard's
start offset. Every task attempt writes to unique file names, and the manifest is written last and
lists only the attempts that Spark accepted. A lost executor leaves orphan files at worst.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, shiftright

from chaincrew.llm.addressable_codes import CHUNK_WIDTHS, validate_chunk_widths
from chaincrew.llm.arrays import (
    binary_array,
    find_group_starts,
    list_array,
    unpack_list_array,
    slice_text_batches,
)
from chaincrew.llm.corpus import select_id_and_text
from chaincrew.llm.pretokens import PretokenEncoder
from chaincrew.llm.token_shards import open_shard, write_shard
from chaincrew.operators.ordered import OrderedGroups
from chaincrew.sources import files
from chaincrew.sources.workspace import materialize

SHARD_TOKENS = 1 << 22
DOCUMENTS_PER_BATCH = 512
# Above this number of shards, a task reads multiple shards sequentially.
MAX_READ_TASKS = 100_000


def write_token_files(
    docs: DataFrame,
    out_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    chunk_widths: Sequence[int] = CHUNK_WIDTHS,
) -> DataFrame:
    """Tokenize every text, append ``end_id``, write the files and return their manifest.

    ``out_dir`` must be a new path or URI accessible to both Spark and Arrow on every node. A shard
    rolls over soon after reaching ``shard_tokens`` tokens, always at a document boundary. A null or
    empty text is stored as just ``end_id``. Null ids sort first, and rows with duplicate ids are
    all stored, ordered by text. Other columns are ignored, and empty input produces an empty
    manifest.
    """
    spark = docs.sparkSession
    validate_chunk_widths(chunk_widths)
    if files.exists(spark, f"{out_dir}/manifest"):
        raise FileExistsError(f"{out_dir} holds token files already")
    shard_dir = _get_shard_dir_uri(spark, out_dir)
    encoder = spark.sparkContext.broadcast(PretokenEncoder.load(tokenizer_path))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            _encode_with_end_id(batch, encoder.value, end_id)
            for batch in slice_text_batches(batches)
        )
        for shard_index, shard in enumerate(
            _rebatch_into_shards(encoded, shard_tokens)
        ):
            partition_id = TaskContext.get().partitionId()
            file_name = f"{partition_id:06}-{shard_index:04}-{uuid.uuid4().hex}.dac"
            write_shard(
                f"{shard_dir}/{file_name}", shard["doc_id"], shard["ids"], chunk_widths
            )
            entry = {
                "part": partition_id,
                "number": shard_index,
                "file": file_name,
                "n_docs": len(shard),
            }
            yield pa.RecordBatch.from_pylist(
                [entry | {"n_tokens": len(shard["ids"].flatten())}]
            )

    shard_metadata = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            write_partition,
            "part long, number long, file string, n_docs long, n_tokens long",
        )
    )
    ordered_shards = OrderedGroups.by_range(
        materialize(shard_metadata, "shards"), [], ["part", "number"]
    )
    ordered_shards.running_sums(end=col("n_tokens")).rows.select(
        "file", (col("end") - col("n_tokens")).alias("start"), "n_tokens", "n_docs"
    ).write.parquet(f"{out_dir}/manifest")
    return read_manifest(spark, out_dir)


def read_manifest(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.parquet(f"{token_dir}/manifest")


def read_token_files(
    spark: SparkSession, token_dir: str, packed: bool = False
) -> DataFrame:
    """Return each stored document's ``doc_id``, global ``start`` offset and token ``ids``.

    The ids are an array or, if ``packed``, a binary value of little-endian uint32 integers.
    """
    shard_dir = _get_shard_dir_uri(spark, token_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with open_shard(f"{shard_dir}/{entry['file']}") as shard:
                docs = shard.documents()
            docs = docs.set_column(1, "start", pc.add(docs["start"], entry["start"]))
            if packed:
                docs = docs.set_column(2, "ids", _pack_token_ids(docs["ids"]))
            yield from pa.table(docs).to_batches(DOCUMENTS_PER_BATCH)

    manifest = read_manifest(spark, token_dir)
    n_tasks = min(max(manifest.count(), 1), MAX_READ_TASKS)
    partitioned_manifest = manifest.repartitionByRange(n_tasks, "start")
    ids_type = "binary" if packed else "array<int>"
    return partitioned_manifest.mapInArrow(
        read_shards, f"doc_id long, start long, ids {ids_type}"
    )


def read_tokens_at(positions: DataFrame, token_dir: str) -> DataFrame:
    """Return ``position`` and ``token_id`` for each row whose ``position`` is in the sequence.

    Only the pages containing those tokens' chunks and ranks are read. Rows with null or
    out-of-range positions are dropped.
    """
    shard_dir = _get_shard_dir_uri(positions.sparkSession, token_dir)

    def look_up_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = find_group_starts(batch, ["start"])
            for first_row, group_positions in zip(
                starts, np.split(batch["position"].to_numpy(), starts[1:])
            ):
                with open_shard(f"{shard_dir}/{batch['file'][first_row]}") as shard:
                    ids = shard.ids_at(
                        group_positions - batch["start"][first_row].as_py()
                    )
                yield pa.record_batch({"position": group_positions, "token_id": ids})

    bin_bits = SHARD_TOKENS.bit_length() - 1
    position = col("position")
    last_position = col("start") + col("n_tokens") - 1
    range_join_bins = sequence(
        shiftright("start", bin_bits), shiftright(last_position, bin_bits)
    )
    manifest = read_manifest(positions.sparkSession, token_dir)
    return (
        positions.select(position.cast("long").alias("position"))
        .withColumn("stretch", shiftright(position, bin_bits))
        .join(manifest.withColumn("stretch", explode(range_join_bins)), "stretch")
        .filter(position.between(col("start"), last_position))
        .select("file", "start", "position")
        .sortWithinPartitions("position")
        .mapInArrow(look_up_tokens, "position long, token_id int")
    )


def _get_shard_dir_uri(spark: SparkSession, token_dir: str) -> str:
    return files.FileSystem(spark, token_dir).uri(f"{token_dir}/shards")


def _pack_token_ids(id_lists: pa.ListArray) -> pa.Array:
    ids, offsets = unpack_list_array(id_lists)
    return binary_array(ids.astype("<i4", copy=False), offsets)


def _encode_with_end_id(
    batch: pa.RecordBatch, encoder: PretokenEncoder, end_id: int
) -> pa.RecordBatch:
    ids, offsets = unpack_list_array(encoder.encode(batch["text"]))
    ids_with_eos = list_array(
        np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
    )
    return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids_with_eos})


def _rebatch_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_tokens = [], 0
    for batch in batches:
        buffer.append(batch)
        n_tokens += len(batch["ids"].flatten())
        if n_tokens >= shard_tokens:
            yield _flush_batches(buffer)
            n_tokens = 0
    if buffer:
        yield _flush_batches(buffer)


def _flush_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the list to avoid keeping two copies of a shard in memory."""
    combined = pa.concat_batches(batches)
    batches.clear()
    pa.default_memory_pool().release_unused()
    return combined
