"""Byte-level BPE: encode text in overlapping chunks and decode token ids to raw bytes.

Each text is split into overlapping chunks that are pre-tokenized in parallel. A chunk that starts
mid-word initially finds incorrect boundaries. The split pattern has no lookbehind, however, so the
chunk matches a full-text scan from the first boundary it shares with the previous chunk (the
``seam`` column). The pieces between seams are encoded in parallel and their ids are concatenated.
"""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    arrow_udf,
    col,
    collect_list,
    count,
    every,
    explode,
    expr,
    flatten,
    isnotnull,
    lag,
    lead,
    length,
    lit,
    md5,
    sequence,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from chaincrew.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    slice_text_batches,
)
from chaincrew.llm.corpus import select_id_and_text

# Pre-tokenization pattern for GPT-2-style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Rows are deduplicated by id and text for encoding; the duplicates are restored afterwards.
_TEXT_KEY = ["doc_id", "digest", "copies"]


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary parsed from a rank file, with one base64 token and its rank per line."""

    content: bytes
    pattern: str = SPLIT_PATTERN

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        lines = (line.rpartition(b" ") for line in self.content.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, _, rank in lines}

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(self.pattern)

    @cached_property
    def _merging(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id. The last entry is the replacement for unknown ids."""
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (
            max(self._ranks.values()) + 2
        )
        for token, rank in self._ranks.items():
            tokens[rank] = token
        return pa.array(tokens, pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        ids = list(map(self._ids, texts.to_pylist()))
        return np.concatenate(ids).astype("<i4"), lengths_to_offsets(
            list(map(len, ids))
        )

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token bytes and the offsets that delimit each token."""
        unknown_id = len(self._tokens) - 1
        return get_bytes_and_offsets(
            self._tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self._splitting.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine overflows its stack on a million consecutive spaces.
            pretokens = regex.findall(self.pattern, text)
            return np.concatenate(list(map(self._merging.encode_to_numpy, pretokens)))

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


@dataclass(frozen=True)
class ChunkingStrategy:
    """Chunks start every ``stride`` code points and extend ``overlap`` into the next chunk."""

    stride: int = 32_768
    overlap: int = 256
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.overlap <= self.stride:
            raise ValueError("overlap must be positive and at most the stride")

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, text_scalar in enumerate(batch["text"]):
                text = text_scalar.as_py()
                starts = range(0, len(text), self.stride)
                chunks = [
                    text[start : start + self.stride + self.overlap] for start in starts
                ]
                keys = batch.select(["doc_id", "digest"]).take([row_idx] * len(chunks))
                columns = [*keys.columns, pa.array(starts), pa.array(chunks)]
                yield pa.record_batch(columns, ["doc_id", "digest", "start", "chunk"])

    def pretokenise(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Append the boundaries in each chunk's two overlaps, relative to each overlap's start."""
        for batch in batches:
            overlaps = zip(
                *(self._boundaries(chunk.as_py()) for chunk in batch["chunk"])
            )
            for name, boundaries in zip(("head", "tail"), overlaps):
                batch = batch.append_column(
                    name, pa.array(boundaries, pa.list_(pa.int32()))
                )
            yield batch

    def _boundaries(self, chunk: str) -> tuple[list[int], list[int]]:
        boundaries = [match.end() for match in regex.finditer(self.pattern, chunk)]
        head = [
            pos
            for pos in boundaries
            if pos < self.overlap and _is_safe_boundary(chunk, pos)
        ]
        tail = [
            pos - self.stride
            for pos in boundaries
            if pos > self.stride and _is_safe_boundary(chunk, pos)
        ]
        return head, tail


def encode(
    docs: DataFrame, ranks_path: str, chunking: ChunkingStrategy = ChunkingStrategy()
) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, matching tiktoken's encoding of each full text.

    Special tokens are treated as ordinary text, and null or empty texts produce no ids. A text that
    fits in one chunk is encoded without a shuffle. If an overlap has no shared boundary, e.g. inside
    a very long word, the rest of the text is encoded as one piece. Null ids and duplicate rows are
    encoded like any other row. Other columns are ignored, and empty input gives an empty result.
    """
    broadcast_vocab = _broadcast_vocabulary(
        docs.sparkSession, ranks_path, chunking.pattern
    )

    def encode_texts(texts: pa.Array) -> list[pa.Array]:
        return [list_array(*broadcast_vocab.value.encode(texts))]

    return _map_text_pieces(docs, chunking, encode_texts, "ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add or replace the binary column ``decoded`` with the concatenated token bytes of ``ids``.

    The bytes are not decoded as UTF-8, so partial characters are preserved. A null or unknown id
    decodes to the bytes of U+FFFD, and a null or empty list to empty bytes. All rows and other
    columns are retained.
    """
    broadcast_vocab = _broadcast_vocabulary(encoded.sparkSession, ranks_path)

    def decode_ids(ids: pa.Array) -> bytes:
        data, _ = broadcast_vocab.value.decode(ids.fill_null(-1).to_numpy())
        return data.tobytes()

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        decoded = (decode_ids(ids.values) if ids.is_valid else b"" for ids in id_lists)
        return pa.array(decoded, pa.binary(), size=len(id_lists))

    return encoded.withColumn("decoded", decode_udf("ids"))


def round_trip(
    docs: DataFrame,
    ranks_path: str,
    chunking: ChunkingStrategy = ChunkingStrategy(),
    packed: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``decoded``, equivalent to `encode` followed by `decode`.

    Each piece is encoded and decoded by the same worker, so a task needs one Python process and one
    vocabulary instead of two. If ``packed``, ``ids`` is binary (little-endian 32-bit integers).
    """
    broadcast_vocab = _broadcast_vocabulary(
        docs.sparkSession, ranks_path, chunking.pattern
    )
    ids_type, build_ids_array = (
        ("binary", binary_array) if packed else ("array<int>", list_array)
    )

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = broadcast_vocab.value.encode(texts)
        data, byte_offsets = broadcast_vocab.value.decode(ids)
        return [
            build_ids_array(ids, offsets),
            binary_array(data, byte_offsets[offsets]),
        ]

    return _map_text_pieces(
        docs, chunking, encode_and_decode, f"ids {ids_type}, decoded binary"
    )


def _broadcast_vocabulary(
    spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> Broadcast[Vocabulary]:
    return spark.sparkContext.broadcast(
        Vocabulary(Path(ranks_path).read_bytes(), pattern)
    )


def _map_text_pieces(
    docs: DataFrame,
    chunking: ChunkingStrategy,
    convert: Callable[[pa.Array], list[pa.Array]],
    output_ddl: str,
) -> DataFrame:
    """Convert each piece to the columns in ``output_ddl`` and concatenate the results per text."""
    output_schema = StructType.fromDDL(output_ddl)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            keys = batch.drop_columns("text")
            names = [*keys.schema.names, *output_schema.names]
            yield pa.record_batch([*keys.columns, *convert(batch["text"])], names)

    def convert_pieces(pieces: DataFrame) -> DataFrame:
        return pieces.mapInArrow(
            convert_batches, StructType([*pieces.drop("text").schema, *output_schema])
        )

    texts = select_id_and_text(docs)
    is_single_chunk = length("text") <= chunking.stride
    pieces = _trim_chunk_overlaps(
        _pretokenize_chunks(texts.filter(~is_single_chunk), chunking), chunking.stride
    )
    reassembled = (
        convert_pieces(pieces)
        .groupBy(*_TEXT_KEY)
        .agg(*(_concat_pieces(field).alias(field.name) for field in output_schema))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
    )
    return convert_pieces(texts.filter(is_single_chunk)).union(
        reassembled.select("doc_id", *output_schema.names)
    )


def _concat_pieces(field: StructField) -> Column:
    if field.dataType == BinaryType():
        return expr(f"listagg({field.name}) WITHIN GROUP (ORDER BY piece)")
    return flatten(sort_array(collect_list(struct("piece", field.name)))[field.name])


def _is_safe_boundary(chunk: str, pos: int) -> bool:
    """Return whether the text can be split at ``pos`` without changing its pre-tokenization.

    A boundary is unsafe at the end of the chunk, after whitespace (where the pattern uses a
    lookahead), and near recently added Unicode characters that regex engines classify differently.
    """
    return (
        pos + 2 <= len(chunk)
        and not chunk[pos - 1].isspace()
        and "Cn" not in map(unicodedata.category, chunk[max(pos - 4, 0) : pos + 1])
    )


def _pretokenize_chunks(texts: DataFrame, chunking: ChunkingStrategy) -> DataFrame:
    chunk_schema = "doc_id long, digest string, start long, chunk string"
    chunks = texts.withColumn("digest", md5("text")).mapInArrow(
        chunking.cut, chunk_schema
    )
    distinct_chunks = chunks.groupBy(*chunks.columns).agg(count("*").alias("copies"))
    return distinct_chunks.mapInArrow(
        chunking.pretokenise,
        f"{chunk_schema}, copies long, head array<int>, tail array<int>",
    )


def _trim_chunk_overlaps(chunks: DataFrame, stride: int) -> DataFrame:
    """Trim chunks at their shared boundaries. Once an overlap has none, later ones are ignored."""
    text_window = Window.partitionBy(*_TEXT_KEY).orderBy("start")
    shared_boundaries = array_intersect(lag("tail").over(text_window), "head")
    split_offset = when(col("start") == 0, 0).otherwise(array_min(shared_boundaries))
    part_start = zeroifnull("seam")
    part_end = stride + zeroifnull(lead("seam").over(text_window))
    sorted_parts = sort_array(collect_list(struct("start", "part")))
    return (
        chunks.withColumn("seam", split_offset)
        .withColumn(
            "seam", when(every(isnotnull("seam")).over(text_window), col("seam"))
        )
        .select(
            *_TEXT_KEY,
            "start",
            count("seam").over(text_window).alias("piece"),
            substr("chunk", part_start + 1, part_end - part_start).alias("part"),
        )
        .repartition(*_TEXT_KEY, "piece")
        .groupBy(*_TEXT_KEY, "piece")
        .agg(array_join(sorted_parts["part"], "").alias("text"))
    )
