"""Pre-token-level encoding that passes each distinct pre-token to the tokenizer only once.

Subword tokenizers never merge across the boundary of a pre-token (roughly a word). Texts are split
only where the bytes alone guarantee such a boundary. In ambiguous cases, adjacent pre-tokens stay
together for the tokenizer to split, so the token ids always match those of the full text.
"""

from __future__ import annotations

import string
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chaincrew.llm.arrays import (
    list_array,
    unpack_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from chaincrew.llm.hash_table import MISSING, StringHashTable

# A full cache takes about 100 MB.
CACHED_PRETOKENS = 2_000_000
MAX_CACHED_IDS = 5 * CACHED_PRETOKENS
PRETOKENS_PER_CALL = 128

_SPACE = 0x20
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Trailing bytes of a space and of U+2581, the SentencePiece space marker.
_MAY_END_SPACE = np.isin(np.arange(256), [_SPACE, 0x81])
_PROBE_TEXT = "It's 12,345 naïve words.\nSo: x  y \t z!! (a) b-c, 漢字 é\n\n The end. "


class Pretokens(NamedTuple):
    """Dictionary-encoded pre-tokens: ``codes`` index ``distinct``; ``offsets`` delimit texts."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


class TokenIdCache:
    """Per-worker cache of token ids for short pre-tokens. The cache is cleared when full."""

    def __init__(self) -> None:
        self.table = StringHashTable(CACHED_PRETOKENS)
        self._ids = np.zeros(MAX_CACHED_IDS, np.int32)
        self._offsets = np.zeros(CACHED_PRETOKENS + 1, np.int32)

    def ids(self, entry_indices: np.ndarray) -> pa.ListArray:
        return list_array(self._ids, self._offsets[: self.table.size + 1]).take(
            entry_indices
        )

    def add(self, pretokens: pa.Array, id_lists: pa.ListArray) -> None:
        is_cacheable = self.table.can_hold(pretokens)
        ids, offsets = unpack_list_array(id_lists.filter(is_cacheable))
        entry_start = self.table.size
        id_start = self._offsets[self.table.size]
        if entry_start + len(offsets) > len(self._offsets) or id_start + len(ids) > len(
            self._ids
        ):
            self.table = StringHashTable(CACHED_PRETOKENS)
            return
        self.table.add(pretokens.filter(is_cacheable))
        self._ids[id_start : id_start + len(ids)] = ids
        self._offsets[entry_start : entry_start + len(offsets)] = id_start + offsets


@dataclass
class PretokenEncoder(ABC):
    """Encoder backed by a serialized tokenizer. Each worker builds its own tokenizer and cache."""

    content: bytes

    @staticmethod
    def load(path: str) -> PretokenEncoder:
        """Load a ``tokenizers`` file (.json) or a SentencePiece model (.model)."""
        encoder_classes = {".json": _JsonEncoder, ".model": _SentencePieceEncoder}
        if Path(path).suffix not in encoder_classes:
            raise ValueError(f"Expected a .json or .model tokenizer file, not {path}")
        encoder = encoder_classes[Path(path).suffix](Path(path).read_bytes())
        if encoder.encode(pa.array([_PROBE_TEXT])).to_pylist() != [
            encoder._encode_whole(_PROBE_TEXT)
        ]:
            raise ValueError(
                f"{path} does not tokenize words independently of their neighbors"
            )
        return encoder

    def __reduce__(self) -> tuple:
        return type(self), (self.content,)

    def split(self, texts: pa.Array) -> Pretokens:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._inner_cuts(data)] = True
        # Discard a boundary at a text's last byte, where the lookahead read into the next text.
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_array = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()
        offsets = boundaries.searchsorted(text_offsets)
        return Pretokens(dict_array.dictionary, dict_array.indices.to_numpy(), offsets)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without BOS, EOS or padding tokens."""
        pretokens = self.split(texts)
        ids, offsets = unpack_list_array(
            self.encode_pretokens(pretokens.distinct).take(pretokens.codes)
        )
        return list_array(ids, offsets[pretokens.offsets])

    def encode_pretokens(self, distinct_pretokens: pa.Array) -> pa.ListArray:
        """Return each pre-token's ids from the worker's cache, tokenizing on a cache miss."""
        entry_indices = self._cache.table.find(distinct_pretokens)
        is_miss = entry_indices == MISSING
        cached_ids = self._cache.ids(entry_indices[~is_miss])
        misses = distinct_pretokens.filter(is_miss)
        new_ids = self._encode_each(misses.to_numpy(zero_copy_only=False).tolist())
        self._cache.add(misses, new_ids)
        take_indices = (
            np.where(is_miss, len(cached_ids) + np.cumsum(is_miss), np.cumsum(~is_miss))
            - 1
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(take_indices)

    @cached_property
    def _cache(self) -> TokenIdCache:
        return TokenIdCache()

    def _inner_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return pre-token boundaries: the offset of every single space that precedes a word."""
        spaces = np.flatnonzero(data[1:-1] == _SPACE) + 1
        return spaces[
            ~_MAY_END_SPACE[data[spaces - 1]] & ~_MAY_BEGIN_SPACE[data[spaces + 1]]
        ]

    @abstractmethod
    def _encode_whole(self, text: str) -> list[int]:
        """Encode a full, unsplit text with the underlying tokenizer."""

    @abstractmethod
    def _encode_each(self, pretokens: list[str]) -> pa.ListArray:
        """Encode each pre-token with the underlying tokenizer."""


class _JsonEncoder(PretokenEncoder):
    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Lookup table of letter-then-punctuation byte pairs, excluding those in special tokens."""
        table = np.zeros((256, 256), bool)
        letters = string.ascii_letters.encode()
        delimiters = f"{string.punctuation}\n".encode()
        table[np.ix_(list(letters), list(delimiters))] = True
        for token in self._library.get_added_tokens_decoder().values():
            for pair in pairwise(token.content.encode()):
                table[pair] = False
        return table.ravel()

    def _inner_cuts(self, data: np.ndarray) -> np.ndarray:
        is_word_end = self._ends_word.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        return np.concatenate(
            [super()._inner_cuts(data), np.flatnonzero(is_word_end) + 1]
        )

    def _encode_whole(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def _encode_each(self, pretokens: list[str]) -> pa.ListArray:
        ids = []
        lengths = np.zeros(len(pretokens), np.int64)
        for start in range(0, len(pretokens), PRETOKENS_PER_CALL):
            batch = pretokens[start : start + PRETOKENS_PER_CALL]
            encoding = self._library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            np.add.at(lengths[start:], encoding.word_ids, 1)
        return list_array(np.array(ids, np.int32), lengths_to_offsets(lengths))


class _SentencePieceEncoder(PretokenEncoder):
    """Encoder for SentencePiece models.

    SentencePiece prepends a space to its input. To match, a space is prepended to each text before
    splitting, and each pre-token's leading space is stripped before encoding.
    """

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    def split(self, texts: pa.Array) -> Pretokens:
        prefixed_texts = pc.binary_replace_slice(texts, 0, 0, " ")
        return super().split(pc.if_else(pc.equal(texts, ""), texts, prefixed_texts))

    def _encode_whole(self, text: str) -> list[int]:
        return self._library.encode(text)

    def _encode_each(self, pretokens: list[str]) -> pa.ListArray:
        ids = [self._library.encode(pretoken[1:]) for pretoken in pretokens]
        return pa.array(ids, pa.list_(pa.int32()))
