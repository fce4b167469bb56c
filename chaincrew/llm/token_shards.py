"""Binary file format for one shard of token ids, stored at a URI or an absolute local path.

A file consists of the magic number, the JSON header's length as a little-endian 64-bit integer, the
header, and raw little-endian arrays. The header records each array's dtype, length and offset from
the end of the header. The arrays hold the document ids and token offsets, followed by the levels
of the directly addressable codes (DAC).
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from chaincrew.llm.addressable_codes import (
    DacLevel,
    decode_at,
    decode_levels,
    encode_levels,
)
from chaincrew.llm.arrays import list_array, unpack_list_array

MAGIC = b"TOKDAC01"
PAGE_BYTES = 4096


@dataclass(frozen=True)
class PagedArray:
    """An array backed by an open file, with pages read on demand."""

    file: pa.NativeFile
    dtype: np.dtype
    length: int
    offset: int

    def __array__(
        self, dtype: np.dtype | None = None, copy: bool | None = None
    ) -> np.ndarray:
        return self._read(0, self.length)

    def take(self, indices: np.ndarray) -> np.ndarray:
        items_per_page = PAGE_BYTES // self.dtype.itemsize
        page_ids, page_indices = np.unique(
            indices // items_per_page, return_inverse=True
        )
        pages = [
            self._read(page_id * items_per_page, items_per_page)
            for page_id in page_ids.tolist()
        ]
        values = np.concatenate([*pages, np.empty(0, self.dtype)])
        return values[
            page_indices.reshape(indices.shape) * items_per_page
            + indices % items_per_page
        ]

    def _read(self, start: int, count: int) -> np.ndarray:
        n_bytes = min(count, self.length - start) * self.dtype.itemsize
        content = self.file.read_at(n_bytes, self.offset + start * self.dtype.itemsize)
        if len(content) != n_bytes:
            raise OSError("The token shard is cut off")
        return np.frombuffer(content, self.dtype)


@dataclass(frozen=True)
class Shard:
    doc_ids: PagedArray
    id_is_null: PagedArray
    offsets: PagedArray
    levels: list[DacLevel]

    def documents(self) -> pa.RecordBatch:
        """Return each document's ``doc_id``, shard-relative ``start`` offset and token ``ids``."""
        offsets = np.asarray(self.offsets)
        return pa.record_batch(
            {
                "doc_id": pa.array(
                    np.asarray(self.doc_ids), mask=np.asarray(self.id_is_null)
                ),
                "start": offsets[:-1],
                "ids": list_array(decode_levels(self.levels).view(np.int32), offsets),
            }
        )

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Decode only the token ids at the given shard-relative ``positions``."""
        return decode_at(self.levels, positions).view(np.int32)


def write_shard(
    uri: str, doc_ids: pa.Array, id_lists: pa.ListArray, chunk_widths: Sequence[int]
) -> None:
    token_ids, offsets = unpack_list_array(id_lists)
    levels = encode_levels(token_ids, chunk_widths)
    arrays = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        offsets.astype("<i8"),
        *(
            array
            for level in levels
            for array in (level.chunks, level.bitmap, level.ranks)
        ),
    ]
    starts = np.cumsum([0, *(array.nbytes for array in arrays)]).tolist()
    layout = {
        "levels": [[level.width, level.size] for level in levels],
        "arrays": [
            [array.dtype.str, len(array), start] for array, start in zip(arrays, starts)
        ],
    }
    header = json.dumps(layout).encode()
    file_system, path = fs.FileSystem.from_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(path) as file:
        file.write(MAGIC + len(header).to_bytes(8, "little") + header)
        for array in arrays:
            file.write(array.view(np.uint8))


@contextmanager
def open_shard(uri: str) -> Iterator[Shard]:
    file_system, path = fs.FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as file:
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{uri} is not a token shard")
        layout = json.loads(file.read(int.from_bytes(file.read(8), "little")))
        doc_ids, id_is_null, offsets, *level_arrays = (
            PagedArray(file, np.dtype(dtype), length, file.tell() + start)
            for dtype, length, start in layout["arrays"]
        )
        levels = [
            DacLevel(width, size, *level_arrays[3 * level_index : 3 * level_index + 3])
            for level_index, (width, size) in enumerate(layout["levels"])
        ]
        yield Shard(doc_ids, id_is_null, offsets, levels)
