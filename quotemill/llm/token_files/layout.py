"""Token file format: packed blocks, then an index, then a footer. All integers are little-endian.

====================  ========================================================================
blocks                bit-packed token ids of whole documents; each block is byte-aligned
block offsets         int64[n_blocks + 1]: byte offset of each block
block starts          int64[n_blocks + 1]: token offset of each block
block checksums       int64[n_blocks]: CRC-32 of each block's bytes
document ids          int64[n_docs], ascending; null ids sort first and are stored as 0
document starts       int64[n_docs + 1]: token offset of each document
footer                bits per id, n_blocks, n_docs, null id count (int64 each), magic bytes
====================  ========================================================================
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quotemill.llm.support.arrays import sizes_to_offsets, chunk_by_size
from quotemill.llm.token_files.packing import IDS_PER_GROUP, pack, packed_size, unpack

MAGIC = b"QMTOKEN1"
FOOTER = struct.Struct("<4q8s")
BLOCK_IDS = 1 << 17


class TokenFileWriter:
    """Streaming token file writer. Only the index is buffered in memory until ``finish``."""

    def __init__(self, stream: pa.NativeFile, bits: int, block_ids: int = BLOCK_IDS):
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._blocks: list[tuple[int, int, int]] = []
        self._doc_ids = [pa.array([], pa.int64())]
        self._doc_sizes = [np.zeros(0, np.int64)]

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, given as a flat array of token ids and per-document offsets."""
        sizes = np.diff(offsets)
        for start, end in chunk_by_size(sizes, self._block_ids):
            packed = pack(token_ids[offsets[start] : offsets[end]], self._bits)
            self._stream.write(packed)
            self._blocks.append(
                (len(packed), offsets[end] - offsets[start], zlib.crc32(packed))
            )
        # Copy the ids, because a slice would keep the entire batch of texts in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._doc_sizes.append(sizes)

    def finish(self) -> tuple[pa.Array, int]:
        """Write the index and footer, and return the document ids and total token count."""
        n_bytes, n_ids, checksums = np.array(self._blocks, np.int64).reshape(-1, 3).T
        doc_ids = pa.concat_arrays(self._doc_ids)
        sizes = np.concatenate(self._doc_sizes)
        block_index = [sizes_to_offsets(n_bytes), sizes_to_offsets(n_ids), checksums]
        index = np.concatenate(
            [*block_index, doc_ids.fill_null(0).to_numpy(), sizes_to_offsets(sizes)]
        )
        self._stream.write(index.astype("<i8").tobytes())
        counts = len(checksums), len(doc_ids), doc_ids.null_count
        self._stream.write(FOOTER.pack(self._bits, *counts, MAGIC))
        return doc_ids, int(sizes.sum())


class TokenFileReader:
    """Token file reader with random and sequential access. Only the index is loaded eagerly."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - FOOTER.size
        footer = file.read_at(FOOTER.size, footer_offset) if footer_offset >= 0 else b""
        if not footer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        self.bits, n_blocks, n_docs, self._n_unnamed, _ = FOOTER.unpack(footer)
        section_offsets = sizes_to_offsets(
            [n_blocks + 1, n_blocks + 1, n_blocks, n_docs, n_docs + 1]
        )
        index = np.frombuffer(
            file.read_at(
                8 * section_offsets[-1], footer_offset - 8 * section_offsets[-1]
            ),
            "<i8",
        )
        *block_index, self._doc_ids, self._doc_starts = np.split(
            index, section_offsets[1:-1]
        )
        self._block_offsets, self._block_starts, self._checksums = block_index

    @property
    def n_tokens(self) -> int:
        """The number of tokens in the file."""
        return int(self._block_starts[-1])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the required byte ranges."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(
                f"tokens {start} to {end} are not among the file's {self.n_tokens}"
            )
        chunks = [np.zeros(0, np.uint32)]
        while start < end:
            block = np.searchsorted(self._block_starts, start, side="right") - 1
            group, n_skipped = divmod(start - self._block_starts[block], IDS_PER_GROUP)
            chunk_end = min(end, self._block_starts[block + 1])
            count = n_skipped + chunk_end - start
            offset = self._block_offsets[block] + group * self.bits
            packed = self._file.read_at(packed_size(count, self.bits), offset)
            chunks.append(unpack(packed, count, self.bits)[n_skipped:])
            start = chunk_end
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with the given ``doc_id``."""
        position = self._n_unnamed + np.searchsorted(
            self._doc_ids[self._n_unnamed :], doc_id
        )
        if position == len(self._doc_ids) or self._doc_ids[position] != doc_id:
            raise KeyError(doc_id)
        return self.tokens(*self._doc_starts[position : position + 2])

    def blocks(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Verify each block's checksum and yield its document ids, file-level offsets and token ids."""
        first_doc_indices = np.searchsorted(self._doc_starts, self._block_starts)
        for block, checksum in enumerate(self._checksums):
            offset, next_offset = self._block_offsets[block : block + 2]
            packed = self._file.read_at(next_offset - offset, offset)
            if zlib.crc32(packed) != checksum:
                raise ValueError(f"block {block} of a token file is damaged")
            doc_indices = np.arange(
                first_doc_indices[block], first_doc_indices[block + 1]
            )
            doc_offsets = self._doc_starts[
                first_doc_indices[block] : first_doc_indices[block + 1] + 1
            ]
            doc_ids = pa.array(
                self._doc_ids[doc_indices], mask=doc_indices < self._n_unnamed
            )
            yield doc_ids, doc_offsets, unpack(
                packed, doc_offsets[-1] - doc_offsets[0], self.bits
            )
