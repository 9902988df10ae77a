"""Serialize batches of n-grams into binary cells. Each matrix row holds one table column.

A corpus has about as many distinct trigrams as words. Storing them as Spark rows would take many
times the size of the text, so all n-grams sent from one block to one partition share a single cell.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import zstandard

from quotemill.llm.support.arrays import GOLDEN_RATIO_64, run_starts, mix64

# Varint encoding: a lead byte plus 0, 1, 2 or 8 trailing bytes. Only the lead bytes are skewed
# enough to be worth compressing.
_ONE_MORE, _TWO_MORE, _EIGHT_MORE = 128, 224, 255
_HIGH_BITS = np.r_[0:128, np.arange(96) << 8, np.arange(31) << 16, 0].astype(np.uint64)
_HEADER = struct.Struct("<?BI")

_SORTED_ID_BITS = 21
# Rows per chunk, small enough to stay in the CPU cache while their sort keys are computed.
_CACHED_ROWS = 1 << 14


@cache
def _build_lead_byte_table() -> np.ndarray:
    """Build the lead byte lookup table, up to the first integer that needs eight trailing bytes."""
    table = np.append(
        np.arange(_TWO_MORE, _EIGHT_MORE).repeat(1 << 16), _EIGHT_MORE
    ).astype("u1")
    for lead_bytes in (
        np.arange(_ONE_MORE, _TWO_MORE).repeat(1 << 8),
        np.arange(_ONE_MORE),
    ):
        table[: len(lead_bytes)] = lead_bytes
    return table


def _multibyte_positions(lead_bytes: np.ndarray) -> Iterator[np.ndarray]:
    """Return the indices of the integers with one, two and eight trailing bytes."""
    needs_one = lead_bytes >= _ONE_MORE
    needs_two = lead_bytes >= _TWO_MORE
    needs_eight = lead_bytes == _EIGHT_MORE
    return map(
        np.flatnonzero, (needs_one ^ needs_two, needs_two ^ needs_eight, needs_eight)
    )


def pack(columns: np.ndarray, ascending: bool = False) -> bytes:
    """Serialize a matrix of unsigned integers, delta-encoding the first column if ``ascending``."""
    values = columns.astype(np.uint64, order="C")
    if ascending:
        values[0, 1:] = np.diff(values[0])
    lead_bytes = _build_lead_byte_table().take(
        np.minimum(values, len(_build_lead_byte_table()) - 1).view(np.int64)
    )

    # Avoid short, coincidental matches: they cost more than Huffman-coding each column's literals.
    params = zstandard.ZstdCompressionParameters(min_match=7, hash_log=8, strategy=1)
    compressor = zstandard.ZstdCompressor(compression_params=params).compressobj(
        lead_bytes.size
    )
    compressed = [
        compressor.compress(c) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for c in lead_bytes
    ]
    frame = b"".join([*compressed, compressor.flush()])
    one_byte, two_byte, eight_byte = map(values.take, _multibyte_positions(lead_bytes))
    trailing_bytes = (
        one_byte.astype("<u1"),
        two_byte.astype("<u2"),
        eight_byte.astype("<u8"),
    )
    return b"".join(
        [_HEADER.pack(ascending, len(values), len(frame)), frame, *trailing_bytes]
    )


def unpack(cell: bytes) -> np.ndarray:
    """Deserialize a cell written by ``pack`` into a matrix."""
    ascending, num_columns, frame_size = _HEADER.unpack_from(cell)
    offset = _HEADER.size + frame_size
    lead_bytes = np.frombuffer(
        zstandard.decompress(cell[_HEADER.size : offset]), np.uint8
    )
    values = np.zeros(len(lead_bytes), np.uint64)
    for indices, dtype in zip(
        _multibyte_positions(lead_bytes), ("<u1", "<u2", "<u8"), strict=True
    ):
        trailing_bytes = np.frombuffer(cell, dtype, len(indices), offset)
        values[indices] = trailing_bytes.astype(np.uint64)
        offset += trailing_bytes.nbytes
    values |= _HIGH_BITS.take(lead_bytes)
    columns = values.reshape(num_columns, -1)
    if ascending:
        np.cumsum(columns[0], out=columns[0])
    return columns


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each n-gram to 64 bits by summing its tokens, each times a pseudorandom odd number."""
    first_multiplier, *other_multipliers = mix64(np.arange(len(ngrams))) | 1
    hashes = ngrams[0] * first_multiplier
    for tokens, multiplier in zip(ngrams[1:], other_multipliers, strict=True):
        hashes += tokens * multiplier
    return hashes


def _argsort_by_top_bits(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``keys`` by their high bits, overwriting ``keys``.

    Storing each index in the key's low bits and sorting in place is faster than ``argsort``.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    keys &= ~index_mask
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    return keys.view(np.int64)


def _clip_token_codes(tokens: np.ndarray) -> np.ndarray:
    return np.minimum(tokens, (1 << _SORTED_ID_BITS) - 1)


def argsort_by_token(tokens: np.ndarray) -> np.ndarray:
    """Return indices that put the tokens with short codes in ascending order."""
    return _argsort_by_top_bits(_clip_token_codes(tokens) << 64 - _SORTED_ID_BITS)


class NgramRouting:
    """Deduplicate one block's n-grams and group them by target partition.

    This keeps a frequent n-gram from becoming a hot key, since its partition receives it once per
    block. It takes a single sort on the partition, the first token and some hash bits. If two
    n-grams tie on all three, one may be emitted twice, which costs a few bytes but does not affect
    the result.
    """

    def __init__(self, ngrams: np.ndarray, partitions: int):
        free_bits = 64 - partitions.bit_length()
        hash_bits = free_bits - _SORTED_ID_BITS
        hashes, sort_keys = np.empty((2, ngrams.shape[1]), np.uint64)
        self._grams = ngrams
        self._homes = np.empty(len(sort_keys), np.min_scalar_type(partitions))
        for start in range(0, len(sort_keys), _CACHED_ROWS):
            chunk = slice(start, start + _CACHED_ROWS)
            hashes[chunk] = chunk_hashes = hash_ngrams(ngrams[:, chunk])
            self._homes[chunk] = partition_ids = (chunk_hashes >> 32) * partitions >> 32
            tiebreakers = chunk_hashes * GOLDEN_RATIO_64 >> 64 - hash_bits
            sort_keys[chunk] = (
                partition_ids << free_bits
                | _clip_token_codes(ngrams[0, chunk]) << hash_bits
                | tiebreakers
            )
        self._order = _argsort_by_top_bits(sort_keys)
        self._is_first = run_starts(hashes.take(self._order))

    def cells(self, *values: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Yield each partition's id and packed n-grams, with any ``values`` summed by n-gram."""
        partition_ids = self._homes.take(self._order)
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(partition_ids)).tolist(), len(partition_ids)]
        ):
            rows, group_starts = self._order[start:end], np.flatnonzero(
                self._is_first[start:end]
            )
            sums = [
                np.add.reduceat(column.take(rows), group_starts) for column in values
            ]
            columns = np.vstack([self._grams.take(rows[group_starts], axis=1), *sums])
            yield int(partition_ids[start]), pack(columns, ascending=True)

    def spread(self, lookup_values: np.ndarray) -> np.ndarray:
        """Map per-n-gram values, given in the order of ``cells``, back to every occurrence."""
        inverse_indices = np.empty(len(self._order), np.int32)
        inverse_indices[self._order] = self._is_first.cumsum(dtype=np.int32) - 1
        return lookup_values.take(inverse_indices, axis=1)
