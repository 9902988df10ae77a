"""Fixed-width bit packing, least significant bit first.

A group of eight b-bit ids occupies exactly b bytes. Each position (lane) has the same byte offset
and shift in every group, so all groups are processed at once in eight strided array operations.
"""

from __future__ import annotations

import numpy as np

IDS_PER_GROUP = 8
MAX_BITS = 32


def bits_for(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id below ``vocabulary_size``."""
    bits = max((vocabulary_size - 1).bit_length(), 1)
    if bits > MAX_BITS:
        raise ValueError(f"ids may have at most {MAX_BITS} bits")
    return bits


def packed_size(count: int, bits: int) -> int:
    """Return the number of bytes needed to store ``count`` packed ids."""
    return (count * bits + 7) // 8


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids using ``bits`` bits each, zero-padding the last byte."""
    if len(ids) and (ids.min() < 0 or int(ids.max()) >> bits):
        raise ValueError(f"an id does not fit in {bits} bits")
    groups = np.zeros((-(-len(ids) // IDS_PER_GROUP), bits), np.uint8)
    for lane in range(IDS_PER_GROUP):
        offset, shift = divmod(lane * bits, 8)
        shifted = ids[lane::IDS_PER_GROUP].astype(np.uint64) << np.uint64(shift)
        for byte in range(packed_size(1, shift + bits)):
            groups[: len(shifted), offset + byte] |= (
                shifted >> np.uint64(8 * byte)
            ).astype("u1")
    return groups.tobytes()[: packed_size(len(ids), bits)]


def unpack(packed: bytes, count: int, bits: int) -> np.ndarray:
    """Unpack the first ``count`` ids. ``packed`` must start at a group boundary."""
    if len(packed) < packed_size(count, bits):
        raise ValueError(f"{len(packed)} bytes cannot hold {count} ids of {bits} bits")
    padded = packed + bytes(bits + 8)
    ids = np.empty(count, np.uint32)
    for lane in range(IDS_PER_GROUP):
        offset, shift = divmod(lane * bits, 8)
        words = np.ndarray(
            len(ids[lane::IDS_PER_GROUP]), "<u8", padded, offset, strides=(bits,)
        )
        ids[lane::IDS_PER_GROUP] = (words >> np.uint64(shift)) & np.uint64(
            (1 << bits) - 1
        )
    return ids
