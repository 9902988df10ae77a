"""SimHash fingerprints of overlapping windows, and exact Hamming-distance search over them."""

from __future__ import annotations

import numpy as np

from quotemill.llm.support.arrays import sizes_to_offsets, chunk_by_size, concat_ranges

NUM_BLOCKS = 8
BLOCK_VALUES = 256
PROBES_PER_BATCH = 1 << 20


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fingerprints).view(np.uint8).reshape(-1, NUM_BLOCKS)


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the 64-bit SimHash (Charikar, 2002) of each window of weighted features.

    Each bit is the weighted majority vote of that bit across the feature hashes. Votes are
    prefix-summed once over all covered features, so the cost per window is independent of its size.
    """
    n_offsets = len(hashes) + 1
    coverage = np.cumsum(
        np.bincount(starts, minlength=n_offsets)
        - np.bincount(ends, minlength=n_offsets)
    )
    covered = coverage[:-1] > 0
    signs = np.unpackbits(_blocks(hashes[covered]), axis=1).view(np.int8) * 2 - 1
    cum_votes = np.zeros((len(signs) + 1, 64), np.int32)
    np.cumsum(
        signs * weights[covered, None].astype(np.int32), axis=0, out=cum_votes[1:]
    )
    offsets = sizes_to_offsets(covered)
    return (
        np.packbits(cum_votes[offsets[ends]] > cum_votes[offsets[starts]], axis=1)
        .view(np.uint64)
        .ravel()
    )


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012), partitioned by window size.

    Fingerprints that differ in at most ``radius`` bits differ in at most ``radius // 8`` bits in at
    least one of their eight blocks. Each entry is indexed under every value within that distance of
    each of its blocks, so eight lookups find every entry within the radius.
    """

    def __init__(self, fingerprints: np.ndarray, sizes: np.ndarray, radius: int):
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(BLOCK_VALUES)) <= radius // NUM_BLOCKS
        )
        keys = (self._keys(fingerprints, sizes)[:, :, None] ^ flip_masks).ravel()
        order = keys.argsort(kind="stable")
        self._filed_under = keys[order]
        self._entries = order // (NUM_BLOCKS * len(flip_masks))
        self._fingerprints = fingerprints
        self._radius = radius

    @staticmethod
    def _keys(fingerprints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (
            sizes[:, None] * NUM_BLOCKS + np.arange(NUM_BLOCKS)
        ) * BLOCK_VALUES + _blocks(fingerprints)

    def search(self, fingerprints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return (query, entry, distance) rows for all same-size entries within the radius."""
        keys = self._keys(fingerprints, sizes).ravel()
        bucket_starts = np.searchsorted(self._filed_under, keys)
        counts = np.searchsorted(self._filed_under, keys, side="right") - bucket_starts
        matches = [np.zeros((0, 3), np.int64)]
        for start, end in chunk_by_size(counts, PROBES_PER_BATCH):
            queries = np.repeat(np.arange(start, end) // NUM_BLOCKS, counts[start:end])
            entries = self._entries[
                concat_ranges(bucket_starts[start:end], counts[start:end])
            ]
            distances = np.bitwise_count(
                fingerprints[queries] ^ self._fingerprints[entries]
            )
            matches.append(
                np.column_stack([queries, entries, distances])[
                    distances <= self._radius
                ]
            )
        return np.unique(np.concatenate(matches), axis=0)
