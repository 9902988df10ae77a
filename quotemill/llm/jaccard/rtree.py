"""An R-tree over the count vectors of sets, and its self-join.

Tokens are hashed into buckets, and each set is represented by its vector of token counts per
bucket. Two sets share at most the smaller count in each bucket, so the sum of the element-wise
minima is an upper bound on their overlap. The same sum over the upper corners of two bounding boxes
bounds every pair inside them, so the join can prune whole subtrees (Zhang, Wu, Wang and Xing, 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quotemill.llm.support.arrays import offsets_to_segment_ids

FANOUT = 8
TOKENS_PER_GROUP = 3
MIN_GROUPS = 16
# Maximum number of coordinates compared in one step of the join.
COORDINATES_PER_BATCH = 1 << 19

_CHILD_PAIRS = np.indices((FANOUT, FANOUT)).reshape(2, 1, -1)


def meets_jaccard_threshold(overlap, size_sum, percent: int):
    """Return whether this overlap and sum of set sizes reach a Jaccard similarity of ``percent``."""
    return 100 * overlap >= percent * (size_sum - overlap)


def count_vectors(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each set's count vector. The bucket count grows with mean set size to keep bounds tight."""
    n_sets = len(offsets) - 1
    n_buckets = max(len(tokens) // (n_sets * TOKENS_PER_GROUP), MIN_GROUPS)
    counts = np.bincount(
        offsets_to_segment_ids(offsets) * n_buckets + tokens % n_buckets,
        minlength=n_sets * n_buckets,
    )
    return counts.astype(np.min_scalar_type(counts.max())).reshape(n_sets, n_buckets)


class _TreeLevel(NamedTuple):
    """The upper corner, minimum set size and maximum possible overlap of each bounding box."""

    upper: np.ndarray
    smallest: np.ndarray
    reach: np.ndarray


class CountVectorRTree:
    """A packed R-tree. ``max_overlaps`` gives an additional upper bound on each set's overlap."""

    def __init__(self, points: np.ndarray, max_overlaps: np.ndarray):
        sizes = points.sum(axis=1, dtype=np.int64)
        self._order = _bulk_load_order(points, sizes, np.arange(len(points)))
        self._levels = [
            _TreeLevel(
                points[self._order], sizes[self._order], max_overlaps[self._order]
            )
        ]
        while len((child_level := self._levels[-1]).upper) > FANOUT:
            starts = np.arange(0, len(child_level.upper), FANOUT)
            self._levels.append(
                _TreeLevel(
                    np.maximum.reduceat(child_level.upper, starts),
                    np.minimum.reduceat(child_level.smallest, starts),
                    np.maximum.reduceat(child_level.reach, starts),
                )
            )

    def candidates(self, percent: int, labels: np.ndarray) -> Iterator[list[int]]:
        """Yield each pair of points whose overlap bound allows a similarity of ``percent``, once.

        Points with equal ``labels`` are not paired. The caller may merge labels during iteration;
        subtree pairs whose points then all share one label are pruned.
        """
        batch_size = max(COORDINATES_PER_BATCH // self._levels[0].upper.shape[1], 1)
        stack = [(len(self._levels) - 1, _CHILD_PAIRS[:, 0])]
        while stack:
            height, box_pairs = stack.pop()
            box_pairs = self._promising(height, box_pairs, percent, labels)
            if height == 0:
                yield from self._order[box_pairs].T.tolist()
            else:
                children = (box_pairs[:, :, None] * FANOUT + _CHILD_PAIRS).reshape(
                    2, -1
                )
                starts = range(0, children.shape[1], batch_size)
                stack += [
                    (height - 1, children[:, start : start + batch_size])
                    for start in reversed(starts)
                ]

    def _promising(
        self, height: int, box_pairs: np.ndarray, percent: int, labels: np.ndarray
    ) -> np.ndarray:
        upper, min_sizes, max_overlaps = self._levels[height]
        box_pairs = box_pairs[
            :, (box_pairs[0] <= box_pairs[1]) & (box_pairs[1] < len(upper))
        ]

        leaf_labels = labels[self._order]
        starts = np.arange(len(upper)) * FANOUT**height
        min_labels = np.minimum.reduceat(leaf_labels, starts)
        max_labels = np.maximum.reduceat(leaf_labels, starts)
        labels_differ = min_labels[box_pairs].min(axis=0) < max_labels[box_pairs].max(
            axis=0
        )
        can_match = meets_jaccard_threshold(
            max_overlaps[box_pairs].min(axis=0),
            min_sizes[box_pairs].sum(axis=0),
            percent,
        )
        box_pairs = box_pairs[:, labels_differ & can_match]

        overlap_bound = np.minimum(upper[box_pairs[0]], upper[box_pairs[1]]).sum(
            axis=1, dtype=np.int64
        )
        return box_pairs[
            :,
            meets_jaccard_threshold(
                overlap_bound, min_sizes[box_pairs].sum(axis=0), percent
            ),
        ]


def _bulk_load_order(
    points: np.ndarray, sizes: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Order points top-down: sort by the highest-variance dimension and split into full subtrees."""
    if len(indices) <= FANOUT:
        return indices
    coordinates = np.column_stack([sizes[indices], points[indices]]).astype(np.float32)
    indices = indices[
        coordinates[:, coordinates.var(axis=0).argmax()].argsort(kind="stable")
    ]
    capacity = FANOUT
    while capacity * FANOUT < len(indices):
        capacity *= FANOUT
    subtrees = np.split(indices, range(capacity, len(indices), capacity))
    return np.concatenate(
        [_bulk_load_order(points, sizes, subtree) for subtree in subtrees]
    )
