"""Match a block of texts against a bounded set of benchmark items.

Texts are tokenised into case-folded alphanumeric words. Each word is weighted by its length, up to
a cap, because short words are the most common. A shingle's weight is the sum of its word weights.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from quotemill.llm.decontamination.simhash import HammingIndex, window_fingerprints
from quotemill.llm.support.arrays import (
    VectorisedHashTable,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
)
from quotemill.llm.support.text import Characters, window_hashes

MAX_WORD_WEIGHT = 6
WINDOWS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for matching a text window to a benchmark item with the same word count.

    The fingerprints must be within Hamming distance ``radius``, and the weighted Jaccard similarity
    of the shingles must be at least ``threshold``. Fingerprints are computed over words rather than
    shingles: one changed word then shifts the fingerprint about as much as one changed shingle
    would, which keeps near duplicates well inside the radius.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 15


class Match(NamedTuple):
    """The best-matching window for a (text index, item index) pair. Positions are in words."""

    text: int
    item: int
    first_word: int
    n_words: int
    distance: int
    similarity: float


class _ShingledTexts:
    """Tokenised texts with word weights and the weighted shingle starting at each word."""

    def __init__(self, texts: Sequence[str], width: int):
        self.width = width
        self.words = Characters.of([text.casefold() for text in texts]).plain_words()
        self.word_weights = np.minimum(
            self.words.ends - self.words.starts, MAX_WORD_WEIGHT
        )
        self.shingles = window_hashes(self.words.hashes, width)
        cum_weights = sizes_to_offsets(self.word_weights)
        self.weights = cum_weights[width:] - cum_weights[: len(self.shingles)]

    def fingerprints(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return window_fingerprints(
            self.words.hashes, self.word_weights, starts, starts + sizes
        )

    def bag(self, start: int, size: int) -> Counter[int]:
        """Return the total weight of each shingle in a window."""
        window = slice(start, start + size - self.width + 1)
        bag = Counter()
        shingles = self.shingles[window].tolist()
        weights = self.weights[window].tolist()
        for shingle, weight in zip(shingles, weights, strict=True):
            bag[shingle] += weight
        return bag


@dataclass(frozen=True)
class BenchmarkIndex:
    """A lazily built index of benchmark texts. Texts shorter than one shingle are ignored."""

    texts: Sequence[str]
    resemblance: MatchThresholds

    @cached_property
    def _items(self) -> _ShingledTexts:
        return _ShingledTexts(self.texts, self.resemblance.shingle_words)

    @cached_property
    def _sizes(self) -> np.ndarray:
        sizes = np.unique(self._items.words.counts)
        return sizes[sizes >= self._items.width]

    @cached_property
    def _fingerprints(self) -> HammingIndex:
        starts = self._items.words.bounds[:-1]
        sizes = self._items.words.counts
        chunks = [
            self._items.fingerprints(starts[first:end], sizes[first:end])
            for first, end in chunk_by_size(sizes, WINDOWS_PER_BATCH)
        ]
        return HammingIndex(np.concatenate(chunks), sizes, self.resemblance.radius)

    @cached_property
    def _in_some_item(self) -> VectorisedHashTable:
        words = self._items.words
        width = self._items.width
        positions = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - width + 1, 0)
        )
        shingles = np.unique(self._items.shingles[positions])
        return VectorisedHashTable(shingles, np.ones(len(shingles), bool), False)

    def matches(self, texts: Sequence[str]) -> list[Match]:
        """Return the most similar window per matching (text, item) pair, the earliest on a tie."""
        block = _ShingledTexts(texts, self.resemblance.shingle_words)
        best_matches = {}
        for starts, sizes in self._windows(block):
            candidates = self._fingerprints.search(
                block.fingerprints(starts, sizes), sizes
            )
            for window, item, distance in candidates.tolist():
                start = int(starts[window])
                size = int(sizes[window])
                text = int(block.words.owners[start])
                best_similarity = (
                    best_matches[text, item].similarity
                    if (text, item) in best_matches
                    else 0.0
                )
                similarity = (
                    self._similarity(block.bag(start, size), item)
                    if best_similarity < 1
                    else 0.0
                )
                if (
                    similarity >= self.resemblance.threshold
                    and similarity > best_similarity
                ):
                    first_word = start - int(block.words.bounds[text])
                    best_matches[text, item] = Match(
                        text, item, first_word, size, distance, similarity
                    )
        return [*best_matches.values()]

    def _windows(
        self, block: _ShingledTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate window starts and sizes, over all word offsets and item sizes.

        A window's similarity cannot exceed the fraction of its weight in shingles that occur in the
        benchmark. Windows pruned by this bound would fail verification, so they are not hashed.
        """
        if not len(self._sizes):
            return
        cum_total = sizes_to_offsets(block.weights)
        cum_matched = sizes_to_offsets(
            block.weights * self._in_some_item(block.shingles)
        )
        lookahead = cum_matched.take(
            np.arange(len(block.shingles)) + self._sizes[-1], mode="clip"
        )
        positions = np.flatnonzero(lookahead > cum_matched[:-1])

        batch_size = max(WINDOWS_PER_BATCH // len(self._sizes), 1)
        for offset in range(0, len(positions), batch_size):
            starts = positions[offset : offset + batch_size, None]
            in_bounds = (
                starts + self._sizes
                <= block.words.bounds[block.words.owners[starts] + 1]
            )
            ends = np.where(
                in_bounds, starts + self._sizes - block.width + 1, starts + 1
            )
            upper_bound = (cum_matched[ends] - cum_matched[starts]) / (
                cum_total[ends] - cum_total[starts]
            )
            rows, columns = np.nonzero(
                in_bounds & (upper_bound >= self.resemblance.threshold)
            )
            yield starts[rows, 0], self._sizes[columns]

    def _similarity(self, window_bag: Counter[int], item: int) -> float:
        start, end = self._items.words.bounds[item : item + 2]
        item_bag = self._items.bag(start, end - start)
        overlap = (window_bag & item_bag).total()
        return overlap / (window_bag.total() + item_bag.total() - overlap)
