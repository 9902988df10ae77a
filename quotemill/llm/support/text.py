"""Vectorized tokenization and hashing for batches of text, with no per-word Python loops."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, cached_property
from itertools import pairwise

import numpy as np

from quotemill.llm.support.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts,
    mix64,
)


class CharClass(IntEnum):
    """Character classes. Values up to and including ``DIGIT`` are word characters."""

    LOWER = 0
    UPPER = 1
    CASELESS = 2
    DIGIT = 3
    SPACE = 4
    PUNCTUATION = 5
    SYMBOL = 6
    CONTROL = 7


# Keyed by Unicode general category: either the two-letter code or its first letter.
_CHAR_CLASS_BY_CATEGORY = {
    "Ll": CharClass.LOWER,
    "Lu": CharClass.UPPER,
    "Lt": CharClass.UPPER,
    "L": CharClass.CASELESS,
    "M": CharClass.CASELESS,
    "N": CharClass.DIGIT,
    "Z": CharClass.SPACE,
    "P": CharClass.PUNCTUATION,
    "S": CharClass.SYMBOL,
    "C": CharClass.CONTROL,
}
# Unicode classifies these as punctuation, but they are not used that way in prose.
_MARKUP = "#%&*/@\\_{}"
_ASCII_SPACE = " \t\n\v\f\r"
# Planes beyond the first four contain only tags, variation selectors and private-use characters.
_LETTER_PLANES_END = 0x40000


@cache
def _build_char_class_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, CharClass.CONTROL, np.uint8)
    categories = [*map(unicodedata.category, map(chr, range(_LETTER_PLANES_END)))]
    classes = {
        c: int(_CHAR_CLASS_BY_CATEGORY.get(c, _CHAR_CLASS_BY_CATEGORY[c[0]]))
        for c in set(categories)
    }
    table[:_LETTER_PLANES_END] = [*map(classes.get, categories)]
    table[[*map(ord, _MARKUP)]] = CharClass.SYMBOL
    table[[*map(ord, _ASCII_SPACE)]] = CharClass.SPACE
    return table


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts: character spans, hashes and per-text word offsets."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


@dataclass(frozen=True)
class Characters:
    """Texts stored as a flat array of code points. Each text's span includes a trailing newline."""

    points: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Characters:
        """Concatenate the texts into a single code point array."""
        encoded = "\n".join([*texts, ""]).encode("utf-32-le")
        return cls(
            np.frombuffer(encoded, "<u4"),
            sizes_to_offsets([len(text) + 1 for text in texts]),
        )

    @cached_property
    def kinds(self) -> np.ndarray:
        """The ``CharClass`` of each character."""
        return _build_char_class_table().take(self.points)

    def ascii_lowered(self) -> Characters:
        """Return a copy with ASCII letters converted to lowercase."""
        is_upper = (self.points >= ord("A")) & (self.points <= ord("Z"))
        return Characters(self.points | (is_upper * np.uint8(0x20)), self.bounds)

    def spelled(self, start: int, end: int) -> str:
        """Decode the code points in ``[start, end)`` to a string."""
        return self.points[start:end].tobytes().decode("utf-32-le")

    def spaced_words(self) -> Words:
        """Tokenize on ASCII whitespace."""
        code_points = self.points
        return self.runs(
            (code_points != ord(" "))
            & ((code_points < ord("\t")) | (code_points > ord("\r")))
        )

    def plain_words(self) -> Words:
        """Tokenize into runs of letters and digits, in any script."""
        return self.runs(self.kinds <= int(CharClass.DIGIT))

    def runs(self, mask: np.ndarray) -> Words:
        """Return the maximal runs where ``mask`` is true, each hashed with a multilinear hash."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        hashes = hash_sequences(self.points[mask], ends - starts)
        return Words(starts, ends, hashes, np.searchsorted(starts, self.bounds))


def hash_sequences(code_points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each sequence in a flat code point array. Sequences must be non-empty."""
    if not len(sizes):
        return np.zeros(0, np.uint64)
    terms = mix64(np.arange(sizes.max())).take(
        concat_ranges(np.zeros_like(sizes), sizes)
    )
    terms *= code_points
    return mix64(np.add.reduceat(terms, sizes_to_offsets(sizes)[:-1]))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each sliding window of ``width`` values, indexed by window start."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes, along with the per-text offsets.

    A text with fewer than ``width`` words produces one shingle; a text with no words produces none.
    """
    padded = np.zeros(len(words.hashes) + len(words.counts) * width, np.uint64)
    padded[np.arange(len(words.hashes)) + words.owners * width] = words.hashes
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    text_starts = words.bounds[:-1] + np.arange(len(sizes)) * width
    shingles = window_hashes(padded, width)[concat_ranges(text_starts, sizes)]
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_starts(shingles, offsets_to_segment_ids(offsets))
    return shingles[is_first], sizes_to_offsets(is_first)[offsets]
