"""Count-based metrics for detecting short, symbol-heavy and repetitive texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from quotemill.llm.support.arrays import (
    VectorisedHashTable,
    sizes_to_offsets,
    segment_sums,
)
from quotemill.llm.support.text import Characters, Words, window_hashes

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


class TextCounts(NamedTuple):
    """Count arrays with one value per text. Words are delimited by ASCII whitespace."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray


def compute_text_counts(texts: list[str], characters: Characters) -> TextCounts:
    """Compute word, symbol and repetition counts for a block of texts."""
    words = characters.spaced_words()
    return TextCounts(
        n_words=words.counts,
        word_chars=segment_sums(words.ends - words.starts, words.bounds),
        n_symbols=np.array([sum(map(text.count, SYMBOLS)) for text in texts]),
        n_dup_lines=np.array([*map(_count_duplicate_lines, texts)]),
        n_repeat_words=_count_repeated_words(words),
    )


def _count_duplicate_lines(text: str) -> int:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by n-grams that repeat within a text, including first occurrences."""
    ngram_hashes = window_hashes(words.hashes, REPEAT_WINDOW)
    text_ids = words.owners[: len(ngram_hashes)]
    starts = np.flatnonzero(text_ids == words.owners[REPEAT_WINDOW - 1 :])
    keys = ngram_hashes[starts] + text_ids[starts].astype(np.uint64)

    sorted_keys = np.sort(keys)
    duplicates = np.unique(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    is_repeat = np.zeros(len(words.hashes) + REPEAT_WINDOW - 1, bool)
    is_repeat[starts + REPEAT_WINDOW - 1] = VectorisedHashTable(
        duplicates, np.ones(len(duplicates), bool), False
    )(keys)
    prefix_sums = sizes_to_offsets(is_repeat)
    return segment_sums(
        prefix_sums[REPEAT_WINDOW:] > prefix_sums[:-REPEAT_WINDOW], words.bounds
    )
