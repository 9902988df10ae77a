"""A weighted lexicon of abusive terms, and the per-text features derived from its matches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np

from quotemill.llm.support.arrays import VectorisedHashTable
from quotemill.llm.support.text import Characters, Words
from quotemill.llm.toxicity.automaton import NO_TERM, LexiconAutomaton
from quotemill.llm.toxicity.context import abuse_probabilities

# Minimum term lengths for allowing one edit and two edits, respectively.
EDIT_LENGTH_THRESHOLDS = (4, 9)
# Fuzzy matching applies only to terms that are at least as likely to be abusive as not.
MIN_FUZZY_MATCH_WEIGHT = 0.5
WEIGHT_PER_EDIT = 0.6


def tokenize_lowercase(texts: Sequence[str]) -> tuple[Characters, Words]:
    """Lowercase the texts and tokenize them into runs of letters and digits."""
    characters = Characters.of([text.lower() for text in texts])
    return characters, characters.plain_words()


class LexiconMatches(NamedTuple):
    """The lexicon matches in a batch of texts, along with each text's word count."""

    texts: np.ndarray
    hashes: np.ndarray
    terms: np.ndarray
    edits: np.ndarray
    abusive: np.ndarray
    n_words: np.ndarray

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-match ``values`` by text, or count the matches if ``values`` is omitted."""
        return np.bincount(self.texts, values, len(self.n_words))

    def features(self, term_weights: np.ndarray) -> np.ndarray:
        """Return ``log1p`` of each text's weighted match count, in total and per 100 words."""
        weighted_counts = self.per_text(
            term_weights * WEIGHT_PER_EDIT**self.edits * self.abusive
        )
        return np.log1p(
            np.column_stack(
                [weighted_counts, 100 * weighted_counts / np.maximum(self.n_words, 50)]
            )
        )


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms, each weighted by the probability that it is abusive.

    ``ordinary`` is an allowlist of hashes of benign words that resemble a term (e.g. "crash" and
    "trash"). These words are excluded from fuzzy matching.
    """

    terms: Sequence[str]
    weights: np.ndarray
    ordinary: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    @cached_property
    def _automaton(self) -> LexiconAutomaton:
        edits_by_length = np.searchsorted(
            EDIT_LENGTH_THRESHOLDS, [*map(len, self.terms)], side="right"
        )
        max_edits = edits_by_length * (self.weights >= MIN_FUZZY_MATCH_WEIGHT)
        return LexiconAutomaton(self.terms, max_edits.tolist())

    @cached_property
    def _is_ordinary(self) -> VectorisedHashTable:
        return VectorisedHashTable(
            self.ordinary, np.ones(len(self.ordinary), bool), False
        )

    def find(self, texts: Sequence[str]) -> LexiconMatches:
        """Find all exact and fuzzy lexicon matches in the texts."""
        characters, words = tokenize_lowercase(texts)
        term_ids, edits = self._automaton.match(characters.points, words)
        matched = np.flatnonzero(term_ids != NO_TERM)
        matched = matched[
            (edits[matched] == 0) | ~self._is_ordinary(words.hashes[matched])
        ]
        abuse_probs = abuse_probabilities(characters, words, matched)
        match_fields = (
            words.owners[matched],
            words.hashes[matched],
            term_ids[matched],
            edits[matched],
        )
        return LexiconMatches(*match_fields, abuse_probs, words.counts)
