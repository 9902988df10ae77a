"""Distinguish abusive use of a term from quotation, based on its context window."""

from __future__ import annotations

import numpy as np

from quotemill.llm.support.text import Characters, Words

WINDOW_WORDS = 5
# Maximum distance in characters between an opening and a closing quotation mark.
MAX_QUOTATION_CHARS = 300

# Cue words for reported or discussed speech and for direct address, in English, German, French and
# Spanish.
REPORTING_WORDS = """
    said says wrote called calling quote quoted word words term phrase slur insult
    sagte schrieb nannte zitat zitiert wort begriff schimpfwort beleidigung
    dit écrit traité citation cité mot terme insulte
    dijo escribió llamó cita citado palabra término insulto
"""
SECOND_PERSON_WORDS = (
    "you your yourself dich dir dein deine euch toi vous tu tú eres usted vosotros"
)
QUOTATION_MARKS = '"“”„«»'

# Log-odds that a term is used abusively: the baseline, followed by the adjustment for each cue.
UNMARKED = 3.0
QUOTED = -4.0
REPORTED = -3.0
ADDRESSED = 1.5


def abuse_probabilities(
    characters: Characters, words: Words, word_indices: np.ndarray
) -> np.ndarray:
    """Return the probability that each selected word is used abusively rather than just mentioned."""
    text_indices = words.owners[word_indices]
    window_indices = word_indices[:, None] + np.arange(-WINDOW_WORDS, WINDOW_WORDS + 1)
    min_indices = words.bounds[text_indices, None]
    max_indices = words.bounds[text_indices + 1, None] - 1
    windows = words.hashes[window_indices.clip(min_indices, max_indices)]

    def window_contains_any(cue_words: str) -> np.ndarray:
        return np.isin(windows, Characters.of([cue_words]).plain_words().hashes).any(
            axis=1
        )

    log_odds = (
        UNMARKED
        + QUOTED * _in_quotation(characters, words.starts[word_indices], text_indices)
        + REPORTED * window_contains_any(REPORTING_WORDS)
        + ADDRESSED * window_contains_any(SECOND_PERSON_WORDS)
    )
    return 1 / (1 + np.exp(-log_odds))


def _in_quotation(
    characters: Characters, positions: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return whether each position is inside a quotation.

    An odd number of quotation marks must precede it in its text, and the closing mark must be in
    the same text, within ``MAX_QUOTATION_CHARS`` of the opening mark.
    """
    quote_positions = np.flatnonzero(
        np.isin(characters.points, [*map(ord, QUOTATION_MARKS)], kind="sort")
    )
    next_quote = np.searchsorted(quote_positions, positions)
    is_open = (
        next_quote - np.searchsorted(quote_positions, characters.bounds[text_indices])
    ) % 2 == 1
    quote_positions = np.append(quote_positions, len(characters.points))
    opening = quote_positions[next_quote - 1]
    closing = quote_positions[next_quote]
    closes_in_range = (closing < characters.bounds[text_indices + 1]) & (
        closing - opening <= MAX_QUOTATION_CHARS
    )
    return is_open & closes_in_range
