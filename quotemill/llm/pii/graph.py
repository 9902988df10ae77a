"""Build the factor graph for a block of texts: its variables, features and edges.

Only tokens with an uppercase initial, a digit or an at sign become variables. All other tokens are
fixed as non-PII and contribute only through their neighbours' features. Chain edges link adjacent
variables. Skip edges link each mention, at any distance, to the first similar one in the same text.

A text may repeat a name hundreds of times, but that is no more evidence than a single mention.
Shape features therefore apply only to a token's first mention, and a token pair gets a chain edge
only at its first occurrence. A word that also appears in lowercase in the same text, such as "The",
gets no edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from quotemill.llm.pii.patterns import CARD_DIGITS, is_card_number
from quotemill.llm.support.arrays import sizes_to_offsets, concat_ranges, mix64
from quotemill.llm.support.text import Characters, CharClass, Words, hash_sequences

# These characters do not split a token when they appear between letters or digits.
CONNECTORS = ".-_@+"
# Numbers match on this many trailing digits, e.g. a phone number with and without its area code.
SIGNIFICANT_DIGITS = 7


@dataclass(frozen=True)
class FeatureGraph:
    """Each variable's text index and offsets, a row of hashes per feature, and two edge sets.

    ``follows`` flags the variables that could continue a name or number from the previous variable.
    """

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    follows: np.ndarray
    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def build_graph(texts: Sequence[str]) -> FeatureGraph:
    """Build the graph for a batch of complete texts. No edge or feature crosses a text boundary."""
    characters = Characters.of(texts)
    tokens = _tokens(characters)
    is_digit_or_at = characters.kinds == int(CharClass.DIGIT)
    is_digit_or_at |= characters.points == ord("@")
    is_variable = characters.kinds[tokens.starts] == int(CharClass.UPPER)
    is_variable |= (
        _count_in_ranges(np.flatnonzero(is_digit_or_at), tokens.starts, tokens.ends) > 0
    )

    variables = np.flatnonzero(is_variable)
    text_ids, starts, ends = (
        array[variables] for array in (tokens.owners, tokens.starts, tokens.ends)
    )
    shapes, n_digits, match_keys = _spelling_features(
        characters, starts, ends, tokens.hashes[variables]
    )

    group_ids, unique_keys = pd.factorize(match_keys + text_ids.astype(np.uint64))
    non_variable_keys = tokens.hashes[~is_variable] + tokens.owners[
        ~is_variable
    ].astype(np.uint64)
    is_linked = ~pd.Index(unique_keys).isin(non_variable_keys)[group_ids]
    first_mentions = np.unique(group_ids, return_index=True)[1][group_ids]
    is_repeat = is_linked & (first_mentions != np.arange(len(variables)))
    adjacent = np.flatnonzero((np.diff(variables) == 1) & (np.diff(text_ids) == 0))

    def get_neighbour_hashes(offset: int) -> np.ndarray:
        positions = variables + offset
        in_bounds = (positions >= tokens.bounds[text_ids]) & (
            positions < tokens.bounds[text_ids + 1]
        )
        return tokens.hashes.take(positions, mode="clip") * in_bounds

    gaps = _preceding_gap_codes(characters, tokens, variables)
    prev_shape, next_shape, next_gap = np.zeros((3, len(variables)), np.int64)
    prev_shape[adjacent + 1] = shapes[adjacent] * 32 + n_digits[adjacent]
    next_shape[adjacent] = shapes[adjacent + 1] * 32 + n_digits[adjacent + 1]
    next_gap[adjacent] = gaps[adjacent + 1]

    is_first = ~is_repeat
    templates = [
        (is_first, np.zeros_like(shapes)),
        (is_first, shapes),
        (is_first, shapes, n_digits),
        (is_first, shapes, tokens.hashes[variables]),
        (is_first & _passes_luhn_check(characters, starts, ends, n_digits), shapes),
        (is_first, shapes, n_digits, gaps, prev_shape),
        (is_first, shapes, n_digits, next_gap, next_shape),
        (True, n_digits > 0, gaps, get_neighbour_hashes(-1)),
        (True, n_digits > 0, gaps, get_neighbour_hashes(-1), get_neighbour_hashes(-2)),
        (is_first, n_digits > 0, get_neighbour_hashes(1)),
    ]
    features = np.array(
        [
            _hash_feature_template(template_id, *template)
            for template_id, template in enumerate(templates)
        ]
    )
    follows = np.zeros(len(variables), bool)
    follows[adjacent + 1] = np.isin(gaps[adjacent + 1], _INNER_GAP_CODES)
    chain_edges = np.flatnonzero(
        follows & is_linked & np.roll(is_linked, 1)
    ) - np.array([[1], [0]])
    chain_edges = chain_edges[
        :,
        np.unique(
            group_ids[chain_edges[0]] << 32 | group_ids[chain_edges[1]],
            return_index=True,
        )[1],
    ]
    skip_edges = np.stack([first_mentions[is_repeat], np.flatnonzero(is_repeat)])
    offsets = characters.bounds[text_ids]
    return FeatureGraph(
        text_ids,
        starts - offsets,
        ends - offsets,
        follows,
        features,
        chain_edges,
        skip_edges,
    )


def _tokens(characters: Characters) -> Words:
    """Tokenize into alphanumeric runs, including inner connectors, with case-insensitive hashes."""
    in_token = characters.kinds <= int(CharClass.DIGIT)
    is_connector = np.isin(characters.points, [*map(ord, CONNECTORS)], kind="sort")
    in_token[1:-1] |= is_connector[1:-1] & in_token[:-2] & in_token[2:]

    code_points = characters.points.copy()
    upper_positions = np.flatnonzero(characters.kinds == int(CharClass.UPPER))
    inverse_indices, unique_points = pd.factorize(code_points[upper_positions])
    code_points[upper_positions] = np.array(
        [ord(chr(point).lower()[0]) for point in unique_points]
    )[inverse_indices]
    return Characters(code_points, characters.bounds).runs(in_token)


def _count_in_ranges(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return np.searchsorted(positions, ends) - np.searchsorted(positions, starts)


def _spelling_features(
    characters: Characters, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's character class bitmask, digit count and key for matching mentions."""
    positions = concat_ranges(starts, ends - starts)
    token_offsets = sizes_to_offsets(ends - starts)[:-1]
    code_points = characters.points[positions]
    char_classes = characters.kinds[positions]
    class_bits = np.uint16(1) << np.minimum(char_classes, int(CharClass.DIGIT) + 1)
    for bit, connector in enumerate("@.", start=CharClass.DIGIT + 2):
        class_bits[code_points == ord(connector)] = 1 << bit
    shapes = np.bitwise_or.reduceat(class_bits, token_offsets).astype(np.int64)

    is_digit = char_classes == int(CharClass.DIGIT)
    n_digits = np.add.reduceat(is_digit, token_offsets, dtype=np.int64)
    number_indices = np.flatnonzero(n_digits >= SIGNIFICANT_DIGITS)
    suffix_lengths = np.full(len(number_indices), SIGNIFICANT_DIGITS)
    digit_suffixes = code_points[is_digit][
        concat_ranges(
            n_digits.cumsum()[number_indices] - suffix_lengths, suffix_lengths
        )
    ]
    match_keys = hashes.copy()
    match_keys[number_indices] = hash_sequences(digit_suffixes, suffix_lengths)
    return shapes, np.minimum(n_digits, 31), match_keys


def _passes_luhn_check(
    characters: Characters, starts: np.ndarray, ends: np.ndarray, n_digits: np.ndarray
) -> np.ndarray:
    """Flag tokens that are valid card numbers. Patterns miss those that follow another number."""
    is_valid = np.isin(n_digits, CARD_DIGITS)
    for token_idx in np.flatnonzero(is_valid):
        is_valid[token_idx] = is_card_number(
            characters.spelled(starts[token_idx], ends[token_idx])
        )
    return is_valid


def _gap_code(gap: str) -> int:
    second_last, last = map(ord, gap.rjust(2, "\0"))
    return second_last << 21 | last


# Separators allowed between two tokens of the same name or number.
_INNER_GAP_CODES = [*map(_gap_code, (" ", " (", ") ", "'", "’", "/"))]


def _preceding_gap_codes(
    characters: Characters, tokens: Words, variables: np.ndarray
) -> np.ndarray:
    """Return the ``_gap_code`` of the separator before each variable, or 0 for a first token.

    Only the last two characters of the separator are encoded.
    """
    starts = tokens.starts[variables]
    second_last, last = (
        characters.points[starts - offset].astype(np.int64) for offset in (2, 1)
    )
    is_multichar_gap = starts - tokens.ends[variables - 1] > 1
    return (second_last * is_multichar_gap << 21 | last) * (
        variables > tokens.bounds[tokens.owners[variables]]
    )


def _hash_feature_template(
    template_id: int, mask: np.ndarray | bool, *components: np.ndarray
) -> np.ndarray:
    """Hash a template's components into one key per variable, or 0 where ``mask`` is false."""
    key = np.full(len(components[0]), template_id, np.uint64)
    for component in components:
        key = mix64(key) + component.astype(np.uint64)
    return key * mask
