"""Good-Turing discounts and the backoff recursion of Katz (1987).

Discounted counts are fixed-point integers in units of ``1 / UNITS_PER_COUNT``. Their sums are
therefore exact and independent of summation order, and each backoff weight is a ratio of integers
that makes the probabilities conditioned on its context sum to exactly one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

UNITS_PER_COUNT = 1024


def good_turing_discounts(count_of_counts: Sequence[int]) -> list[int]:
    """Compute the discount, in fixed-point units, for each n-gram count.

    The input and output are both indexed by count, from 0 to the first count considered reliable,
    with a final entry for all higher counts. Even reliable counts are discounted by one unit, so
    that no context gives an unseen word zero probability. If the corpus is too small or too
    repetitive to give a valid estimate, the discount falls back to half a count.
    """
    min_reliable_count = len(count_of_counts) - 2
    singletons = count_of_counts[1]
    cutoff_ratio = (
        min_reliable_count * count_of_counts[min_reliable_count] / singletons
        if singletons
        else 1.0
    )
    discounts = []
    for count in range(1, min_reliable_count):
        retained_fraction = 0.0
        if count_of_counts[count] and cutoff_ratio < 1:
            turing_ratio = (
                (count + 1)
                * count_of_counts[count + 1]
                / (count * count_of_counts[count])
            )
            retained_fraction = (turing_ratio - cutoff_ratio) / (1 - cutoff_ratio)
        discount = round((1 - retained_fraction) * count * UNITS_PER_COUNT)
        discounts.append(
            discount if 0 < discount < count * UNITS_PER_COUNT else UNITS_PER_COUNT // 2
        )
    return [0, *discounts, 1, 1]


def discount_amounts(counts: np.ndarray, discounts: Sequence[int]) -> np.ndarray:
    """Look up the discount for each count, in fixed-point units."""
    return np.array(discounts).take(counts, mode="clip")


def discounted_counts(counts: np.ndarray, discounts: Sequence[int]) -> np.ndarray:
    """Return the counts after discounting, in fixed-point units."""
    return counts * UNITS_PER_COUNT - discount_amounts(counts, discounts)


@dataclass(frozen=True)
class SmoothingParams:
    """Model parameters stored outside the n-gram tables.

    ``losses`` holds the discounts for each order, starting with unigrams.
    """

    losses: list[list[int]]
    train_tokens: int
    vocabulary_size: int
    unseen_units: int

    @property
    def unseen_words(self) -> int:
        """The number of unseen words sharing the leftover unigram mass: the vocabulary size."""
        return max(self.vocabulary_size, 1)

    def probabilities(self, get_values: Callable[[int], np.ndarray]) -> np.ndarray:
        """Return the probability of each token in a stream given the preceding tokens.

        ``get_values(order)`` returns the count of the n-gram ending at each position. Below the
        highest order, it also returns two sums over the n-grams that extend it: their discounts,
        and the discounted counts of the same words in the context without its first token.
        """
        return self._evaluate(len(self.losses), get_values)[0]

    def _evaluate(
        self, order: int, get_values: Callable[[int], np.ndarray]
    ) -> tuple[np.ndarray | float, np.ndarray | int, np.ndarray | float]:
        """Return probabilities at ``order``, and each context's scaled count and backoff weight."""
        if order == 0:
            units = self.train_tokens * UNITS_PER_COUNT
            return (
                1 / self.unseen_words,
                max(units, 1),
                self.unseen_units / units if units else 1.0,
            )

        lower_order_probs, context_units, backoff_weights = self._evaluate(
            order - 1, get_values
        )
        counts, *context_sums = get_values(order)
        is_seen = counts > 0
        discounted = discounted_counts(counts, self.losses[order - 1])
        probabilities = np.where(
            is_seen, discounted / context_units, backoff_weights * lower_order_probs
        )
        if not context_sums:
            return probabilities, 0, 0.0

        # Shift by one: each n-gram is the context of the next position, whose lower-order context
        # has already been computed.
        units = np.roll(np.maximum(counts * UNITS_PER_COUNT, 1), 1)
        leftover_mass, lower_order_mass = np.roll(context_sums, 1, axis=1)
        backoff_weights = (
            leftover_mass
            / units
            * (context_units / np.maximum(context_units - lower_order_mass, 1))
        )
        return probabilities, units, np.where(leftover_mass > 0, backoff_weights, 1.0)
