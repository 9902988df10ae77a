"""Evaluate document quality by length, repetition and distance from language profiles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.quality.profiles import (
    LanguageProfile,
    character_shares,
    jensen_shannon_distance,
    split_lowercase_words,
)
from quotemill.llm.quality.repetition import TextCounts, compute_text_counts
from quotemill.llm.support.blocks import Columns, make_text_udf
from quotemill.llm.support.documents import compute_text_columns, alias_other_columns
from quotemill.llm.support.text import Characters

VERDICT_SCHEMA = (
    f"{', '.join(f'{name} long' for name in TextCounts._fields)}, base_failed boolean, "
    "kept boolean, reason string, nearest_lang string, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class DivergenceLimit:
    """The maximum allowed distance between a histogram of n items and its reference.

    Histograms with fewer than ``min_items`` items are not checked. Sampling noise adds a squared
    distance proportional to 1 / n, so the limit on squared distance is ``distance**2 + noise / n``.
    """

    distance: float
    noise: float
    min_items: int

    def share_used(self, distances: np.ndarray, n_items: np.ndarray) -> np.ndarray:
        """Return each squared distance as a fraction of its limit, or 0 below ``min_items``."""
        limit = self.distance**2 + self.noise / np.maximum(n_items, 1)
        return np.where(
            n_items >= self.min_items, np.nan_to_num(distances) ** 2 / limit, 0
        )


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A text fails the divergence check when the fractions it uses of the character and word limits
    sum to more than 1, so two borderline histograms count as much as one clear outlier.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    characters: DivergenceLimit = DivergenceLimit(
        distance=0.15, noise=30.0, min_items=100
    )
    words: DivergenceLimit = DivergenceLimit(distance=0.2, noise=4.0, min_items=50)


DEFAULT_RULES = QualityRules()


def _evaluate_block(
    profiles: Sequence[LanguageProfile], rules: QualityRules, texts: list[str]
) -> Columns:
    characters = Characters.of(texts)
    words = split_lowercase_words(texts)
    counts = compute_text_counts(texts, characters)
    nearest_lang, distances = [None] * len(texts), np.full((2, len(texts)), np.nan)
    if profiles:
        char_freqs = character_shares(characters)
        all_distances = np.array(
            [
                [
                    jensen_shannon_distance(char_freqs, p.character_shares),
                    p.word_distance(words),
                ]
                for p in profiles
            ]
        )
        nearest = np.square(all_distances).sum(axis=1).argmin(axis=0)
        has_words = counts.n_words > 0
        nearest_lang = np.where(
            has_words, np.array([p.language for p in profiles], object)[nearest], None
        )
        distances = np.where(
            has_words, all_distances[nearest, :, np.arange(len(texts))].T, np.nan
        )

    char_ratio = rules.characters.share_used(
        distances[0], np.diff(characters.bounds) - 1
    )
    word_ratio = rules.words.share_used(distances[1], words.counts)
    is_outlier = char_ratio + word_ratio > 1
    failures = {
        "too_short": counts.n_words < rules.min_words,
        "repetitive": 100 * counts.n_repeat_words
        > rules.max_repeat_percent * counts.n_words,
        "odd_characters": is_outlier & (char_ratio >= word_ratio),
        "odd_words": is_outlier,
    }
    passed = ~np.any([*failures.values()], axis=0)
    reason = pa.array(np.select([*failures.values()], [*failures], ""), mask=passed)
    base_failed = failures["too_short"] | failures["repetitive"]
    distance_columns = [pa.array(distance, from_pandas=True) for distance in distances]
    return [*counts, base_failed, passed, reason, nearest_lang, *distance_columns]


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each row's counts, distances and verdict, with the first failed rule as ``reason``.

    Each text is compared with its nearest profile (ties are broken by name), so a wrong or null
    ``lang`` is not penalised. Null and empty texts fail as too short. If a text has no words or
    ``profiles`` is empty, the distances are null and only the length and repetition rules apply.
    """
    return compute_text_columns(
        docs, partial(_evaluate_block, profiles, rules), VERDICT_SCHEMA
    )


def filter_by_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns and without a shuffle."""
    quality_udf = make_text_udf(
        docs.sparkSession, partial(_evaluate_block, profiles, rules), VERDICT_SCHEMA
    )
    return (
        alias_other_columns(docs)
        .where(quality_udf(F.col("text"))["kept"])
        .toDF(*docs.columns)
    )
