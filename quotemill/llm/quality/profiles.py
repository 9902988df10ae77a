"""Per-language reference distributions of characters and words, and distances to them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quotemill.functions.expressions import aliased_columns
from quotemill.llm.support.arrays import (
    VectorisedHashTable,
    as_lists,
    offsets_to_segment_ids,
)
from quotemill.llm.support.blocks import Columns, map_blocks
from quotemill.llm.support.documents import select_exact
from quotemill.llm.support.text import Characters, CharClass, Words

# A language's common words are binned by frequency rank, in bins of size 1, 2, 4 and so on. The
# last bin holds all other words. Wide bins reduce the variance of histograms for short texts.
WORD_BINS = 6
NUM_COMMON_WORDS = 2 ** (WORD_BINS - 1) - 1
COUNT_BLOCK_BYTES = 4 << 20


def jensen_shannon_distance(observed: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance along the last axis: 0 if identical, 1 if disjoint."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    divergence = (
        entropy((observed + reference) / 2)
        - (entropy(observed) + entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _normalised_histograms(
    bins: np.ndarray, text_ids: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    counts = np.bincount(
        text_ids * shape[1] + bins, minlength=shape[0] * shape[1]
    ).reshape(shape)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def character_shares(characters: Characters) -> np.ndarray:
    """Return each text's relative ``CharClass`` frequencies; end of text counts as one space."""
    n_texts = len(characters.bounds) - 1
    return _normalised_histograms(
        characters.kinds,
        offsets_to_segment_ids(characters.bounds),
        (n_texts, len(CharClass)),
    )


def split_lowercase_words(texts: Sequence[str]) -> Words:
    """Lowercase the texts and tokenise them into runs of letters and digits."""
    return Characters.of([text.lower() for text in texts]).plain_words()


@dataclass(frozen=True)
class LanguageProfile:
    """A language's character distribution, ranked common words and word-bin distribution."""

    language: str | None
    character_shares: np.ndarray
    common_words: np.ndarray
    word_shares: np.ndarray

    @cached_property
    def _bin_of(self) -> VectorisedHashTable:
        return VectorisedHashTable(
            self.common_words, _bins_by_rank(len(self.common_words)), WORD_BINS - 1
        )

    def word_distance(self, words: Words) -> np.ndarray:
        """Return the Jensen-Shannon distance of each text's word-bin histogram from the profile."""
        histograms = _normalised_histograms(
            self._bin_of(words.hashes), words.owners, (len(words.counts), WORD_BINS)
        )
        return jensen_shannon_distance(histograms, self.word_shares)


def _bins_by_rank(count: int) -> np.ndarray:
    return np.log2(np.arange(count) + 1).astype(np.int8)


def fit_profiles(
    docs: DataFrame,
    min_documents: int = 5,
    min_chars: int = 100,
    max_languages: int = 512,
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` with at least ``min_documents`` texts of ``min_chars`` or more.

    Word frequencies use all texts in the language. Character frequencies are medians over texts
    that meet ``min_chars``, so they are robust to a minority of outliers. Texts with a null
    ``lang`` are profiled only if no named language qualifies. Raises ``ValueError`` if more than
    ``max_languages`` languages qualify.
    """
    texts_df = select_exact(docs, "text", "lang").selectExpr(
        "string(text)", "string(lang)"
    )
    medians_df = _median_character_frequencies(
        texts_df.filter(f"length(text) >= {min_chars}")
    )
    rows = medians_df.filter(f"documents >= {min_documents}").take(max_languages + 1)
    if len(rows) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    rows = sorted([row for row in rows if row.lang is not None] or rows)

    langs = [row.lang for row in rows]
    eligible_df = texts_df.filter(
        F.col("lang").isNull() if langs == [None] else F.col("lang").isin(langs)
    )
    ranked_words = sorted(
        _count_common_words(eligible_df).collect(), key=lambda word: word.place
    )
    return [
        _build_profile(row.lang, np.array(row.shares), words)
        for row in rows
        if (words := [word for word in ranked_words if word.lang == row.lang])
    ]


def _build_profile(
    language: str | None, medians: np.ndarray, word_rows: Sequence[Row]
) -> LanguageProfile:
    total_row, *common_words = word_rows
    counts = np.bincount(
        _bins_by_rank(len(common_words)), [word.n for word in common_words], WORD_BINS
    )
    counts[-1] = total_row.n - counts.sum()
    hashes = np.array([word.key for word in common_words], np.int64).view(np.uint64)
    return LanguageProfile(
        language, medians / medians.sum(), hashes, counts / total_row.n
    )


def _median_character_frequencies(texts_df: DataFrame) -> DataFrame:
    """Return each language's document count and median character-class frequencies.

    Frequencies are rounded to three decimals to bound the aggregation state of the exact medians.
    """

    def compute_frequencies(texts: list[str], batch: pa.RecordBatch) -> Columns:
        frequencies = character_shares(Characters.of(texts)).round(3)
        return batch["lang"], as_lists(
            frequencies.ravel(), np.arange(len(texts) + 1) * len(CharClass)
        )

    median_exprs = ", ".join(
        f"median(shares[{char_class.value}])" for char_class in CharClass
    )
    return (
        map_blocks(texts_df, compute_frequencies, "lang string, shares array<double>")
        .groupBy("lang")
        .agg(*aliased_columns(documents="count(*)", shares=f"array({median_exprs})"))
    )


def _count_common_words(texts_df: DataFrame) -> DataFrame:
    """Return each language's total word count (null key, ranked first) and top word counts."""

    def count_words(texts: list[str], batch: pa.RecordBatch) -> Columns:
        words = split_lowercase_words(texts)
        languages = batch["lang"].dictionary_encode("encode")
        table = pa.table(
            {
                "code": languages.indices.take(words.owners),
                "key": words.hashes.view(np.int64),
            }
        )
        aggregates = [
            table.group_by(keys, use_threads=False).aggregate([([], "count_all")])
            for keys in (["code", "key"], ["code"])
        ]
        counts = pa.concat_tables(aggregates, promote_options="default")
        code, key, n = (column.combine_chunks() for column in counts.columns)
        return languages.dictionary.take(code), key, n

    rank_expr = "row_number() OVER (PARTITION BY lang ORDER BY n DESC, key NULLS FIRST)"
    return (
        map_blocks(
            texts_df, count_words, "lang string, key long, n long", COUNT_BLOCK_BYTES
        )
        .groupBy("lang", "key")
        .agg(*aliased_columns(n="sum(n)"))
        .withColumn("place", F.expr(rank_expr))
        .filter(f"place <= {NUM_COMMON_WORDS + 1}")
    )
