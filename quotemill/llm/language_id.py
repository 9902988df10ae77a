"""Compression-based language identification.

Each language is modelled by a zstandard raw-content dictionary, which is simply a sample of its
text. A text is compressed once with every dictionary, and the language with the smallest output is
predicted, unless the margin over the runner-up is too small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from quotemill.llm.support.arrays import sizes_to_offsets
from quotemill.llm.support.documents import select_exact, compute_text_columns
from quotemill.llm.support.sampling import sample_per_label
from quotemill.llm.support.text import Characters, CharClass

UNDETERMINED = "und"
EXCERPT_CHARS = 400
# Compress in chunks, since a long text would soon match itself better than any dictionary.
PART_BYTES = 4096
# Short matches and a more thorough search separate languages far better than a default level.
ZSTD_MATCH_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 4,
    "search_log": 3,
    "hash_log": 17,
    "chain_log": 17,
    "window_log": 19,
}
# Softmax temperature: a language's odds fall by a factor of e per this many bytes above the best.
BYTES_PER_LOG_ODDS = 3.0

PREDICTION_SCHEMA = (
    "language string, nearest string, score double, margin double, margin_bytes long"
)


@dataclass(frozen=True)
class LanguageDictionaries:
    """Compression dictionaries keyed by language."""

    contents: Mapping[str, bytes]

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        compressors = []
        params = zstandard.ZstdCompressionParameters(**ZSTD_MATCH_PARAMS)
        for content in self.contents.values():
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressor = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )
            compressors.append(compressor)
        return compressors

    def compressed_sizes(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return total compressed sizes in bytes, with a row per text and a column per language."""
        chunked_texts = [
            [t[start : start + PART_BYTES] for start in range(0, len(t), PART_BYTES)]
            for t in texts
        ]
        sizes = [
            [
                sum(len(compressor.compress(chunk)) for chunk in chunks)
                for chunks in chunked_texts
            ]
            for compressor in self._compressors
        ]
        return np.array(sizes, np.int64).reshape(len(self.contents), len(texts)).T


def normalise_texts(texts: Sequence[str]) -> list[bytes]:
    """Lowercase each text, collapse the non-letters after each word to one space and encode as UTF-8."""
    characters = Characters.of([text.lower() for text in texts])
    is_letter = characters.kinds < int(CharClass.DIGIT)
    keep_mask = is_letter | np.roll(is_letter, 1)
    code_points = np.where(is_letter, characters.points, np.uint32(ord(" ")))[keep_mask]
    normalised = Characters(code_points, sizes_to_offsets(keep_mask)[characters.bounds])
    return [
        normalised.spelled(start, end).encode()
        for start, end in pairwise(normalised.bounds)
    ]


def fit_dictionaries(
    docs: DataFrame, excerpts: int = 512, max_languages: int = 512
) -> LanguageDictionaries:
    """Build a dictionary for every non-null ``lang`` with at least one text containing a letter.

    The training sample is bounded: up to ``excerpts`` substrings of 400 characters per language,
    each taken from a different text at a hash-derived offset. Duplicate texts count once. Raises
    ``ValueError`` if there are more than ``max_languages`` languages.
    """
    start_expr = (
        f"1 + pmod(hash(text), greatest(length(text) - {EXCERPT_CHARS - 1}, 1))"
    )
    candidates = (
        select_exact(docs, "text", "lang")
        .selectExpr("CAST(text AS STRING)", "CAST(lang AS STRING) AS label")
        .filter(r"text RLIKE '\\p{L}'")
        .selectExpr(
            "label",
            f"substring(make_valid_utf8(text), {start_expr}, {EXCERPT_CHARS}) AS item",
        )
    )
    sample = sample_per_label(candidates, excerpts, max_languages)
    return LanguageDictionaries(
        {lang: b"".join(normalise_texts(texts)) for lang, texts in sample.items()}
    )


def identify_languages(
    docs: DataFrame,
    dictionaries: LanguageDictionaries,
    min_margin: float = 0.02,
    min_margin_bytes: int = 3,
) -> DataFrame:
    """Predict the language of every row without a shuffle.

    ``nearest`` is the language that compresses best, with ties broken by name. ``margin_bytes`` and
    ``margin`` are its absolute and relative savings over the runner-up. ``language`` is ``nearest``,
    or ``und`` if either margin is below its minimum; with a single dictionary there is no runner-up,
    so both margins are 0. ``score`` is the probability of ``nearest``. If a text has no letters, or
    there are no dictionaries, ``language`` and ``nearest`` are ``und`` and ``score`` is 0.
    """
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(dictionaries)
    languages = np.array([*dictionaries.contents] or [UNDETERMINED], object)

    def predict(texts: list[str]) -> list[np.ndarray]:
        sizes = broadcast_dictionaries.value.compressed_sizes(normalise_texts(texts))
        is_scorable = np.array([any(map(str.isalpha, text)) for text in texts]) & bool(
            sizes.size
        )
        sizes = sizes if sizes.size else np.zeros((len(texts), 1), np.int64)
        best, runner_up = np.sort(sizes, axis=1)[:, :2].T[[0, -1]]
        margin_bytes = (runner_up - best) * is_scorable
        margin = margin_bytes / np.maximum(runner_up, 1)
        score = is_scorable / np.exp((best[:, None] - sizes) / BYTES_PER_LOG_ODDS).sum(
            axis=1
        )
        nearest = np.where(is_scorable, languages[sizes.argmin(axis=1)], UNDETERMINED)
        is_confident = (margin >= min_margin) & (margin_bytes >= min_margin_bytes)
        return [
            np.where(is_confident, nearest, UNDETERMINED),
            nearest,
            score,
            margin,
            margin_bytes,
        ]

    return compute_text_columns(docs, predict, PREDICTION_SCHEMA)
