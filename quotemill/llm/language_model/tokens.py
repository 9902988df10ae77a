"""Encode texts as streams of token codes: ``START``, the words, then ``END`` for each text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.functions.expressions import aliased_columns
from quotemill.llm.support.arrays import VectorisedHashTable
from quotemill.llm.support.blocks import (
    Columns,
    coalesce_arrays,
    map_partitions,
    iter_text_blocks,
)
from quotemill.llm.support.text import Characters, Words

START, END = 0, 1
_RARE_WORD_FLAG = np.uint64(1 << 63)
_COUNT_BLOCK_WORDS = 4_000_000


def split_words(texts: list[str]) -> Words:
    """Split texts on ASCII whitespace, lowercasing only A to Z."""
    return Characters.of(texts).ascii_lowered().spaced_words()


def count_words(texts_df: DataFrame) -> DataFrame:
    """Return each distinct word's hash as ``key`` and its count as ``n``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = (
            block for batch in batches for _, block in iter_text_blocks(batch["text"])
        )
        for hashes in coalesce_arrays(
            (split_words(b).hashes for b in blocks), _COUNT_BLOCK_WORDS
        ):
            yield np.unique(hashes.view(np.int64), return_counts=True)

    partial_counts_df = map_partitions(
        texts_df.select("text"), count_partition, "key long, n long"
    )
    return partial_counts_df.groupBy("key").agg(*aliased_columns(n="sum(n)"))


@dataclass(frozen=True)
class Codebook:
    """Dictionary-encode the most frequent words as short codes, and all others by their hash.

    This only reduces cell size. A word is counted the same whether or not it is in the codebook.
    """

    frequent: np.ndarray

    @cached_property
    def _short_code(self) -> VectorisedHashTable:
        return VectorisedHashTable(
            self.frequent, np.arange(len(self.frequent), dtype=np.uint64) + END + 1, 0
        )

    def stream(self, texts: list[str]) -> np.ndarray:
        """Encode texts into one concatenated array of token codes."""
        words = split_words(texts)
        short_codes = self._short_code(words.hashes)
        stream = np.full(len(short_codes) + 2 * len(texts), END, np.uint64)
        stream[words.bounds[:-1] + 2 * np.arange(len(texts))] = START
        codes = np.where(short_codes > 0, short_codes, words.hashes | _RARE_WORD_FLAG)
        stream[np.arange(len(codes)) + 2 * words.owners + 1] = codes
        return stream

    def blocks(
        self, batches: Iterable[pa.RecordBatch], block_tokens: int
    ) -> Iterator[tuple[list[int | None], np.ndarray]]:
        """Yield ``(doc_ids, stream)`` blocks of whole documents, about ``block_tokens`` long."""
        doc_ids, streams = [], []
        for batch in batches:
            for rows, texts in iter_text_blocks(
                batch["text"], min(block_tokens, 1 << 20)
            ):
                doc_ids += batch["doc_id"][rows].to_pylist()
                streams.append(self.stream(texts))
                if sum(map(len, streams)) >= block_tokens:
                    block = (doc_ids, np.concatenate(streams))
                    doc_ids = []
                    streams = []
                    yield block
        if streams:
            yield doc_ids, np.concatenate(streams)


def grams_of(order: int, stream: np.ndarray) -> np.ndarray:
    """Return the n-gram ending at each position, left-padding each text with ``START``."""
    stream = stream.reshape(-1)
    ngrams = np.empty((order, len(stream)), np.uint64)
    ngrams[-1] = stream
    for lag in range(1, order):
        ngrams[-1 - lag] = np.where(ngrams[-lag] == START, START, np.roll(stream, lag))
    return ngrams
