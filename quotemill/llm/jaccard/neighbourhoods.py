"""Assign sets to R-trees so that every similar pair is co-located and few sets are shuffled.

A single tree over the whole corpus would have to compare nearly all sets of similar size. Prefix
filtering avoids this: under any fixed ordering of shingles, two sets with enough overlap have their
first few common shingles in a short prefix of both. Sets that share a prefix shingle are therefore
assigned to the same neighbourhood. Frequent shingles sort last, which keeps neighbourhoods small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from quotemill.functions.expressions import (
    column_map,
    aliased_columns,
    trailing_window,
    partition_window,
)
from quotemill.llm.support.arrays import (
    VectorisedHashTable,
    as_lists,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from quotemill.llm.support.blocks import (
    Columns,
    coalesce_arrays,
    map_blocks,
    map_partitions,
    iter_text_blocks,
)
from quotemill.llm.support.documents import ROW_KEY_FIELD
from quotemill.llm.support.sampling import most_frequent_keys
from quotemill.llm.support.scratch import ScratchDirectory
from quotemill.llm.support.skew import skew_join_totals
from quotemill.llm.support.text import Characters, shingle_sets

MAX_FREQUENT_SHINGLES = 1 << 20
COUNT_BLOCK_SHINGLES = 4_000_000
# Prefixes are extended by one shingle per this many in the set. Similar sets then share
# correspondingly more prefix shingles, which separates them from sets that share a few by chance.
PREFIX_SURPLUS = 25


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their shingle sets is at least ``percent`` / 100."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def sets_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-text offsets. Words are split on ASCII whitespace."""
        words = Characters.of(texts).ascii_lowered().spaced_words()
        shingles, offsets = shingle_sets(words, self.shingle_words)
        return shingles.view(np.int64), offsets


@dataclass(frozen=True)
class _ShingleOrder:
    """Global shingle order: infrequent shingles by hash, then ``frequent`` by ascending frequency."""

    frequent: np.ndarray

    @cached_property
    def lateness(self) -> VectorisedHashTable:
        return VectorisedHashTable(
            self.frequent.view(np.int64), np.arange(len(self.frequent), 0, -1), 0
        )


def _rank_frequent_shingles(
    texts: DataFrame, similarity: SimilarityConfig, scratch: ScratchDirectory
) -> np.ndarray:
    """Rank shingles by how often they repeat within blocks. The ranking only affects performance."""

    def count_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = (
            block
            for batch in batches
            for _, block in iter_text_blocks(batch["text"].unique())
        )
        for shingles in coalesce_arrays(
            (similarity.sets_of(b)[0] for b in blocks), COUNT_BLOCK_SHINGLES
        ):
            shingles.sort()
            yield np.unique(
                shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
            )

    counts = map_partitions(texts.select("text"), count_repeats, "key long, n long")
    totals = scratch.keep(
        counts.groupBy("key").agg(*aliased_columns(n="sum(n)")), "repeats"
    )
    return most_frequent_keys(totals, MAX_FREQUENT_SHINGLES)


def sketch_sets(
    texts: DataFrame, similarity: SimilarityConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Compute each set's ``size``, ``digest``, prefix (``front``) and minimum prefix overlap (``quota``)."""
    order = _ShingleOrder(_rank_frequent_shingles(texts, similarity, scratch))
    broadcast_order = texts.sparkSession.sparkContext.broadcast(order)

    def sketch_block(block: list[str], batch: pa.RecordBatch) -> Columns:
        shingles, offsets = similarity.sets_of(block)
        sizes = np.diff(offsets)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        min_overlap = -(-sizes * similarity.percent // 100)
        prefix_lengths = np.minimum(
            sizes - min_overlap + 1 + sizes // PREFIX_SURPLUS, sizes
        )
        sort_keys = offsets_to_segment_ids(
            offsets
        ) << 32 | broadcast_order.value.lateness(shingles)
        prefixes = shingles[
            sort_keys.argsort(kind="stable")[
                concat_ranges(offsets[:-1], prefix_lengths)
            ]
        ]
        min_prefix_overlap = 1 + min_overlap // PREFIX_SURPLUS
        return (
            batch["row_key"],
            sizes,
            digests,
            as_lists(prefixes, sizes_to_offsets(prefix_lengths)),
            min_prefix_overlap,
        )

    schema = f"{ROW_KEY_FIELD}, size long, digest binary, front array<long>, quota int"
    return map_blocks(texts, sketch_block, schema)


def find_neighbourhoods(sets: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return ``anchor``, ``node`` and ``skipped`` for distinct sets; every similar pair shares an anchor.

    A prefix shingle's anchor is the set with the smallest node hash among those whose prefix
    contains it. Near duplicates share many shingles but few anchors, so each set is replicated only
    a few times. ``skipped`` counts the leading shingles of a set that no similar set can contain.
    """
    prefix_shingles = sets.selectExpr(
        "node", "quota", "posexplode(front) AS (place, shingle)"
    )
    shared_shingles = (
        prefix_shingles.groupBy("shingle").count().filter("count > 1").select("shingle")
    )
    with_min_overlap = (
        skew_join_totals(prefix_shingles, shared_shingles, "shingle", "left_semi")
        .withColumns(column_map(shared=f"count(*) {partition_window('node')}"))
        .filter("shared >= quota")
    )
    candidate_shingles = scratch.keep(with_min_overlap.drop("shared"), "shared-fronts")
    anchors = (
        candidate_shingles.groupBy("shingle")
        .agg(
            *aliased_columns(anchor="min_by(node, xxhash64(node))", holders="count(*)")
        )
        .filter("holders > 1")
    )
    anchor_overlaps = (
        skew_join_totals(candidate_shingles, anchors, "shingle")
        .groupBy("node", "quota", "anchor")
        .agg(*aliased_columns(shingles="count(*)", place="min(place)"))
    )
    return _prune_weak_anchors(anchor_overlaps)


def _prune_weak_anchors(anchor_overlaps: DataFrame) -> DataFrame:
    """Drop each set's lowest-overlap anchors, which are mostly chance matches.

    Similar sets share at least as many prefix shingles as the larger of their ``quota`` values. Each
    set drops fewer than half of its own quota, so both keep the anchor of some common shingle.
    """
    window_spec = "node", "shingles, anchor"
    overlap_stats = column_map(
        passed=f"sum(shingles) {trailing_window(*window_spec)}",
        shared=f"sum(shingles) {partition_window(*window_spec)}",
        skipped=f"min(place) {partition_window(*window_spec)}",
    )
    required_anchors = anchor_overlaps.withColumns(overlap_stats).filter(
        "shared >= quota AND 2 * passed >= quota"
    )
    return required_anchors.select("anchor", "node", "skipped")
