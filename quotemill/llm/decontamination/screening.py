"""Report and remove documents that contain an exact or near-exact copy of a benchmark item.

``benchmark`` must have ``item_id`` and ``text`` columns. Items with null text, or with fewer words
than a shingle, are not evidence of contamination and never match. Duplicate items count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row

from quotemill.functions.expressions import aliased_columns
from quotemill.llm.decontamination.matching import (
    BenchmarkIndex,
    Match,
    MatchThresholds,
)
from quotemill.llm.support.blocks import Columns, map_blocks
from quotemill.llm.support.documents import (
    ROW_KEY_FIELD,
    select_exact,
    row_key,
    alias_other_columns,
    select_texts,
)

DEFAULT_MATCH_THRESHOLDS = MatchThresholds()
SHARD_BYTES = 1 << 26
# Estimated index memory for an item: a cost per character, plus a fixed cost for its fingerprint.
BYTES_PER_CHAR, BYTES_PER_ITEM = 16, 2048

_MATCH_SCHEMA = f"{ROW_KEY_FIELD}, item_id long, first_word long, n_words int, distance int, similarity double"


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[list[Row]]:
    """Yield the items in one or more shards, each exceeding ``shard_bytes`` by at most one item."""
    items = select_exact(benchmark, "item_id", "text").selectExpr(
        "item_id", "string(text)"
    )
    shard, size = [], 0
    for item in items.filter("text IS NOT NULL").distinct().toLocalIterator():
        if size >= shard_bytes:
            yield shard
            shard, size = [], 0
        shard.append(item)
        size += len(item.text) * BYTES_PER_CHAR + BYTES_PER_ITEM
    yield shard


def _search_shard(
    texts: DataFrame, items: list[Row], thresholds: MatchThresholds
) -> DataFrame:
    index = BenchmarkIndex([item.text for item in items], thresholds)
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (index, [item.item_id for item in items])
    )

    def search_block(block: list[str], batch: pa.RecordBatch) -> Columns:
        item_index, item_ids = broadcast_index.value
        match_columns = [*zip(*item_index.matches(block), strict=True)] or [()] * len(
            Match._fields
        )
        keys = batch["row_key"].take(pa.array(match_columns[0], pa.int64()))
        return keys, [item_ids[item] for item in match_columns[1]], *match_columns[2:]

    return map_blocks(texts, search_block, _MATCH_SCHEMA)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, thresholds: MatchThresholds, shard_bytes: int
) -> DataFrame:
    """Broadcast the benchmark in shards of bounded size and scan the texts once per shard."""
    texts = select_texts(docs).select(row_key(), "text")
    shard_matches = (
        _search_shard(texts, items, thresholds)
        for items in _shard_benchmark(benchmark, shard_bytes)
    )
    return reduce(DataFrame.unionByName, shard_matches).distinct()


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = DEFAULT_MATCH_THRESHOLDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per matching (document, item) pair, with the best window's word position."""
    matches = _find_matches(docs, benchmark, thresholds, shard_bytes)
    return matches.select("row_key.doc_id", *matches.drop("row_key").columns)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = DEFAULT_MATCH_THRESHOLDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``contaminated`` flag, number of matched items and highest similarity.

    ``item_id`` is the most similar item, with ties broken by smallest id. It is null for clean rows.
    """
    match_stats = (
        _find_matches(docs, benchmark, thresholds, shard_bytes)
        .groupBy("row_key")
        .agg(
            *aliased_columns(
                items="count(*)", best="min(struct(-similarity AS lack, item_id))"
            )
        )
    )
    output_columns = aliased_columns(
        doc_id="row_key.doc_id",
        contaminated="items IS NOT NULL",
        n_items="nvl(items, 0)",
        similarity="nvl(-best.lack, 0)",
        item_id="best.item_id",
    )
    return (
        select_texts(docs)
        .select(row_key())
        .join(match_stats, "row_key", "left")
        .select(*output_columns)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = DEFAULT_MATCH_THRESHOLDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the rows that match no benchmark item, preserving all columns."""
    contaminated_keys = _find_matches(docs, benchmark, thresholds, shard_bytes).select(
        "row_key"
    )
    rows = alias_other_columns(docs)
    clean_rows = rows.select("*", row_key()).join(
        contaminated_keys.hint("shuffle_hash"), "row_key", "left_anti"
    )
    return clean_rows.select(rows.columns).toDF(*docs.columns)
