"""Aggregations and lookups on n-gram tables, which are hash-partitioned by the full n-gram.

A table has one row per partition. Its cell holds the token columns followed by the value columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.llm.language_model.cells import (
    NgramRouting,
    hash_ngrams,
    argsort_by_token,
    pack,
    unpack,
)
from quotemill.llm.support.blocks import (
    Columns,
    arrow_schema,
    to_record_batch,
    map_partitions,
)
from quotemill.llm.support.scratch import ScratchDirectory

CELL_SCHEMA = "part int, cell binary"
_MESSAGE_SCHEMA = "block long, part int, cell binary"

NgramSelector = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TableShape:
    """A table's n-gram order, number of value columns and number of partitions."""

    order: int
    values: int
    partitions: int


def unpack_cells(rows: pa.Table | pa.RecordBatch) -> Iterable[np.ndarray]:
    """Lazily deserialize the matrices in the ``cell`` column."""
    return (unpack(cell.as_py()) for cell in rows["cell"])


def partition_ngram_sums(
    ngrams: np.ndarray, values: Iterable[np.ndarray], num_partitions: int
) -> Columns:
    """Sum one block's values by n-gram, giving one ``CELL_SCHEMA`` row per target partition."""
    return [*zip(*NgramRouting(ngrams, num_partitions).cells(*values), strict=True)]


def _route_ngrams(
    blocks_df: DataFrame, selector: NgramSelector, shape: TableShape
) -> DataFrame:
    """Partition the n-grams, and any values, that ``selector`` extracts from each block's cell."""

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterable[Columns]:
        for batch in batches:
            for block_id, cell in zip(
                batch["block"].to_pylist(), unpack_cells(batch), strict=True
            ):
                partition_ids, cells = partition_ngram_sums(
                    *np.split(selector(cell), [shape.order]), shape.partitions
                )
                yield [block_id] * len(partition_ids), partition_ids, cells

    return map_partitions(
        blocks_df.select("block", "cell"), route_batches, _MESSAGE_SCHEMA
    )


def _merge_cells(
    rows: pa.Table, shape: TableShape
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum cells by n-gram, returning the merged table and each cell's indices into it."""
    matrices = [*unpack_cells(rows)]
    group_ids, unique_hashes = pd.factorize(
        np.hstack([hash_ngrams(m[: shape.order]) for m in matrices])
    )
    cell_indices = np.split(
        group_ids, np.cumsum([matrix.shape[1] for matrix in matrices])[:-1]
    )
    table = np.zeros((shape.order + shape.values, len(unique_hashes)), np.uint64)
    for matrix, indices in zip(matrices, cell_indices, strict=True):
        for tokens, column in zip(table[: shape.order], matrix, strict=False):
            tokens[indices] = column
        for sums, column in zip(
            table[shape.order :], matrix[shape.order :], strict=False
        ):
            np.add.at(sums, indices, column)
    return table, cell_indices


def _pack_partition(table: np.ndarray) -> bytes:
    return pack(table.take(argsort_by_token(table[0]), axis=1), ascending=True)


def sum_by_ngram(cells_df: DataFrame, shape: TableShape) -> DataFrame:
    """Aggregate partial sums into an n-gram table. Missing trailing value columns count as 0."""
    output_schema = arrow_schema(CELL_SCHEMA)

    def aggregate_partition(rows: pa.Table) -> pa.Table:
        table, _ = _merge_cells(rows, shape)
        return pa.table(
            to_record_batch(
                [[rows["part"][0].as_py()], [_pack_partition(table)]], output_schema
            )
        )

    return cells_df.groupBy("part").applyInArrow(aggregate_partition, CELL_SCHEMA)


def sum_and_look_up(
    blocks_df: DataFrame,
    selector: NgramSelector,
    shape: TableShape,
    scratch: ScratchDirectory,
) -> tuple[DataFrame, DataFrame]:
    """Sum what ``selector`` extracts from all blocks by n-gram, and look up each block's totals.

    Return the aggregated table and the lookup results, in the format of ``look_up_ngrams``.
    """
    output_schema = arrow_schema(_MESSAGE_SCHEMA)

    def aggregate_partition(rows: pa.Table) -> pa.Table:
        table, cell_indices = _merge_cells(rows, shape)
        lookup_cells = (
            pack(table[shape.order :].take(indices, axis=1)) for indices in cell_indices
        )
        cells = [_pack_partition(table), *lookup_cells]
        block_ids = [None, *rows["block"].to_pylist()]
        partition_ids = [rows["part"][0].as_py()] * len(cells)
        return pa.table(
            to_record_batch([block_ids, partition_ids, cells], output_schema)
        )

    aggregated_df = (
        _route_ngrams(blocks_df, selector, shape)
        .groupBy("part")
        .applyInArrow(aggregate_partition, _MESSAGE_SCHEMA)
    )
    materialized_df = scratch.keep(aggregated_df, "sums")
    return materialized_df.where("block IS NULL").drop("block"), materialized_df.where(
        "block IS NOT NULL"
    )


def look_up_ngrams(
    blocks_df: DataFrame,
    selector: NgramSelector,
    table_df: DataFrame,
    shape: TableShape,
) -> DataFrame:
    """Look up the n-grams that ``selector`` extracts from each block's cell, defaulting to zeros.

    Only a block's distinct n-grams are shuffled to the table, and only values are shuffled back.
    """
    output_schema = arrow_schema(_MESSAGE_SCHEMA)

    def look_up_partition(requests: pa.Table, partition: pa.Table) -> pa.Table:
        table = next(
            unpack_cells(partition),
            np.zeros((shape.order + shape.values, 0), np.uint64),
        )
        index = pd.Index(hash_ngrams(table[: shape.order]))
        values = np.pad(table[shape.order :], ((0, 0), (0, 1)))
        cell_indices = (
            index.get_indexer(hash_ngrams(ngrams)) for ngrams in unpack_cells(requests)
        )
        cells = [pack(values.take(indices, axis=1)) for indices in cell_indices]
        key_columns = [requests[name].combine_chunks() for name in ("block", "part")]
        return pa.table(to_record_batch([*key_columns, cells], output_schema))

    requests_df = _route_ngrams(blocks_df, selector, shape)
    return (
        requests_df.groupBy("part")
        .cogroup(table_df.groupBy("part"))
        .applyInArrow(look_up_partition, _MESSAGE_SCHEMA)
    )


def gather_lookup_values(
    ngrams: np.ndarray, lookups: pa.Table, num_partitions: int
) -> np.ndarray:
    """Return the values for each n-gram in a block, given the block's ``look_up_ngrams`` rows."""
    values = np.hstack([*unpack_cells(lookups.sort_by("part"))])
    return NgramRouting(ngrams, num_partitions).spread(values).view(np.int64)


def map_with_lookups(
    blocks_df: DataFrame,
    lookups_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup each block's row with its lookup results and apply ``func`` to the pair."""
    output_schema = arrow_schema(schema)

    def process_block(block: pa.Table, lookups: pa.Table) -> pa.Table:
        return pa.table(to_record_batch(func(block, lookups), output_schema))

    return (
        blocks_df.groupBy("block")
        .cogroup(lookups_df.groupBy("block"))
        .applyInArrow(process_block, schema)
    )
