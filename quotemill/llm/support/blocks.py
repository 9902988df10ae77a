"""Run vectorised code in Spark tasks on size-bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.llm.support.arrays import chunk_by_size, run_starts
from quotemill.session import distribute_package

BLOCK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[Any]
TextBlockFunction = Callable[[list[str]], Columns]


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless it is already configured.

    Every running task holds several copies of a batch, both off-heap and in the Python worker.
    """
    distribute_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from lists, NumPy arrays or Arrow arrays."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Split a column into blocks of whole texts, mapping null to "" and invalid UTF-8 to U+FFFD."""
    encoded = texts.cast(pa.large_binary())
    sizes = pc.binary_length(encoded).fill_null(0).to_numpy() + 1
    for start, end in chunk_by_size(sizes, block_bytes):
        block = encoded[start:end].to_pylist()
        yield slice(start, end), [
            (text or b"").decode(errors="replace") for text in block
        ]


def make_text_udf(
    spark: SparkSession,
    func: TextBlockFunction,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Create a text-to-struct Arrow UDF whose fields are computed by ``func``, block by block."""
    prepare_session(spark)
    output_schema = arrow_schema(schema)

    def process_blocks(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for _, texts in iter_text_blocks(column, block_bytes):
                yield to_record_batch(func(texts), output_schema).to_struct_array()
            pa.default_memory_pool().release_unused()

    udf = F.arrow_udf(process_blocks, StructType.fromDDL(schema))
    return lambda text: udf(text.cast("string"))


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns. Unlike ``.*``, later filters cannot recompute it."""
    return F.inline(F.array(struct))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields columns instead of record batches."""
    prepare_session(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            to_record_batch(columns, output_schema) for columns in func(batches)
        )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[list[str], pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each block of ``text`` to any number of rows. ``func`` also receives the block's rows."""

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice, texts in iter_text_blocks(batch["text"], block_bytes):
                yield func(texts, batch[row_slice])

    return map_partitions(df, process_blocks, schema)


def coalesce_arrays(
    arrays: Iterable[np.ndarray], min_size: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into chunks of at least ``min_size``, except for the last."""
    buffer, buffered_size = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_size += len(array)
        if buffered_size >= min_size:
            chunk = np.concatenate(buffer)
            buffer = []
            buffered_size = 0
            yield chunk
    if buffered_size:
        yield np.concatenate(buffer)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per group from a partition sorted by integer keys.

    An alternative to ``applyInArrow`` for many small groups that avoids a round trip per group.
    """
    group_batches, current_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(*key_columns)).tolist(), len(batch)]
        ):
            key = [column[start] for column in key_columns]
            if group_batches and key != current_key:
                yield _concat_batches(group_batches)
                group_batches = []
            group_batches.append(batch[start:end])
            current_key = key
    if group_batches:
        yield _concat_batches(group_batches)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.concat_batches(batches) if len(batches) > 1 else batches[0]
