"""Write a corpus as a single stream of token ids ordered by ``doc_id``, and read it back.

A dataset is a directory of token files plus a Parquet ``manifest`` with one row per file.
The manifest is written last, so a dataset without one is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.support.arrays import as_lists
from quotemill.llm.support.blocks import (
    BATCH_BYTES,
    Columns,
    map_partitions,
    iter_text_blocks,
)
from quotemill.llm.support.documents import select_texts
from quotemill.llm.token_files.encoder import Encoder
from quotemill.llm.token_files.layout import TokenFileReader, TokenFileWriter
from quotemill.llm.token_files.packing import bits_for
from quotemill.sources.filesystem import qualify_path
from quotemill.sources.inputs import create_dataframe
from quotemill.sources.streams import create_file, open_file, require_empty_folder

MANIFEST_SCHEMA = (
    "part int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)


def part_path(folder: str, partition_id: int) -> str:
    """Return the path of the token file for a partition."""
    return f"{folder}/part-{partition_id:06}.tokens"


def write_token_files(
    docs: DataFrame, folder: str, encoder: Encoder, end_id: int
) -> None:
    """Tokenize each row, append ``end_id`` and write the ids packed at the minimum bit width.

    Texts are range-partitioned by ``doc_id`` in a single shuffle, and each task streams its
    partition to one file. A null or empty text produces only ``end_id``. Null document ids sort
    first; rows with duplicate ids are all written, ordered by text hash. ``folder`` must not
    contain any files.
    """
    folder = qualify_path(docs.sparkSession, folder)
    require_empty_folder(folder)
    bits = bits_for(max(encoder.vocabulary_size, end_id + 1))
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        with create_file(part_path(folder, partition_id)) as stream:
            writer = TokenFileWriter(stream, bits)
            for batch in chain([first_batch], batches):
                for rows, texts in iter_text_blocks(batch["text"], BATCH_BYTES):
                    ids, bounds = broadcast_encoder.value.encode(texts)
                    terminated_ids = np.insert(ids, bounds[1:], end_id)
                    writer.add(
                        batch["doc_id"][rows],
                        terminated_ids,
                        bounds + np.arange(len(bounds)),
                    )
                pa.default_memory_pool().release_unused()
            doc_ids, n_tokens = writer.finish()
        yield [partition_id], doc_ids[:1], doc_ids[-1:], [len(doc_ids)], [n_tokens]

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_df = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_partitions(sorted_df, write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def list_token_files(spark: SparkSession, folder: str) -> list[dict]:
    """Return the manifest rows in stream order, adding each file's token offset as ``start``."""
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    files = manifest_df.toArrow().sort_by("part").to_pylist()
    starts = accumulate((file["n_tokens"] for file in files), initial=0)
    return [
        {**file, "start": start} for file, start in zip(files, starts, strict=False)
    ]


def _ids_to_bytes(ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    return [
        doc_tokens.tobytes() for doc_tokens in np.split(ids.astype("<u4"), bounds[1:-1])
    ]


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read a token dataset into a DataFrame, using one task per file.

    The columns are ``doc_id``, ``start`` (offset in the token stream), ``n_tokens`` and
    ``token_ids``. The ids are an array or, if ``as_bytes`` is set, little-endian uint32 bytes.
    """
    folder = qualify_path(spark, folder)
    split_by_document, ids_type = (
        (_ids_to_bytes, "binary") if as_bytes else (as_lists, "array<int>")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(part_path(folder, entry["part"])) as file:
                for doc_ids, bounds, ids in TokenFileReader(file).blocks():
                    token_ids = split_by_document(ids, bounds - bounds[0])
                    yield doc_ids, entry["start"] + bounds[:-1], np.diff(
                        bounds
                    ), token_ids

    files = list_token_files(spark, folder)
    files_df = create_dataframe(
        spark, files, f"{MANIFEST_SCHEMA}, start long"
    ).repartition(max(len(files), 1))
    schema = f"doc_id long, start long, n_tokens long, token_ids {ids_type}"
    return map_partitions(files_df, read_partition, schema)
