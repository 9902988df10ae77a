"""Read and write directories of WARC files with Spark. Tasks stream one record at a time."""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from quotemill.llm.support.blocks import (
    BLOCK_BYTES,
    Columns,
    map_partitions,
    iter_text_blocks,
)
from quotemill.llm.support.documents import select_exact
from quotemill.llm.warc.records import GZIP_WINDOW_BITS, Record, digest, parse_records
from quotemill.sources.filesystem import qualify_path
from quotemill.sources.streams import (
    BUFFER_BYTES,
    create_file,
    open_file,
    require_empty_folder,
)

ARCHIVE_GLOB = "*.{warc,warc.gz}"
RECORD_SCHEMA = (
    "file string, place long, warc_type string, record_id string, refers_to string, "
    "target_uri string, headers array<struct<name: string, value: string>>, block binary, "
    "intact boolean"
)
# Exceptions raised when reading a truncated or corrupt file.
CORRUPTION_ERRORS = (ValueError, EOFError, zlib.error)

_PROMOTED_HEADERS = ("WARC-Type", "WARC-Record-ID", "WARC-Refers-To", "WARC-Target-URI")
_GZIP_MAGIC = b"\x1f\x8b"
_INFLATE_CHUNK_BYTES = 16 << 10
_ROW_OVERHEAD_BYTES = 512


def list_archives(
    spark: SparkSession, directory: str, pattern: str = ARCHIVE_GLOB
) -> DataFrame:
    """Recursively list the ``path`` of matching files, partitioned by size, without reading them."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(directory).select("path")


def iter_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    """Iterate over the paths in one partition of the ``list_archives`` output."""
    return chain.from_iterable(batch["path"].to_pylist() for batch in batches)


class _MultiMemberGzipReader(io.RawIOBase):
    """Reader for concatenated gzip members. The gzip module is slow on members this small."""

    def __init__(self, compressed: BinaryIO):
        self._compressed = compressed
        self._member = None
        self._unread = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content:
            chunk = self._unread or self._compressed.read(_INFLATE_CHUNK_BYTES)
            if not chunk and not self._member:
                break
            decompressor = self._member or zlib.decompressobj(GZIP_WINDOW_BITS)
            content = decompressor.decompress(chunk, len(buffer))
            if not (chunk or content or decompressor.eof):
                raise EOFError("the file ends inside a gzip member")
            self._unread = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self._member = None if decompressor.eof else decompressor
        buffer[: len(content)] = content
        return len(content)


def iter_file_records(path: str) -> Iterator[Record]:
    """Yield the records of an uncompressed or gzip-compressed WARC file."""
    with open_file(path) as file:
        stream = io.BufferedReader(file, BUFFER_BYTES)
        if stream.peek().startswith(_GZIP_MAGIC):
            stream = io.BufferedReader(_MultiMemberGzipReader(stream), BUFFER_BYTES)
        yield from parse_records(stream)


def to_column_batches(rows: Iterable[tuple[tuple, int]]) -> Iterator[Columns]:
    """Group ``(row, size_in_bytes)`` pairs into columnar batches of bounded size."""
    buffered_rows, buffered_bytes = [], 0
    for row, size in rows:
        buffered_rows.append(row)
        buffered_bytes += size + _ROW_OVERHEAD_BYTES
        if buffered_bytes >= BLOCK_BYTES:
            yield [*zip(*buffered_rows, strict=True)]
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield [*zip(*buffered_rows, strict=True)]


def read_records(
    spark: SparkSession, directory: str, pattern: str = ARCHIVE_GLOB
) -> DataFrame:
    """Read all records, with their index in the file (``place``) and digest check (``intact``).

    A file with corrupt record framing fails the job.
    """

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, int]]:
        for path in iter_paths(batches):
            for index, record in enumerate(iter_file_records(path)):
                header_values = map(record.get, _PROMOTED_HEADERS)
                yield (path, index, *header_values, *record, record.is_intact()), len(
                    record.block
                )

    archives_df = list_archives(spark, directory, pattern)
    return map_partitions(
        archives_df,
        lambda batches: to_column_batches(iter_rows(batches)),
        RECORD_SCHEMA,
    )


def build_response_record(
    url: str | None, html: str, extra_fields: dict[str, str | None]
) -> Record:
    """Wrap a page in an HTTP 200 response record, adding ``extra_fields`` as WARC headers."""
    body = html.encode()
    http_head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_head += f"Content-Length: {len(body)}"
    response_fields = {
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": digest(body),
        "Content-Type": "application/http; msgtype=response",
    }
    return Record.create(
        "response",
        extra_fields | response_fields,
        f"{http_head}\r\n\r\n".encode() + body,
    )


def write_page_archives(
    pages: DataFrame, output_dir: str, fetched_at: datetime
) -> None:
    """Write ``page_id``, ``url`` and ``html`` rows as response records, one file per partition.

    A non-null ID is written to the ``Page-ID`` header. A null URL becomes ``about:blank`` and null
    HTML becomes an empty page. Duplicate rows produce identical records. ``output_dir`` must be
    new or empty.
    """
    output_dir = qualify_path(pages.sparkSession, output_dir)
    require_empty_folder(output_dir)
    warc_date = fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def iter_responses(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
        for batch in batches:
            for row_slice, texts in iter_text_blocks(batch["html"]):
                ids, urls = (
                    batch[name][row_slice].to_pylist() for name in ("page_id", "url")
                )
                for page_id, url, html in zip(ids, urls, texts, strict=True):
                    yield build_response_record(
                        url, html, {"WARC-Date": warc_date, "Page-ID": page_id}
                    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is not None:
            file_name = f"pages-{TaskContext.get().partitionId():06}.warc.gz"
            with create_file(f"{output_dir}/{file_name}") as stream:
                for record in iter_responses(chain([first_batch], batches)):
                    stream.write(record.compressed())
            yield [[file_name]]

    columns = ("page_id", "url", "html")
    input_df = select_exact(pages, *columns).selectExpr(
        *(f"string({name})" for name in columns)
    )
    map_partitions(input_df, write_partition, "file string").write.parquet(
        f"{output_dir}/manifest"
    )
