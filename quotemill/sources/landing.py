"""List supplier files and read them in chunks. Source files are always left in place.

A file's feed and source key are determined in one of two ways. Either the caller provides them for
a file or directory, and file names are not parsed. Or files sit anywhere in a *landing directory*
with names like ``plain~GOLD~march.csv``: feed, source key and file name, each of which may be
percent-encoded.

A file's arrival time is its modification time in UTC, unless a timestamp precedes the file name, as
in ``plain~GOLD~20200314T120000~march.csv``. Both listing and reading run on the executors.
"""

from __future__ import annotations

import hashlib
import io
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.functions.expressions import (
    column_map,
    is_one_of,
    literal,
    aliased_columns,
)
from quotemill.schemas import FILE_CHUNKS
from quotemill.session import distribute_package
from quotemill.sources.filesystem import qualify_path
from quotemill.sources.inputs import create_dataframe
from quotemill.sources.streams import list_entries, open_file

# Target chunk size. Each chunk is extended to the next line boundary.
CHUNK_BYTES = 4 << 20

FILE_IDENTITY_COLUMNS = ("file_name", "feed", "source_key", "landed_at")
SOURCES_SCHEMA = "feed STRING, source_key STRING, root STRING"

_ENTRY_SCHEMA = (
    "path STRING, is_file BOOLEAN, size_bytes BIGINT, modified_at TIMESTAMP_NTZ"
)
_LISTING_COLUMNS = (
    *FILE_IDENTITY_COLUMNS,
    "stamp",
    "path",
    "size_bytes",
    "modified_at",
)
_FILE_NAME_PATTERN = literal(
    r"(?s)^(?:([^~]*)~([^~]*)~(?:([0-9]{8}T[0-9]{6}(?:\.[0-9]{1,6})?)~)?)?(.*)"
)


def landing_file_name(
    feed: str, source_key: str, file_name: str, landed_at: str = "NULL"
) -> str:
    """Return a SQL expression for a file's encoded name in the landing directory."""
    timestamp = f"translate(CAST({landed_at} AS STRING), ' -:', 'T')"
    # Spark's streaming file source skips files whose names start with an underscore or a dot.
    escaped_feed = f"replace(replace({_url_encode(feed)}, '_', '%5F'), '.', '%2E')"
    parts = (escaped_feed, _url_encode(source_key), timestamp, _url_encode(file_name))
    return f"concat_ws('~', {', '.join(parts)})"


def _url_encode(expr: str) -> str:
    return f"replace(replace(url_encode({expr}), '+', '%20'), '*', '%2A')"


def _url_decode(expr: str) -> str:
    return f"coalesce(try_url_decode(replace({expr}, '+', '%2B')), {expr})"


def base_name(path: str) -> str:
    """Return a SQL expression for the last component of a path."""
    return f"substring_index({path}, '/', -1)"


def _flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[tuple]], schema: str
) -> DataFrame:
    """Emit a copy of each row extended with each tuple ``func`` yields, in size-bounded batches."""
    distribute_package(df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    passthrough_schema = df.drop(*added_schema.names).schema
    output_schema = StructType([*passthrough_schema, *added_schema])
    arrow_schema = to_arrow_schema(output_schema)

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for values in func(row):
                buffer.append(row | dict(zip(added_schema.names, values, strict=True)))
                buffered_bytes += 1024 + sum(
                    len(value) for value in values if isinstance(value, bytes)
                )
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(expand_batches, output_schema)


def _repartition_for_parallelism(df: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition small but expensive rows to a fixed count so that AQE won't coalesce them."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key_columns
    )


def _entries(path: str, recursive: bool) -> Iterator[tuple]:
    for entry_path, info in list_entries(path, recursive):
        yield entry_path, info.is_file, info.size, info.mtime and info.mtime.replace(
            tzinfo=None
        )


def _list_files_recursively(roots_df: DataFrame) -> DataFrame:
    """List the top level of each ``root`` in one task, then its subdirectories in parallel."""

    def expand_entry(entry: dict) -> Iterable[tuple]:
        file_entry = entry["path"], True, entry["size_bytes"], entry["modified_at"]
        return (
            [file_entry]
            if entry["is_file"]
            else _entries(entry["path"], recursive=True)
        )

    top_level_df = _flat_map_rows(
        roots_df, lambda row: _entries(row["root"], recursive=False), _ENTRY_SCHEMA
    )
    return _flat_map_rows(
        _repartition_for_parallelism(top_level_df, "path"), expand_entry, _ENTRY_SCHEMA
    ).where("is_file")


def list_landing(
    spark: SparkSession, landing_dir: str, feeds: Iterable[str] | None = None
) -> DataFrame:
    """List landing files, optionally by feed. Unprefixed names get a null feed and source key."""
    name = base_name("path")
    feed, source_key, timestamp, file_name = (
        f"regexp_extract({name}, {_FILE_NAME_PATTERN}, {group})" for group in "1234"
    )
    formatted_timestamp = (
        f"regexp_replace({timestamp}, '^(....)(..)(..)T(..)(..)', '$1-$2-$3 $4:$5:')"
    )
    identity_columns = column_map(
        file_name=f"if({name} LIKE '%~%~%', {_url_decode(file_name)}, {name})",
        feed=f"if({name} LIKE '%~%~%', {_url_decode(feed)}, NULL)",
        source_key=f"if({name} LIKE '%~%~%', {_url_decode(source_key)}, NULL)",
        landed_at=f"coalesce(try_cast({formatted_timestamp} AS TIMESTAMP_NTZ), modified_at)",
        stamp=timestamp,
    )
    files_df = _list_files_recursively(
        create_dataframe(
            spark, [{"root": qualify_path(spark, landing_dir)}], "root STRING"
        )
    )
    listing_df = files_df.withColumns(identity_columns).select(*_LISTING_COLUMNS)
    return listing_df if feeds is None else listing_df.where(is_one_of("feed", feeds))


def list_sources(sources_df: DataFrame) -> DataFrame:
    """List every file at or under each ``root``, with that row's ``feed`` and ``source_key``."""
    default_fs = literal(qualify_path(sources_df.sparkSession, "/"))
    qualified_root = (
        f"if(root LIKE '/%', concat({default_fs}, substring(root, 2)), root)"
    )
    roots_df = _repartition_for_parallelism(
        sources_df.withColumns(column_map(root=qualified_root)).distinct(), "root"
    )
    identity_columns = column_map(
        file_name=base_name("path"), landed_at="modified_at", stamp="''"
    )
    return (
        _list_files_recursively(roots_df)
        .withColumns(identity_columns)
        .select(*_LISTING_COLUMNS)
    )


def inspect_files(files_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Add each file's MD5 ``checksum`` and chunk index (``pieces``), reading chunk by chunk."""

    def inspect_file(file: dict) -> Iterator[tuple]:
        checksum = hashlib.md5(usedforsecurity=False)
        chunks = []
        offset = 0
        line_count = 0
        with io.BufferedReader(open_file(file["path"])) as stream:
            while chunk := stream.read(chunk_bytes) + stream.readline():
                checksum.update(chunk)
                chunks.append((offset, len(chunk), line_count + 1, zlib.crc32(chunk)))
                offset, line_count = offset + len(chunk), line_count + chunk.count(
                    b"\n"
                )
        yield checksum.hexdigest(), chunks

    return _flat_map_rows(
        _repartition_for_parallelism(files_df, "path"),
        inspect_file,
        f"checksum STRING, pieces {FILE_CHUNKS}",
    )


def build_file_inventory(files_df: DataFrame) -> DataFrame:
    """Return each listed file with its size in bytes, MD5 checksum and arrival time."""
    return inspect_files(files_df).select(
        "file_name", "feed", "source_key", "size_bytes", "checksum", "landed_at"
    )


def _read_chunk(piece: dict) -> Iterator[tuple]:
    try:
        with io.BufferedReader(open_file(piece["path"])) as stream:
            header_line = stream.readline()
            stream.seek(piece["start"])
            body = stream.read(piece["size"])
    except FileNotFoundError:
        header_line = body = b""
    yield header_line, body if zlib.crc32(body) == piece["crc"] else None


def read_pieces(inspected_df: DataFrame) -> DataFrame:
    """Read each chunk's exact ``body``, its ``first_line`` number and its file's header (``top``).

    Files of all sizes are read this way, and a large file's chunks are spread across tasks. The
    body is null if the file was modified or deleted after it was inspected.
    """
    chunks_df = _repartition_for_parallelism(
        inspected_df.selectExpr(*FILE_IDENTITY_COLUMNS, "path", "inline(pieces)"),
        "path",
        "start",
    )
    return _flat_map_rows(chunks_df, _read_chunk, "top BINARY, body BINARY").select(
        *FILE_IDENTITY_COLUMNS,
        "first_line",
        *aliased_columns(top="string(top)", body="string(body)"),
    )
