"""Derive metadata and plain text from the responses in web archives.

Each archive produces a ``.wat.gz`` file of ``metadata`` records and a ``.wet.gz`` file of
``conversion`` records. Both record types reference their response in ``WARC-Refers-To`` and copy
its URL, date and digests. The metadata record also contains all of the response's headers and
references the conversion record.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quotemill import __version__
from quotemill.llm.support.blocks import Columns, map_partitions
from quotemill.llm.support.scratch import write_table
from quotemill.llm.warc.archives import (
    CORRUPTION_ERRORS,
    to_column_batches,
    list_archives,
    iter_paths,
    iter_file_records,
)
from quotemill.llm.warc.pages import Page, parse_page
from quotemill.llm.warc.records import HttpResponse, Record
from quotemill.sources.filesystem import qualify_path
from quotemill.sources.streams import create_file, require_empty_folder

HTML_TYPES = ("text/html", "application/xhtml+xml")
_COUNT_COLUMNS = ("records", "responses", "conversions", "digest_mismatches")
MANIFEST_SCHEMA = f"source string, name string, {', '.join(f'{n} long' for n in _COUNT_COLUMNS)}, damage string"

RESPONSE_SCHEMA = (
    "response_id string, metadata_id string, conversion_id string, url string, "
    "source_headers array<array<string>>, status int, title string, language string, "
    "links array<string>, text string, intact boolean"
)


def _extract_page(http: HttpResponse) -> Page:
    """Parse the response body as a page. Raise ``ValueError`` if no text can be extracted."""
    if http.media_type == "text/plain":
        return Page(text=http.text())
    if http.media_type in HTML_TYPES or (
        not http.media_type and http.body.lstrip()[:1] == b"<"
    ):
        return parse_page(http.text())
    raise ValueError(f"no text in {http.media_type or 'a body without a type'}")


def derive_records(
    response: Record, source_file: str, record_index: int
) -> tuple[Record, Record | None]:
    """Build a response's metadata record and, for a text or HTML page, its conversion record.

    An empty page produces an empty conversion record. A response with a digest mismatch is still
    converted, with ``intact`` set to false in its metadata.
    """
    http = HttpResponse.parse(response.block)
    reference_fields = {
        "WARC-Date": response.get("WARC-Date"),
        "WARC-Target-URI": response.get("WARC-Target-URI"),
        "WARC-Refers-To": response.get("WARC-Record-ID"),
        "Source-Block-Digest": response.get("WARC-Block-Digest"),
        "Source-Payload-Digest": response.get("WARC-Payload-Digest"),
    }
    source_info = {
        "file": source_file,
        "place": record_index,
        "intact": response.is_intact(),
    }
    payload = {
        "source": source_info | {"headers": response.headers},
        "http": {
            "status": http.status,
            "headers": http.headers,
            "body_bytes": len(http.body),
        },
    }
    try:
        page = vars(_extract_page(http))
    except ValueError as error:
        conversion, payload["not_converted"] = None, str(error)
    else:
        text, payload["page"] = page.pop("text").encode(errors="replace"), page
        text_fields = {"Content-Type": "text/plain; charset=utf-8"}
        conversion = Record.create("conversion", reference_fields | text_fields, text)
        reference_fields["WARC-Concurrent-To"] = conversion.get("WARC-Record-ID")
    block = json.dumps(payload, separators=(",", ":")).encode()
    metadata = Record.create(
        "metadata", reference_fields | {"Content-Type": "application/json"}, block
    )
    return metadata, conversion


def _build_warcinfo_record(
    file_name: str, source_file: str, date: str | None
) -> Record:
    body = f"software: quotemill {__version__}\r\nformat: WARC 1.1\r\nsource: {source_file}\r\n"
    fields = {
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return Record.create("warcinfo", fields, body.encode())


def _write_file_derivatives(path: str, output_dir: str) -> tuple:
    """Write one archive's WAT and WET files in a single pass and return its manifest row."""
    source_file = posixpath.basename(path)
    # Hash the full path, since archives in different subdirectories may have the same name.
    path_hash = hashlib.sha1(path.encode()).hexdigest()[:12]
    stem = f"{source_file.removesuffix('.gz').removesuffix('.warc')}-{path_hash}"
    file_names = f"{stem}.wat.gz", f"{stem}.wet.gz"
    counts, errors = Counter(), []

    def iter_readable_records() -> Iterator[Record]:
        try:
            yield from iter_file_records(path)
        except CORRUPTION_ERRORS as error:
            errors.append(str(error))

    with create_file(f"{output_dir}/{file_names[0]}") as wat, create_file(
        f"{output_dir}/{file_names[1]}"
    ) as wet:
        for index, record in enumerate(iter_readable_records()):
            counts["records"] += 1
            if index == 0:
                for file_name, stream in zip(file_names, (wat, wet), strict=True):
                    warcinfo = _build_warcinfo_record(
                        file_name, source_file, record.get("WARC-Date")
                    )
                    stream.write(warcinfo.compressed())
            if record.get("WARC-Type") == "response":
                metadata, conversion = derive_records(record, source_file, index)
                wat.write(metadata.compressed())
                wet.write(conversion.compressed() if conversion else b"")
                counts["responses"] += 1
                counts["conversions"] += conversion is not None
                counts["digest_mismatches"] += record.is_intact() is False
    return (
        path,
        stem,
        *(counts[column] for column in _COUNT_COLUMNS),
        next(iter(errors), None),
    )


def build_derivatives(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write WAT and WET files for every archive under ``input_dir``, without a shuffle.

    ``output_dir`` must be new or empty. Returns the manifest, which is written last and has one row
    of counts per archive. A truncated or corrupt archive is processed up to the first error, which
    is recorded in the ``damage`` column.
    """
    output_dir = qualify_path(spark, output_dir)
    require_empty_folder(output_dir)

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            [[value] for value in _write_file_derivatives(path, output_dir)]
            for path in iter_paths(batches)
        )

    manifest_df = map_partitions(
        list_archives(spark, input_dir), process_partition, MANIFEST_SCHEMA
    )
    return write_table(manifest_df, f"{output_dir}/manifest")


def _iter_linked_records(wat_path: str) -> Iterator[tuple[tuple, int]]:
    """Read a WAT and WET file in lockstep, pairing each metadata record with its conversion."""
    conversions = islice(
        iter_file_records(f"{wat_path.removesuffix('.wat.gz')}.wet.gz"), 1, None
    )
    for metadata in islice(iter_file_records(wat_path), 1, None):
        ids = [
            metadata.get(f"WARC-{name}")
            for name in ("Refers-To", "Record-ID", "Concurrent-To")
        ]
        payload, text = json.loads(metadata.block), None
        digest_checks = [metadata.is_intact(), payload["source"]["intact"]]
        if ids[2]:
            conversion = next(conversions, Record([], b""))
            if [
                conversion.get("WARC-Refers-To"),
                conversion.get("WARC-Record-ID"),
            ] != ids[::2]:
                raise ValueError(f"the conversion record of {ids[1]} is missing")
            text = conversion.block
            digest_checks.append(conversion.is_intact())
        page = payload.get("page", {})
        url = metadata.get("WARC-Target-URI")
        source_values = url, payload["source"]["headers"], payload["http"]["status"]
        page_values = (
            page.get("title"),
            page.get("language"),
            [link["url"] for link in page.get("links", [])],
        )
        size = len(metadata.block) + len(text or b"")
        yield (
            *ids,
            *source_values,
            *page_values,
            text,
            False not in digest_checks,
        ), size


def read_derivatives(spark: SparkSession, directory: str) -> DataFrame:
    """Read metadata and conversion records into one row per response, without a shuffle.

    ``text`` and ``conversion_id`` are null for responses with no extractable text. ``intact`` is
    false if the response or either derived record does not match its declared digest.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        return to_column_batches(
            row for path in iter_paths(batches) for row in _iter_linked_records(path)
        )

    return map_partitions(
        list_archives(spark, directory, "*.wat.gz"), read_partition, RESPONSE_SCHEMA
    )
