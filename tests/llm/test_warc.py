"""Tests for WARC archives and their derivatives. The pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import io
import json
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotemill.llm.warc.archives import (
    write_page_archives,
    read_records,
    build_response_record,
)
from quotemill.llm.warc.derivatives import (
    build_derivatives,
    derive_records,
    read_derivatives,
)
from quotemill.llm.warc.pages import parse_page
from quotemill.llm.warc.records import Record, digest, parse_records
from tests.support import make_df, collect_sorted_tuples

WARC_HEADERS = {"WARC-Date": "2020-01-01T00:00:00Z", "WARC-IP-Address": "192.0.2.1"}
HTML_CONTENT_TYPE = "Content-Type: text/html"
FETCHED_AT = datetime(2020, 1, 1, tzinfo=UTC)
SAMPLE_HTML = """<!DOCTYPE html><HTML lang=de><head><title>A &amp; B</title><base href="/root/">
<meta name="robots" content='none'><style>p {}</style><script>var p = "</p><b>";</script></head>
<body><!-- <p>hidden</p> --><h1>Café</h1><p>1 < 2, <b>very</b>
  much&nbsp;so<br><a title="a > b" href="next?x=1&amp;y=2">go <i>on</i></a><p>open<img src=i.png>"""


def response(http_headers, body):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body
    return Record.create(
        "response", {"WARC-Target-URI": "http://a.example/", **WARC_HEADERS}, block
    )


def test_parse_page_extracts_visible_text_and_links():
    page = parse_page(SAMPLE_HTML)
    assert page.text == "Café\n1 < 2, very much so\ngo on\nopen"
    assert (page.title, page.language, page.base) == ("A & B", "de", "/root/")
    assert page.metas == [{"name": "robots", "content": "none"}]
    assert page.links == [
        {"element": "a", "url": "next?x=1&y=2", "text": "go on"},
        {"element": "img", "url": "i.png"},
    ]


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "<script>", '<a b="', "<", "<title></title "]
)
def test_unclosed_markup_parses_in_linear_time(opening):
    assert parse_page("kept" + opening * 100_000).text.startswith("kept")


@given(
    st.lists(st.binary() | st.just(b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"))
)
def test_records_round_trip_with_arbitrary_blocks(blocks):
    records = [
        Record.create("resource", {"Note": "two\r\nlines"}, block) for block in blocks
    ]
    stream = gzip.GzipFile(
        fileobj=io.BytesIO(b"".join(record.compressed() for record in records))
    )
    assert [*parse_records(stream)] == records
    assert all(record.is_intact() for record in records)


@pytest.mark.parametrize("algorithm", ["md5", "sha1", "sha256", "sha512"])
def test_verifies_base32_and_hex_digests(algorithm):
    raw_digest = hashlib.new(algorithm, b"a").digest()
    for encoded_digest in (base64.b32encode(raw_digest).decode(), raw_digest.hex()):
        headers = [("warc-block-digest", f"{algorithm}:{encoded_digest}")]
        assert [Record(headers, block).is_intact() for block in (b"a", b"b")] == [
            True,
            False,
        ]


def test_derived_records_preserve_source_id_headers_and_digests():
    source = build_response_record("http://a.example/", SAMPLE_HTML, WARC_HEADERS)
    metadata, conversion = derive_records(source, "crawl.warc.gz", 4)
    for record in (metadata, conversion):
        assert record.get("WARC-Refers-To") == source.get("WARC-Record-ID")
        assert record.get("WARC-Target-URI") == "http://a.example/"
        assert record.get("Source-Block-Digest") == digest(source.block)
        assert record.get("Source-Payload-Digest") == digest(SAMPLE_HTML.encode())
    metadata_json = json.loads(metadata.block)
    assert metadata_json["source"]["headers"] == [*map(list, source.headers)]
    assert ["Content-Type", "text/html; charset=utf-8"] in metadata_json["http"][
        "headers"
    ]
    assert metadata.get("WARC-Concurrent-To") == conversion.get("WARC-Record-ID")
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


@pytest.mark.parametrize(
    ("head", "body", "text"),
    [
        ("Content-Type: text/plain; charset=latin-1", b"caf\xe9 <b>", "café <b>"),
        (
            "Content-Type: text/html; charset=nonsense",
            b"<meta charset=cp1251>\xe4\xe0",
            "да",
        ),
        (
            f"Transfer-Encoding: chunked\r\n{HTML_CONTENT_TYPE.lower()}",
            b"2\r\n<p\r\n3\r\n>hi\r\n0\r\n",
            "hi",
        ),
        (
            f"Content-Encoding:\r\n gzip\r\n{HTML_CONTENT_TYPE}",
            gzip.compress(b"<p>hi", mtime=0),
            "hi",
        ),
        ("Server: any", b" <p>no type", "no type"),
        ("Content-Encoding: gzip\r\nContent-Type: text/html", b"\xff not gzip", None),
        ("Content-Type: image/png", b"\x89PNG", None),
    ],
    ids=range(7),
)
def test_body_is_decoded_or_skipped_with_reason(head, body, text):
    metadata, conversion = derive_records(response(head, body), "crawl.warc", 0)
    assert (conversion and conversion.block.decode()) == text
    assert ("not_converted" in json.loads(metadata.block)) == (text is None)


def test_edge_case_pages_round_trip_through_derivatives(spark, tmp_path):
    rows = [(1, "http://a.example/", SAMPLE_HTML)] * 2
    rows += [(2, None, None), (None, "x\ny", "<p>w" * 100_000)]
    pages_df = make_df(spark, "page_id LONG, url STRING, html STRING", rows).selectExpr(
        "*", "1 AS URL"
    )
    crawl_dir = str(tmp_path / "a crawl")
    output_dir = str(tmp_path / "derived")
    write_page_archives(pages_df, crawl_dir, FETCHED_AT)
    manifest_df = build_derivatives(spark, crawl_dir, output_dir)
    assert collect_sorted_tuples(manifest_df, "responses", "conversions", "damage") == [
        (4, 4, None)
    ]

    derived_df = read_derivatives(spark, output_dir)
    assert collect_sorted_tuples(derived_df, "url", "title", "text", "intact") == [
        ("about:blank", None, "", True),
        *[("http://a.example/", "A & B", parse_page(SAMPLE_HTML).text, True)] * 2,
        ("x%0Ay", None, "\n".join("w" * 100_000), True),
    ]
    assert {*collect_sorted_tuples(derived_df, "response_id")} == {
        *collect_sorted_tuples(read_records(spark, crawl_dir), "record_id")
    }


def test_corrupt_archive_is_processed_up_to_last_readable_record(spark, tmp_path):
    valid = build_response_record("u", SAMPLE_HTML, WARC_HEADERS)
    image = response("Content-Type: image/png", b"")
    tampered = valid._replace(block=valid.block.replace(b"very", b"VERY"))
    request = Record.create("request", WARC_HEADERS, b"GET / HTTP/1.1")
    archive = b"".join(
        record.compressed() for record in (request, tampered, image, valid)
    )
    files = {
        "one/a.warc.gz": archive[:-30],
        "two/a.warc": gzip.decompress(archive),
        "two/b.warc": b"?",
    }
    for name, content in files.items():
        (tmp_path / "crawl" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "crawl" / name).write_bytes(content)
    manifest_df = build_derivatives(
        spark, str(tmp_path / "crawl"), str(tmp_path / "derived")
    )
    actual = [
        (*row[2:6], row.damage is not None) for row in sorted(manifest_df.collect())
    ]
    assert actual == [(3, 2, 1, 1, True), (4, 3, 2, 1, False), (0, 0, 0, 0, True)]


def test_empty_input_produces_no_derivatives(spark, tmp_path):
    crawl_dir = str(tmp_path / "crawl")
    output_dir = str(tmp_path / "derived")
    write_page_archives(
        make_df(spark, "page_id LONG, url STRING, html STRING", []),
        crawl_dir,
        FETCHED_AT,
    )
    assert build_derivatives(spark, crawl_dir, output_dir).isEmpty()
    assert read_derivatives(spark, output_dir).isEmpty()
