"""Parse and serialize WARC 1.1 records (ISO 28500), and decode the HTTP responses they contain."""

from __future__ import annotations

import codecs
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import takewhile
from typing import BinaryIO, NamedTuple

Headers = list[tuple[str, str]]

# Records are small and compressed individually, so higher levels save only a few percent.
GZIP_LEVEL = 1
GZIP_MEMORY_LEVEL = 6
GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS
# A body that decompresses beyond this size is treated as a decompression bomb.
MAX_INFLATED_BYTES = 256 << 20
CHARSET_SNIFF_BYTES = 1024

_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})[^\n]*")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[^\r\n]*\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_HEADER_CONTINUATION = re.compile(r"\n[ \t]+")
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE32_PAIRS = [first + second for first in _BASE32 for second in _BASE32]
_BASE32_DIGITS = bytes.maketrans(
    _BASE32.lower().encode(), b"0123456789abcdefghijklmnopqrstuv"
)


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    hash_int = int.from_bytes(hashlib.sha1(content).digest())
    return "sha1:" + "".join(
        [_BASE32_PAIRS[hash_int >> shift & 1023] for shift in range(150, -1, -10)]
    )


def get_header(headers: Headers, name: str) -> str | None:
    """Return the first value of a header, matching its name case-insensitively."""
    for key, value in headers:
        if len(key) == len(name) and key.lower() == name.lower():
            return value
    return None


def _parse_headers(raw_headers: bytes) -> Headers:
    lines = _HEADER_CONTINUATION.sub(
        " ", raw_headers.decode(errors="replace").replace("\r\n", "\n")
    ).split("\n")
    fields = [line.partition(":") for line in lines]
    return [(name.strip(), value.strip()) for name, colon, value in fields if colon]


def _serialize_headers(headers: Headers) -> bytes:
    return "\r\n".join(map(": ".join, headers)).encode()


def _escape_newlines(value: str) -> str:
    return value.replace("\r", "%0D").replace("\n", "%0A")


class Record(NamedTuple):
    """A WARC record: its headers, with order and duplicates preserved, and its content block."""

    headers: Headers
    block: bytes

    @classmethod
    def create(
        cls, warc_type: str, fields: dict[str, str | None], block: bytes
    ) -> Record:
        """Create a record, omitting null or empty fields.

        The ID is derived from the rest of the record, so a retried task writes identical bytes.
        """
        headers = [
            (name, _escape_newlines(value)) for name, value in fields.items() if value
        ]
        headers += [
            ("WARC-Block-Digest", digest(block)),
            ("Content-Length", str(len(block))),
        ]
        record_id = uuid.uuid5(
            uuid.NAMESPACE_URL, warc_type.encode() + _serialize_headers(headers)
        )
        return cls(
            [
                ("WARC-Type", warc_type),
                ("WARC-Record-ID", f"<{record_id.urn}>"),
                *headers,
            ],
            block,
        )

    def get(self, name: str) -> str | None:
        """Return the first value of a header."""
        return get_header(self.headers, name)

    def is_intact(self) -> bool | None:
        """Verify the block's base32 or hex digest. Return ``None`` if missing or unsupported."""
        algorithm, _, expected = (
            (self.get("WARC-Block-Digest") or "").lower().partition(":")
        )
        if algorithm not in ("md5", "sha1", "sha256", "sha512"):
            return None
        actual = hashlib.new(algorithm, self.block).digest()
        digits = expected.rstrip("=").encode()
        if len(digits) != -(-8 * len(actual) // 5):
            return expected == actual.hex()
        padded = int.from_bytes(actual) << 5 * len(digits) % 8
        return digits.isalnum() and int(digits.translate(_BASE32_DIGITS), 32) == padded

    def compressed(self) -> bytes:
        """Serialize the record as a standalone gzip member, so readers can seek to it."""
        serialized = b"WARC/1.1\r\n%b\r\n\r\n%b\r\n\r\n" % (
            _serialize_headers(self.headers),
            self.block,
        )
        compressor = zlib.compressobj(
            GZIP_LEVEL, zlib.DEFLATED, GZIP_WINDOW_BITS, GZIP_MEMORY_LEVEL
        )
        return compressor.compress(serialized) + compressor.flush()


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raise ``ValueError`` on invalid framing."""
    for line in filter(bytes.strip, stream):
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected the start of a record, found {line[:40]!r}")
        headers = _parse_headers(b"".join(takewhile(bytes.strip, stream)))
        length = get_header(headers, "Content-Length") or ""
        if not length.isdigit() or len(block := stream.read(int(length))) < int(length):
            raise ValueError("a record is cut short or has no length")
        yield Record(headers, block)


class HttpResponse(NamedTuple):
    """A parsed response block. A non-HTTP block is stored whole in ``body``, with no status."""

    status: int | None
    headers: Headers
    body: bytes

    @classmethod
    def parse(cls, block: bytes) -> HttpResponse:
        """Split a block into its status code, headers and raw body."""
        if not (status_match := _STATUS_LINE.match(block)):
            return cls(None, [], block)
        head, *body = _HEADER_TERMINATOR.split(block, maxsplit=1)
        return cls(
            int(status_match[1]),
            _parse_headers(head[status_match.end() :]),
            b"".join(body),
        )

    @property
    def media_type(self) -> str:
        """The content type without parameters, or an empty string if it is missing."""
        return (
            (get_header(self.headers, "Content-Type") or "")
            .partition(";")[0]
            .strip()
            .lower()
        )

    def text(self) -> str:
        """Dechunk and decompress the body, then decode it with its declared charset or UTF-8.

        Raises ``ValueError`` if the content encoding is unsupported or decompression fails.
        """
        body = self.body
        if "chunked" in (get_header(self.headers, "Transfer-Encoding") or "").lower():
            body = _decode_chunked_body(body)
        body = _decompress_body(
            body, (get_header(self.headers, "Content-Encoding") or "identity").lower()
        )
        if not body.startswith(codecs.BOM_UTF8):
            content_type = (get_header(self.headers, "Content-Type") or "").encode()
            for charset in _CHARSET.findall(
                content_type + b" " + body[:CHARSET_SNIFF_BYTES]
            ):
                try:
                    return body.decode(charset.decode(), errors="replace")
                except (LookupError, UnicodeError):
                    continue
        return body.decode("utf-8-sig", errors="replace")


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the body but keep the header; such a body is returned unchanged.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = min(size_match.end() + int(size_match[1], 16), len(body))
        chunks.append(body[size_match.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding == "identity":
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content coding {encoding}")
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        try:
            inflated = zlib.decompressobj(window_bits).decompress(
                body, MAX_INFLATED_BYTES + 1
            )
        except zlib.error:
            continue
        if len(inflated) <= MAX_INFLATED_BYTES:
            return inflated
    raise ValueError(f"the body is not valid {encoding}, or inflates too far")
