"""Serialize and parse WARC 1.1 records (ISO 28500), using one gzip member per record to allow random access."""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW = zlib.MAX_WBITS | 16

_BLANK_LINE = b"\r\n\r\n"
# WARC headers always use CRLF, but captured HTTP responses may use CRLF or LF depending on the server.
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"(?:\A|\r?\n)([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")


class Record(NamedTuple):
    """A parsed WARC record. Field names are lowercased, and the payload retains any HTTP compression."""

    fields: dict[str, str]
    payload: bytes


def format_http_record(
    fields: Mapping[str, object], payload_bytes: int, payload: bytes
) -> bytes:
    """Serialize an HTML response as a gzipped record, omitting null fields. Revisits pass a size but no payload."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n"
    block = http_headers.encode() + payload
    fields = {
        **fields,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE, 1, GZIP_WINDOW
    )


def parse_record(data: bytes) -> Record:
    """Parse a gzipped or uncompressed record, validating the gzip checksum and the declared content length."""
    try:
        raw = (
            zlib.decompress(data, GZIP_WINDOW) if data.startswith(GZIP_MAGIC) else data
        )
    except zlib.error as error:
        raise ValueError(f"damaged WARC record: {error}") from error
    header, _, body = raw.partition(_BLANK_LINE)
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdigit()
        or int(length) > len(body)
    ):
        raise ValueError("damaged WARC record: wrong first line or length")
    block = body[: int(length)]
    is_http = fields.get("content-type", "").startswith("application/http")
    return Record(fields, _extract_http_payload(block) if is_http else block)


def _extract_http_payload(message: bytes) -> bytes:
    blank_line = _END_OF_HEADERS.search(message)
    if not blank_line:
        return b""
    body = message[blank_line.end() :]
    return (
        _decode_chunked_body(body)
        if _CHUNKED.search(message, 0, blank_line.start())
        else body
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode an HTTP body that uses chunked transfer encoding.

    Crawlers truncate long bodies, and some store the decoded body but keep the Transfer-Encoding header. To avoid
    data loss, a body that is not a complete sequence of chunks is returned unchanged.
    """
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE.match(body, position):
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        position = min(size_line.end() + size, len(body))
        chunks.append(body[size_line.end() : position])
    return body
