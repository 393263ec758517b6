"""Tests for WACZ web archives: round trips and compatibility with packages written by other tools."""

from __future__ import annotations

import gzip
import io
import json
import random
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from tallyward.llm import queries, queries_sql, warc
from tallyward.llm.web_archives import (
    find_packages,
    read_index,
    read_records,
    write_packages,
)
from tallyward.llm.zip_directory import list_members
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import generate_text, make_partitioned_df

PAGE_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\nServer: made-up\r\n\r\n"
)
INDEX_LINE = b'key 2024 {"filename": "a.warc", "offset": 0, "length": 0}\n'


def make_warc_record(
    record_type: str,
    url: str,
    payload: bytes,
    headers: bytes = b"HTTP/1.1 200 OK\r\n\r\n",
) -> bytes:
    block = headers + payload
    warc_header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI:\r\n {url}\r\nContent-Type: application/http\r\n"
    return (
        f"{warc_header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def write_external_package(
    path: Path, members: dict[str, list[tuple]], compression: int = zipfile.ZIP_STORED
) -> None:
    """Write a package of synthetic ``(record_type, url, digest, payload)`` captures with a multi-member gzip index."""
    index_lines = []
    with zipfile.ZipFile(path, "w") as package:
        for name, captures in members.items():
            content = b""
            for record_type, url, digest, payload in captures:
                record = (gzip.compress if name.endswith(".gz") else bytes)(
                    make_warc_record(record_type, url, payload)
                )
                entry = {
                    "url": url,
                    "digest": digest,
                    "filename": name,
                    "offset": str(len(content)),
                    "length": str(len(record)),
                }
                index_lines.append(
                    f"key 2024 {json.dumps({**entry, 'mime': f'warc/{record_type}'})}\n".encode()
                )
                content += record
            package.writestr(f"archive/{name}", content, compression)
        package.writestr(
            "indexes/index.cdx.gz", b"".join(map(gzip.compress, index_lines))
        )


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 300])
def test_list_members_reads_standard_and_zip64_central_directories(
    monkeypatch, zip64_from
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {
        "empty": b"",
        "größe": b"x" * 5000,
        "deflated": b"y" * 5000,
        "late": b"z",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for name, content in contents.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name == "deflated" else zipfile.ZIP_STORED,
            )
        package.comment = b"PK\x05\x06 is a decoy of the end record in the comment"
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_from == 300)
    file = pa.BufferReader(buffer.getvalue())
    assert {
        member.name: b"".join(member.chunks(file, 999)) for member in list_members(file)
    } == contents


@pytest.mark.parametrize(
    "content", [b"", b"PK\x05\x06", b"no zip file at all, whatever its name may say"]
)
def test_list_members_rejects_non_zip_files(content):
    with pytest.raises(ValueError, match="central directory"):
        list_members(pa.BufferReader(content))


def test_parse_record_rejects_corrupt_records():
    valid_record = warc.format_http_record({"WARC-Type": "response"}, 4, b"body")
    assert warc.parse_record(valid_record).payload == b"body"
    # Deliberately truncated records, and one with an invalid version line.
    for corrupt_record in (
        valid_record[:-5],
        gzip.decompress(valid_record)[:-8],
        b"HTTP" + gzip.decompress(valid_record),
    ):
        with pytest.raises(ValueError, match="damaged"):
            warc.parse_record(corrupt_record)


# Synthetic HTTP responses, some deliberately malformed.
@pytest.mark.parametrize(
    ("headers", "body", "payload"),
    [
        (
            CHUNKED_RESPONSE_HEADER,
            b"4\r\none \r\nB;x=y\r\ntwo\r\n0\r\n\r\n!\r\n0\r\nExpires: 0\r\n\r\n",
            b"one two\r\n0\r\n\r\n!",
        ),
        (CHUNKED_RESPONSE_HEADER, b"0\r\n\r\n", b""),
        (
            CHUNKED_RESPONSE_HEADER,
            b"<p>joined by the crawler</p>",
            b"<p>joined by the crawler</p>",
        ),
        (CHUNKED_RESPONSE_HEADER, b"f" * 20 + b"\r\ncut sh", b"f" * 20 + b"\r\ncut sh"),
        (CHUNKED_RESPONSE_HEADER.replace(b"\r", b""), b"2\nab\n0\n\n", b"ab"),
        (b"HTTP/1.0 200 OK\n\n", b"first\r\n\r\nsecond", b"first\r\n\r\nsecond"),
        (
            b"HTTP/1.1 200 OK\r\n\r\n",
            b"0\r\nTransfer-Encoding: chunked",
            b"0\r\nTransfer-Encoding: chunked",
        ),
        (b"HTTP/1.1 304 Not Modified\r\n", b"", b""),
    ],
)
def test_payload_excludes_http_headers_and_chunk_framing(headers, body, payload):
    assert (
        warc.parse_record(make_warc_record("response", "u", body, headers)).payload
        == payload
    )


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    html_100_bytes = "é" * 50
    long_text = generate_text(random.Random(3), 600_000)
    url = "http://example.org/a"
    html_with_delimiters = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06\x00"
    pages = [
        (5, url, html_100_bytes),
        (-2, url, html_100_bytes),
        (-2, url, html_100_bytes),
        (None, url, html_100_bytes),
        (6, url, "x" * 99),
        (7, url, "x" * 99),
    ]
    pages += [
        (8, None, None),
        (9, "http://example.org/a b\r\nX: ü", html_with_delimiters),
        (10, url, long_text),
        (11, url, long_text),
    ]
    pages += [(100 + n, url, html_100_bytes) for n in range(200)]
    original_ids = {5: -2, None: -2, 11: 10, **{100 + n: -2 for n in range(200)}}
    rewritten_urls = {8: "urn:page:8", 9: "http://example.org/a%20b%0D%0AX:%20ü"}
    expected = [
        (
            page_id,
            rewritten_urls.get(page_id, url),
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
            (html or "").encode(),
        )
        for page_id, _, html in pages
    ]
    output_dir = tmp_path / "web 100% [é]"
    packages_df = write_packages(
        make_partitioned_df(spark, pages, PAGE_SCHEMA),
        str(output_dir),
        package_bytes=20_000,
    )
    assert_same_rows(read_records(read_index(packages_df)), expected)
    assert_same_rows(find_packages(spark, str(output_dir)), packages_df)
    assert packages_df.count() > 3
    for path in output_dir.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )


def test_reads_external_packages_and_prunes_by_index_filter(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    first_members = {
        "a.warc": [("response", "u1", "d1", b"one"), ("response", "u2", "d2", b"two")],
        "b.warc.gz": [("revisit", "u3", "lost", b"")],
    }
    write_external_package(tmp_path / "first.wacz", first_members)
    write_external_package(
        tmp_path / "second.zip", {"a.warc.gz": [("revisit", "u4", "d2", b"")]}
    )
    write_external_package(
        tmp_path / "third.wacz", {"a.warc.gz": [("response", "u5", "d5", b"five")]}
    )
    index_df = read_index(find_packages(spark, str(tmp_path)))
    expected = [
        ("u1", b"one"),
        ("u2", b"two"),
        ("u3", None),
        ("u4", b"two"),
        ("u5", b"five"),
    ]
    assert_same_rows(read_records(index_df).select("url", "payload"), expected)
    (tmp_path / "third.wacz").write_bytes(b"")
    assert_same_rows(
        read_records(index_df, index_df.filter("url = 'u4'")),
        [(None, "u4", "revisit", None, b"two")],
    )


def test_deflated_archive_raises_error_with_package_name(spark, tmp_path):
    write_external_package(
        tmp_path / "packed.wacz",
        {"a.warc": [("response", "u", "d", b"")]},
        zipfile.ZIP_DEFLATED,
    )
    with pytest.raises(Exception, match="packed.wacz: no stored member a.warc"):
        read_index(find_packages(spark, str(tmp_path)))


# Deliberately corrupt indexes: truncated at a line boundary, uncompressed despite the .gz name, and missing an offset.
@pytest.mark.parametrize(
    "index",
    [
        gzip.compress(INDEX_LINE)[:-8],
        INDEX_LINE,
        gzip.compress(INDEX_LINE.replace(b"offset", b"other")),
    ],
    ids=["cut", "plain", "incomplete"],
)
def test_corrupt_index_raises_error_with_package_name(spark, tmp_path, index):
    with zipfile.ZipFile(tmp_path / "damaged.wacz", "w") as package:
        package.writestr("archive/a.warc", b"")
        package.writestr("indexes/index.cdx.gz", index)
    with pytest.raises(Exception, match="damaged.wacz: "):
        read_index(find_packages(spark, str(tmp_path)))


def test_empty_input_writes_no_packages(spark, tmp_path):
    assert (
        read_records(
            read_index(
                write_packages(
                    make_partitioned_df(spark, [], PAGE_SCHEMA), str(tmp_path)
                )
            )
        ).collect()
        == []
    )
    assert not list(tmp_path.iterdir())


def test_query_matches_reference_sql(spark, sample_data):
    assert_matches_sql(
        queries.archived_pages(spark, sample_data),
        queries_sql.ARCHIVED_PAGES,
        sample_data,
    )
