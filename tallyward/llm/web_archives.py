"""Read and write web archives packaged as ZIP files, with WARC files in ``archive/`` and CDXJ indexes in ``indexes/``.

WARC members are stored rather than deflated, so each record is a byte range in the package. The reader loads the
indexes into a DataFrame of byte ranges, which Spark distributes across tasks. Packages of any size are read in
parallel without extraction, and filtering the index skips unneeded reads.

Tasks open packages through ``pyarrow.fs``, so the folder must be accessible through it from every executor.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby, islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    sha2,
    struct,
    xxhash64,
)

from tallyward.llm import warc
from tallyward.llm.arrays import MEGABYTE, split_batches, rebatch_by_key
from tallyward.llm.corpus import text_or_empty, workspace
from tallyward.llm.zip_directory import STORED, Member, list_members
from tallyward.sources.files import HadoopDirectory, escape_glob
from tallyward.sources.scratch import materialize

_INDEX_SCHEMA = "package string, start long, length long, url string, digest string, is_revisit boolean"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)
_INDEX_TYPES = (
    pa.string(),
    pa.int64(),
    pa.int64(),
    pa.string(),
    pa.string(),
    pa.bool_(),
)
_RECORD_TYPES = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())

_ARCHIVE_NAME = "data.warc.gz"
_INDEX_PATH = "indexes/index.cdxj"
_PAGE_ID = "WARC-Page-ID"
_RECORDS_PER_PACKAGE = 200_000
# Tasks are assigned splits of this size. Within a split, records within the gap threshold share a single read.
_STRETCH_BYTES, _GAP_BYTES = MEGABYTE, 64 * 1024


def write_packages(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    package_bytes: int = 1024 * MEGABYTE,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Archive ``(page_id, url, html)`` rows and return a DataFrame of the ``package`` paths written.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written
    as a response and the others as revisits of it. Retried tasks write to new file names, and the result lists only
    files from successful attempts, so pass it to the reader instead of listing the folder.

    Each row produces one record, with no limit on payload size. Null HTML becomes an empty payload, and a null URL
    becomes a URN. Null IDs sort last, and rows tied for the smallest ID are all written as responses. Other
    columns are ignored, and empty input produces no packages.
    """
    spark = pages_df.sparkSession
    output_dir = HadoopDirectory(pages_df.sparkSession, folder)
    output_dir.make("")
    url = coalesce(
        nullif(col("url").cast("string"), lit("")),
        concat_ws(":", lit("urn:page"), "page_id"),
    )
    records_df = pages_df.select(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8(url).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    with workspace(spark, "archive") as scratch:
        originals_df = (
            records_df.filter(octet_length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("original_id"), count("*").alias("pages"))
        )
        originals_df = scratch.save(originals_df.filter("pages > 1").drop("pages"))
        fetched_at = (fetched_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
        write = partial(_write_packages, output_dir.path, package_bytes, fetched_at)
        return materialize(
            records_df.join(originals_df, "digest", "left").mapInArrow(
                write, "package string"
            ),
            "packages",
        )


def find_packages(
    spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Recursively list externally written packages in ``folder`` as a DataFrame of ``package`` paths."""
    files_df = spark.read.format("binaryFile").load(
        escape_glob(folder), pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.select(col("path").alias("package"))


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return one row per indexed record: ``package, start, length, url, digest, is_revisit``.

    A corrupt package, a missing index or a deflated WARC member raises an error that includes the package path.
    """
    return materialize(
        packages_df.select("package")
        .repartition("package")
        .mapInArrow(_read_indexes, _INDEX_SCHEMA),
        "index",
    )


def read_records(
    index_df: DataFrame, selected_df: DataFrame | None = None
) -> DataFrame:
    """Read the index entries in ``selected_df`` (default: all) as ``page_id, url, record_type, refers_to, payload``.

    Revisits are resolved by digest against the full index. Each gets the matching response's payload, and its page
    ID as ``refers_to``; both are null if there is no match. Only byte ranges are joined and shuffled, never payloads.
    """
    selected_df = index_df if selected_df is None else selected_df
    revisits_df = selected_df.filter("is_revisit")
    first_location = F.min(struct("package", "start", "length")).alias("original")
    responses_df = (
        index_df.filter("NOT is_revisit").groupBy("digest").agg(first_location)
    )
    # Materialize the responses so that Spark can split the skewed join when a payload has many revisits.
    originals_df = materialize(
        responses_df.join(
            revisits_df.select("digest").distinct(), "digest", "left_semi"
        ),
        "revisited",
    )
    resolved_df = revisits_df.join(originals_df, "digest", "left")
    ranges_df = resolved_df.unionByName(
        selected_df.filter("NOT is_revisit"), allowMissingColumns=True
    )
    split_key = xxhash64("package", floor(col("start") / _STRETCH_BYTES)).alias(
        "stretch"
    )
    partitioned_df = ranges_df.select(
        split_key, "package", "start", "length", "original"
    ).repartition("stretch")
    return partitioned_df.sortWithinPartitions("stretch", "start").mapInArrow(
        _read_ranges, _RECORD_SCHEMA
    )


def _locate(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style path (not percent-encoded) to a file system and a path within it."""
    return pyarrow.fs.FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe="/:@")
    )


def _rows_to_batches(
    rows: Iterable[tuple], schema: str, types: tuple[pa.DataType, ...], batch_size: int
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    names = [column.split()[0] for column in schema.split(",")]
    while chunk := list(islice(rows, batch_size)):
        yield pa.record_batch(
            [pa.array(values, dtype) for values, dtype in zip(zip(*chunk), types)],
            names=names,
        )


def _write_packages(
    folder: str,
    package_bytes: int,
    fetched_at: datetime,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in split_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    for first_page in pages:
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        file_system, fs_path = _locate(path)
        file = file_system.open_output_stream(fs_path, buffer_size=MEGABYTE)
        with file, zipfile.ZipFile(file, "w") as package:
            _fill_package(
                package, chain([first_page], pages), package_bytes, fetched_at
            )
        yield pa.record_batch({"package": [path]})


def _fill_package(
    package: zipfile.ZipFile,
    pages: Iterable[dict],
    package_bytes: int,
    fetched_at: datetime,
) -> None:
    """Write pages until the package reaches its size or record limit, then add the index and manifest."""
    date = f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"
    index_timestamp = f"{fetched_at:%Y%m%d%H%M%S}"
    index_lines = []
    bytes_written = 0
    checksum = hashlib.sha256()
    with package.open(f"archive/{_ARCHIVE_NAME}", "w", force_zip64=True) as archive:
        for page in pages:
            record_bytes, entry = _build_record(date, **page)
            entry.update(
                filename=_ARCHIVE_NAME, offset=bytes_written, length=len(record_bytes)
            )
            index_lines.append(
                f"{_surt_key(entry['url'])} {index_timestamp} {json.dumps(entry)}\n"
            )
            checksum.update(record_bytes)
            bytes_written += archive.write(record_bytes)
            if (
                bytes_written >= package_bytes
                or len(index_lines) == _RECORDS_PER_PACKAGE
            ):
                break
    index = "".join(sorted(index_lines)).encode()
    package.writestr(_INDEX_PATH, index, zipfile.ZIP_DEFLATED, 1)
    contents = (f"archive/{_ARCHIVE_NAME}", checksum, bytes_written), (
        _INDEX_PATH,
        hashlib.sha256(index),
        len(index),
    )
    resources = [
        {
            "name": path.rpartition("/")[2],
            "path": path,
            "hash": f"sha256:{digest.hexdigest()}",
            "bytes": size,
        }
        for path, digest, size in contents
    ]
    manifest = {"profile": "data-package", "created": date, "resources": resources}
    package.writestr("datapackage.json", json.dumps(manifest))


def _build_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    original_id: int | None,
) -> tuple[bytes, dict]:
    """Return the serialized WARC record and the index entry for a page."""

    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{target_page_id}:{digest}').urn}>"

    is_revisit = original_id not in (None, page_id)
    url = re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{digest}",
        _PAGE_ID: page_id,
    }
    if is_revisit:
        headers.update(
            {
                "WARC-Profile": warc.IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": make_record_id(original_id),
            }
        )
    mime = "warc/revisit" if is_revisit else "text/html"
    entry = {"url": url, "mime": mime, "status": 200, "digest": f"sha256:{digest}"}
    return (
        warc.format_http_record(headers, len(payload), b"" if is_revisit else payload),
        entry,
    )


def _surt_key(url: str) -> str:
    """Return the SURT key used to sort indexes: the URL with its host reversed, e.g. ``org,example)/path``."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"


def _read_indexes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (
        path for batch in batches for path in batch["package"].drop_null().to_pylist()
    ):
        file_system, fs_path = _locate(path)
        with file_system.open_input_file(fs_path) as file:
            try:
                yield from _rows_to_batches(
                    _iter_index_entries(path, file), _INDEX_SCHEMA, _INDEX_TYPES, 10_000
                )
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{path}: {error}") from error


def _iter_index_entries(path: str, file: pa.NativeFile) -> Iterator[tuple]:
    members = list_members(file)
    archive_ranges = {
        member.name.removeprefix("archive/"): (member.data_offset(file), member.length)
        for member in members
        if member.name.startswith("archive/") and member.method == STORED
    }
    index_members = [
        member
        for member in members
        if re.fullmatch(r"indexes/.+\.cdxj?(\.gz)?", member.name)
    ]
    if not index_members:
        raise ValueError("the package has no index")
    for line in (
        line for member in index_members for line in _iter_lines(member, file)
    ):
        if line.strip() and not line.startswith(b"!meta "):
            entry = json.loads(line.split(b" ", 2)[-1])
            if not isinstance(entry, dict) or None in map(
                entry.get, ("filename", "offset", "length")
            ):
                raise ValueError("an index line does not say where its record is")
            member_start, member_length = archive_ranges.get(entry["filename"], (0, -1))
            offset = int(entry["offset"])
            length = int(entry["length"])
            if not 0 <= offset <= offset + length <= member_length:
                raise ValueError(
                    f"no stored member {entry['filename']} holds bytes {offset} to {offset + length}"
                )
            is_revisit = entry.get("mime") == "warc/revisit"
            yield path, member_start + offset, length, entry.get("url"), entry.get(
                "digest"
            ), is_revisit


def _iter_lines(member: Member, file: pa.NativeFile) -> Iterator[bytes]:
    chunks, partial_line = member.chunks(file), b""
    for chunk in _decompress_gzip(chunks) if member.name.endswith(".gz") else chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = None
    for chunk in chunks:
        while chunk:
            if not decompressor or decompressor.eof:
                decompressor = zlib.decompressobj(warc.GZIP_WINDOW)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if decompressor and not decompressor.eof:
        raise ValueError("an index is cut short")


def _read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "stretch"):
        for (_, path), entries in groupby(
            table.to_pylist(), lambda entry: (entry["stretch"], entry["package"])
        ):
            yield from _rows_to_batches(
                _read_entry_group(path, list(entries)),
                _RECORD_SCHEMA,
                _RECORD_TYPES,
                64,
            )


def _read_entry_group(path: str, entries: list[dict]) -> Iterator[tuple]:
    """Yield the rows for one split, grouping revisits so that each original record is fetched once."""

    def get_original_location(pair: tuple[dict, warc.Record]) -> tuple:
        return tuple((pair[0]["original"] or {}).values())

    for location, pairs in groupby(
        sorted(zip(entries, _fetch_records(path, entries)), key=get_original_location),
        get_original_location,
    ):
        (original,) = (
            _fetch_records(location[0], [{"start": location[1], "length": location[2]}])
            if location
            else (None,)
        )
        for _, record in pairs:
            record_type = record.fields.get("warc-type")
            url = record.fields.get("warc-target-uri")
            source = original if record_type == "revisit" else record
            yield _parse_page_id(record), url, record_type, _parse_page_id(
                original
            ), source and source.payload


def _parse_page_id(record: warc.Record | None) -> int | None:
    raw_id = record.fields.get(_PAGE_ID.lower(), "") if record else ""
    return int(raw_id) if re.fullmatch(r"-?[0-9]{1,19}", raw_id) else None


def _fetch_records(path: str, entries: list[dict]) -> Iterator[warc.Record]:
    """Yield records from a package, coalescing nearby byte ranges into one read. Entries must be sorted by offset."""
    range_groups = []
    for entry in entries:
        if not range_groups or entry["start"] > range_groups[-1][-1].stop + _GAP_BYTES:
            range_groups.append([])
        range_groups[-1].append(range(entry["start"], entry["start"] + entry["length"]))
    file_system, fs_path = _locate(path)
    with file_system.open_input_file(fs_path) as file:
        for spans in range_groups:
            base_offset = spans[0].start
            data = file.read_at(
                max(span.stop for span in spans) - base_offset, base_offset
            )
            for span in spans:
                try:
                    yield warc.parse_record(
                        data[span.start - base_offset : span.stop - base_offset]
                    )
                except ValueError as error:
                    raise ValueError(f"{path} at byte {span.start}: {error}") from error
