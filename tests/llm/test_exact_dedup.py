"""Tests for exact deduplication, the snapshot store and its fuse filters."""

from __future__ import annotations

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyward.llm import queries, queries_sql
from tallyward.llm.exact_dedup import SnapshotStore, deduplicate
from tallyward.llm.fuse_filter import FuseFilter
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import collect_by_id, make_documents_df, make_partitioned_df


def ingest_and_get_snapshots(
    store: SnapshotStore, spark, texts: list[str]
) -> list[int]:
    return [
        row["snapshot"]
        for _, row in sorted(
            collect_by_id(store.ingest(make_documents_df(spark, texts))).items()
        )
    ]


def overwrite_file(path: Path, content: bytes) -> None:
    """Overwrite a file and delete its Hadoop ``.crc`` checksum file."""
    path.write_bytes(content)
    path.with_name(f".{path.name}.crc").unlink()


@pytest.mark.parametrize("count", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(count):
    keys = np.arange(count) * 7 - 50
    absent_keys = np.arange(300_000) * 7 + 1
    serialized = FuseFilter.build(np.tile(keys, 2)).to_bytes()
    assert FuseFilter.from_bytes(serialized).may_contain(keys).all()
    assert FuseFilter.from_bytes(serialized).may_contain(absent_keys).sum() < 20
    assert 8 * len(serialized) < 19.5 * count + 4000


@pytest.mark.parametrize("batches", [1, 3])
def test_deduplicate_keeps_longest_text_then_smallest_id(spark, batches):
    long_text = "long text " * 300_000
    rows = [
        (1, "a b"),
        (2, " a\tb\r\n"),
        (3, "a\v\f  b"),
        (4, "A b"),
        (5, "a b"),
        (6, None),
        (7, ""),
        (8, " "),
    ]
    rows += [
        (9, "twice"),
        (9, "twice"),
        (None, "twice"),
        (None, "alone"),
        (10, long_text),
        (11, f"{long_text} "),
        (12, f"{long_text}!"),
    ]
    rows += [(100 + n, "crowd") for n in range(300)]
    expected = [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]
    expected += [
        (6, 8, 3, False),
        (7, 8, 3, False),
        (8, 8, 3, True),
        (9, 9, 3, True),
        (9, 9, 3, False),
        (None, 9, 3, False),
    ]
    expected += [
        (None, None, 1, True),
        (10, 11, 2, False),
        (11, 11, 2, True),
        (12, 12, 1, True),
    ]
    expected += [(100 + n, 100, 300, n == 0) for n in range(300)]
    actual_df = deduplicate(make_partitioned_df(spark, rows), batches)
    assert_same_rows(actual_df.drop("text_sha256"), expected)
    assert (
        actual_df.filter("doc_id = 2").first().text_sha256
        == hashlib.sha256(b"ab").hexdigest()
    )


def test_texts_are_stored_once_and_snapshots_are_immutable(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "the store [1]"), bucket_bytes=4)
    assert ingest_and_get_snapshots(store, spark, ["one", "two", "t w o"]) == [0, 0, 0]
    initial_files = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    assert ingest_and_get_snapshots(store, spark, ["o ne", "three"]) == [0, 1]
    assert ingest_and_get_snapshots(
        SnapshotStore(spark, str(tmp_path / "the store [1]")),
        spark,
        ["three", "two", "four"],
    ) == [1, 0, 2]
    assert all(path.read_bytes() == content for path, content in initial_files.items())
    stored_texts = [
        body
        for file in tmp_path.rglob("texts/*/*.parquet")
        for body in pq.ParquetFile(file).read()["body"].to_pylist()
    ]
    assert sorted(stored_texts) == [b"four", b"one", b"three", b"two"]


def test_filter_hits_are_verified_against_stored_bytes(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    ingest_and_get_snapshots(store, spark, ["text"])
    (file,) = tmp_path.rglob("texts/*/*.parquet")
    # Simulate a hash collision by keeping the stored key and replacing its text.
    sink = pa.BufferOutputStream()
    pq.write_table(
        pq.ParquetFile(file).read().set_column(1, "body", pa.array([b"other"])), sink
    )
    overwrite_file(file, sink.getvalue().to_pybytes())
    assert ingest_and_get_snapshots(store, spark, ["text"]) == [1]


def test_reads_only_buckets_with_filter_hits(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path), bucket_bytes=50)
    ingest_and_get_snapshots(store, spark, [f"text{n}" for n in range(40)])
    for file in tmp_path.rglob("texts/*/*.parquet"):
        if b"text7" not in pq.ParquetFile(file).read()["body"].to_pylist():
            overwrite_file(file, b"made unreadable for the test")
    assert (
        ingest_and_get_snapshots(
            store, spark, ["text 7", *(f"new {n}" for n in range(40))]
        )
        == [0] + [1] * 40
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_data):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_data),
        queries_sql.EXACT_DUPLICATES,
        sample_data,
    )
