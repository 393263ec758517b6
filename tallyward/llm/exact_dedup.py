"""Incremental exact deduplication of each batch against all previous batches.

Each batch writes an immutable snapshot: its previously unseen texts, partitioned into hash buckets, and a binary
fuse filter per bucket. A later batch deduplicates its own digests first and probes the filters with the distinct
ones. The few candidates are compared byte for byte with the texts in their buckets; all other buckets are pruned.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tallyward.llm.arrays import MEGABYTE, split_batches
from tallyward.llm.corpus import select_id_and_text, workspace
from tallyward.llm.fuse_filter import FuseFilter
from tallyward.llm.words import WHITESPACE
from tallyward.sources.datasets import create_arrow_dataframe
from tallyward.sources.files import HadoopDirectory, TempDirectory, escape_glob
from tallyward.sources.scratch import ScratchSpace, materialize

_DIGEST_SCHEMA = "doc_id long, n_chars long, digest binary, key long, body binary"
_TEXT_SCHEMA = "key long, body binary, bucket long"
_FILTER_SCHEMA = "bucket long, filter binary"
_DIGEST_CACHE_SIZE = 100_000


class Snapshot(NamedTuple):
    """Metadata for the stored result of one batch."""

    number: int
    buckets: int
    path: str


class SnapshotStore:
    """A directory of immutable, atomically published snapshots. Batches must be ingested one at a time."""

    def __init__(
        self, spark: SparkSession, path: str, bucket_bytes: int = 16 * MEGABYTE
    ):
        self._spark = spark
        self._folder = HadoopDirectory(spark, path)
        self._bucket_bytes = bucket_bytes

    def snapshots(self) -> list[Snapshot]:
        """List the published snapshots, oldest first."""
        return [
            Snapshot(
                **json.loads(self._folder.read_text(f"{name}/layout.json")),
                path=f"{self._folder.path}/{name}",
            )
            for name in self._folder.glob("snapshot-*")
        ]

    def ingest(self, batch: DataFrame) -> DataFrame:
        """Write a batch's new texts as the next snapshot, and map each row to the snapshot containing its text.

        Returns ``doc_id``, ``n_chars``, ``text_sha256``, the ``batch`` number, a ``row`` number that is unique within
        the batch, and the ``snapshot`` number. If ``snapshot < batch``, the text was seen in a previous batch.
        """
        previous_snapshots = self.snapshots()
        snapshot_number = previous_snapshots[-1].number + 1 if previous_snapshots else 0
        hashed = select_id_and_text(
            batch, length("text").cast("long").alias("n_chars")
        ).mapInArrow(_hash_texts, _DIGEST_SCHEMA)
        with workspace(self._spark, "ingest") as scratch:
            numbered = hashed.withColumn("row", monotonically_increasing_id())
            rows, total_bytes = scratch.save_measured(
                numbered, F.sum(octet_length("body"))
            )
            bodies = rows.filter("body IS NOT NULL").select("digest", "key", "body")
            existing = self._find(
                rows.select("digest", "key").distinct(),
                bodies,
                previous_snapshots,
                scratch,
            )
            entries = rows.join(existing.drop("key"), "digest", "left").select(
                "doc_id",
                coalesce("n_chars", lit(0)).alias("n_chars"),
                lower(F.hex("digest")).alias("text_sha256"),
                lit(snapshot_number).alias("batch"),
                "row",
                coalesce("snapshot", lit(snapshot_number)).alias("snapshot"),
            )
            entries = materialize(entries, "ingested")
            self._publish(
                snapshot_number,
                (total_bytes or 0) // self._bucket_bytes + 1,
                bodies,
                existing,
            )
        return entries

    def _find(
        self,
        digests: DataFrame,
        bodies: DataFrame,
        snapshots: list[Snapshot],
        scratch: ScratchSpace,
    ) -> DataFrame:
        """Return ``(digest, key, snapshot)`` for texts that already exist in one of the snapshots."""
        empty_df = create_arrow_dataframe(
            self._spark, [], "digest binary, key long, snapshot int"
        )
        if not snapshots:
            return empty_df
        candidates = scratch.save(
            reduce(
                DataFrame.union,
                (self._screen(digests, snapshot) for snapshot in snapshots),
            )
        )
        buckets_by_snapshot = dict(
            candidates.groupBy("snapshot").agg(collect_set("bucket")).collect()
        )
        if not buckets_by_snapshot:
            return empty_df
        stored_texts = [
            self._read(snapshot.path, "texts", _TEXT_SCHEMA)
            .filter(col("bucket").isin(buckets_by_snapshot[snapshot.number]))
            .select(
                "key",
                col("body").alias("stored_body"),
                lit(snapshot.number).alias("snapshot"),
            )
            for snapshot in snapshots
            if snapshot.number in buckets_by_snapshot
        ]
        joined = bodies.join(candidates, "key", "left_semi").join(
            reduce(DataFrame.union, stored_texts), "key"
        )
        # Express equality as a range so Spark does not use it as a join key and reshuffle the texts after the first join.
        same_bytes = col("body").between(col("stored_body"), col("stored_body"))
        return scratch.save(
            joined.filter(same_bytes).select(*empty_df.columns).distinct()
        )

    def _screen(self, digests: DataFrame, snapshot: Snapshot) -> DataFrame:
        probe_keys = digests.select(
            "key", pmod("key", lit(snapshot.buckets)).alias("bucket")
        ).groupBy("bucket")
        filters = self._read(snapshot.path, "filters", _FILTER_SCHEMA).groupBy("bucket")
        candidates = probe_keys.cogroup(filters).applyInArrow(
            lambda keys, filter_table: _probe_filter(keys, filter_table),
            "key long, bucket long",
        )
        return candidates.withColumn("snapshot", lit(snapshot.number))

    def _publish(
        self,
        snapshot_number: int,
        num_buckets: int,
        bodies: DataFrame,
        existing: DataFrame,
    ) -> None:
        # Existing texts have a null body and sort first, so one shuffle drops them, deduplicates and buckets the rest.
        combined = bodies.unionByName(
            existing.drop("snapshot"), allowMissingColumns=True
        )
        combined = combined.withColumn(
            "bucket", pmod("key", lit(num_buckets))
        ).repartition("bucket")
        row_number = F.row_number().over(
            Window.partitionBy("bucket", "key", "digest").orderBy(isnotnull("body"))
        )
        new_texts = (
            combined.withColumn("place", row_number)
            .filter("place = 1 AND body IS NOT NULL")
            .select("key", "body", "bucket")
        )
        staging_dir = TempDirectory(self._spark, self._folder.path, "draft")
        try:
            new_texts.write.partitionBy("bucket").parquet(f"{staging_dir.path}/texts")
            keys = (
                self._read(staging_dir.path, "texts", _TEXT_SCHEMA)
                .select("bucket", "key")
                .groupBy("bucket")
            )
            keys.applyInArrow(
                lambda bucket: _build_filter(bucket), _FILTER_SCHEMA
            ).write.parquet(f"{staging_dir.path}/filters")
            staging_dir.write_text(
                "layout.json",
                json.dumps({"number": snapshot_number, "buckets": num_buckets}),
            )
            staging_dir.move("", self._folder, f"snapshot-{snapshot_number:08d}")
        finally:
            staging_dir.discard()

    def _read(self, snapshot_path: str, subdir: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            escape_glob(f"{snapshot_path}/{subdir}")
        )


def select_canonical_documents(entries: DataFrame) -> DataFrame:
    """Mark one ingested row per stored text as kept, preferring the most code points, then the smallest id."""
    group_keys = ["snapshot", "text_sha256"]
    sort_key = struct(-col("n_chars"), isnull("doc_id"), "doc_id", "batch", "row")
    groups = entries.groupBy(*group_keys).agg(
        F.min(sort_key).alias("best"), count("*").alias("group_size")
    )
    is_canonical = (col("batch") == col("best.batch")) & (col("row") == col("best.row"))
    # Spark can apply skew join optimization to heavily duplicated texts only if the groups are materialized.
    return entries.join(materialize(groups, "copies"), group_keys).select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        is_canonical.alias("kept"),
        "text_sha256",
    )


def deduplicate(documents: DataFrame, batches: int = 2) -> DataFrame:
    """Flag exact duplicates, returning ``doc_id, keep_id, group_size, kept, text_sha256`` for every input row.

    Texts are duplicates if they are identical after removing ASCII whitespace. Each group keeps the row with the
    most code points, breaking ties by smallest id. The corpus is ingested into a temporary store in ``batches``
    batches; more batches need less scratch space and give the same result.

    Null text is treated as empty, and texts may be of any length. Null ids sort last in ties. Among identical rows,
    exactly one is ``kept``. Other columns are ignored, and empty input produces empty output.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    spark = documents.sparkSession
    texts = select_id_and_text(documents)
    with workspace(spark, "snapshots") as scratch:
        store = SnapshotStore(spark, scratch.path)
        batch_id = pmod(xxhash64("doc_id"), lit(batches))
        return select_canonical_documents(
            reduce(
                DataFrame.union,
                [store.ingest(texts.filter(batch_id == n)) for n in range(batches)],
            )
        )


def _hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Normalize and hash texts. Duplicates already seen in the task get a null body to avoid bucket skew."""
    seen = set()
    for batch in split_batches(batches, "text", 4 * MEGABYTE):
        if len(seen) > _DIGEST_CACHE_SIZE:
            seen.clear()
        digests, bodies = [], []
        for text in batch["text"].cast(pa.binary()).to_pylist():
            body = text.translate(None, WHITESPACE)
            digests.append(hashlib.sha256(body).digest())
            bodies.append(None if digests[-1] in seen else body)
            seen.add(digests[-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_chars": batch["n_chars"],
                "digest": pa.array(digests, pa.binary()),
                "key": pa.array(
                    [
                        int.from_bytes(digest[:8], "big", signed=True)
                        for digest in digests
                    ],
                    pa.int64(),
                ),
                "body": pa.array(bodies, pa.binary()),
            }
        )


def _build_filter(bucket: pa.Table) -> pa.Table:
    return pa.table(
        {
            "bucket": bucket["bucket"][:1],
            "filter": [FuseFilter.build(bucket["key"].to_numpy()).to_bytes()],
        }
    )


def _probe_filter(keys: pa.Table, filter_table: pa.Table) -> pa.Table:
    if not len(filter_table) or not len(keys):
        return keys.slice(0, 0)
    return keys.filter(
        FuseFilter.from_bytes(filter_table["filter"][0].as_py()).may_contain(
            keys["key"].to_numpy()
        )
    )
