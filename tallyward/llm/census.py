"""Distributed document-frequency counting to find fingerprints that occur in more than one document.

A corpus has hundreds of fingerprints per document and nearly all are unique, so one Spark row per fingerprint would
be many times the size of the corpus. Instead, documents are hash-partitioned into blocks of bounded size. Each block
packs its distinct fingerprints into one message per hash bucket, and each bucket returns counts only for shared
fingerprints. Even a hot fingerprint reaches its bucket only once per sender.

With thousands of buckets, each message would hold only a few fingerprints. Messages are then routed through relays,
each of which partially aggregates the counts from many blocks for a range of buckets and routes the responses back.

Fingerprints are compared on their bucket bits plus 32 more. Collisions can therefore cause false positives, at a
rate below 0.1%, but there are no false negatives. The results are candidates that callers must verify.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallyward.llm.arrays import change_mask, pack, runs, sort_with_indices, unpack

_KEYS_PER_BLOCK = 600_000
_BYTES_PER_BLOCK = 3_500_000
_BLOCKS_PER_BUCKET = 2
# Caps the fan-out of each block or relay at 2**_BITS_PER_HOP destinations.
_BITS_PER_HOP = 12
_PARCEL = "bucket long, sender long, keys binary, holders binary, tags binary"


class Fingerprints(NamedTuple):
    """A block's 64-bit fingerprints, each with its document and a 32-bit tag, stored contiguously per document."""

    keys: np.ndarray
    documents: np.ndarray
    tags: np.ndarray


class _FingerprintCounts(NamedTuple):
    """Truncated fingerprints, each with its document count (``holders``) and minimum tag."""

    keys: np.ndarray
    holders: np.ndarray
    tags: np.ndarray

    def pick(self, indexer: np.ndarray) -> _FingerprintCounts:
        return _FingerprintCounts(*(column[indexer] for column in self))

    def merge_adjacent(self) -> _FingerprintCounts:
        starts = runs(self.keys)[:-1]
        doc_counts = np.minimum(
            np.add.reduceat(self.holders, starts, dtype=np.int64),
            np.iinfo(np.uint32).max,
        )
        return _FingerprintCounts(
            self.keys[starts],
            doc_counts.astype(np.uint32),
            np.minimum.reduceat(self.tags, starts),
        )

    def added_up(self) -> _FingerprintCounts:
        return self.pick(
            sort_with_indices(self.keys - self.keys.min())[1]
        ).merge_adjacent()


class SharedFingerprints:
    """Lookup table for a block's fingerprints that occur in multiple documents."""

    def __init__(self, counts: _FingerprintCounts, unused_bits: int = 0):
        keys, doc_counts, tags = counts.pick(counts.holders > 1)
        self._keys = pa.array(keys)
        self._unused_bits = unused_bits
        self._holders = np.append(doc_counts, np.uint32(1))
        self._tags = np.append(tags, np.uint32(0))

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each fingerprint's document count and minimum tag, or 1 and 0 if it is not shared."""
        indices = (
            pc.index_in(pa.array(keys >> self._unused_bits), self._keys)
            .fill_null(-1)
            .to_numpy()
        )
        return self._holders[indices], self._tags[indices]


def estimate_block_count(spark: SparkSession, size: int, keys_per_byte: float) -> int:
    """Choose a block count for ``size`` bytes that bounds bytes and fingerprints per block and uses all cores."""
    block_bytes = min(_BYTES_PER_BLOCK, _KEYS_PER_BLOCK / keys_per_byte)
    return max(math.ceil(size / block_bytes), 4 * spark.sparkContext.defaultParallelism)


def assign_blocks(rows: DataFrame, num_blocks: int) -> DataFrame:
    """Add a ``block`` column by hashing ``doc_id`` into ``num_blocks`` blocks."""
    return rows.withColumn("block", pmod(xxhash64("doc_id"), lit(num_blocks)))


def deduplicate_block(block: pa.Table) -> pa.Table:
    """Sort and deduplicate a block by ``doc_id``, keeping the lexicographically greatest text for each id."""
    order = pc.sort_indices(
        block, [("doc_id", "ascending"), ("text", "descending")]
    ).to_numpy()
    return block.take(order[change_mask(block["doc_id"].to_numpy()[order])])


def map_blocks_with_counts(
    rows: DataFrame,
    num_blocks: int,
    fingerprint_func: Callable[[pa.Table], Fingerprints],
    map_func: Callable[[pa.Table, SharedFingerprints], pa.Table],
    schema: str,
) -> DataFrame:
    """Count documents per fingerprint across all blocks, then apply ``map_func`` to each block and its counts."""
    bucket_bits = (math.ceil(num_blocks / _BLOCKS_PER_BUCKET) - 1).bit_length()
    stage = _ShuffleStage(bucket_bits).following()
    unused_bits = 32 - bucket_bits

    def build_requests(block: pa.Table) -> pa.Table:
        fingerprints = fingerprint_func(block)
        keys, order = sort_with_indices(fingerprints.keys >> unused_bits)
        counts = _FingerprintCounts(
            keys,
            change_mask(keys, fingerprints.documents[order]),
            fingerprints.tags[order],
        )
        return stage.send(block["block"][0], counts.merge_adjacent())

    by_block = assign_blocks(rows, num_blocks).groupBy("block")
    responses_df = _build_count_responses(
        by_block.applyInArrow(build_requests, _PARCEL), stage
    )
    return by_block.cogroup(responses_df.groupBy("sender")).applyInArrow(
        lambda block, responses: map_func(
            block, SharedFingerprints(stage.open(responses), unused_bits)
        ),
        schema,
    )


def _build_count_responses(requests_df: DataFrame, stage: _ShuffleStage) -> DataFrame:
    """Build a response to each request's sender with the corpus-wide counts of its shared keys."""
    if not stage.bits_to_go:
        return requests_df.groupBy("bucket").applyInArrow(
            lambda requests: stage.reply(requests, stage.open(requests).added_up()),
            _PARCEL,
        )
    next_stage = stage.following()
    relays_per_range = lit(1 << stage.bits_to_go)
    relay_id = col("bucket") * relays_per_range + pmod(
        xxhash64("sender"), relays_per_range
    )
    by_relay = requests_df.withColumn("relay", relay_id).groupBy("relay")
    forwarded_df = by_relay.applyInArrow(
        lambda requests: next_stage.send(
            requests["relay"][0], stage.open(requests).added_up()
        ),
        _PARCEL,
    )
    return by_relay.cogroup(
        _build_count_responses(forwarded_df, next_stage).groupBy("sender")
    ).applyInArrow(
        lambda requests, responses: stage.reply(requests, next_stage.open(responses)),
        _PARCEL,
    )


@dataclass(frozen=True)
class _ShuffleStage:
    """A shuffle stage that leaves ``bits_to_go`` bucket bits unresolved. The final stage packs 32 bits per key."""

    bits_to_go: int

    def following(self) -> _ShuffleStage:
        return _ShuffleStage(max(self.bits_to_go - _BITS_PER_HOP, 0))

    def send(self, sender: pa.Scalar, counts: _FingerprintCounts) -> pa.Table:
        """Build request messages from ``counts``, which must be sorted by key."""
        return self._parcels(counts, np.broadcast_to(sender.as_py(), len(counts.keys)))

    def reply(self, requests: pa.Table, totals: _FingerprintCounts) -> pa.Table:
        """Build response messages with the total counts of each sender's shared keys."""
        keys = self.open(requests).keys
        counts = _FingerprintCounts(keys, *SharedFingerprints(totals).look_up(keys))
        is_shared = counts.holders > 1
        return self._parcels(
            counts.pick(is_shared), self._per_key(requests, "sender")[is_shared]
        )

    def open(self, messages: pa.Table) -> _FingerprintCounts:
        """Deserialize ``messages`` and concatenate their fingerprint counts."""
        keys = self._per_key(messages, "bucket").view(np.uint64) << (
            32 + self.bits_to_go
        )
        keys |= unpack(messages["keys"], self._key_type)[0]
        return _FingerprintCounts(
            keys,
            *(unpack(messages[name], np.uint32)[0] for name in ("holders", "tags")),
        )

    @property
    def _key_type(self) -> type:
        return np.uint64 if self.bits_to_go else np.uint32

    def _parcels(self, counts: _FingerprintCounts, senders: np.ndarray) -> pa.Table:
        buckets = (counts.keys >> (32 + self.bits_to_go)).view(np.int64)
        offsets = runs(buckets, senders)
        payloads = (
            pack(column, offsets)
            for column in (
                counts.keys.astype(self._key_type),
                counts.holders,
                counts.tags,
            )
        )
        columns = [buckets[offsets[:-1]], senders[offsets[:-1]], *payloads]
        return pa.table(
            columns, names=["bucket", "sender", *_FingerprintCounts._fields]
        )

    @staticmethod
    def _per_key(messages: pa.Table, column: str) -> np.ndarray:
        return np.repeat(
            messages[column].to_numpy(),
            pc.binary_length(messages["tags"]).to_numpy() // 4,
        )
