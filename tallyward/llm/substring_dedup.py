"""Exact substring deduplication across documents, using a run-length index per shard.

1. Assign each window of ``min_bytes`` an anchor (minimizer), the minimum hash of its shorter substrings. Identical
   windows have identical anchors, so a window whose anchor occurs in no other document can be skipped.
2. Route the remaining windows to shards by anchor. Anchors from the same region of one document map to the same
   shard, so copies of a passage stay intact and are co-located, which makes each shard highly repetitive.
3. Index each shard and use matching statistics to flag byte ranges that also occur in an earlier document.

Hot anchors are salted across several shards to limit skew. Unmatched ranges in those shards are routed again, with
the whole window as the anchor. Each round leaves one document per window and shard, so few rounds are needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from tallyward.llm import arrays
from tallyward.llm.arrays import (
    change_mask,
    flat_bytes,
    mix,
    lengths_to_offsets,
    pack,
    concat_ranges,
    runs,
)
from tallyward.llm.census import (
    Fingerprints,
    SharedFingerprints,
    estimate_block_count,
    assign_blocks,
    deduplicate_block,
    map_blocks_with_counts,
)
from tallyward.llm.corpus import select_id_and_text, workspace
from tallyward.llm.run_length_index import RunLengthIndex
from tallyward.sources.scratch import materialize

_PLACE_BYTES = 2048
_HASH_BATCH_SIZE = 1 << 15
_INDEX_BYTES = 1 << 19
# Suffix sorting and traversal costs grow with the longest passage in an index.
_PASSAGE_BYTES = 511

_ROUTED_SCHEMA = "shard long, spread boolean, doc_id long, start long, text binary"
_MATCH_SCHEMA = "doc_id long, start long, end long, text binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 50, holders_per_shard: int = 256
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges (end-exclusive), and the ``kept`` bytes,
    which may begin or end inside a UTF-8 character. Matching uses the original input, and repeats within a single
    document are retained. ``holders_per_shard`` limits the work per task and does not affect the result.

    Null text is treated as empty, and text length is unlimited. Rows with a null id are dropped, duplicate ids keep
    the lexicographically greatest text, and other columns are ignored. Empty input produces empty output.
    """
    if min_bytes < 1 or holders_per_shard < 4:
        raise ValueError(
            "min_bytes must be at least 1 and holders_per_shard at least 4"
        )
    spark = documents.sparkSession
    texts = (
        select_id_and_text(documents)
        .filter("doc_id IS NOT NULL")
        .withColumn("text", col("text").cast("binary"))
    )
    size_expr = F.sum(octet_length("text"))
    router = _ShardRouter(min_bytes, holders_per_shard, 0)
    pending = texts.withColumn("start", lit(0).cast("long"))
    pending_bytes = texts.agg(size_expr).first()[0] or 0
    n_blocks = estimate_block_count(spark, pending_bytes, router.anchors_per_byte)

    with workspace(spark, "repeats") as scratch:
        spans_by_round = []
        while pending_bytes or not spans_by_round:
            n_round_blocks = estimate_block_count(
                spark, pending_bytes, router.anchors_per_byte
            )
            routed = map_blocks_with_counts(
                pending,
                n_round_blocks,
                router.fingerprint,
                router.route,
                _ROUTED_SCHEMA,
            )
            shards = routed.repartition("shard").sortWithinPartitions("shard")
            matches = shards.mapInArrow(
                partial(_find_duplicate_ranges, min_bytes), _MATCH_SCHEMA
            )
            matches, pending_bytes = scratch.save_measured(matches, size_expr)
            spans_by_round.append(matches.filter("text IS NULL").drop("text"))
            pending = matches.filter("text IS NOT NULL").drop("end")
            router = _ShardRouter(min_bytes, holders_per_shard, len(spans_by_round))
        spans = materialize(reduce(DataFrame.union, spans_by_round), "repeated-spans")

    cogrouped = (
        assign_blocks(texts, n_blocks)
        .groupBy("block")
        .cogroup(assign_blocks(spans, n_blocks).groupBy("block"))
    )
    return cogrouped.applyInArrow(
        lambda block, duplicates: _remove_ranges(block, duplicates), _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _ShardRouter:
    """Assigns windows to shards. Round 0 processes whole documents; later rounds process unresolved ranges."""

    window: int
    holders_per_shard: int
    round: int

    @property
    def anchor_bytes(self) -> int:
        return self.window if self.round else (self.window + 1) // 2

    @property
    def anchors_per_byte(self) -> float:
        return 2 / (self.window - self.anchor_bytes + 2)

    def fingerprint(self, block: pa.Table) -> Fingerprints:
        """Return a block's anchors, each tagged with a hash of its document id and region."""
        doc_ids, shifts, data, offsets = self._read(block)
        anchors, row, start, _ = self._stretches(data, offsets)
        region = (shifts[row] + start) // _PLACE_BYTES
        return Fingerprints(
            anchors,
            doc_ids[row],
            mix(mix(doc_ids)[row] + region.view(np.uint64)).astype(np.uint32),
        )

    def route(self, block: pa.Table, shared: SharedFingerprints) -> pa.Table:
        """Return a block's candidate duplicate passages, formed by merging adjacent windows with the same shard."""
        doc_ids, shifts, data, offsets = self._read(block)
        anchors, row, start, end = self._stretches(data, offsets)
        doc_freqs, tags = shared.look_up(anchors)
        row, start, end, tags, doc_freqs = (
            values[doc_freqs > 1] for values in (row, start, end, tags, doc_freqs)
        )
        n_salts = 1 << np.ceil(
            np.log2(np.maximum(doc_freqs / self.holders_per_shard, 1))
        ).astype(np.uint64)
        salt = mix(mix(doc_ids) + self.round)[row] % n_salts
        shard = mix((n_salts + salt) << 32 | tags).view(np.int64)

        heads = np.flatnonzero(change_mask(row, shard) | (start != np.roll(end, 1)))
        n_windows = np.add.reduceat(end - start, heads)
        max_windows = max(_PASSAGE_BYTES - self.window + 1, 4 * self.window)
        n_chunks = -(-n_windows // max_windows)
        chunk_offsets = max_windows * concat_ranges(0, n_chunks)
        heads = np.repeat(heads, n_chunks)
        lengths = (
            np.minimum(np.repeat(n_windows, n_chunks) - chunk_offsets, max_windows)
            + self.window
            - 1
        )
        row, start = row[heads], start[heads] + chunk_offsets
        columns = [
            shard[heads],
            n_salts[heads] > 1,
            doc_ids[row],
            shifts[row] + start,
            _extract_byte_ranges(data, start, lengths),
        ]
        return pa.table(columns, names=["shard", "spread", "doc_id", "start", "text"])

    def _read(self, block: pa.Table) -> tuple[np.ndarray, ...]:
        """Return document ids, per-row shifts from block to document positions, the text bytes, and row offsets."""
        block = block.sort_by("doc_id") if self.round else deduplicate_block(block)
        data, offsets = flat_bytes(block["text"])
        return (
            block["doc_id"].to_numpy(),
            block["start"].to_numpy() - offsets[:-1],
            data,
            offsets,
        )

    def _stretches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the anchor, row, and range of start positions for each run of windows that share an anchor."""
        anchors = [np.zeros(0, np.uint64)]
        starts = [np.zeros(0, np.int64)]
        for base in range(0, len(data) - self.window + 1, _HASH_BATCH_SIZE):
            hashes = _substring_hashes(
                data[base : base + _HASH_BATCH_SIZE + self.window - 1],
                self.anchor_bytes,
            )
            for step in _doubling_steps(1, self.window - self.anchor_bytes + 1):
                hashes = np.minimum(hashes[:-step], hashes[step:])
            is_run_start = change_mask(hashes)
            is_run_start[
                offsets[slice(*np.searchsorted(offsets, [base, base + len(hashes)]))]
                - base
            ] = True
            run_starts = np.flatnonzero(is_run_start)
            anchors.append(mix(hashes[run_starts]))
            starts.append(run_starts + base)
        start = np.concatenate(starts)
        row = arrays.parent_indices(np.diff(np.searchsorted(start, offsets)))
        end = np.minimum(
            np.append(start, len(data))[1:], offsets[row + 1] - self.window + 1
        )
        is_valid = start < end
        return (
            np.concatenate(anchors)[is_valid],
            row[is_valid],
            start[is_valid],
            end[is_valid],
        )


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from ``width`` to ``target_width`` positions by doubling."""
    while width < target_width:
        yield (step := min(width, target_width - width))
        width += step


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    prefix_bytes = min(length, 8)
    hashes = mix(
        arrays.sliding_uint64(data)[: len(data) - prefix_bytes + 1]
        & ((1 << 8 * prefix_bytes) - 1)
    )
    for step in _doubling_steps(prefix_bytes, length):
        left = hashes[:-step]
        hashes = (left ^ (left >> 32)) * arrays.GOLDEN + hashes[step:]
    return hashes


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    # Slicing a memoryview would avoid this copy, but Arrow never releases the slices or their underlying block.
    raw = data.tobytes()
    return pa.array(
        [
            raw[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ],
        pa.binary(),
    )


def _find_duplicate_ranges(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate ranges with null text, and unresolved ranges from salted shards with their text."""
    for shards in arrays.rebatch_by_key(
        arrays.split_batches(batches, "text", _INDEX_BYTES // 8), "shard", _INDEX_BYTES
    ):
        doc_ids, (data, offsets) = shards["doc_id"].to_numpy(), flat_bytes(
            shards["text"]
        )
        row = arrays.parent_indices(np.diff(offsets) - window + 1)
        is_duplicate = _flag_duplicate_windows(shards["text"].chunk(0), doc_ids, window)
        bounds = runs(row, is_duplicate)
        row = row[bounds[:-1]]
        is_duplicate = is_duplicate[bounds[:-1]]
        buffer_start = bounds[:-1] + row * (window - 1)
        lengths = np.diff(bounds) + window - 1
        doc_start = shards["start"].to_numpy()[row] + buffer_start - offsets[row]
        is_unresolved = ~is_duplicate & shards["spread"].to_numpy()[row]
        for mask, texts in (
            (is_duplicate, pa.nulls(is_duplicate.sum(), pa.binary())),
            (
                is_unresolved,
                _extract_byte_ranges(
                    data, buffer_start[is_unresolved], lengths[is_unresolved]
                ),
            ),
        ):
            columns = [
                doc_ids[row[mask]],
                doc_start[mask],
                (doc_start + lengths)[mask],
                texts,
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "end", "text"])


def _flag_duplicate_windows(
    passages: pa.Array, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the windows that also occur in a passage with a smaller document id."""
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1]
    text_ids = passages.dictionary_encode().indices.to_numpy()
    min_ranks = np.full(len(doc_ids), len(doc_ids))
    np.minimum.at(min_ranks, text_ids, doc_ranks)
    # Identical passages have one result in the earliest document and one in all others, so index one per group.
    group_keys = 2 * text_ids + (doc_ranks > min_ranks[text_ids])
    _, unique_rows, group_ids = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    data, offsets = flat_bytes(passages.take(unique_rows))
    has_match = (
        RunLengthIndex(data, offsets).matching_statistics(
            doc_ranks[unique_rows].astype(np.int32), window
        )
        > 0
    )
    return has_match[
        concat_ranges(offsets[group_ids], np.diff(offsets)[group_ids] - window + 1)
    ]


def _remove_ranges(block: pa.Table, duplicates: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent duplicate ranges and remove them from a block's documents."""
    block = deduplicate_block(block)
    data, offsets = flat_bytes(block["text"])
    duplicates = duplicates.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    row = np.searchsorted(block["doc_id"].to_numpy(), duplicates["doc_id"].to_numpy())
    start = offsets[row] + duplicates["start"].to_numpy()
    end = np.maximum.accumulate(offsets[row] + duplicates["end"].to_numpy())
    is_span_start = change_mask(row) | (start > np.roll(end, 1))
    row = row[is_span_start]
    start = start[is_span_start]
    end = end[np.roll(is_span_start, -1)]

    segment_lengths = np.diff(
        np.column_stack([start, end]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = np.searchsorted(row, np.arange(len(block) + 1))
    spans = pa.StructArray.from_arrays(
        [start - offsets[row], end - offsets[row]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": pack(
                retained_bytes, offsets - lengths_to_offsets(end - start)[span_offsets]
            ),
        }
    )
