"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count coarse PartEnum signatures and prune documents that share too few of them to have a match.
2. Deduplicate the remaining documents by shingle set, using the smallest id as the representative.
3. Count finer signatures and assign each representative to the buckets of its rarest ones, using just enough to
   guarantee that similar sets share a bucket. Boilerplate signatures are frequent, so they are not selected.
4. Verify the candidates in each bucket in tiles of bounded size by counting their shared shingles.

Shingles are compared by 64-bit hashes. No other step is probabilistic, and candidates are never capped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallyward.llm.arrays import (
    change_mask,
    mix,
    lengths_to_offsets,
    parent_indices,
    pack,
    concat_ranges,
    runs,
    unpack,
    rebatch_by_key,
)
from tallyward.llm.census import (
    Fingerprints,
    SharedFingerprints,
    estimate_block_count,
    deduplicate_block,
    map_blocks_with_counts,
)
from tallyward.llm.corpus import select_id_and_text, workspace
from tallyward.llm.partenum import Signatures, max_partner_sizes
from tallyward.llm.words import Words
from tallyward.operators.graph.components import connected_components, relabel
from tallyward.sources.scratch import ScratchSpace, materialize

# PartEnum partitions per allowed difference. Higher values cost more signatures but are less sensitive to boilerplate.
_COARSE, _FINE = 0.6, 1.5
# Approximate fingerprints per byte, used to estimate the number of blocks.
_KEYS_PER_TEXT_BYTE = 0.17
_KEYS_PER_SET_BYTE = 0.375
# Approximate maximum number of sets per chunk, regardless of how small they are.
_SETS_PER_CHUNK = 400

_SCREENED_SCHEMA = "doc_id long, n_shingles long, shingles binary"
_BUCKETED_SCHEMA = "doc_id long, n_shingles long, largest_partner long, buckets array<long>, shingles binary"


class SimilarityGraph(NamedTuple):
    """``members`` is ``(doc_id, n_shingles, set_id)``; ``pairs`` is ``(left_id, right_id, similarity)`` of sets."""

    members: DataFrame
    pairs: DataFrame


def similar_groups(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    chunk_shingles: int = 200_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words is one
    shingle. Large groups of near-duplicates are merged chunk by chunk, then only sets in different groups are
    compared, which avoids enumerating all pairs. ``chunk_shingles`` limits tile size and does not affect the result.

    Null or blank text has no shingles and matches nothing; texts may be of any length. Rows with a null id are
    dropped, rows with the same id are deduplicated by keeping the greatest text, and other columns are ignored.
    Empty input produces empty output.
    """
    with workspace(documents.sparkSession, "jaccard") as scratch:
        join = _JaccardJoin(
            documents, threshold, shingle_words, chunk_shingles, scratch
        )
        groups = join.sets.select("doc_id", col("doc_id").alias("group"))
        groups = join.merged(groups, join.home_tiles())
        groups = join.merged(groups, join.crossing_tiles(groups))
        min_ids = scratch.save(
            groups.groupBy("group").agg(F.min("doc_id").alias("parent"))
        )
        components = groups.join(min_ids, "group").select(
            col("doc_id").alias("node"), "parent"
        )
        members = join.members(
            scratch.save(relabel(join.representatives, components, "set_id"))
        )
        return materialize(
            members.withColumnRenamed("set_id", "component_id"), "similar-groups"
        )


def find_similar_pairs(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    chunk_shingles: int = 200_000,
) -> SimilarityGraph:
    """Find all similar pairs of distinct shingle sets, identifying each set by its smallest document id.

    Input is handled as in ``similar_groups``. Prefer that for deduplication: n near-duplicates can have n^2/2 pairs.
    """
    with workspace(documents.sparkSession, "jaccard") as scratch:
        join = _JaccardJoin(
            documents, threshold, shingle_words, chunk_shingles, scratch
        )
        tiles = join.crossing_tiles(
            join.sets.select("doc_id", col("doc_id").alias("group"))
        )
        pairs = tiles.mapInArrow(
            partial(_list_pairs, join.threshold),
            "left_id long, right_id long, similarity double",
        )
        return SimilarityGraph(
            materialize(join.members(join.representatives), "members"),
            materialize(pairs.distinct(), "pairs"),
        )


class _JaccardJoin:
    """Intermediate tables for one join. ``sets`` holds the representatives that may have a match, with their buckets."""

    def __init__(
        self,
        documents: DataFrame,
        threshold: float,
        shingle_words: int,
        chunk_shingles: int,
        scratch: ScratchSpace,
    ):
        if not 0.01 <= threshold <= 1 or shingle_words < 1 or chunk_shingles < 1:
            raise ValueError(
                "threshold must be from 0.01 to 1, and shingle_words and chunk_shingles at least 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        self._scratch = scratch
        spark = documents.sparkSession
        builder = _SignatureBuilder(self.threshold, shingle_words)
        texts = select_id_and_text(documents).filter("doc_id IS NOT NULL")

        num_blocks = estimate_block_count(
            spark,
            texts.agg(F.sum(octet_length("text"))).first()[0] or 0,
            _KEYS_PER_TEXT_BYTE,
        )
        screened = map_blocks_with_counts(
            texts,
            num_blocks,
            builder.coarse_fingerprints,
            builder.screen,
            _SCREENED_SCHEMA,
        )
        self._screened = scratch.save(
            screened.withColumn("digest", unhex(sha2("shingles", 256)))
        )
        candidates = self._screened.filter("digest IS NOT NULL")
        distinct_sets = candidates.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("set_id")
        )
        distinct_sets, total_shingles = scratch.save_measured(
            distinct_sets, F.sum("n_shingles")
        )
        self.representatives = distinct_sets.drop("n_shingles")

        representative_sets = candidates.join(
            distinct_sets.select(col("set_id").alias("doc_id")), "doc_id", "left_semi"
        )
        representative_sets = representative_sets.select("doc_id", "shingles")
        num_blocks = estimate_block_count(
            spark, 8 * (total_shingles or 0), _KEYS_PER_SET_BYTE
        )
        bucketed = map_blocks_with_counts(
            representative_sets,
            num_blocks,
            builder.fine_fingerprints,
            builder.place,
            _BUCKETED_SCHEMA,
        )
        load = greatest(
            octet_length("shingles") / 8 / chunk_shingles, lit(1 / _SETS_PER_CHUNK)
        )
        self.sets = scratch.save(bucketed.withColumn("load", least(load, lit(0.5))))

    def members(self, set_ids: DataFrame) -> DataFrame:
        """Map each document to the ``set_id`` of its digest, or to its own id if it was pruned."""
        documents = self._screened.select("doc_id", "n_shingles", "digest")
        singletons = documents.filter("digest IS NULL").withColumn(
            "set_id", col("doc_id")
        )
        return singletons.unionByName(documents.join(set_ids, "digest")).drop("digest")

    def home_tiles(self) -> DataFrame:
        """Build tiles using only each set's lowest bucket id, which near-duplicates usually share.

        If a bucket spans multiple chunks, each set is assigned to up to two of them so that the chunks overlap.
        """
        sets = self.sets.withColumns(
            {"home": array_min("buckets"), "group": col("doc_id")}
        )
        oversized_buckets = (
            sets.groupBy("home")
            .agg(ceil(F.sum("load")).alias("chunks"))
            .filter("chunks > 1")
        )
        num_chunks = coalesce("chunks", lit(1))
        tile_ids = array_distinct(
            array(*(xxhash64("home", _chunk_id(num_chunks, seed)) for seed in range(2)))
        )
        return _partition_by_tile(
            sets.join(self._scratch.save(oversized_buckets), "home", "left"), tile_ids
        )

    def crossing_tiles(self, groups: DataFrame) -> DataFrame:
        """Build tiles covering all pairs of sets that share a bucket, have compatible sizes and are in different groups.

        Buckets with the same largest (main) group are processed together. Chunks of the other sets are paired with
        the main group's chunks and with each other, but the main group's chunks are never paired with each other.
        """
        save = self._scratch.save
        members = (
            self.sets.drop("shingles")
            .join(groups, "doc_id")
            .withColumn("bucket", explode("buckets"))
        )
        group_stats = members.groupBy("bucket", "group").agg(
            F.sum("load").alias("load"), F.min("n_shingles").alias("least")
        )
        bucket_stats = group_stats.groupBy("bucket").agg(
            F.max(struct(F.round("load", 6), "group"))["group"].alias("main"),
            F.min("least").alias("least"),
            count("*").alias("groups"),
        )
        candidates = members.join(
            save(bucket_stats.filter("groups > 1")), "bucket"
        ).filter("largest_partner >= least")
        candidates = save(
            candidates.select("main", "doc_id", "group", "load").distinct()
        )

        is_other = col("group") != col("main")
        chunk_counts = candidates.groupBy("main").agg(
            ceil(F.sum(when(is_other, col("load")).otherwise(0))).alias("others"),
            ceil(F.sum(when(is_other, 0).otherwise(col("load")))).alias("mains"),
        )
        num_other_chunks = col("others")
        num_chunks = col("others") + col("mains")
        own_chunk = when(is_other, _chunk_id(num_other_chunks)).otherwise(
            num_other_chunks + _chunk_id(col("mains"))
        )
        paired_chunks = sequence(
            lit(0).cast("long"),
            when(is_other, num_chunks).otherwise(num_other_chunks) - 1,
        )
        paired_chunks = F.filter(
            paired_chunks, lambda chunk: (chunk != own_chunk) | (num_chunks == 1)
        )
        tile_ids = transform(
            paired_chunks,
            lambda chunk: xxhash64(
                "main", least(own_chunk, chunk), greatest(own_chunk, chunk)
            ),
        )
        with_chunk_counts = candidates.join(
            save(chunk_counts.filter("others > 0")), "main"
        )
        return _partition_by_tile(
            with_chunk_counts.join(
                self.sets.select("doc_id", "n_shingles", "shingles"), "doc_id"
            ),
            tile_ids,
        )

    def merged(self, groups: DataFrame, tiles: DataFrame) -> DataFrame:
        """Merge the ``groups`` that are connected by a similar pair in any tile."""
        edges = tiles.mapInArrow(
            partial(_link_groups, self.threshold), "a long, b long"
        )
        components = connected_components(edges, self._scratch).toDF("node", "parent")
        return self._scratch.save(relabel(groups, components, "group"))


def _chunk_id(num_chunks: Column, seed: int = 0) -> Column:
    return pmod(xxhash64(lit(seed), "doc_id"), num_chunks)


def _partition_by_tile(sets: DataFrame, tile_ids: Column) -> DataFrame:
    exploded = sets.select(
        explode(tile_ids).alias("tile"), "group", "n_shingles", "shingles"
    )
    return exploded.repartition("tile").sortWithinPartitions("tile")


@dataclass(frozen=True)
class _SignatureBuilder:
    """Per-block transformations that run before and after each of the two signature counting passes."""

    threshold: Fraction
    shingle_words: int

    def coarse_fingerprints(self, block: pa.Table) -> Fingerprints:
        signatures = Signatures(
            *self._shingle_sets(deduplicate_block(block)), self.threshold, _COARSE
        )
        zero_tags = np.zeros(len(signatures.keys), np.uint32)
        return Fingerprints(
            signatures.keys, signatures.sets[signatures.entries], zero_tags
        )

    def screen(self, block: pa.Table, shared: SharedFingerprints) -> pa.Table:
        """Return each document's shingle count and shingle set. The set is null if the document cannot have a match."""
        block = deduplicate_block(block)
        shingles, offsets = self._shingle_sets(block)
        sizes = np.diff(offsets)
        signatures = Signatures(shingles, offsets, self.threshold, _COARSE)
        unshared = signatures.entries[shared.look_up(signatures.keys)[0] == 1]
        prefix_lengths = signatures.needed(
            max_partner_sizes(sizes, sizes, self.threshold)
        )
        is_pruned = np.ones(len(block), bool)
        is_pruned[
            signatures.sets[
                np.bincount(unshared, minlength=len(prefix_lengths)) < prefix_lengths
            ]
        ] = False
        candidate_sets = pack(shingles, offsets).take(
            pa.array(np.arange(len(block)), mask=is_pruned)
        )
        return pa.table(
            {"doc_id": block["doc_id"], "n_shingles": sizes, "shingles": candidate_sets}
        )

    def fine_fingerprints(self, block: pa.Table) -> Fingerprints:
        """Return fine signatures and shingles, tagged by document. A bucket's id is the tag of one of its members."""
        shingles, offsets = unpack(block["shingles"], np.uint64)
        signatures = Signatures(shingles, offsets, self.threshold, _FINE)
        rows = np.concatenate(
            [signatures.sets[signatures.entries], parent_indices(np.diff(offsets))]
        )
        tags = mix(block["doc_id"].to_numpy()).astype(np.uint32)
        return Fingerprints(
            np.concatenate([signatures.keys, shingles]), rows, tags[rows]
        )

    def place(self, block: pa.Table, shared: SharedFingerprints) -> pa.Table:
        """Assign buckets to the sets that may have a match, dropping shingles that occur in no other set."""
        shingles, offsets = unpack(block["shingles"], np.uint64)
        is_shared = shared.look_up(shingles)[0] > 1
        shared_offsets = lengths_to_offsets(is_shared)[offsets]
        max_match_sizes = max_partner_sizes(
            np.diff(offsets), np.diff(shared_offsets), self.threshold
        )
        signatures = Signatures(shingles, offsets, self.threshold, _FINE)
        rows, buckets = _select_rarest_buckets(
            signatures, signatures.needed(max_match_sizes), shared
        )
        columns = {
            "doc_id": block["doc_id"],
            "n_shingles": np.diff(offsets),
            "largest_partner": max_match_sizes,
            "buckets": pa.ListArray.from_arrays(
                np.searchsorted(rows, np.arange(len(block) + 1)), buckets
            ),
            "shingles": pack(shingles[is_shared], shared_offsets),
        }
        return pa.table(columns).take(np.unique(rows))

    def _shingle_sets(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles, offsets = Words(block["text"]).shingles(self.shingle_words)
        for begin, end in pairwise(offsets.tolist()):
            shingles[begin:end].sort()
        is_first = change_mask(shingles)
        is_first[offsets[offsets < len(shingles)]] = True
        return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def _select_rarest_buckets(
    signatures: Signatures, prefix_lengths: np.ndarray, shared: SharedFingerprints
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct ``(set, bucket)`` pairs for each entry's ``prefix_lengths`` rarest signatures, sorted by set.

    This is prefix filtering: signatures are ordered globally, so the first one that two similar sets share is in
    both prefixes. A signature that occurs in only one set needs no bucket. Signatures of empty subsets rank last
    and use one bucket per band.
    """
    frequencies, tags = shared.look_up(signatures.keys)
    prefix_lengths = prefix_lengths - np.bincount(
        signatures.entries[frequencies == 1], minlength=len(prefix_lengths)
    )
    eligible = np.flatnonzero(
        (frequencies > 1) & (prefix_lengths > 0)[signatures.entries]
    )
    sort_keys = frequencies[eligible].astype(np.uint64) << 32 | tags[eligible]
    counts = np.bincount(signatures.entries[eligible], minlength=len(prefix_lengths))
    offsets = lengths_to_offsets(counts)
    for entry in np.flatnonzero(counts > np.maximum(prefix_lengths, 0)).tolist():
        sort_keys[offsets[entry] : offsets[entry + 1]].partition(prefix_lengths[entry])
    selected_counts = np.clip(prefix_lengths, 0, counts)
    rarest_buckets = (
        sort_keys[concat_ranges(offsets[:-1], selected_counts)] & 0xFFFFFFFF
    ).view(np.int64)
    empty_subset_pairs = (signatures.sets << 33 | 1 << 32 | signatures.bands)[
        counts < prefix_lengths
    ]
    pairs = np.unique(
        np.concatenate(
            [
                np.repeat(signatures.sets, selected_counts) << 33 | rarest_buckets,
                empty_subset_pairs,
            ]
        )
    )
    return pairs >> 33, pairs & (2**33 - 1)


def _compute_tile_similarities(
    threshold: Fraction, table: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's group ids and Jaccard similarity matrix, with values below the threshold set to 0."""
    all_shingles, offsets = unpack(table["shingles"], np.uint64)
    all_groups = table["group"].to_numpy()
    all_sizes = table["n_shingles"].to_numpy()
    for begin, end in pairwise(runs(table["tile"].to_numpy()).tolist()):
        if end - begin > 1:
            intersection = _count_shared_shingles(
                all_shingles[offsets[begin] : offsets[end]],
                np.diff(offsets[begin : end + 1]),
            )
            union = (
                np.add.outer(all_sizes[begin:end], all_sizes[begin:end]) - intersection
            )
            meets_threshold = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            yield all_groups[begin:end], meets_threshold * intersection / union


def _count_shared_shingles(shingles: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix times its transpose, one column block at a time."""
    order = np.argsort(shingles)
    is_run_start = change_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = parent_indices(lengths)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    counts = np.zeros((len(lengths), len(lengths)), np.int64)
    block_width = max(2**21 // len(lengths), 1)
    for begin, end in pairwise(runs(columns // block_width).tolist()):
        incidence = np.zeros(
            (len(lengths), columns[end - 1] % block_width + 1), np.float32
        )
        incidence[rows[begin:end], columns[begin:end] % block_width] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def _link_groups(
    threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit at most one edge per set and tile, from its group to that of the first set in its connected component."""
    for table in rebatch_by_key(batches, "tile"):
        edges = [np.zeros((2, 0), np.int64)]
        for groups, similarity in _compute_tile_similarities(threshold, table):
            adjacency = similarity > 0
            labels = np.arange(len(groups))
            while (
                (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
                < labels
            ).any():
                min_labels = np.minimum(min_labels, labels)
                labels = min_labels[min_labels]
            edges.append(
                np.stack([groups, groups[labels]])[:, groups != groups[labels]]
            )
        yield pa.record_batch(list(np.concatenate(edges, axis=1)), names=["a", "b"])


def _list_pairs(
    threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "tile"):
        for ids, similarity in _compute_tile_similarities(threshold, table):
            left, right = np.nonzero((similarity > 0) & np.less.outer(ids, ids))
            yield pa.record_batch(
                {
                    "left_id": ids[left],
                    "right_id": ids[right],
                    "similarity": similarity[left, right],
                }
            )
