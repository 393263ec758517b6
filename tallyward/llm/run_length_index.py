"""A run-length Burrows-Wheeler transform (BWT) index over one shard of passages (Gagie, Navarro and Prezza, 2018).

Duplicate passages lengthen existing BWT runs without adding new ones, so the index size depends only on the distinct
text. The full suffix array is needed during construction, but only samples at the run boundaries are retained.
"""

from __future__ import annotations

import numpy as np

from tallyward.llm.arrays import (
    change_mask,
    lengths_to_offsets,
    runs,
    sort_with_indices,
)


class RunLengthIndex:
    """Run-length BWT index of the passages ``data[offsets[i]:offsets[i + 1]]``. Requires at least one passage."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._lengths = np.diff(offsets)
        n_passages = len(self._lengths)
        # Each passage gets a unique terminator that sorts before all bytes, so matches cannot cross passages.
        self._terminators = offsets[1:] + np.arange(n_passages)
        symbols = np.insert(
            data.astype(np.int32) + n_passages, offsets[1:], np.arange(n_passages)
        )
        suffix_array, prefix_ranks = _build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        # Traversals start at the terminator rows, which must not share a run with the rows that follow.
        self._run_rows = runs(bwt, np.arange(len(symbols)) < n_passages)
        heads = self._run_rows[:-1]
        tails = self._run_rows[1:] - 1

        # LF mapping (one step back in the text) shifts each whole run to its position in symbol order.
        run_order = sort_with_indices(bwt[heads])[1]
        run_ranks = np.empty_like(run_order)
        run_ranks[run_order] = np.arange(len(run_order))
        self._shifts = (
            lengths_to_offsets(np.diff(self._run_rows)[run_order])[run_ranks] - heads
        )

        # After the shift, a run's boundary rows have new neighbours: the boundary samples of the adjacent runs.
        head_samples, tail_samples = (
            (suffix_array[rows[run_order]] - 1) % len(symbols)
            for rows in (heads, tails)
        )
        predecessors = np.roll(tail_samples, 1)
        successors = np.roll(head_samples, -1)
        lcp = _common_prefix_lengths(prefix_ranks, predecessors, head_samples)
        self._samples = np.stack(
            [predecessors[run_ranks], successors[run_ranks]]
        ).astype(np.int32)
        self._sample_matches = np.stack(
            [lcp[run_ranks], np.roll(lcp, -1)[run_ranks]]
        ).astype(np.int32)

    @property
    def run_count(self) -> int:
        """The number of BWT runs. The index size is proportional to this count."""
        return len(self._shifts)

    def matching_statistics(self, doc_ranks: np.ndarray, min_length: int) -> np.ndarray:
        """Return each position's longest match length against lower-ranked passages, or 0 if below ``min_length``."""
        rank_at = np.repeat(doc_ranks, self._lengths + 1)
        neighbours, lcps = self._stream()
        for neighbour, lcp in zip(neighbours, lcps):
            # The best match is the nearest lower-ranked suffix on either side; pointer jumping skips the others.
            pending = np.flatnonzero(lcp >= min_length)
            while len(
                pending := pending[rank_at[neighbour[pending]] >= rank_at[pending]]
            ):
                next_hop = neighbour[pending]
                lcp[pending] = new_lcp = np.minimum(lcp[pending], lcp[next_hop])
                neighbour[pending] = neighbour[next_hop]
                pending = pending[new_lcp >= min_length]
        match_lengths = np.delete(lcps.max(axis=0), self._terminators)
        return np.where(match_lengths >= min_length, match_lengths, 0)

    def _stream(self) -> tuple[np.ndarray, np.ndarray]:
        """Traverse all passages backwards through the BWT in lockstep.

        Returns each position's suffix array predecessor and successor, and their longest common prefix (LCP) lengths.
        Within a run, both LCPs grow by one byte per step; at a run boundary, that side resets to the stored sample.
        """
        neighbours, lcps = np.zeros((2, 2, self._terminators[-1] + 1), np.int32)
        row = np.argsort(-self._lengths)
        position = self._terminators[row]
        neighbour = self._terminators.take([row - 1, row + 1], mode="wrap").astype(
            np.int32
        )
        lcp = np.zeros_like(neighbour)
        # Every row is visited, so a temporary lookup table is cheaper than searching at each step.
        row_to_run = np.repeat(
            np.arange(self.run_count, dtype=np.int32), np.diff(self._run_rows)
        )
        for n_active in len(row) - np.cumsum(np.bincount(self._lengths))[:-1]:
            row = row[:n_active]
            position = position[:n_active] - 1
            neighbour = neighbour[:, :n_active] - 1
            lcp = lcp[:, :n_active] + 1
            run = row_to_run[row]
            for side, at_boundary in enumerate(
                (row == self._run_rows[run], row + 1 == self._run_rows[run + 1])
            ):
                reset_indices = np.flatnonzero(at_boundary)
                neighbour[side][reset_indices] = self._samples[side][run[reset_indices]]
                lcp[side][reset_indices] = self._sample_matches[side][
                    run[reset_indices]
                ]
                neighbours[side][position], lcps[side][position] = (
                    neighbour[side],
                    lcp[side],
                )
            row = row + self._shifts[run]
        return neighbours, lcps


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling. Also return the ranks of all prefixes of length 1, 2, 4, etc."""
    prefix_ranks = [symbols]
    rank_bits = (len(symbols) + 256).bit_length()
    while True:
        prefix_length = 1 << (len(prefix_ranks) - 1)
        rank_pairs = prefix_ranks[-1].astype(np.int64) << rank_bits
        rank_pairs[:-prefix_length] |= prefix_ranks[-1][prefix_length:]
        rank_pairs, suffix_array = sort_with_indices(rank_pairs)
        is_new_rank = change_mask(rank_pairs)
        if is_new_rank.all():
            return suffix_array, prefix_ranks
        prefix_ranks.append(np.empty_like(symbols))
        prefix_ranks[-1][suffix_array] = np.cumsum(is_new_rank, dtype=np.int32)


def _common_prefix_lengths(
    prefix_ranks: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length for each pair of suffixes. Paired positions must differ."""
    lcp = np.zeros(len(left), np.int64)
    for level, ranks in reversed(list(enumerate(prefix_ranks))):
        lcp += (ranks[left + lcp] == ranks[right + lcp]) * (1 << level)
    return lcp
