"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallyward.llm.arrays import (
    GOLDEN,
    sliding_uint64,
    flat_bytes,
    mix,
    lengths_to_offsets,
    pack,
    concat_ranges,
)

# Word separator bytes, and a Java regex that matches the words between them.
WHITESPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A text column tokenized into words, with ASCII letters lowercased. Null texts produce no words."""

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE
    ):
        data, text_offsets = flat_bytes(texts)
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
        is_word_byte = data != _SPACE
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        self._loads = sliding_uint64(data)
        self._starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.lengths = (
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - self._starts
        )
        self.offsets = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def stems(self, length: int) -> np.ndarray:
        """Return the first ``length`` bytes (at most eight) of each word, packed into an integer."""
        return self._heads & _LOW_BYTE_MASKS[length]

    @cached_property
    def _heads(self) -> np.ndarray:
        return self._loads[self._starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each full word."""
        hashes = mix(self._heads) + self.lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        tail_block_counts = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_block_counts)
        byte_offsets = 8 * concat_ranges(1, tail_block_counts)
        tails = (
            self._loads[self._starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - byte_offsets, 8)]
        )
        np.add.at(hashes, word_idx, mix(mix(tails) + byte_offsets.view(np.uint64)))
        return mix(hashes)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``width``-word shingle hashes and per-text offsets. A text with fewer words, if any, is one shingle."""
        padded_starts = self.offsets[:-1] + (width - 1) * np.arange(len(self.counts))
        padded_hashes = np.zeros(
            len(self.hashes) + (width - 1) * (len(self.counts) + 1), np.uint64
        )
        padded_hashes[concat_ranges(padded_starts, self.counts)] = self.hashes
        rolling_hashes = padded_hashes[: len(padded_hashes) - width + 1].copy()
        for step in range(1, width):
            rolling_hashes *= GOLDEN
            rolling_hashes += padded_hashes[step : step + len(rolling_hashes)]
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return mix(
            rolling_hashes[concat_ranges(padded_starts, shingle_counts)]
        ), lengths_to_offsets(shingle_counts)


def distinct_fragments(
    text_batches: Iterable[pa.Array],
    find_boundaries: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts, one batch at a time, before each byte where ``find_boundaries(data, offsets)`` is true.

    Returns the distinct fragments, a flat array of fragment indices for all texts, and per-text offsets into it.
    """
    fragments, counts = [], []
    for data, offsets in map(flat_bytes, text_batches):
        is_boundary = np.append(find_boundaries(data, offsets), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments.append(pack(data, boundaries))
        counts.append(np.diff(np.searchsorted(boundaries, offsets)))
    encoded = pa.concat_arrays(fragments).dictionary_encode()
    return (
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy(),
        lengths_to_offsets(np.concatenate(counts)),
    )
