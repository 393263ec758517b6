"""Feature extraction for the two views used to co-train the quality classifier.

The content view describes the text, excluding its size and source. The page view describes the source and
layout, excluding the words themselves. Features have fixed scales, mostly from 0 to 1, so they need no corpus
statistics and rare features are not inflated by standardisation.
"""

from __future__ import annotations

import string
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyward.llm.arrays import (
    change_mask,
    flat_bytes,
    lengths_to_offsets,
    parent_indices,
)
from tallyward.llm.words import Words

_WORD_BUCKETS, _LONGEST_WORD = 32, 16
_SOURCE_BUCKETS, _LANGUAGE_BUCKETS = 32, 8
_SIZE_KNOTS = np.arange(3.0, 13.0, 1.5)
_LINE_KNOTS = np.arange(2.0, 10.0, 1.0)
_DENSITY_KNOTS = np.arange(1.0, 3.2, 0.2)

_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
    bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    *(character.encode() for character in string.punctuation),
)

CONTENT_WIDTH = len(_BYTE_CLASSES) + _LONGEST_WORD + _WORD_BUCKETS + 4
PAGE_WIDTH = (
    _SOURCE_BUCKETS
    + _LANGUAGE_BUCKETS
    + len(_SIZE_KNOTS)
    + len(_LINE_KNOTS)
    + len(_DENSITY_KNOTS)
)


def extract_content_features(texts: pa.Array, words: Words) -> np.ndarray:
    """Compute relative frequencies of character classes, word lengths and hashed words, plus four repetition metrics."""
    data, offsets = flat_bytes(texts)
    byte_counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets.tolist())
        ]
    )
    class_counts = np.column_stack(
        [byte_counts[:, list(byte_class)].sum(axis=1) for byte_class in _BYTE_CLASSES]
    )
    doc_indices = parent_indices(words.counts)
    inv_word_counts = 1 / np.maximum(words.counts, 1)[:, None]

    def compute_frequencies(buckets: np.ndarray, n_buckets: int) -> np.ndarray:
        return (
            np.bincount(
                doc_indices * n_buckets + buckets, minlength=len(texts) * n_buckets
            ).reshape(-1, n_buckets)
            * inv_word_counts
        )

    adjacent_repeat_ratio = compute_frequencies(
        ~change_mask(words.hashes, doc_indices), 2
    )[:, 1]
    columns = [
        np.sqrt(class_counts / np.maximum(np.diff(offsets), 1)[:, None]),
        compute_frequencies(
            np.minimum(words.lengths, _LONGEST_WORD) - 1, _LONGEST_WORD
        ),
        compute_frequencies(
            (words.hashes % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS
        ),
        adjacent_repeat_ratio,
        adjacent_repeat_ratio**2,
        _duplicate_ratio(words.hashes.copy(), words.offsets),
        _duplicate_ratio(*words.shingles(3)),
    ]
    return np.column_stack(columns).astype(np.float32)


def extract_page_features(pages: pa.RecordBatch, words: Words) -> np.ndarray:
    """Compute features for hashed source and language, declared size, and bytes per line and per word."""
    n_bytes = pc.binary_length(pages["text"]).to_numpy()
    declared_size = np.maximum(
        pc.coalesce(pages["n_chars"], pa.array(n_bytes, pa.int64())).to_numpy(), 0
    )
    n_lines = pc.count_substring(pages["text"], "\n").to_numpy() + 1
    columns = [
        _one_hot(pages["source"], _SOURCE_BUCKETS),
        _one_hot(pages["lang"], _LANGUAGE_BUCKETS),
        _log_ramp_features(declared_size, _SIZE_KNOTS),
        _log_ramp_features(n_bytes / n_lines, _LINE_KNOTS),
        _log_ramp_features(n_bytes / np.maximum(words.counts, 1), _DENSITY_KNOTS),
    ]
    return np.column_stack(columns).astype(np.float32)


def _duplicate_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of duplicate hashes in each text. Sorts ``hashes`` in place."""
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_duplicate = ~change_mask(hashes)
    is_duplicate[offsets[offsets < len(hashes)]] = False
    return np.diff(lengths_to_offsets(is_duplicate)[offsets]) / np.maximum(
        np.diff(offsets), 1
    )


def _one_hot(categories: pa.Array, n_buckets: int) -> np.ndarray:
    encoded = categories.fill_null("").cast(pa.binary()).dictionary_encode()
    buckets = np.array(
        [
            zlib.crc32(category) % n_buckets
            for category in encoded.dictionary.to_pylist()
        ]
    )
    return np.eye(n_buckets)[buckets[encoded.indices.to_numpy()]]


def _log_ramp_features(values: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode log values as one 0-to-1 ramp per knot, so a linear model can fit a piecewise linear function of them."""
    return np.clip((np.log1p(values)[:, None] - knots) / (knots[1] - knots[0]), 0, 1)
