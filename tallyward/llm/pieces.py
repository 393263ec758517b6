"""SentencePiece encoding and decoding of DataFrames, without a shuffle.

Each task processes text in batches of a few megabytes, segments each distinct word in a batch once, and assembles
the documents from the per-word ids. The sentencepiece library supplies the vocabulary and the text normalisation.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructType
from sentencepiece import SentencePieceProcessor

from tallyward.llm.arrays import (
    MEGABYTE,
    flat_bytes,
    lengths_to_offsets,
    pack,
    iter_column_chunks,
    concat_ranges,
    split_batches,
)
from tallyward.llm.corpus import text_or_empty
from tallyward.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    WORD_BOUNDARY_MARKER,
    PieceModel,
    Segmenter,
)
from tallyward.llm.words import distinct_fragments

_ENCODE_BATCH_BYTES = 8 * MEGABYTE
_DECODE_BATCH_TOKENS = 250_000
# At or below this many words, comparing them individually is faster than a vectorised bytewise comparison.
_FEW_WORDS = 16
# Recreate the segmenter after this many words to bound the memory used by its lookup tables.
_WORDS_PER_SEGMENTER = 3_000_000


def encode(
    documents: DataFrame, model_path: str, keep: Iterable[str] = ("doc_id",)
) -> DataFrame:
    """Encode ``text`` and return the ``keep`` columns plus ``token_ids``, without BOS or EOS tokens.

    Out-of-vocabulary characters use byte fallback if the model supports it, and the unknown token otherwise.
    Rows are encoded independently, so duplicate rows and null ids pass through. Null or empty text yields no ids,
    and texts and words may be of any length. Other columns are ignored, and empty input produces empty output.
    """
    input_df = _select_texts(documents, keep)
    return input_df.mapInArrow(
        partial(_encode_batches, PieceModel.load(model_path)),
        _schema_with_last_type(input_df, ArrayType(IntegerType())),
    )


def decode(
    encoded: DataFrame, model_path: str, keep: Iterable[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids`` and return the ``keep`` columns plus ``text``.

    With byte fallback and no normalisation this inverts ``encode``, except that a literal word boundary marker
    (U+2581) decodes to a space. A null array decodes to an empty string, control tokens are skipped, null or
    out-of-range ids are treated as the unknown token, and each invalid UTF-8 byte becomes U+FFFD.
    """
    input_df = encoded.select(
        *(name for name in keep if name != "text"), col("token_ids").alias("text")
    )
    return input_df.mapInArrow(
        partial(_decode_batches, PieceModel.load(model_path)),
        _schema_with_last_type(input_df, StringType()),
    )


def encode_with_round_trip_check(
    documents: DataFrame, model_path: str, keep: Iterable[str] = ("doc_id",)
) -> DataFrame:
    """Like ``encode``, but add ``n_tokens`` and ``round_trip`` (whether decoding in the same task restores the text)."""
    input_df = _select_texts(
        documents, [name for name in keep if name not in ("round_trip", "n_tokens")]
    )
    schema = _schema_with_last_type(input_df, ArrayType(IntegerType())).add(
        "round_trip", "boolean"
    )
    checked_df = input_df.mapInArrow(
        partial(_encode_and_check_batches, PieceModel.load(model_path)), schema
    )
    return checked_df.withColumn("n_tokens", size("token_ids").cast("long"))


def _select_texts(documents: DataFrame, keep: Iterable[str]) -> DataFrame:
    """Select the ``keep`` columns followed by the text, aliased to the output column that will replace it."""
    return documents.select(
        *(name for name in keep if name != "token_ids"),
        text_or_empty().alias("token_ids"),
    )


def _schema_with_last_type(df: DataFrame, last_type: DataType) -> StructType:
    return StructType(df.schema.fields[:-1]).add(df.columns[-1], last_type)


def _encode_batches(
    model: PieceModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = _Encoder(model)
    for batch in split_batches(batches, "token_ids", _ENCODE_BATCH_BYTES):
        yield _replace_last_column(batch, encoder(batch["token_ids"]))


def _decode_batches(
    model: PieceModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decoder = _Decoder(model)
    for batch in split_batches(batches, "text", _DECODE_BATCH_TOKENS):
        yield _replace_last_column(batch, decoder(batch["text"]))


def _encode_and_check_batches(
    model: PieceModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = _Encoder(model)
    decoder = _Decoder(model)
    for batch in split_batches(batches, "token_ids", _ENCODE_BATCH_BYTES):
        ids = encoder(texts := batch["token_ids"])
        decoded = pa.concat_arrays(
            [decoder(chunk) for chunk in iter_column_chunks(ids, _DECODE_BATCH_TOKENS)]
        )
        yield _replace_last_column(batch, ids).append_column(
            "round_trip", pc.equal(decoded, texts)
        )


def _replace_last_column(batch: pa.RecordBatch, column: pa.Array) -> pa.RecordBatch:
    return pa.record_batch([*batch.columns[:-1], column], names=batch.schema.names)


class _Encoder:
    """Encodes a text column into a column of token id lists."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._uncrossable = _uncrossable(model)
        self._normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
        self._segmenter = Segmenter(model)
        self._words_seen = 0

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        normalized_chunks = (
            pa.array(map(self._normalize, chunk.to_pylist()))
            for chunk in iter_column_chunks(texts)
        )
        words, word_indices, word_offsets = distinct_fragments(
            normalized_chunks, lambda data, _: _word_starts(data, self._uncrossable)
        )
        if self._words_seen > _WORDS_PER_SEGMENTER:
            self._segmenter, self._words_seen = Segmenter(self._model), 0
        self._words_seen += len(words)
        ids_by_word = _segment_distinct(self._segmenter, words).take(word_indices)
        ids = ids_by_word.values.to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[word_offsets]
        if BYTE not in self._model.kinds:
            ids, offsets = _merge_unknown_runs(
                ids, offsets, self._model.kinds.index(UNKNOWN)
            )
        return pa.ListArray.from_arrays(offsets, ids)


def _uncrossable(model: PieceModel) -> np.ndarray:
    """Build a table of byte pairs that are safe to split: the second starts a character and no piece contains the pair."""
    table = np.tile(np.arange(256) & 0xC0 != 0x80, (256, 1))
    for piece, kind in zip(model.pieces, model.kinds):
        for pair in pairwise(piece.encode() if kind == NORMAL else b""):
            table[pair] = False
    return table.ravel()


def _word_starts(data: np.ndarray, split_table: np.ndarray) -> np.ndarray:
    """Mark a word start at each run of boundary markers. Also split off punctuation that no piece joins to its word."""
    marker = WORD_BOUNDARY_MARKER.encode()
    positions = np.flatnonzero(data[: 1 - len(marker)] == marker[0])
    positions = positions[
        (data[positions + 1] == marker[1]) & (data[positions + 2] == marker[2])
    ]
    is_start = np.zeros(len(data), bool)
    is_start[1:] = split_table[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_start[positions[np.diff(positions, prepend=-len(marker) - 1) > len(marker)]] = (
        True
    )
    return is_start


def _segment_distinct(segmenter: Segmenter, words: pa.Array) -> pa.ListArray:
    """Segment the words in sorted (trie) order and return each word's token ids in the input order."""
    order = pc.sort_indices(words).to_numpy()
    sorted_words = words.take(order)
    prefix_lengths = _common_prefix_lengths(sorted_words).tolist()
    reversed_ids, end_offsets = segmenter.segment(
        sorted_words.to_numpy(zero_copy_only=False).tolist(), prefix_lengths
    )
    last_indices, counts = np.empty((2, len(words)), np.int64)
    last_indices[order], counts[order] = np.array(end_offsets) - 1, np.diff(
        end_offsets, prepend=0
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts),
        np.array(reversed_ids, np.int32)[-concat_ranges(-last_indices, counts)],
    )


def _common_prefix_lengths(words: pa.Array) -> np.ndarray:
    """Return the length, in characters, of each word's common prefix with the previous word."""
    data, offsets = flat_bytes(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    max_prefix_bytes = np.minimum(lengths, np.append(0, lengths[:-1]))
    prefix_lengths = np.zeros(len(words), np.int64)
    matching = np.flatnonzero(max_prefix_bytes)
    depth = 0
    is_char_end = np.append(data[1:] & 0xC0 != 0x80, True)
    while len(matching) > _FEW_WORDS:
        matching = matching[
            data[starts[matching] + depth] == data[starts[matching - 1] + depth]
        ]
        prefix_lengths[matching] += is_char_end[starts[matching] + depth]
        depth += 1
        matching = matching[max_prefix_bytes[matching] > depth]
    for index in matching.tolist():
        prefix_lengths[index] = len(
            commonprefix(words[index - 1 : index + 1].to_pylist())
        )
    return prefix_lengths


def _merge_unknown_runs(
    ids: np.ndarray, offsets: np.ndarray, unknown_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive unknown tokens within each text into a single token."""
    is_repeat = np.zeros(len(ids) + 1, bool)
    is_repeat[1:-1] = (ids[1:] == unknown_id) & (ids[:-1] == unknown_id)
    is_repeat[offsets] = False
    return ids[~is_repeat[:-1]], lengths_to_offsets(~is_repeat[:-1])[offsets]


class _Decoder:
    """Decodes a column of token id lists into a text column."""

    def __init__(self, model: PieceModel):
        self._size = len(model.pieces)
        self._unknown = model.kinds.index(UNKNOWN)
        self._spellings = _spellings(model)
        self._is_spoken = np.array(model.kinds) != CONTROL

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        if not (non_control_mask := self._is_spoken[ids]).all():
            ids = ids[non_control_mask]
            offsets = lengths_to_offsets(non_control_mask)[offsets]
        ids[offsets[:-1][np.diff(offsets) > 0]] += self._size
        data, piece_offsets = flat_bytes(self._spellings.take(ids))
        return _decode_utf8(pack(data, piece_offsets[offsets]))


def _spellings(model: PieceModel) -> pa.Array:
    """Build the decoding table: each piece's mid-text bytes, then its start-of-text bytes without any dummy prefix."""
    processor = SentencePieceProcessor(model_proto=model.serialized)
    interior_bytes, initial_bytes = [], []
    for piece_id, (piece, kind) in enumerate(zip(model.pieces, model.kinds)):
        if kind == BYTE:
            interior_bytes.append(bytes([int(piece[1:-1], 16)]))
        else:
            interior_bytes.append(
                (
                    piece.replace(WORD_BOUNDARY_MARKER, " ")
                    if kind == NORMAL
                    else processor.decode([piece_id])
                ).encode()
            )
        initial_bytes.append(
            interior_bytes[-1].removeprefix(b" ")
            if kind == NORMAL
            else interior_bytes[-1]
        )
    return pa.array(
        interior_bytes
        + (
            initial_bytes
            if processor.normalize("a").startswith(WORD_BOUNDARY_MARKER)
            else interior_bytes
        ),
        pa.large_binary(),
    )


def _decode_utf8(raw: pa.Array) -> pa.Array:
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))
        return pa.array(
            [text.decode(errors="replace_each_byte") for text in raw.to_pylist()],
            pa.string(),
        )
