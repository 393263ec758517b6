"""Token counting with a persistent cache, so that each distinct text is tokenized only once."""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    isnull,
    lit,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tallyward.llm.arrays import (
    MEGABYTE,
    lengths_to_offsets,
    iter_column_chunks,
    split_batches,
)
from tallyward.llm.corpus import select_id_and_text, workspace
from tallyward.llm.words import distinct_fragments
from tallyward.sources.datasets import create_arrow_dataframe
from tallyward.sources.files import HadoopDirectory, escape_glob
from tallyward.sources.scratch import materialize

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_ENTRY = "digest binary, n_tokens long"

# True for bytes that cannot start a UTF-8 whitespace character.
_OPENS_VISIBLE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# A run of Latin or Cyrillic letters, which the ByteLevel regex never splits in any Unicode version.
_PLAIN_WORD = r"^ ?[A-Za-zÀ-ÖØ-öø-žА-я]+$"
_SEPARATOR, _WORDS_PER_CALL = "\x01", 256
_REMEMBERED_BYTES = 8 * MEGABYTE

_TokenCounter = Callable[[pa.Array], np.ndarray]


class TokenCountCache:
    """Cached counts for one tokenizer. Each append gets its own directory, so concurrent or failed runs are safe."""

    def __init__(self, spark: SparkSession, cache_dir: str, tokenizer_digest: str):
        self._spark = spark
        self._folder = HadoopDirectory(
            spark, f"{cache_dir}/tokenizer={tokenizer_digest}"
        )

    def read(self) -> DataFrame:
        """Return the current entries. Concurrent runs may have written duplicate digests with identical counts."""
        if not self._folder.exists():
            return create_arrow_dataframe(self._spark, [], _ENTRY)
        return self._read(self._folder.path)

    def append(self, entries: DataFrame) -> DataFrame:
        """Write new entries to the cache and return a DataFrame that reads them back."""
        path = f"{self._folder.path}/run={uuid.uuid4().hex}"
        entries.write.parquet(path)
        return self._read(path)

    def _read(self, path: str) -> DataFrame:
        return self._spark.read.schema(_ENTRY).parquet(
            escape_glob(path), recursiveFileLookup=True
        )


def count_tokens(
    documents: DataFrame, tokenizer_path: str, cache_dir: str
) -> DataFrame:
    """Count tokens per row, returning ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and a ``from_cache`` flag.

    The tokenizer is a ``.json`` file for tokenizers or a ``.model`` file for sentencepiece. No special tokens are
    added and nothing is truncated or padded. The cache key is the SHA-256 of the normalised text plus a digest of
    the tokenizer file and library version. Normalisation only ensures valid UTF-8 and maps null to empty, as anything
    more could change the count. Cache lookups use only digests, and one text is tokenized per missing digest.

    Every row is counted, including those with null or duplicate ids. Empty text has zero tokens, and text length is
    unlimited. Other columns are ignored, and empty input produces empty output.
    """
    library = _LIBRARIES.get(Path(tokenizer_path).suffix)
    if not library:
        raise ValueError(
            f"expected a tokenizer file ending in one of {sorted(_LIBRARIES)}: {tokenizer_path}"
        )
    spark = documents.sparkSession
    model_bytes = Path(tokenizer_path).read_bytes()
    tokenizer_digest = hashlib.sha256(
        f"{library} {version(library)}\n".encode() + model_bytes
    ).hexdigest()
    cache = TokenCountCache(spark, cache_dir, tokenizer_digest)
    texts = select_id_and_text(documents).withColumn(
        "row_key", xxhash64("doc_id", "text")
    )
    digest = unhex(sha2("text", 256)).alias("digest")
    n_bytes = octet_length("text").cast("long").alias("n_bytes")

    with workspace(spark, "token-counts") as scratch:
        rows = scratch.save(texts.select("doc_id", "row_key", digest, n_bytes))
        unique_digests = rows.groupBy("digest").agg(F.min("row_key").alias("row_key"))
        lookups = unique_digests.join(cache.read(), "digest", "left").dropDuplicates(
            ["digest"]
        )
        lookups, n_misses = scratch.save_measured(lookups, count_if(isnull("n_tokens")))
        counts = lookups.filter("n_tokens IS NOT NULL").select(
            "digest", "n_tokens", lit(True).alias("from_cache")
        )
        if n_misses:
            # Join on row_key rather than digest to avoid skew from heavily duplicated texts.
            miss_keys = scratch.save(
                lookups.filter("n_tokens IS NULL").select("row_key")
            )
            misses = texts.join(miss_keys, "row_key", "left_semi").select(
                "row_key", digest, "text"
            )
            misses = misses.dropDuplicates(["row_key", "digest"])
            new_entries = cache.append(
                misses.mapInArrow(
                    partial(_count_batch_tokens, library, model_bytes), _ENTRY
                )
            )
            new_counts = new_entries.dropDuplicates(["digest"]).withColumn(
                "from_cache", lit(False)
            )
            counts = scratch.save(
                counts.union(new_counts.join(counts, "digest", "left_anti"))
            )
        return materialize(
            rows.join(counts, "digest").select(
                "doc_id", "n_bytes", "n_tokens", "from_cache"
            ),
            "tokens",
        )


def _count_batch_tokens(
    library: str, model_bytes: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    count = (
        _make_json_counter(model_bytes)
        if library == "tokenizers"
        else _make_sentencepiece_counter(model_bytes)
    )
    for batch in split_batches(batches, "text", 8 * MEGABYTE):
        yield pa.record_batch(
            {
                "digest": batch["digest"],
                "n_tokens": pa.array(count(batch["text"]), pa.int64()),
            }
        )


def _make_sentencepiece_counter(model_bytes: bytes) -> _TokenCounter:
    processor = SentencePieceProcessor(model_proto=model_bytes)
    return lambda texts: np.array(
        [len(processor.encode(text.as_py())) for text in texts], np.int64
    )


def _make_json_counter(model_bytes: bytes) -> _TokenCounter:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(model_bytes)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # The ByteLevel regex sees an added token as the end of the preceding text, not as the start of a word.
    can_start_word = _OPENS_VISIBLE.copy()
    can_start_word[
        [
            token.content.encode()[0]
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
    ] = False

    def count_full_text(texts: pa.Array) -> np.ndarray:
        counts = []
        for chunk in iter_column_chunks(texts, MEGABYTE // 16):
            counts += map(
                len,
                tokenizer.encode_batch_fast(
                    chunk.to_pylist(), add_special_tokens=False
                ),
            )
        return np.array(counts, np.int64)

    if not _splits_before_words(tokenizer):
        return count_full_text
    count_word_tokens = _memoize_counter(_make_word_counter(tokenizer, count_full_text))

    def count_by_word(texts: pa.Array) -> np.ndarray:
        words, word_ids, word_offsets = distinct_fragments(
            iter_column_chunks(texts), partial(_word_boundaries, can_start_word)
        )
        return np.diff(
            lengths_to_offsets(count_word_tokens(words)[word_ids])[word_offsets]
        )

    return count_by_word


def _make_word_counter(tokenizer: Tokenizer, fallback: _TokenCounter) -> _TokenCounter:
    """Build a counter that batches letter-only words using a separator byte that never merges, if the model allows.

    When words are encoded individually, setup and pre-tokenization cost more than the BPE merges.
    """
    model = tokenizer.model
    encoder = Tokenizer(tokenizer.model)
    encoder.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    ((separator, _),) = encoder.pre_tokenizer.pre_tokenize_str(_SEPARATOR)
    if (
        not isinstance(model, BPE)
        or any(
            (
                model.ignore_merges,
                model.continuing_subword_prefix,
                model.end_of_word_suffix,
            )
        )
        or any(
            token.content.isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        or [token for token in encoder.get_vocab() if separator in token] != [separator]
    ):
        return fallback
    # Disable the BPE cache: words are already deduplicated, and it would stay in worker memory after each task.
    model._resize_cache(0)

    def count_batched(words: list[str]) -> np.ndarray:
        groups = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        token_ids = (
            encoder.encode_batch_fast([_SEPARATOR.join([*group, ""])])[0].ids
            for group in groups
        )
        ends = np.flatnonzero(
            np.fromiter(chain.from_iterable(token_ids), np.int32)
            == encoder.token_to_id(separator)
        )
        return np.diff(ends, prepend=-1) - 1

    def count(words: pa.Array) -> np.ndarray:
        is_alpha = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        counts = np.empty(len(words), np.int64)
        counts[is_alpha], counts[~is_alpha] = count_batched(
            words.filter(is_alpha).to_pylist()
        ), fallback(words.filter(~is_alpha))
        return counts

    return count


def _memoize_counter(count: _TokenCounter) -> _TokenCounter:
    """Cache token counts for the first words a task sees, which tend to include the most frequent ones."""
    cached, cached_counts = pa.array([], pa.string()), np.zeros(0, np.int64)

    def count_with_cache(words: pa.Array) -> np.ndarray:
        nonlocal cached, cached_counts
        cache_indices = pc.index_in(words, cached).fill_null(-1).to_numpy()
        is_miss, counts = cache_indices < 0, np.empty(len(words), np.int64)
        counts[is_miss], counts[~is_miss] = (
            count(words.filter(is_miss)),
            cached_counts[cache_indices[~is_miss]],
        )
        if cached.nbytes < _REMEMBERED_BYTES:
            cached, cached_counts = pa.concat_arrays(
                [cached, words.filter(is_miss)]
            ), np.append(cached_counts, counts[is_miss])
        return counts

    return count_with_cache


def _splits_before_words(tokenizer: Tokenizer) -> bool:
    """Return whether tokens never cross ``_word_boundaries``, so that each distinct word can be encoded once."""
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and pre_tokenizer_config.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not any(
            set(token.content) & set(" \n,.") or token.lstrip or token.rstrip
            for token in added_tokens
        )
    )


def _word_boundaries(
    can_start_word: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions where the ByteLevel regex splits regardless of context.

    Splits occur before a space or newline that precedes a word, after such a newline, and between
    a letter and a comma or full stop.
    """
    within_text = np.ones(len(data) + 1, bool)
    is_split = np.zeros(len(data), bool)
    within_text[offsets] = False
    spaces = np.flatnonzero(
        ((data == ord(" ")) | (data == ord("\n"))) & within_text[1:]
    )
    spaces = spaces[can_start_word[data[spaces + 1]]]
    punct = np.flatnonzero(((data == ord(",")) | (data == ord("."))) & within_text[:-1])
    is_split[spaces] = is_split[spaces[data[spaces] == ord("\n")] + 1] = is_split[
        punct[_IS_LETTER[data[punct - 1]]]
    ] = True
    return is_split
