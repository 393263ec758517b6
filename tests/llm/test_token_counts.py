"""Tests for cached token counts, checked against the tokenizer libraries."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tallyward.llm import queries, token_counts
from tallyward.llm.corpus import resolve_tokenizer_path
from tallyward.llm.token_counts import count_tokens
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents_df,
    generate_text,
    make_partitioned_df,
)


def reference_token_counts(tokenizer_name: str, texts: list[str]) -> list[int]:
    if tokenizer_name.endswith(".model"):
        return [
            len(ids)
            for ids in SentencePieceProcessor(
                model_file=resolve_tokenizer_path(tokenizer_name)
            ).encode(texts)
        ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def count_cache_entries(cache_dir) -> int:
    return sum(
        pq.ParquetFile(file).metadata.num_rows for file in cache_dir.rglob("*.parquet")
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer(spark, tmp_path, name):
    rng = random.Random(6)
    fragments = [
        *"    \n\t\r \u0085 　\x1cab1.'é日",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<s>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000),
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(3000)),
    ]
    non_null_texts = [text or "" for text in texts]
    expected = [
        (doc_id, len(text.encode()), count, False)
        for doc_id, (text, count) in enumerate(
            zip(non_null_texts, reference_token_counts(name, non_null_texts))
        )
    ]
    assert_same_rows(
        count_tokens(
            make_documents_df(spark, texts), resolve_tokenizer_path(name), str(tmp_path)
        ),
        expected,
    )


@pytest.mark.parametrize("remembered_bytes", [0, 1000, 2**20])
def test_counts_match_reference_with_word_grouping_and_caching(
    monkeypatch, remembered_bytes
):
    monkeypatch.setattr(token_counts, "_REMEMBERED_BYTES", remembered_bytes)
    token_counter = token_counts._make_json_counter(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_bytes()
    )
    rng = random.Random(7)
    fragments = [*"     \n\x01,theinÉßž×Яж日1", "'s", "the", "ing"]
    batches = [
        ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(500)]
        for _ in range(4)
    ]
    for texts in ([""], ["12"], ["only plain words"], *batches):
        assert token_counter(pa.array(texts)).tolist() == reference_token_counts(
            "byte_bpe_50k.json", texts
        )


@pytest.mark.parametrize(
    ("merges", "options", "added"),
    [([("b", "ā")], {}, []), ([], {"ignore_merges": True}, []), ([], {}, ["ab"])],
    ids=["separator merges", "whole words win", "added word"],
)
def test_word_grouping_is_skipped_when_it_would_change_counts(merges, options, added):
    # Synthetic vocabulary in which byte 1 is represented as "ā".
    tokens = [*sorted(ByteLevel.alphabet()), "ab", "bā"]
    tokenizer = Tokenizer(
        BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            merges,
            **options,
        )
    )
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.add_tokens(added)
    texts = ["ab", "cab ab\nab", "b\x01"]
    actual = token_counts._make_json_counter(tokenizer.to_str().encode())(
        pa.array(texts)
    )
    assert actual.tolist() == [len(tokenizer.encode(text)) for text in texts]


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def count_with_cache(rows, tokenizer_name="byte_bpe_50k.json"):
        return count_tokens(
            make_partitioned_df(spark, rows),
            resolve_tokenizer_path(tokenizer_name),
            str(tmp_path / "cache [1]"),
        ).drop("n_bytes")

    assert count_with_cache([]).collect() == []
    initial_rows = [(1, "a b"), (1, "a b"), (2, "a b"), (None, "c"), (3, None), (4, "")]
    assert_same_rows(
        count_with_cache(initial_rows),
        [
            (1, 2, False),
            (1, 2, False),
            (2, 2, False),
            (None, 1, False),
            (3, 0, False),
            (4, 0, False),
        ],
    )
    assert count_cache_entries(tmp_path) == 3
    assert_same_rows(
        count_with_cache([(7, "a b"), (7, "a b c")]), [(7, 2, True), (7, 3, False)]
    )
    assert_same_rows(count_with_cache([(8, "a b c")]), [(8, 3, True)])
    assert count_cache_entries(tmp_path) == 4
    assert_same_rows(
        count_with_cache([(7, "a b")], "piece_bpe_32k.model"), [(7, 2, False)]
    )


def test_query_flags_documents_exceeding_context_length(spark, sample_data):
    texts = read_column_by_id(sample_data, "documents", "text")
    counts = reference_token_counts(queries.COUNTING_TOKENIZER, list(texts.values()))
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for (doc_id, text), count in zip(texts.items(), counts)
    ]
    assert_same_rows(queries.document_token_counts(spark, sample_data), expected)
