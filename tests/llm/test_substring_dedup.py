"""Tests for substring deduplication, checked against a brute-force reference implementation."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm import queries
from tallyward.llm.arrays import lengths_to_offsets
from tallyward.llm.run_length_index import RunLengthIndex
from tallyward.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_column_by_id,
    make_documents_df,
    apply_random_edits,
    generate_text,
    make_partitioned_df,
)


def brute_force_dedup(texts: dict[int, str | None], window: int) -> dict[int, dict]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        text_bytes = (text or "").encode()
        windows, duplicate_mask = [
            text_bytes[start : start + window]
            for start in range(len(text_bytes) - window + 1)
        ], bytearray(len(text_bytes))
        for start, substring in enumerate(windows):
            if substring in seen:
                duplicate_mask[start : start + window] = b"x" * window
        seen.update(windows)
        results[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(text_bytes),
            "removed": [
                {"start": span.start(), "end": span.end()}
                for span in re.finditer(b"x+", duplicate_mask)
            ],
            "kept": bytes(
                byte
                for byte, is_duplicate in zip(text_bytes, duplicate_mask)
                if not is_duplicate
            ),
        }
    return results


def build_index(passages: list[bytes]) -> RunLengthIndex:
    return RunLengthIndex(
        np.frombuffer(b"".join(passages), np.uint8),
        lengths_to_offsets(np.array([len(p) for p in passages])),
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab\x00", max_size=20), st.integers(0, 4)),
        min_size=1,
        max_size=8,
    ),
    st.integers(1, 4),
)
def test_matching_statistics_return_longest_matches_in_earlier_passages(
    ranked_passages, min_length
):
    expected = []
    for text, rank in ranked_passages:
        earlier_texts = [
            other for other, other_rank in ranked_passages if other_rank < rank
        ]
        for start in range(len(text)):
            lengths = range(min_length, len(text) - start + 1)
            expected.append(
                max(
                    (
                        n
                        for n in lengths
                        if any(
                            text[start : start + n] in other for other in earlier_texts
                        )
                    ),
                    default=0,
                )
            )
    index = build_index([text.encode() for text, _ in ranked_passages])
    assert (
        index.matching_statistics(
            np.array([rank for _, rank in ranked_passages]), min_length
        ).tolist()
        == expected
    )


def test_duplicate_passages_add_only_terminator_runs():
    passage = generate_text(random.Random(1), 80).encode()
    assert (
        build_index([passage] * 200).run_count <= build_index([passage]).run_count + 200
    )


@pytest.mark.parametrize(("window", "holders_per_shard"), [(50, 256), (50, 8), (7, 16)])
def test_dedup_matches_brute_force_on_near_duplicates_and_edge_cases(
    spark, window, holders_per_shard
):
    rng = random.Random(window)
    base_text = generate_text(rng, 300)
    passage = generate_text(rng, 30)
    texts = (
        [apply_random_edits(rng, base_text, rng.randint(0, 9)) for _ in range(40)]
        + [base_text] * 10
        + EDGE_CASE_TEXTS * 2
    )
    texts += [
        generate_text(rng, rng.randint(0, 40))
        + passage
        + generate_text(rng, rng.randint(0, 40))
        for _ in range(40)
    ]
    texts += ["ha " * rng.randint(10, 400) for _ in range(20)] + [
        "é" * 40,
        "x" + "é" * 26,
    ]
    rng.shuffle(texts)
    actual_df = remove_duplicate_substrings(
        make_documents_df(spark, texts), window, holders_per_shard
    )
    assert collect_by_id(actual_df) == brute_force_dedup(dict(enumerate(texts)), window)


def test_dedup_handles_boundaries_long_texts_and_edge_case_ids(spark):
    long_text = generate_text(random.Random(2), 120_000)
    window_text = "".join(map(chr, range(48, 98)))
    texts = {
        -(2**63): f"{window_text} {window_text}",
        -1: f"~{window_text[:49]}~",
        0: window_text[:25],
        1: window_text[25:],
        2: f"!{window_text}{window_text}!{window_text}",
        3: long_text,
        4: f"new {long_text[1000:400_000]} end",
        5: "a" * 300_000,
        2**63 - 1: "a" * 300_000,
    }
    rows = [*texts.items(), (None, window_text), (2, texts[2]), (3, "")]
    actual = collect_by_id(
        remove_duplicate_substrings(make_partitioned_df(spark, rows))
    )
    assert actual == brute_force_dedup(texts, 50)
    assert actual[2]["kept"] == b"!!" and len(actual[2]["removed"]) == 2
    assert not any(actual[doc_id]["removed"] for doc_id in (-(2**63), -1, 0, 1, 3, 5))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_dedup_removes_nothing_from_corpus_without_text(spark, texts):
    assert collect_by_id(
        remove_duplicate_substrings(make_documents_df(spark, texts))
    ) == brute_force_dedup(dict(enumerate(texts)), 50)


def test_query_matches_brute_force_on_sample_data(spark, sample_data):
    assert collect_by_id(queries.repeated_passages(spark, sample_data)) == {
        doc_id: {
            "doc_id": doc_id,
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for doc_id, row in brute_force_dedup(
            read_column_by_id(sample_data, "documents", "text"), 50
        ).items()
    }
