"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm import queries, queries_sql
from tallyward.llm.jaccard_join import similar_groups, find_similar_pairs
from tallyward.llm.partenum import Signatures, max_partner_sizes
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    generate_text,
    make_partitioned_df,
    split_words,
)


def get_shingles(text: str | None, width: int) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def all_links(sets: dict[int, frozenset], threshold: float) -> list[tuple]:
    pairs = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(sorted(sets.items()), 2)
        if x and y
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in pairs
        if overlap >= Fraction(str(threshold)) * union
    ]


def brute_force_groups(sets: dict[int, frozenset], threshold: float) -> list[tuple]:
    components = {doc_id: doc_id for doc_id in sets}
    for a, b, _ in all_links(sets, threshold):
        low, high = sorted((components[a], components[b]))
        components = {
            doc_id: low if label == high else label
            for doc_id, label in components.items()
        }
    return [(doc_id, len(sets[doc_id]), components[doc_id]) for doc_id in sets]


def build_adversarial_corpus() -> list[str | None]:
    """Build a corpus of many near-duplicates, a chain of edits, growing prefixes, boilerplate and tiny texts."""
    rng = random.Random(4)
    base = generate_text(rng, 120)
    boilerplate = generate_text(rng, 40)
    chain = [generate_text(rng, 90)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [apply_random_edits(rng, base, rng.randint(0, 8)) for _ in range(90)]
        + [base.upper(), base, base]
        + chain
        + EDGE_CASE_TEXTS * 2
    )
    texts += [
        " ".join(split_words(boilerplate)[:count])
        for count in (1, 4, 5, 6, 7, 8, 10, 12, 16, 20, 28, 36)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(3, 30))}" for _ in range(40)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(40)]
    rng.shuffle(texts)
    return texts


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from(["0.3", "0.75", "0.9", "1"]),
    st.sampled_from([0.51, 1.5]),
)
def test_sets_at_threshold_share_a_required_signature(
    union, split, threshold, granularity
):
    threshold = Fraction(threshold)
    elements = np.random.default_rng(union).integers(0, 2**64, union, np.uint64)
    distance = int(union * (1 - threshold))
    left = elements[int(distance * split) :]
    right = elements[: union - distance + int(distance * split)]
    sizes = np.array([len(left), len(right)])
    signatures = Signatures(
        np.concatenate([left, right]),
        np.array([0, sizes[0], sizes.sum()]),
        threshold,
        granularity,
    )
    required = signatures.needed(
        max_partner_sizes(sizes, np.full(2, union - distance), threshold)
    )
    keys = [
        set(signatures.keys[signatures.entries == entry].tolist())
        for entry in range(len(required))
    ]
    assert any(
        len(keys[a] - keys[b]) < required[a] and len(keys[b] - keys[a]) < required[b]
        for a, b in combinations(range(len(required)), 2)
        if signatures.bands[a] == signatures.bands[b]
    )


@pytest.mark.parametrize(
    ("threshold", "width", "chunk_shingles"),
    [(0.75, 5, 200_000), (0.75, 5, 700), (0.5, 2, 2000)],
)
def test_groups_match_brute_force(spark, threshold, width, chunk_shingles):
    texts = build_adversarial_corpus()
    expected = brute_force_groups(
        {doc_id: get_shingles(text, width) for doc_id, text in enumerate(texts)},
        threshold,
    )
    assert_same_rows(
        similar_groups(
            make_documents_df(spark, texts), threshold, width, chunk_shingles
        ),
        expected,
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = build_adversarial_corpus()
    sets = [get_shingles(text, 5) for text in texts]
    members_df, pairs_df = find_similar_pairs(
        make_documents_df(spark, texts), chunk_shingles=3000
    )
    assert_same_rows(
        members_df,
        [
            (doc_id, len(s), sets.index(s) if s else doc_id)
            for doc_id, s in enumerate(sets)
        ],
    )
    assert_same_rows(pairs_df, all_links({sets.index(s): s for s in sets}, 0.75))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(5)
    long_text = generate_text(rng, 60_000)
    make_text = lambda prefix, count: " ".join(f"{prefix}{n}" for n in range(count + 4))
    rows = [
        (-7, make_text("a", 75)),
        (2, make_text("a", 100)),
        (3, make_text("b", 74)),
        (4, make_text("b", 100)),
    ]
    rows += [
        (5, long_text),
        (2**62, apply_random_edits(rng, long_text, 500)),
        (6, f"{long_text[:200_000]} {generate_text(rng, 30_000)}"),
    ]
    rows += [(None, long_text), (5, long_text), (4, "")]
    actual = collect_by_id(similar_groups(make_partitioned_df(spark, rows)))
    assert {doc_id: row["component_id"] for doc_id, row in actual.items()} == {
        -7: -7,
        2: -7,
        3: 3,
        4: 4,
        5: 5,
        2**62: 5,
        6: 6,
    }


def test_empty_input_returns_no_rows(spark):
    assert similar_groups(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_data):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, sample_data),
        queries_sql.NEAR_DUPLICATE_GROUPS,
        sample_data,
    )
