"""Tests for per-source targets and dependent rounding in the source mix."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tallyward.llm import queries
from tallyward.llm.mixing import pivot, plan_mix
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    collect_by_id,
    read_column_by_id,
    make_partitioned_df,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(
    sizes: dict, weights: tuple, budget: float, cap: int
) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights, capped_targets = {
        source: weights[index % len(weights)] for index, source in enumerate(sources)
    }, {}
    while True:
        uncapped = [source for source in sizes if source not in capped_targets]
        remaining = budget * sum(sizes.values()) - sum(capped_targets.values())
        shares = {
            source: remaining
            * source_weights[source]
            / sum(map(source_weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: cap * sizes[source]
            for source in uncapped
            if shares[source] > cap * sizes[source]
        }
        if not newly_capped:
            return shares | capped_targets
        capped_targets |= newly_capped


def assert_meets_targets(rows: list[dict], weights: tuple, budget: float) -> None:
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
    for source, target in compute_expected_targets(sizes, weights, budget, 2).items():
        group = [row for row in rows if row["source"] == source]
        assert all(
            row["target"] == pytest.approx(target)
            and row["source_size"] == sizes[source]
            for row in group
        )
        assert all(
            abs(row["copies"] - target / sizes[source]) < 1
            for row in group
            if row["size"]
        )
        assert abs(sum(row["size"] * row["copies"] for row in group) - target) <= max(
            row["size"] for row in group
        )


def test_pivot_preserves_total_and_inclusion_probabilities():
    sizes = [40, 1, 7, 7, 19, 3, 5]
    probs = np.array([0.3, 0.9, 0.5, 0.05, 0.6, 0, 1])
    rng = np.random.default_rng(0)
    partially_rounded = np.array(
        [pivot(probs * sizes, sizes, rng, False) for _ in range(200)]
    )
    assert np.allclose(partially_rounded.sum(axis=1), probs @ sizes)
    assert (
        ((partially_rounded > 0) & (partially_rounded < sizes)).sum(axis=1) <= 1
    ).all()
    selected = (
        np.array([pivot(probs * sizes, sizes, rng, True) for _ in range(20_000)])
        / sizes
    )
    assert set(selected.ravel()) == {0, 1}
    assert np.allclose(selected.mean(axis=0), probs, atol=0.012)


@pytest.mark.parametrize(("budget", "fan_in"), [(1.5, 8), (0.4, 512), (5.0, 512)])
def test_each_source_is_within_one_document_of_target(spark, budget, fan_in):
    rng = random.Random(9)
    counts = {"hot": 900, "Z": 30, "": 200, "é": 5, "￿": 300, "🙂": 250, None: 150}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w " * rng.randint(0, 60), source) for n, source in enumerate(sources)
    ] + [(-1, None, "blank")]
    plan_df = plan_mix(
        make_partitioned_df(spark, rows, SCHEMA), (3, 1, 2), budget, fan_in=fan_in
    )
    assert len(collect_by_id(plan_df)) == len(rows)
    assert_meets_targets(list(collect_by_id(plan_df).values()), (3, 1, 2), budget)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    documents_df = make_partitioned_df(
        spark, [(n, "w " * (1 + n % 5), f"s{n % 2}") for n in range(300)], SCHEMA
    )
    baseline, repartitioned, reseeded = (
        collect_by_id(plan_mix(df, (1, 2), fan_in=16, seed=seed))
        for df, seed in (
            (documents_df, 0),
            (documents_df.repartition(7, "text"), 0),
            (documents_df, 1),
        )
    )
    assert baseline == repartitioned != reseeded


def test_handles_named_weights_duplicates_null_ids_and_empty_input(spark):
    rows = [(1, "a b", "x")] * 2 + [
        (None, "a b", None),
        (2, "w " * 500_000, "unnamed"),
        (3, None, "x"),
    ]
    expected = [(1, "x", 2, 4, 8.0, 2)] * 2 + [
        (None, None, 2, 2, 4.0, 2),
        (2, "unnamed", 500_000, 500_000, 0.0, 0),
    ]
    assert_same_rows(
        plan_mix(make_partitioned_df(spark, rows, SCHEMA), {"x": 1, None: 2}),
        [*expected, (3, "x", 0, 4, 8.0, 0)],
    )
    assert plan_mix(make_partitioned_df(spark, [], SCHEMA), (1,)).collect() == []


def test_query_meets_targets_on_sample_data(spark, sample_data):
    actual = collect_by_id(queries.source_mix(spark, sample_data))
    texts = read_column_by_id(sample_data, "documents", "text")
    assert {doc_id: row["size"] for doc_id, row in actual.items()} == {
        n: len(split_words(text)) for n, text in texts.items()
    }
    assert all(
        row["taken"] == row["size"] * row["copies"] <= 2 * row["size"]
        for row in actual.values()
    )
    assert_meets_targets(list(actual.values()), (3, 1, 2), 1.5)
