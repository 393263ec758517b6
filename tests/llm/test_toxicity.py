"""Tests for the positive-unlabelled (PU) toxicity classifier, evaluated on held-out labels."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyward.llm import queries, toxicity
from tallyward.sources.datasets import create_arrow_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_column_by_id,
    make_documents_df,
    generate_text,
    make_partitioned_df,
)

# Nonsense words used as placeholders for toxic terms.
INSULTS = ["zorblat", "Zorblatting", "GRUMPF!", "grümpfer"]


def make_ids_df(spark, ids):
    return create_arrow_dataframe(spark, [(doc_id,) for doc_id in ids], "doc_id long")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a synthetic corpus in which every fifth document is toxic."""
    rng = random.Random(5)
    return make_documents_df(
        spark,
        [
            " ".join(
                [generate_text(rng, 40), *rng.choices(INSULTS, k=2 * (doc_id % 5 == 0))]
            )
            for doc_id in range(1500)
        ],
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    return toxicity.train(
        corpus,
        make_ids_df(spark, [*range(0, 300, 5), 0, None, -1]),
        0.2,
        toxicity.TrainingConfig(shard_documents=500),
    )


def test_detects_toxic_documents_when_most_positives_are_unlabelled(corpus, model):
    assert {
        doc_id
        for doc_id, row in collect_by_id(toxicity.score(corpus, model)).items()
        if row["score"] >= 0.7
    } == set(range(0, 1500, 5))


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    long_text = generate_text(random.Random(6), 200_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, f"{long_text} ZORBLATS, grumpf"),
        (None, "grumpf GRÜMPFER"),
        (0, None),
    ]
    actual = toxicity.score(make_partitioned_df(spark, rows), model).collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert {row.doc_id for row in actual if row.score >= 0.7} == {21, None}


@pytest.mark.parametrize(
    ("texts", "confirmed"),
    [([], [0]), (["a", "b"], []), ([None, "", "b"], [0, 1]), (["a", "a"], [0, 1])],
)
def test_scores_fall_back_to_prior_without_usable_training_data(
    spark, texts, confirmed
):
    documents_df = make_documents_df(spark, texts)
    actual_df = toxicity.score(
        documents_df, toxicity.train(documents_df, make_ids_df(spark, confirmed), 0.25)
    )
    assert_same_rows(actual_df, [(doc_id, 0.25) for doc_id in range(len(texts))])


def test_query_detects_held_out_toxic_documents(spark, large_data):
    actual = collect_by_id(queries.toxicity_scores(spark, large_data))
    assert all(
        row["held_out"] == is_held_out(doc_id)
        and row["predicted"] == (row["score"] >= 0.7)
        for doc_id, row in actual.items()
    )
    labels = {
        doc_id: label
        for doc_id, label in read_column_by_id(large_data, "labels", "toxic").items()
        if is_held_out(doc_id)
    }
    assert (
        np.mean(
            [actual[doc_id]["predicted"] for doc_id, label in labels.items() if label]
        )
        >= 0.9
    )
    assert (
        np.mean(
            [
                actual[doc_id]["predicted"]
                for doc_id, label in labels.items()
                if not label
            ]
        )
        <= 0.01
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_data, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_data}/documents.parquet")
    flipped_labels = {
        doc_id: label ^ is_held_out(doc_id)
        for doc_id, label in read_column_by_id(sample_data, "labels", "toxic").items()
    }
    pq.write_table(
        pa.table(
            {"doc_id": list(flipped_labels), "toxic": list(flipped_labels.values())}
        ),
        tmp_path / "labels.parquet",
    )
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, sample_data),
    )
