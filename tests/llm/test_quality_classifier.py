"""Tests for the co-trained quality classifier, evaluated on held-out labels."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallyward.llm import quality_classifier, queries
from tallyward.llm.logistic import fit_logistic, sigmoid
from tallyward.llm.quality_classifier import CoTrainingConfig, classify
from tallyward.sources.datasets import create_arrow_dataframe, read_extract
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_column_by_id,
    make_documents_df,
    generate_text,
    make_partitioned_df,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int"


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    model = fit_logistic(
        features, rng.random(20_000) < sigmoid(features @ [2.0, -1.0] + 0.5), ridge=0.01
    )
    assert [*model.weights, model.bias] == pytest.approx([2.0, -1.0, 0.5], abs=0.08)


def test_predicts_held_out_labels_with_calibrated_scores(spark, large_data):
    documents_df, labels_df = (
        read_extract(spark, large_data, name) for name in ("documents", "labels")
    )
    model = quality_classifier.train(
        documents_df,
        labels_df.filter("doc_id % 2 = 0"),
        CoTrainingConfig(max_labelled=400),
    )
    assert min(model.pseudo_labels.values()) > 1000
    predictions = collect_by_id(quality_classifier.score(documents_df, model))
    held_out = [
        (predictions[doc_id], label)
        for doc_id, label in read_column_by_id(large_data, "labels", "quality").items()
        if doc_id % 2
    ]
    for target_label, min_recall in ((1, 0.99), (0, 0.95)):
        assert (
            np.mean(
                [
                    row["kept"] == label
                    for row, label in held_out
                    if label == target_label
                ]
            )
            >= min_recall
        )
    mse = {
        name: np.mean([(row[name] - label) ** 2 for row, label in held_out])
        for name in ("score", "page_score")
    }
    assert mse["score"] < 0.01 and mse["page_score"] < np.var(
        [label for _, label in held_out]
    )


def test_co_training_improves_page_view_accuracy_on_unlabelled_sources(spark):
    rng = random.Random(2)

    def make_document(doc_id: int, source: str) -> tuple:
        # Simulate low-quality documents by corrupting clean text.
        text = generate_text(rng, 80)
        return (
            doc_id,
            text.replace("a", "#") if source.startswith("bad") else text,
            "en",
            source,
            len(text),
        )

    sources = ["good", "bad"] * 40 + ["good unlabelled", "bad unlabelled"] * 100
    documents_df = make_partitioned_df(
        spark,
        [make_document(n, source) for n, source in enumerate(sources)],
        DOCUMENT_SCHEMA,
    )
    labels_df = create_arrow_dataframe(
        spark, [(n, 1 - n % 2) for n in range(80)], LABEL_SCHEMA
    )

    def compute_page_accuracy(rounds: int) -> float:
        predictions = collect_by_id(
            classify(documents_df, labels_df, settings=CoTrainingConfig(rounds=rounds))
        )
        return np.mean(
            [
                (predictions[n]["page_score"] > 0.5) == (n % 2 == 0)
                for n in range(80, 280)
            ]
        )

    assert compute_page_accuracy(0) < 0.7 and compute_page_accuracy(2) > 0.95


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(3)
    rows = [
        (n, generate_text(rng, 60) if n % 2 else "$$$ " * 60, "en", "web", 300)
        for n in range(40)
    ]
    rows += [
        (100 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[1],
        (None, generate_text(rng, 60), "", "", -5),
        (200, generate_text(rng, 200_000), "en", "web", 2**62),
    ]
    labels = [
        *((n, n % 2) for n in range(30)),
        (1, 1),
        (3, 0),
        (31, None),
        (None, 1),
        (999, 0),
        (33, 7),
    ]
    predictions = classify(
        make_partitioned_df(spark, rows, DOCUMENT_SCHEMA),
        create_arrow_dataframe(spark, labels, LABEL_SCHEMA),
    ).collect()
    assert sorted(str(row.doc_id) for row in predictions) == sorted(
        str(row[0]) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.kept == (row.score >= 0.5) for row in predictions
    )
    assert {row.doc_id for row in predictions if row.kept} >= {
        *range(1, 40, 2),
        None,
        200,
    }
    assert {row.doc_id for row in predictions if not row.kept} >= {*range(0, 40, 2)}
    assert {row.doc_id for row in predictions if row.score == 0} == {100, 101, 102}


def test_keeps_all_documents_when_there_are_no_negative_labels(spark):
    documents_df = make_documents_df(spark, ["some text", "other text"])
    assert [
        row.score
        for row in classify(
            documents_df, create_arrow_dataframe(spark, [], LABEL_SCHEMA)
        ).collect()
    ] == [0.5, 0.5]
    assert all(
        row.kept
        for row in classify(
            documents_df, create_arrow_dataframe(spark, [(0, 1)], LABEL_SCHEMA)
        ).collect()
    )
    assert (
        classify(
            make_documents_df(spark, []),
            create_arrow_dataframe(spark, [(0, 1)], LABEL_SCHEMA),
        ).collect()
        == []
    )


def test_query_scores_every_document(spark, sample_data):
    predictions = collect_by_id(queries.quality_scores(spark, sample_data))
    assert (
        predictions.keys() == read_column_by_id(sample_data, "documents", "text").keys()
    )
    assert (
        np.mean(
            [
                predictions[n]["kept"] == label
                for n, label in read_column_by_id(
                    sample_data, "labels", "quality"
                ).items()
            ]
        )
        > 0.98
    )
