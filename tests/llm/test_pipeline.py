"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallyward.llm.corpus import resolve_tokenizer_path
from tallyward.llm.queries import PIECE_MODEL
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    read_column_by_id,
    apply_random_edits,
    generate_text,
    make_partitioned_df,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_document(
    doc_id: int | None, text: str | None, source: str | None = None
) -> tuple:
    return doc_id, text, None, source, text and len(text) or None


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return 20 clean documents, then synthetic low-quality ones, duplicates, near-duplicates and edge cases."""
    rng = random.Random(11)
    clean = [generate_text(rng, 150) for _ in range(20)]
    texts = [*clean, *(generate_text(rng, 80).replace(" ", "$$$ ") for _ in range(10))]
    texts += [
        f"{clean[0]}\n",
        clean[1],
        apply_random_edits(rng, clean[2], 1),
        generate_text(rng, 100_000),
        None,
        "",
    ]
    return [
        *(make_document(n, text) for n, text in enumerate(texts)),
        make_document(5, clean[5]),
        make_document(None, f"{clean[6]}  "),
    ]


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.filter_quality, {*range(20, 30), 34, 35}),
        (corpus_pipeline.drop_exact_copies, {0, 31, 35}),
        (corpus_pipeline.drop_near_copies, {30, 31, 32}),
    ],
)
def test_filter_stage_drops_expected_rows_and_preserves_others(
    spark, tmp_path, rows, stage, dropped
):
    pq.write_table(
        pa.table({"doc_id": range(8, 28), "quality": [1] * 12 + [0] * 8}),
        tmp_path / "labels.parquet",
    )
    filtered_df = stage(spark, make_partitioned_df(spark, rows, SCHEMA), str(tmp_path))
    assert filtered_df.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
    assert_same_rows(filtered_df, [row for row in rows[:36] if row[0] not in dropped])


def test_mix_upsamples_documents_by_source_weight(spark):
    rows = [
        make_document(n, "one two", "first" if n < 10 else None) for n in range(20)
    ] + [make_document(None, "x"), make_document(20, None)]
    mixed_df = corpus_pipeline.mix_sources(
        spark, make_partitioned_df(spark, rows, SCHEMA), ""
    )
    assert_same_rows(mixed_df, rows[:10] * 2 + rows[10:20])


def test_encode_stage_tokenizes_every_row(spark, rows):
    tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    encoded_df = corpus_pipeline.encode_pieces(
        spark, make_partitioned_df(spark, rows, SCHEMA), ""
    )
    assert_same_rows(
        encoded_df.select("doc_id", "token_ids"),
        [(row[0], tokenizer.encode(row[1] or "")) for row in rows],
    )


def test_pipeline_handles_empty_input(spark, sample_data, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{sample_data}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_filters_deduplicates_and_tokenizes_sample_data(spark, sample_data):
    texts = read_column_by_id(sample_data, "documents", "text")
    labels = read_column_by_id(sample_data, "labels", "quality")
    tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    actual = corpus_pipeline.run(spark, sample_data).toArrow().to_pylist()
    copy_counts = Counter(row["doc_id"] for row in actual)
    assert all(
        tokenizer.decode(row["token_ids"]) == texts[row["doc_id"]] for row in actual
    )
    assert set(copy_counts.values()) == {1, 2} and len(copy_counts) > len(texts) / 2
    assert len({"".join(split_words(texts[doc_id])) for doc_id in copy_counts}) == len(
        copy_counts
    )
    assert sum(labels.get(doc_id) == 0 for doc_id in copy_counts) <= 1
