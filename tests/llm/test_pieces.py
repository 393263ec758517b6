"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import random
import struct
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tallyward.llm import pieces, queries
from tallyward.llm.corpus import resolve_tokenizer_path
from tallyward.llm.piece_model import PieceModel, Segmenter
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


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


def write_unigram_model(path: Path, scores: dict[str, float]) -> str:
    """Write a unigram model with synthetic pieces and no byte fallback as a hand-encoded protobuf."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([8 * field_number + 2, len(payload)]) + payload

    entries = [
        ("<unk>", 0.0, 2),
        ("<s>", 0.0, 3),
        ("</s>", 0.0, 3),
        *((piece, score, 1) for piece, score in scores.items()),
    ]
    serialized = [
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in entries
    ]
    path.write_bytes(
        b"".join(serialized)
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )
    return str(path)


def test_edge_case_and_long_texts_match_library_and_round_trip(
    spark, model_path, library
):
    rng = random.Random(2)
    vocabulary = [library.id_to_piece(n).replace("▁", " ") for n in range(259, 32_000)]
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> </s> <unk> <0x41>",
        "a▁b ▁",
        generate_text(rng, 100_000),
        "ab" * 40_000,
        "ab" * 39_000 + "c",
    ]
    texts += [f"x{' ' * count}y{' ' * count}" for count in range(40)] + [
        "=" * count for count in range(70)
    ]
    texts += ["".join(rng.choices(vocabulary, k=40)) for _ in range(300)]
    texts += ["".join(rng.choices("aeéèêtn  \n.", k=60)) for _ in range(300)]
    encoded_df = pieces.encode(make_documents_df(spark, texts), model_path)
    actual = collect_by_id(pieces.decode(encoded_df, model_path, encoded_df.columns))
    for doc_id, text in enumerate(texts):
        assert actual[doc_id]["token_ids"] == library.encode(text or "")
        assert actual[doc_id]["text"] == (text or "").replace("▁", " ")


def test_unigram_model_selects_highest_scoring_segmentation(spark, tmp_path):
    rng = random.Random(3)
    vocabulary = [
        "▁",
        *"abc",
        *(
            rng.choice(["▁", ""]) + "".join(rng.choices("abc", k=rng.randint(2, 5)))
            for _ in range(90)
        ),
    ]
    path = write_unigram_model(
        tmp_path / "unigram.model",
        {piece: -rng.randint(64, 640) / 64 for piece in vocabulary},
    )
    texts = [
        "".join(rng.choices("aaabbbccc ?!", k=rng.randint(0, 50))) for _ in range(400)
    ]
    expected = list(enumerate(SentencePieceProcessor(model_file=path).encode(texts)))
    assert_same_rows(pieces.encode(make_documents_df(spark, texts), path), expected)


def test_segmenter_reuses_shared_prefix(model_path):
    segmenter = Segmenter(PieceModel.load(model_path))
    assert segmenter.segment(["▁internal", "??????est"], [0, 6]) == segmenter.segment(
        ["▁internal", "▁interest"], [0, 0]
    )


def test_rejects_pieces_that_span_words(tmp_path):
    with pytest.raises(ValueError, match="span words"):
        PieceModel.load(
            write_unigram_model(tmp_path / "phrases.model", {"▁of▁the": -1.0})
        )


def test_decode_matches_library_for_arbitrary_ids(spark, model_path, library):
    rng = random.Random(4)
    sequences = [
        [rng.randrange(rng.choice([3, 259, 32_000])) for _ in range(rng.randint(0, 6))]
        for _ in range(500)
    ]
    # The library does not combine bytes into a character when a control piece separates them.
    sequences = [ids for ids in sequences if not any(n in (1, 2) for n in ids[1:-1])]
    rows = [*enumerate(sequences), (-1, None), (-2, [None, -5, 32_000])]
    expected = [
        *((n, library.decode(ids) if ids else "") for n, ids in enumerate(sequences)),
        (-1, ""),
        (-2, library.decode([0] * 3)),
    ]
    assert_same_rows(
        pieces.decode(
            create_arrow_dataframe(spark, rows, "doc_id long, token_ids array<int>"),
            model_path,
        ),
        expected,
    )


def test_returns_one_output_row_per_input_row(spark, model_path, library):
    documents_df = make_partitioned_df(
        spark, [(1, "same"), (1, "same"), (None, "no id")]
    )
    expected = [(1, library.encode("same"))] * 2 + [(None, library.encode("no id"))]
    assert_same_rows(
        pieces.encode(documents_df, model_path, ["doc_id", "token_ids"]), expected
    )
    for texts in ([], [None], [""]):
        decoded_df = pieces.decode(
            pieces.encode(make_documents_df(spark, texts), model_path), model_path
        )
        assert decoded_df.filter(col("text") == "").count() == len(texts)


def test_query_matches_library_token_ids_on_sample_data(spark, sample_data, library):
    actual = collect_by_id(queries.piece_round_trip(spark, sample_data))
    expected = {
        doc_id: library.encode(text)
        for doc_id, text in read_column_by_id(sample_data, "documents", "text").items()
    }
    assert {doc_id: row["token_ids"] for doc_id, row in actual.items()} == expected
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"])
        for row in actual.values()
    )
