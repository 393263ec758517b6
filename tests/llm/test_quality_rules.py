"""Tests for the quality rules, checked against counts computed in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tallyward.llm import queries
from tallyward.llm.quality_rules import COUNT_COLUMNS, Rule, apply_rules
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_column_by_id,
    make_documents_df,
    generate_text,
    make_partitioned_df,
    split_words,
)


def compute_base_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_periodic_and_long_texts(spark):
    rng = random.Random(7)
    long_text = generate_text(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\na \n\n\n \n \na\r\na",
        "#*$%&|<>!",
        long_text,
        f"{long_text} {long_text[:999]}",
        "ha " * 30_000,
    ]
    texts += ["a " * count for count in range(7, 11)] + [
        "".join(rng.choices(["a ", "b\n"], k=40)) for _ in range(60)
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "x")]
    actual_df = apply_rules(make_partitioned_df(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS[:5]
    )
    assert_same_rows(
        actual_df, [(doc_id, *compute_base_counts(text)) for doc_id, text in rows]
    )


def test_each_default_rule_flags_its_target_defect(spark):
    rng = random.Random(8)
    words = split_words(generate_text(rng, 100))
    lines = [" ".join(split_words(generate_text(rng, 12))) for _ in range(10)]
    # Each case is clean text modified to violate exactly one rule.
    cases = {
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:40]),
        "word_length": " ".join([*words, "z" * 1000]),
        "symbols": " ".join(words) + " " + "#" * 11,
        "shouting": " ".join(words).upper(),
        "few_stop_words": " ".join(f"w{n}" for n in range(100)),
        "repeated_lines": "".join(f"{line}\nmenu\nmenu\n" for line in lines),
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... " for line in lines),
    }
    actual = collect_by_id(
        apply_rules(make_documents_df(spark, [*cases.values(), " ".join(words[:20])]))
    )
    assert [
        (actual[doc_id]["broken"], actual[doc_id]["kept"]) for doc_id in range(10)
    ] == [*(([name], False) for name in cases), ([], True)]


def test_ratio_thresholds_are_inclusive(spark):
    rule = Rule("symbols", "n_symbols", per="word_chars", low=0.07, high=0.29)
    actual = collect_by_id(
        apply_rules(
            make_documents_df(
                spark,
                [("#" * count).ljust(100, "x") for count in (6, 7, 29, 30)] + [""],
            ),
            [rule],
        )
    )
    assert [actual[doc_id]["kept"] for doc_id in range(5)] == [
        False,
        True,
        True,
        False,
        True,
    ]


def test_accepts_empty_input_and_rules_but_rejects_unknown_count_column(spark):
    assert apply_rules(make_documents_df(spark, [])).collect() == []
    assert apply_rules(make_documents_df(spark, [None]), rules=[]).first().kept
    with pytest.raises(ValueError, match="n_typos"):
        apply_rules(make_documents_df(spark, []), [Rule("typos", "n_typos", high=0)])


def test_plan_has_no_python_udf_or_shuffle_and_splits_each_text_once(
    spark, sample_data, capsys
):
    queries.quality_verdicts(spark, sample_data).where("kept").explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert len(re.findall(r"\bwords, regexp_extract_all", plan)) == 1


def test_query_matches_reference_counts_and_labels(spark, sample_data):
    actual = collect_by_id(queries.quality_verdicts(spark, sample_data))
    texts = read_column_by_id(sample_data, "documents", "text")
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        assert tuple(row[name] for name in COUNT_COLUMNS[:5]) == compute_base_counts(
            texts[doc_id]
        )
        assert row["base_failed"] == (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    labels = read_column_by_id(sample_data, "labels", "quality")
    label_matches = [
        actual[doc_id]["kept"] == label
        for doc_id, label in labels.items()
        if not actual[doc_id]["base_failed"]
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)


def test_ngrams_differing_by_one_word_are_not_counted_as_repeats(spark):
    ngram = list("abcdefgh")
    texts = [
        " ".join([*ngram, *ngram[:position], "x", *ngram[position + 1 :]])
        for position in range(9)
    ]
    actual_df = apply_rules(make_documents_df(spark, texts)).select(
        "doc_id", "n_repeat_words"
    )
    assert dict(actual_df.collect()) == {**dict.fromkeys(range(8), 0), 8: 16}
