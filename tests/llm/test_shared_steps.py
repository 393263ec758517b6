"""Tests for the helpers shared by corpus operators and for the package's README example."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tallyward import llm
from tallyward.llm import census
from tallyward.llm.arrays import mix, sort_with_indices, rebatch_by_key
from tallyward.llm.corpus import bounded_sample
from tallyward.llm.words import Words
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents_df, split_words

fast_settings = settings(max_examples=100, deadline=None, database=None)


@fast_settings
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**64 - 1)))
def test_sort_is_stable_for_small_and_large_keys(keys):
    sorted_keys, indices = sort_with_indices(np.array(keys, np.uint64))
    assert (sorted_keys.tolist(), indices.tolist()) == (
        sorted(keys),
        sorted(range(len(keys)), key=keys.__getitem__),
    )


@fast_settings
@given(st.lists(st.integers(0, 9)), st.integers(1, 7), st.integers(1, 80))
def test_rebatch_preserves_all_rows_and_never_splits_a_group(
    keys, batch_rows, target_size
):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    key_batches = [
        table["key"].to_pylist()
        for table in rebatch_by_key(batches, "key", target_size)
    ]
    assert [key for batch in key_batches for key in batch] == sorted(keys)
    assert all(key_batches) and sum(len(set(batch)) for batch in key_batches) == len(
        set(keys)
    )


@fast_settings
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*"aA\x00éÉ \n\x1c", "a" * 8, "b" * 8])).map("".join)
    )
)
def test_word_hashes_match_iff_words_match_ignoring_ascii_case(texts):
    actual = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word.encode().lower() for text in texts for word in split_words(text)]
    assert actual.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, actual.hashes)))
        == len(set(expected))
        == len(set(actual.hashes))
    )


@pytest.mark.parametrize("bits_per_hop", [12, 2])
def test_census_computes_document_frequency_with_direct_and_multi_hop_routing(
    spark, monkeypatch, bits_per_hop
):
    def compute_fingerprints(block: pa.Table) -> census.Fingerprints:
        block = block.sort_by("doc_id")
        ids = block["doc_id"].to_numpy()
        return census.Fingerprints(
            mix(block["key"].to_numpy()), ids, ids.astype(np.uint32)
        )

    def attach_doc_counts(
        block: pa.Table, shared: census.SharedFingerprints
    ) -> pa.Table:
        doc_counts, tags = shared.look_up(mix(block["key"].to_numpy()))
        return pa.table(
            {
                "key": block["key"],
                "holders": doc_counts.astype(int),
                "tag": tags.astype(int),
            }
        )

    monkeypatch.setattr(census, "_BITS_PER_HOP", bits_per_hop)
    df = spark.range(6000).selectExpr(
        "id div 20 + 1 AS doc_id", "IF(id % 7 = 0, -1, xxhash64(id) % 3000) AS key"
    )
    doc_count_sql = "count(DISTINCT doc_id)"
    expected_df = df.groupBy("key").agg(
        expr(doc_count_sql), expr(f"IF({doc_count_sql} > 1, min(doc_id), 0)")
    )
    actual_df = census.map_blocks_with_counts(
        df,
        60,
        compute_fingerprints,
        attach_doc_counts,
        "key long, holders long, tag long",
    )
    assert_same_rows(actual_df.distinct(), expected_df)


def test_bounded_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    df = spark.range(5000).toDF("doc_id")
    assert bounded_sample(df, 5000, 100).count() == 100
    assert_same_rows(
        bounded_sample(df, 5000, 100), bounded_sample(df.repartition(7), 5000, 100)
    )


def test_readme_example_runs(spark, tmp_path, capsys):
    make_documents_df(spark, ["a text", "A text", "another"]).write.parquet(
        str(tmp_path / "crawl")
    )
    (example,) = re.findall(
        r"```python\n(.*?)```",
        Path(llm.__file__).with_name("README.md").read_text(),
        re.DOTALL,
    )
    exec(
        re.sub(
            r'"(crawl|seen)"', lambda match: repr(str(tmp_path / match[1])), example
        ),
        {},
    )
    assert "too_short" in capsys.readouterr().out
