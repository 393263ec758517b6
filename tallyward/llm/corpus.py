"""Shared Spark helpers for the corpus operators: input columns, scratch space and label sampling."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from tallyward.session import configure
from tallyward.sources.scratch import ScratchSpace

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8 text, replacing null with the empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def select_id_and_text(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns`` to avoid name collisions with an operator's columns."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty(), *extra_columns
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[ScratchSpace]:
    """Provide scratch space for a multi-step job, with shuffle file cleanup enabled.

    Each step writes a table to the shared checkpoint directory, from which the job recovers after executor
    loss. A step's shuffle files are therefore deleted as soon as its table is written.
    """
    previous_setting = configure(spark).conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with ScratchSpace(spark, label) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def get_valid_labels(
    labels: DataFrame, label_col: str, documents: DataFrame
) -> DataFrame:
    """Return ``(doc_id, label)`` for ``documents`` labelled 0 or 1 in ``label_col``, excluding those with both."""
    typed_labels = labels.select(
        col("doc_id").cast("long").alias("doc_id"),
        col(label_col).try_cast("int").alias("label"),
    )
    min_max_exprs = F.min("label").alias("label"), F.max("label").alias("top")
    label_ranges = (
        typed_labels.filter("label IN (0, 1)").groupBy("doc_id").agg(*min_max_exprs)
    )
    return (
        label_ranges.filter("label = top")
        .drop("top")
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )


def bounded_sample(df: DataFrame, row_count: int, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` of the ``row_count`` input rows by hashing ``doc_id``."""
    sample_hash = xxhash64(lit("sample"), "doc_id")
    # Pre-filter so that the input to the final top-k stays near max_rows, regardless of the partition count.
    fraction = (1.25 * max_rows + 50) / max(row_count, 1)
    return (
        df.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash, "doc_id")
        .limit(max_rows)
    )
