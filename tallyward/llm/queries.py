"""Queries that run the corpus operators with production settings on full tables from a directory of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    count,
    count_if,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from tallyward.llm import pieces, toxicity, web_archives
from tallyward.llm.corpus import resolve_tokenizer_path, get_valid_labels
from tallyward.llm.exact_dedup import deduplicate
from tallyward.llm.jaccard_join import similar_groups
from tallyward.llm.mixing import plan_mix
from tallyward.llm.quality_classifier import classify
from tallyward.llm.quality_rules import BASE_RULES, apply_rules
from tallyward.llm.substring_dedup import remove_duplicate_substrings
from tallyward.llm.token_counts import count_tokens
from tallyward.sources.datasets import read_extract
from tallyward.sources.scratch import ScratchSpace

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
TOXICITY_THRESHOLD = 0.7
MIX_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_copies": 2}


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the co-trained quality classifier."""
    return classify(
        read_extract(spark, data_dir, "documents"),
        read_extract(spark, data_dir, "labels"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into SentencePiece ids and check that decoding restores the original text."""
    return pieces.encode_with_round_trip_check(
        read_extract(spark, data_dir, "documents"), resolve_tokenizer_path(PIECE_MODEL)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archive packages, then read them back and summarise each record."""
    packages = web_archives.write_packages(
        read_extract(spark, data_dir, "pages"), ScratchSpace(spark, "web-archives").path
    )
    return web_archives.read_records(web_archives.read_index(packages)).select(
        "page_id",
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components linked by a five-word shingle Jaccard similarity of at least 0.75."""
    return similar_groups(read_extract(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document and evaluate the default quality rules."""
    base_failed = arrays_overlap("broken", lit([rule.name for rule in BASE_RULES]))
    return apply_rules(read_extract(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("broken", ",").alias("broken_rules"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document, starting from an empty cache, and flag documents that exceed the context length."""
    documents = read_extract(spark, data_dir, "documents")
    with ScratchSpace(spark, "token-cache") as cache:
        counts_df = count_tokens(
            documents, resolve_tokenizer_path(COUNTING_TOKENIZER), cache.path
        )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the documents from training.

    Toxic labels in the training split are the known positives; the other labels only help estimate the class prior.
    """
    documents = read_extract(spark, data_dir, "documents")
    train_df = documents.filter(~_is_held_out())
    labels = get_valid_labels(
        read_extract(spark, data_dir, "labels"), "toxic", train_df
    )
    n_toxic, n_labelled = labels.agg(count_if(col("label") == 1), count("*")).first()
    model = toxicity.train(
        train_df, labels.filter("label = 1"), prior=(n_toxic + 0.5) / (n_labelled + 1)
    )
    return toxicity.score(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50 bytes or more that already occur in an earlier document."""
    return remove_duplicate_substrings(
        read_extract(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates after whitespace normalisation and identify the document to keep in each group."""
    return deduplicate(read_extract(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights 3, 1 and 2 to 150% of the corpus size, using each document at most twice."""
    return plan_mix(read_extract(spark, data_dir, "documents"), **MIX_CONFIG).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "copies",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
