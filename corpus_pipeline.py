"""Training data pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage consumes the full output of the previous one, and all but the last return the ``documents`` schema.

Null texts, very long texts and ties are handled by each stage's underlying operator. Missing metadata columns are
filled with null, extra columns are dropped, and empty input gives empty output. The first four stages are keyed on
``doc_id``: rows with a null id are dropped, and duplicate ids resolve to the row with the longest text. Only source
mixing emits duplicate rows, which is intentional.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, length, lit, row_number, sequence

from tallyward.llm import pieces
from tallyward.llm.corpus import resolve_tokenizer_path, workspace
from tallyward.llm.exact_dedup import deduplicate
from tallyward.llm.jaccard_join import similar_groups
from tallyward.llm.mixing import plan_mix
from tallyward.llm.quality_classifier import classify
from tallyward.llm.queries import MIX_CONFIG, PIECE_MODEL
from tallyward.sources.datasets import read_extract
from tallyward.sources.scratch import materialize

DOCUMENT_COLUMNS = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "long",
}


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier co-trained on these documents and their ``labels``."""
    docs = _cast_to_document_schema(docs)
    return _filter_by_doc_ids(
        docs, classify(docs, read_extract(spark, sf_dir, "labels")).filter("kept")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, ignoring whitespace. Keep the longest document, breaking ties by smallest id."""
    docs = _cast_to_document_schema(docs).filter("doc_id IS NOT NULL")
    return _filter_by_doc_ids(docs, deduplicate(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each cluster."""
    docs = _cast_to_document_schema(docs)
    return _filter_by_doc_ids(
        docs, similar_groups(docs).filter("doc_id = component_id")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Repeated rows keep the original ``doc_id``."""
    docs = _cast_to_document_schema(docs).filter("doc_id IS NOT NULL")
    copy_counts = (
        plan_mix(docs, **MIX_CONFIG)
        .groupBy("doc_id")
        .agg(F.max("copies").alias("copies"))
    )
    sampled_docs = _deduplicate_by_doc_id(
        docs.join(copy_counts.filter("copies > 0"), "doc_id")
    )
    return sampled_docs.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        *DOCUMENT_COLUMNS
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row's text as SentencePiece ``token_ids`` and flag whether it round-trips through decoding."""
    return pieces.encode_with_round_trip_check(
        _cast_to_document_schema(docs),
        resolve_tokenizer_path(PIECE_MODEL),
        ["doc_id", "lang", "source"],
    )


PIPELINE_STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` extract in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_extract(spark, sf_dir, "documents")
    with workspace(spark, "pipeline") as scratch:
        for _, stage in PIPELINE_STAGES[:-1]:
            docs = scratch.save(stage(spark, docs, sf_dir))
        name, last_stage = PIPELINE_STAGES[-1]
        return materialize(last_stage(spark, docs, sf_dir), name)


def _cast_to_document_schema(docs: DataFrame) -> DataFrame:
    columns = {
        name: col(name) if name in docs.columns else lit(None)
        for name in DOCUMENT_COLUMNS
    }
    return docs.select(
        *(
            columns[name].try_cast(dtype).alias(name)
            for name, dtype in DOCUMENT_COLUMNS.items()
        )
    )


def _filter_by_doc_ids(docs: DataFrame, ids_to_keep: DataFrame) -> DataFrame:
    return _deduplicate_by_doc_id(
        docs.join(ids_to_keep.select("doc_id"), "doc_id", "left_semi")
    )


def _deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the longest text per ``doc_id``. Adds no shuffle once a join has partitioned the rows by that key."""
    longest_first = Window.partitionBy("doc_id").orderBy(
        desc(length("text")), *docs.columns
    )
    return (
        docs.withColumn("place", row_number().over(longest_first))
        .filter("place = 1")
        .drop("place")
    )
