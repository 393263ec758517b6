"""Data quality tests, profiling and audits for the warehouse layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyward.operators.facts import build_facts
from tallyward.operators.features import compute_features, add_lineage_columns
from tallyward.operators.pairs import summarise_pairs
from tallyward.operators.quality import audits, profiling
from tallyward.operators.quality.checks import run_checks
from tallyward.operators.serving import build_serving_rows
from tallyward.operators.snapshots import build_customer_facts, build_recent_rows
from tallyward.queries.common import (
    RUN_TIME,
    load_bronze,
    load_facts,
    load_silver,
    load_store,
    served,
)
from tallyward.schemas import FACT_BUSINESS_COLUMNS, FEATURE_KEY, PAYMENT_KEY
from tallyward.sources.archive import filter_record_lines
from tallyward.sources.datasets import read_extract

# Date range in which a partition is expected every day.
FIRST_DELIVERY_DAY = date(2024, 1, 1)
LAST_DELIVERY_DAY = date(2024, 9, 30)


def _build_feature_layers(facts: DataFrame) -> dict[str, DataFrame]:
    features = add_lineage_columns(compute_features(facts), RUN_TIME)
    return {"fact": facts, "features": features, "store": build_serving_rows(features)}


def schema_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all declared schema tests on silver and its four downstream tables."""
    silver = load_silver(spark, data_dir)
    facts = build_facts(silver)
    return run_checks(
        {
            "silver": silver,
            "pairs": summarise_pairs(facts),
            **_build_feature_layers(facts),
        }
    )


def fact_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, date range and amount statistics for the fact table."""
    return profiling.describe_facts(load_facts(spark, data_dir))


def feature_store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and date range for the serving table."""
    return profiling.describe_store(load_store(spark, data_dir))


def layer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the fact, feature and serving tables."""
    return profiling.funnel(_build_feature_layers(load_facts(spark, data_dir)))


def layer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column names and types of the fact, feature and serving tables in schema order."""
    return profiling.list_columns(_build_feature_layers(load_facts(spark, data_dir)))


def fact_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each business column in the fact table."""
    return profiling.null_rates(load_facts(spark, data_dir), FACT_BUSINESS_COLUMNS)


def fact_preview(spark: SparkSession, data_dir: str, count: int = 500) -> DataFrame:
    """Return a deterministic preview of the latest payments."""
    return profiling.preview(
        load_facts(spark, data_dir).drop("transaction_key"), PAYMENT_KEY, count
    )


def feature_store_preview(
    spark: SparkSession, data_dir: str, count: int = 500
) -> DataFrame:
    """Return a deterministic preview of the latest serving rows."""
    return profiling.preview(
        build_recent_rows(load_silver(spark, data_dir), count), FEATURE_KEY, count
    )


def feature_sample(
    spark: SparkSession, data_dir: str, rate: float = 0.001, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of the serving table.

    Sampling hashes only the row key, so features are needed only for customers with a sampled date.
    """
    silver = load_silver(spark, data_dir)
    sampled = profiling.sample_by_key_hash(build_facts(silver), FEATURE_KEY, rate, seed)
    return profiling.sample_by_key_hash(
        served(build_customer_facts(silver, sampled)), FEATURE_KEY, rate, seed
    )


def timestamp_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and validity of payment timestamps in bronze and silver."""
    bronze_profile, silver_profile = (
        profiling.profile_times(loader(spark, data_dir)).select(
            lit(layer).alias("layer"), "*"
        )
        for layer, loader in (("bronze", load_bronze), ("silver", load_silver))
    )
    return bronze_profile.union(silver_profile)


def bronze_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and distinct counts and the maximum length for each bronze string column."""
    return profiling.profile_text(load_bronze(spark, data_dir))


def pending_partitions(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_DELIVERY_DAY,
    last: date = LAST_DELIVERY_DAY,
) -> DataFrame:
    """List partition dates not yet loaded, with counts of load attempts and pending files."""
    manifest = read_extract(spark, data_dir, "ingestion_manifest")
    return audits.find_pending_dates(
        manifest, read_extract(spark, data_dir, "landing_lines"), first, last
    )


def cleaning_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records read, dropped (by reason) and retained during cleaning, per landing folder."""
    archive = read_extract(spark, data_dir, "landing_lines")
    return audits.compute_cleaning_metrics(filter_record_lines(archive), archive)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and the number of rows outside the 90-day lookback window for each load."""
    return audits.summarise_late_arrivals(load_silver(spark, data_dir))


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments found in both layers, only in bronze and only in silver, per day."""
    return audits.reconcile(load_bronze(spark, data_dir), load_silver(spark, data_dir))


def daily_volume_monitor(
    spark: SparkSession, data_dir: str, last: date = LAST_DELIVERY_DAY
) -> DataFrame:
    """Compare daily payment counts with a same-weekday baseline to detect missing loads and volume spikes."""
    return audits.compare_volume_to_baseline(load_facts(spark, data_dir), last)


def account_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account IDs that differ from a more common ID only in case or surrounding whitespace."""
    return audits.id_variants(load_facts(spark, data_dir))
