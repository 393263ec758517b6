"""Approximate statistics in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.facts import get_payment_versions
from tallyward.operators.quality import sketches
from tallyward.queries.common import load_facts, load_silver


def rolling_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct counterparties each customer paid over rolling 7, 30 and 90 days."""
    return sketches.estimate_rolling_counterparties(
        get_payment_versions(load_silver(spark, data_dir))
    )


def distinct_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of senders, receivers and pairs per day, per month and overall."""
    return sketches.estimate_active_accounts(
        get_payment_versions(load_silver(spark, data_dir))
    )


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per currency, as a basis for monitoring thresholds."""
    return sketches.estimate_amount_percentiles(load_facts(spark, data_dir))


def heavy_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate heavy hitters: accounts that are the sender or receiver in at least 0.5% of rows."""
    return sketches.estimate_heavy_hitters(load_silver(spark, data_dir))
