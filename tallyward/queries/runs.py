"""Audit reports on the latest runs' changes to the serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.quality import runs
from tallyward.sources.datasets import read_extract


def _read_audit_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "feature_store_audit")


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, customers and feature dates written by each of the two latest runs."""
    return runs.summarise_runs(_read_audit_extract(spark, data_dir))


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row and customer counts between the two latest runs."""
    return runs.compare_runs(_read_audit_extract(spark, data_dir))


def run_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the feature dates refreshed by each of the two latest runs."""
    return runs.summarise_runs_by_day(_read_audit_extract(spark, data_dir))


def run_footprint_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two latest runs' row counts and the net change for each feature date."""
    return runs.compare_runs_by_day(_read_audit_extract(spark, data_dir))


def run_footprint_top_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten feature dates whose row counts differ most between the two latest runs."""
    return runs.find_largest_changes(_read_audit_extract(spark, data_dir))


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many runs produced each feature date's served rows, with the oldest and newest run times."""
    return runs.freshness(_read_audit_extract(spark, data_dir))
