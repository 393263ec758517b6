"""Feature statistics and models trained on the features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.features import compute_labelled_features
from tallyward.operators.models import behaviour, classifier
from tallyward.operators.quality import correlation, feature_quality
from tallyward.operators.snapshots import build_latest_customer_rows
from tallyward.queries.common import load_facts, load_silver, load_store, served
from tallyward.sources.scratch import ScratchSpace

# Models train on data before this date and score data on or after it.
TRAINING_CUTOFF = date(2024, 8, 1)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the served features to help identify redundant ones."""
    return correlation.compute_correlation_matrix(
        load_store(spark, data_dir), feature_quality.CORRELATED_FEATURES
    )


def feature_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first five principal components of the served features and their explained variance."""
    return correlation.compute_principal_components(
        feature_correlation(spark, data_dir)
    )


def feature_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each computed feature for target leakage, zero variance, redundancy and a high null rate."""
    return feature_quality.evaluate_features(
        compute_labelled_features(load_facts(spark, data_dir))
    )


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each computed feature's information value (IV) against the daily laundering label."""
    return feature_quality.information_value(
        compute_labelled_features(load_facts(spark, data_dir))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift for four served features."""
    return feature_quality.compute_monthly_drift(load_store(spark, data_dir))


def customer_day_anomalies(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Compute anomaly scores for customer-days on or after ``cutoff``, using earlier days as the baseline."""
    return behaviour.score_anomalies(load_store(spark, data_dir), cutoff)


def behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by their most recent behaviour."""
    return behaviour.segment_customers(
        build_latest_customer_rows(load_silver(spark, data_dir))
    )


def laundering_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on payments before ``cutoff`` and predict the laundering probability of those on or after it."""
    facts = load_facts(spark, data_dir)
    return classifier.train_and_score(
        facts, served(facts), cutoff, ScratchSpace(spark, "model").path
    ).payments
