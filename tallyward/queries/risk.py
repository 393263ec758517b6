"""Risk score queries and analyst reports."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from tallyward.operators.facts import build_facts, last_day
from tallyward.operators.features import compute_labelled_features
from tallyward.operators.monitoring import case_files, register, risk
from tallyward.operators.quality import score_quality
from tallyward.operators.snapshots import (
    build_latest_customer_rows,
    build_latest_day_rows,
)
from tallyward.queries.common import (
    FIRST_BUILD_TIME,
    create_temp_warehouse,
    ingested_before,
    load_facts,
    load_silver,
    load_store,
    served,
)
from tallyward.sources.datasets import read_extract
from tallyward.sources.scratch import materialize

SNAPSHOT_DAY = date(2024, 8, 31)


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk score (0 to 100), alert level and primary signal for each customer-day."""
    return risk.score_days(load_store(spark, data_dir))


def risk_score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each high-risk customer-day's score into the contributions of the five signals."""
    return risk.explain_alerts(load_store(spark, data_dir))


def top_suspicious_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's 20 highest-risk accounts and the features behind their scores."""
    return risk.get_top_suspicious_customers(
        build_latest_day_rows(load_silver(spark, data_dir))
    )


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest day's alerts by severity."""
    return risk.summarise_alerts(build_latest_day_rows(load_silver(spark, data_dir)))


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the latest day's top five alerts as human-readable messages."""
    return risk.format_alert_messages(
        build_latest_day_rows(load_silver(spark, data_dir))
    )


def behaviour_evolution(
    spark: SparkSession, data_dir: str, customer_id: str | None = None
) -> DataFrame:
    """Compare weekly activity with its baseline over time, for one customer or the 20 most suspicious."""
    silver = load_silver(spark, data_dir)
    customers = (
        risk.get_top_suspicious_ids(build_latest_day_rows(silver))
        if customer_id is None
        else customer_id
    )
    return risk.get_behaviour_history(served(build_facts(silver)), customers)


def asof_risk_snapshot(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return each customer's latest risk score as of ``day``, even if they made no payment that day."""
    payments_as_of = load_silver(spark, data_dir).filter(to_date("tx_time") <= day)
    return risk.get_risk_as_of(build_latest_customer_rows(payments_as_of), day)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's successive high-risk days into episodes, one row per episode."""
    return risk.find_episodes(risk_scores(spark, data_dir))


def alert_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store 90 days of payments as evidence for each alert episode and return a summary per episode."""
    scores = materialize(risk_scores(spark, data_dir), "scores")
    evidence = create_temp_warehouse(spark).case_evidence
    episodes = materialize(risk.find_episodes(scores), "episodes")
    evidence.replace(case_files.gather_evidence(episodes, load_facts(spark, data_dir)))
    return case_files.summarise_evidence(episodes, evidence.read(), scores)


def risk_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against the laundering labels at each score threshold."""
    return score_quality.backtest(
        compute_labelled_features(load_facts(spark, data_dir))
    )


def risk_signal_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each of the five signals is zero or capped, and so cannot distinguish customers."""
    return score_quality.signal_saturation(load_store(spark, data_dir))


def alert_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alert level transitions between customers' consecutive active days."""
    return score_quality.level_transitions(risk_scores(spark, data_dir))


def alert_restatements(
    spark: SparkSession, data_dir: str, since: datetime = FIRST_BUILD_TIME
) -> DataFrame:
    """Find historical alerts raised or withdrawn by late or corrected payments ingested from ``since`` onwards.

    Each day is normally loaded the next day, so only dates before the last load prior to ``since`` are compared.
    """
    silver = load_silver(spark, data_dir)
    last_load_date = last_day(ingested_before(silver, since), to_date("ingested_at"))

    def score_history(df: DataFrame) -> DataFrame:
        return risk.score_days(
            served(build_facts(df).filter(col("feature_date") < last_load_date))
        )

    return score_quality.find_restated_alerts(
        score_history(ingested_before(silver, since)), score_history(silver)
    )


def entity_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest account risk scores by account holder."""
    accounts = read_extract(spark, data_dir, "bank_accounts")
    return risk.aggregate_holder_risk(
        build_latest_customer_rows(load_silver(spark, data_dir)), accounts
    )


def unknown_holder_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with payment activity that are unregistered or have no registered holder."""
    return register.find_unknown_holders(
        load_facts(spark, data_dir), read_extract(spark, data_dir, "bank_accounts")
    )


def own_account_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each holder's transfers between their own accounts."""
    accounts = read_extract(spark, data_dir, "bank_accounts")
    return register.find_own_account_transfers(load_facts(spark, data_dir), accounts)
