"""Risk monitoring on the serving table: scores, alerts and their history.

A ``snapshot`` holds the serving rows for one day, usually selected by ``serving.filter_latest_day``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    format_string,
    lag,
    lit,
    struct,
    when,
)

from tallyward.functions import scoring
from tallyward.functions.numeric import round_half_up
from tallyward.functions.windows import entity_day_window, days_since_previous
from tallyward.operators.monitoring.register import holdings
from tallyward.operators.numbering import get_top_n_rows
from tallyward.operators.serving import get_latest_per_customer
from tallyward.schemas import FEATURE_KEY

SCORE_COLUMNS = ("risk_score", "alert_level", "primary_signal")

_DISPLAY_RATIOS = (
    "velocity_spike_ratio_7d",
    "cross_currency_ratio_30d",
    "amount_max_to_avg_ratio_7d",
    "counterparty_concentration_30d",
)


def with_scores(features: DataFrame) -> DataFrame:
    """Add the risk score, alert level and primary signal to serving rows."""
    return features.withColumn("risk_score", scoring.risk_score()).withColumns(
        {
            "alert_level": scoring.alert_level(col("risk_score")),
            "primary_signal": scoring.primary_signal(),
        }
    )


def score_days(features: DataFrame) -> DataFrame:
    """Return the risk score, alert level and primary signal for each customer and day."""
    return with_scores(features).select(*FEATURE_KEY, *SCORE_COLUMNS)


def get_top_suspicious_customers(snapshot: DataFrame, limit: int = 20) -> DataFrame:
    """Return the highest-risk customers in a snapshot, with the features that explain their scores."""
    scored = with_scores(snapshot).withColumns(
        {name: round_half_up(col(name), 2) for name in _DISPLAY_RATIOS}
    )
    order_by = [
        desc("risk_score"),
        desc("velocity_spike_ratio_7d"),
        desc("tx_count_7d"),
        asc("customer_id"),
    ]
    return get_top_n_rows(scored, order_by, limit, "risk_rank").select(
        "risk_rank",
        *FEATURE_KEY,
        "risk_score",
        "alert_level",
        *_DISPLAY_RATIOS,
        "tx_count_7d",
        "tx_count_90d",
        "days_since_last_tx",
        "primary_signal",
    )


def summarise_alerts(snapshot: DataFrame) -> DataFrame:
    """Return a one-row summary of a snapshot's alerts. Each count includes the higher severity levels."""
    score = col("risk_score")
    return with_scores(snapshot).agg(
        F.max("feature_date").alias("latest_feature_date"),
        count_if(score >= scoring.CRITICAL_SCORE).alias("critical_alerts"),
        count_if(score >= scoring.HIGH_SCORE).alias("active_alerts"),
        count_if(score >= scoring.ELEVATED_SCORE).alias("monitored_accounts"),
        F.max(score).alias("max_risk_score"),
        round_half_up(avg(score), 1).alias("avg_risk_score"),
    )


def format_alert_messages(snapshot: DataFrame, limit: int = 5) -> DataFrame:
    """Format a snapshot's highest-scoring alerts as messages for analysts."""
    message = format_string(
        "Customer %s on %s: %s. 7d activity=%,d, cross-currency ratio 30d=%.2f.",
        "customer_id",
        col("feature_date").cast("string"),
        "primary_signal",
        "tx_count_7d",
        "cross_currency_ratio_30d",
    )
    label = format_string("%s | score %.1f", "alert_level", "risk_score")
    top_alerts = get_top_suspicious_customers(snapshot, limit).filter(
        col("risk_score") >= scoring.HIGH_SCORE
    )
    return top_alerts.select(
        "risk_rank",
        "customer_id",
        label.alias("severity_label"),
        message.alias("message"),
    )


def explain_alerts(
    features: DataFrame, threshold: float = scoring.HIGH_SCORE
) -> DataFrame:
    """Return each signal's contribution to the score for every customer and day at or above ``threshold``."""
    points = (
        value.alias(f"{signal}_points")
        for signal, value in scoring.risk_points().items()
    )
    return (
        with_scores(features)
        .filter(col("risk_score") >= threshold)
        .select(*FEATURE_KEY, "risk_score", *points)
    )


def get_behaviour_history(
    features: DataFrame, customer_ids: str | Sequence[str] | None = None
) -> DataFrame:
    """Return the 7-day activity, its 90-day baseline and the risk score per day for the given customers.

    IDs are passed as literals, so they cannot inject SQL. If ``customer_ids`` is None, all customers are included.
    """
    if customer_ids is not None:
        id_list = (
            [customer_ids] if isinstance(customer_ids, str) else list(customer_ids)
        )
        features = features.filter(col("customer_id").isin(id_list))
    return features.select(
        *FEATURE_KEY,
        "tx_count_7d",
        round_half_up(col("tx_count_90d") / 90.0 * 7.0, 2).alias(
            "tx_count_90d_baseline_7d"
        ),
        "tx_amount_sum_7d",
        round_half_up(col("tx_amount_sum_90d") / 90.0 * 7.0, 2).alias(
            "tx_amount_90d_baseline_7d"
        ),
        "cross_currency_ratio_30d",
        "velocity_spike_ratio_7d",
        scoring.risk_score().alias("risk_score"),
    )


def get_top_suspicious_ids(snapshot: DataFrame, limit: int = 20) -> list[str]:
    """Collect the IDs from ``get_top_suspicious_customers``. Filtering on literal IDs enables row group skipping."""
    return [
        row.customer_id
        for row in get_top_suspicious_customers(snapshot, limit)
        .select("customer_id")
        .collect()
    ]


def get_risk_as_of(features: DataFrame, as_of_date: date) -> DataFrame:
    """Return each customer's latest risk score on or before ``as_of_date``, with its age in days."""
    latest = with_scores(
        get_latest_per_customer(features.filter(col("feature_date") <= as_of_date))
    )
    age_days = datediff(lit(as_of_date), "feature_date").cast("bigint")
    return latest.select(*FEATURE_KEY, age_days.alias("age_days"), *SCORE_COLUMNS)


def find_episodes(
    scores: DataFrame, threshold: float = scoring.HIGH_SCORE, max_gap_days: int = 7
) -> DataFrame:
    """Sessionize alert days into episodes. A score below ``threshold`` or a gap over ``max_gap_days`` ends one."""
    score = col("risk_score")
    continues_episode = (lag(score).over(entity_day_window()) >= threshold) & (
        days_since_previous() <= max_gap_days
    )
    alerts = scores.withColumn("continues", continues_episode).filter(
        score >= threshold
    )
    start_marker = expr("IF(continues, NULL, feature_date)")
    start_date = F.max(start_marker).over(
        entity_day_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    peak = F.min(struct(-score, "feature_date", "primary_signal"))
    return (
        alerts.withColumn("start_date", start_date)
        .groupBy("customer_id", "start_date")
        .agg(
            F.max("feature_date").alias("end_date"),
            count("*").alias("alert_days"),
            F.max(score).alias("peak_score"),
            peak["feature_date"].alias("peak_date"),
            peak["primary_signal"].alias("peak_signal"),
        )
    )


def aggregate_holder_risk(features: DataFrame, register: DataFrame) -> DataFrame:
    """Roll each account's latest score up to its holders in the account register."""
    latest = with_scores(get_latest_per_customer(features)).selectExpr(
        "customer_id AS account_id", "risk_score"
    )
    score = col("risk_score")
    riskiest = F.min(when(score.isNotNull(), struct(-score, "account_id")))
    return (
        holdings(register)
        .join(latest, "account_id", "left")
        .groupBy("entity_id")
        .agg(
            count("*").alias("accounts"),
            count(score).alias("scored_accounts"),
            count_if(score >= scoring.HIGH_SCORE).alias("alert_accounts"),
            F.max(score).alias("max_risk_score"),
            riskiest["account_id"].alias("riskiest_account"),
        )
    )
