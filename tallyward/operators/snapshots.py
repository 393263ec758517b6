"""Compute subsets of the serving table directly from silver when no stored table is available.

Each function first finds the relevant keys from a narrow projection. The keys are materialised so that Spark
knows their actual size and broadcasts them only if they are small. Features are computed from matching rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr

from tallyward.operators.facts import build_facts, last_day
from tallyward.operators.features import (
    LONGEST_WINDOW,
    compute_features,
    compute_features_since,
)
from tallyward.operators.serving import get_latest_per_customer, build_serving_rows
from tallyward.sources.scratch import materialize


def build_customer_facts(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Build all facts for the senders listed in the ``customer_id`` column of ``customers``."""
    senders = materialize(
        customers.selectExpr("customer_id AS account2").distinct(), "senders"
    )
    return build_facts(silver.join(senders, "account2", "left_semi"))


def build_latest_day_rows(silver: DataFrame) -> DataFrame:
    """Build the serving rows for the latest date overall."""
    facts = build_facts(silver)
    latest_date = last_day(facts)
    latest_facts = facts.filter(col("feature_date") == latest_date)
    return build_serving_rows(
        compute_features_since(build_customer_facts(silver, latest_facts), latest_date)
    )


def build_recent_rows(silver: DataFrame, min_rows: int) -> DataFrame:
    """Build the serving rows for the latest dates, going back only as far as needed to reach ``min_rows`` rows."""
    facts = build_facts(silver)
    daily_counts = (
        facts.groupBy("feature_date")
        .agg(count_distinct("customer_id"))
        .orderBy(desc("feature_date"))
    )
    start_date, total_rows = None, 0
    for start_date, row_count in daily_counts.take(min_rows):
        total_rows += row_count
        if total_rows >= min_rows:
            break
    recent_facts = facts.filter(col("feature_date") >= start_date)
    return build_serving_rows(
        compute_features_since(build_customer_facts(silver, recent_facts), start_date)
    )


def build_latest_customer_rows(silver: DataFrame) -> DataFrame:
    """Build each customer's latest serving row, regardless of age. Omits recency, whose lookback is unbounded."""
    latest_dates = (
        build_facts(silver)
        .groupBy("customer_id")
        .agg(F.max("feature_date").alias("last_day"))
    )
    in_last_window = expr(
        f"account2 = customer_id AND datediff(last_day, tx_time) < {LONGEST_WINDOW}"
    )
    recent_silver = silver.join(
        materialize(latest_dates, "last-days"), in_last_window, "left_semi"
    )
    return get_latest_per_customer(
        build_serving_rows(compute_features(build_facts(recent_silver)))
    ).drop("days_since_last_tx")
