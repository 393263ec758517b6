"""Detect laundering patterns in the payments of a single account or currency pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    row_number,
    stddev,
)

from tallyward.functions.clock import week_start
from tallyward.functions.windows import entity_day_window, days_since_previous
from tallyward.operators.facts import filter_transfers
from tallyward.operators.rolling import RollingSpec, compute_rolling_features
from tallyward.schemas import FEATURE_KEY, LABEL, PAIR_KEY


def _daily_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*FEATURE_KEY).agg(
        count("*").alias("day_count"), F.sum("amount").alias("day_amount")
    )


def find_unusual_days(
    facts: DataFrame,
    days: int = 90,
    min_days: int = 5,
    min_z_score: float = 3.0,
    min_relative_std: float = 0.001,
) -> DataFrame:
    """Find days when a customer's total amount has a high z-score against their active days in the previous ``days``.

    Baselines with a standard deviation of at most ``min_relative_std`` times the mean, such as a standing
    order's, are skipped because any change would look extreme.
    """
    baseline_window = entity_day_window().rangeBetween(-days, -1)
    return (
        _daily_totals(facts)
        .select(
            *FEATURE_KEY,
            "day_amount",
            count("*").over(baseline_window).alias("baseline_days"),
            avg("day_amount").over(baseline_window).alias("baseline_mean"),
            stddev("day_amount").over(baseline_window).alias("baseline_std"),
        )
        .withColumn(
            "z_score", expr("try_divide(day_amount - baseline_mean, baseline_std)")
        )
        .filter(col("baseline_days") >= min_days)
        .filter(col("baseline_std") > col("baseline_mean") * min_relative_std)
        .filter(col("z_score") > min_z_score)
    )


def find_structuring(
    facts: DataFrame,
    min_amount: float = 9_000,
    reporting_limit: float = 10_000,
    days: int = 7,
    min_payments: int = 3,
) -> DataFrame:
    """Find days whose rolling window has at least ``min_payments`` payments in ``[min_amount, reporting_limit)``."""
    near_limit = facts.filter(
        (col("amount") >= min_amount) & (col("amount") < reporting_limit)
    )
    count_spec = RollingSpec(f"near_limit_count_{days}d", "count", "amount", days)
    amount_spec = RollingSpec(f"near_limit_amount_{days}d", "sum", "amount", days)
    counterparty_spec = RollingSpec(
        f"counterparties_{days}d", "distinct", "counterparty_id", days
    )
    return compute_rolling_features(
        near_limit, [count_spec, amount_spec, counterparty_spec]
    ).filter(col(count_spec.name) >= min_payments)


def find_reactivations(
    facts: DataFrame, min_dormant_days: int = 90, days: int = 7
) -> DataFrame:
    """Find days when a dormant customer pays again, with their payment count and amount over the next ``days``."""
    lookahead_window = entity_day_window().rangeBetween(Window.currentRow, days - 1)
    return (
        _daily_totals(facts)
        .select(
            *FEATURE_KEY,
            days_since_previous().alias("gap_days"),
            F.sum("day_count").over(lookahead_window).alias(f"tx_count_next_{days}d"),
            F.sum("day_amount").over(lookahead_window).alias(f"amount_next_{days}d"),
        )
        .filter(col("gap_days") >= min_dormant_days)
    )


def find_fan_in_fan_out(facts: DataFrame, min_accounts: int = 8) -> DataFrame:
    """Find weeks when an account pays, or is paid by, at least ``min_accounts`` others, and count the new ones."""
    weekly_pairs = (
        filter_transfers(facts)
        .groupBy(*PAIR_KEY, week_start("feature_date").alias("week_start"))
        .agg(count("*").alias("tx_count"), F.sum("amount").alias("amount"))
        .withColumn(
            "is_new",
            row_number().over(Window.partitionBy(*PAIR_KEY).orderBy("week_start")) == 1,
        )
    )
    return (
        weekly_pairs.selectExpr(
            "*",
            "stack(2, customer_id, 'out', counterparty_id, 'in') AS (account_id, direction)",
        )
        .groupBy("account_id", "week_start", "direction")
        .agg(
            count("*").alias("other_accounts"),
            count_if("is_new").alias("new_accounts"),
            F.sum("tx_count").alias("tx_count"),
            F.sum("amount").alias("total_amount"),
        )
        .filter(col("other_accounts") >= min_accounts)
    )


def find_standing_orders(
    facts: DataFrame, min_days: int = 4, tolerance_days: int = 3
) -> DataFrame:
    """Find recurring fixed-amount payments between two accounts, such as rent, that can explain false-positive alerts.

    An order is steady if its payment intervals differ by at most ``tolerance_days``, allowing for varying month lengths.
    """
    standing_order_key = [*PAIR_KEY, "amount"]
    return (
        facts.select(*standing_order_key, "feature_date")
        .distinct()
        .withColumn("gap", days_since_previous(standing_order_key))
        .groupBy(*standing_order_key)
        .agg(
            count("*").alias("payment_days"),
            F.min("feature_date").alias("first_date"),
            F.max("feature_date").alias("last_date"),
            F.min("gap").alias("min_gap_days"),
            F.max("gap").alias("max_gap_days"),
        )
        .filter(col("payment_days") >= min_days)
        .withColumn(
            "is_steady", col("max_gap_days") - col("min_gap_days") <= tolerance_days
        )
    )


def summarise_corridors(facts: DataFrame) -> DataFrame:
    """Aggregate cross-currency payments by currency pair, per month and overall (period ``ALL``)."""
    corridor_key = ("payment_currency", "receiving_currency")
    return (
        facts.filter("payment_currency != receiving_currency")
        .selectExpr(
            "*", "explode(array(date_format(feature_date, 'yyyy-MM'), 'ALL')) AS period"
        )
        .groupBy(*corridor_key, "period")
        .agg(
            count("*").alias("tx_count"),
            count_distinct("customer_id").alias("customers"),
            F.sum("amount").alias("total_amount"),
            count_if(col(LABEL) == 1).alias("laundering_count"),
        )
    )
