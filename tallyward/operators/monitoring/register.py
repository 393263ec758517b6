"""Check payments against the account register, which maps accounts to their holders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tallyward.operators.facts import filter_transfers
from tallyward.schemas import LABEL, PAIR_KEY
from tallyward.sources.scratch import materialize


def holdings(register: DataFrame) -> DataFrame:
    """Return the distinct, non-null ``(entity_id, account_id)`` pairs. An account may have several holders."""
    return register.select("entity_id", "account_id").dropna().distinct()


def find_unknown_holders(facts: DataFrame, register: DataFrame) -> DataFrame:
    """Find accounts with payment activity that are missing from the register or have no registered holder."""
    activity = (
        facts.selectExpr(
            "*",
            "stack(2, customer_id, true, counterparty_id, false) AS (account_id, sent)",
        )
        .groupBy("account_id")
        .agg(
            expr("count_if(sent) AS payments_sent"),
            expr("count_if(NOT sent) AS payments_received"),
            F.max("event_time").alias("last_payment_at"),
            expr(f"bool_or({LABEL} <=> 1) AS seen_laundering"),
        )
    )
    holder_counts = register.groupBy("account_id").agg(
        count("entity_id").alias("holders")
    )
    return (
        activity.join(holder_counts, "account_id", "left")
        .filter("holders IS NULL OR holders = 0")
        .withColumn("gap", expr("IF(holders IS NULL, 'not_registered', 'no_holder')"))
        .drop("holders")
    )


def find_own_account_transfers(facts: DataFrame, register: DataFrame) -> DataFrame:
    """Aggregate each holder's transfers between their own accounts, a common layering technique.

    Each pair is joined to the holders of whichever account has fewer, then semi-joined on the other.
    This avoids join fan-out on high-volume accounts with many holders.
    """
    account_holders = materialize(holdings(register), "holdings")
    holder_counts = materialize(
        account_holders.groupBy("account_id").count(), "holder-counts"
    )
    pairs = (
        filter_transfers(facts)
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("tx_count"),
            F.sum("amount").alias("total_amount"),
            count_if(col(LABEL) == 1).alias("laundering_count"),
        )
        .join(holder_counts.toDF("customer_id", "sender_holders"), "customer_id")
        .join(
            holder_counts.toDF("counterparty_id", "receiver_holders"), "counterparty_id"
        )
        .selectExpr(
            "*",
            "IF(sender_holders <= receiver_holders, customer_id, counterparty_id) AS expanded",
            "IF(sender_holders <= receiver_holders, counterparty_id, customer_id) AS looked_up",
        )
    )
    totals = (
        F.sum(name).alias(name)
        for name in ("tx_count", "total_amount", "laundering_count")
    )
    return (
        pairs.join(account_holders.toDF("entity_id", "expanded"), "expanded")
        .join(
            account_holders.toDF("entity_id", "looked_up"),
            ["entity_id", "looked_up"],
            "left_semi",
        )
        .groupBy("entity_id")
        .agg(count("*").alias("account_pairs"), *totals)
    )
