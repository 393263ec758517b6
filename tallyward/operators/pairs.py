"""Lifetime aggregates for each sender and receiver pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from tallyward.schemas import PAIR_KEY


def summarise_pairs(facts: DataFrame) -> DataFrame:
    """Aggregate payments to one row per ordered pair of accounts. Currencies are not converted."""
    return facts.groupBy(*PAIR_KEY).agg(
        count("*").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        avg("amount").alias("avg_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.min("event_time").alias("first_transaction_at"),
        F.max("event_time").alias("last_transaction_at"),
    )


def recompute_pair_summaries(facts: DataFrame, affected_pairs: DataFrame) -> DataFrame:
    """Recompute the summaries of the materialized ``affected_pairs`` from their full history in ``facts``.

    Adding the batch to stored totals would double-count redelivered payments and replayed batches.
    """
    return summarise_pairs(
        facts.join(affected_pairs.select(*PAIR_KEY), list(PAIR_KEY), "left_semi")
    )
