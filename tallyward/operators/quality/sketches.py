"""Bounded-memory approximations of statistics that are too expensive to compute exactly.

Distinct counts use Theta sketches. A sketch depends only on the set of values, not on their order
or on duplicates, so input rows do not need to be deduplicated first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    xxhash64,
)

from tallyward.functions.windows import trailing_days_window
from tallyward.schemas import FEATURE_KEY, PAIR_KEY

# A sketch with 2**14 entries is exact up to that many distinct values and has a 0.8% standard error above that.
SKETCH_BITS = 14


def estimate_rolling_counterparties(
    payments: DataFrame,
    window_sizes: Sequence[int] = (7, 30, 90),
    bits: int = SKETCH_BITS,
) -> DataFrame:
    """Estimate the distinct counterparties paid in each trailing window, per customer and active day."""
    daily_sketches = payments.groupBy(
        "customer_id", to_date("event_time").alias("feature_date")
    ).agg(theta_sketch_agg(xxhash64("counterparty_id"), bits).alias("sketch"))
    merged_sketch = theta_union_agg("sketch", bits)
    estimates = [
        theta_sketch_estimate(merged_sketch.over(trailing_days_window(days))).alias(
            f"approx_counterparties_{days}d"
        )
        for days in window_sizes
    ]
    return daily_sketches.select(*FEATURE_KEY, *estimates)


def estimate_active_accounts(payments: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimate the distinct senders, receivers and pairs per day, per month and overall (``ALL``)."""
    entity_keys = {
        "customers": ["customer_id"],
        "counterparties": ["counterparty_id"],
        "pairs": PAIR_KEY,
    }
    daily_sketches = payments.groupBy(to_date("event_time").alias("day")).agg(
        *(
            theta_sketch_agg(xxhash64(*columns), bits).alias(name)
            for name, columns in entity_keys.items()
        )
    )
    periods_sql = "explode(array(CAST(day AS string), date_format(day, 'yyyy-MM'), 'ALL')) AS period"
    return (
        daily_sketches.selectExpr("*", periods_sql)
        .groupBy("period")
        .agg(
            *(
                theta_sketch_estimate(theta_union_agg(name, bits)).alias(
                    f"approx_{name}"
                )
                for name in entity_keys
            )
        )
    )


def estimate_amount_percentiles(
    facts: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate amount percentiles per receiving currency, with a relative rank error of at most ``1 / accuracy``."""
    amounts = percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], accuracy
    )
    currency_stats = facts.groupBy("receiving_currency").agg(
        count("*").alias("tx_count"), amounts.alias("amounts")
    )
    exploded = explode(map_from_arrays(lit(list(percentiles)), "amounts")).alias(
        "percentile", "approx_amount"
    )
    return currency_stats.select("*", exploded).select(
        "receiving_currency", "percentile", "tx_count", "approx_amount"
    )


def estimate_heavy_hitters(
    silver: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find accounts that are the sender or receiver in at least ``min_share`` of all rows, in a single pass.

    Accounts below ``min_share - tolerance`` are never reported. The count error is under ``tolerance`` of all rows.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("the slack must lie between 0 and the share")
    # The count error of a frequent-items sketch is at most 3.5 * total rows / number of counters.
    num_counters = math.ceil(8 / tolerance)
    top_k = math.ceil(1 / (min_share - tolerance))
    accounts = silver.selectExpr(
        "stack(2, 'sender', account2, 'receiver', account4) AS (side, account_id)"
    )
    return (
        accounts.filter("account_id IS NOT NULL")
        .groupBy("side")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k(account_id, {top_k}, {num_counters}) AS leaders"),
        )
        .selectExpr("side", "total", "inline(leaders) AS (account_id, approx_rows)")
        .filter(col("approx_rows") >= col("total") * (min_share - tolerance / 2))
        .drop("total")
    )
