"""Derive implied exchange rates from payments and convert amounts to a base currency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    last,
    lit,
    percentile_approx,
    struct,
    to_date,
    try_divide,
    when,
)

from tallyward.functions.numeric import is_positive_amount
from tallyward.functions.text import UNKNOWN, category
from tallyward.functions.windows import entity_day_window
from tallyward.operators.facts import is_valid_row
from tallyward.schemas import PAYMENT_KEY, SILVER_KEY
from tallyward.sources.scratch import ScratchSpace, materialize


def daily_rates(silver_df: DataFrame, base_currency: str) -> DataFrame:
    """Return each currency's daily median exchange rate to ``base_currency`` as ``(currency, rate_date, rate)``."""
    with ScratchSpace(silver_df.sparkSession, "rates") as scratch:
        rates_df = exact_medians(
            scratch.save(_quotes(silver_df, base_currency)),
            ["currency", "rate_date"],
            scratch,
        )
        return materialize(rates_df.withColumnRenamed("median", "rate"), "rates")


def _quotes(silver_df: DataFrame, base_currency: str) -> DataFrame:
    """Return the implied rate (``value``) of each payment between the base currency and another currency.

    Payments whose versions conflict on either currency or on the amount paid are excluded.
    """
    currencies = category("payment_currency").alias("paid_in"), category(
        "receiving_currency"
    ).alias("received_in")
    terms = struct(*currencies, "amount_paid")
    pays_base = col("paid_in") == base_currency
    receives_base = col("received_in") == base_currency
    paid = col("amount_paid")
    received = col("amount_received")
    return (
        silver_df.filter(is_valid_row())
        .groupBy(*reversed(SILVER_KEY))
        .agg(F.min(terms).alias("terms"), F.max(terms).alias("rival"))
        .filter("terms = rival")
        .select("*", "terms.*")
        .filter((pays_base != receives_base) & is_positive_amount(paid))
        .select(
            when(pays_base, col("received_in"))
            .otherwise(col("paid_in"))
            .alias("currency"),
            to_date("tx_time").alias("rate_date"),
            when(pays_base, try_divide(paid, received))
            .otherwise(try_divide(received, paid))
            .alias("value"),
        )
        .filter(col("currency") != UNKNOWN)
    )


def exact_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    scratch: ScratchSpace,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute the exact ``median`` of ``value`` per group without shuffling a whole group to one task.

    Approximate percentiles give lower and upper bounds on the median. Clamping values to those bounds preserves
    the median and aggregates out-of-range values into counts, so only the few values within the bounds are sorted.
    """
    group_cols = list(group_cols)
    margin = 3 / accuracy
    bounds = percentile_approx(
        "value", [max(0.5 - margin, 0.0), min(0.5 + margin, 1.0)], accuracy
    )
    bounds_df = scratch.save(
        df.groupBy(*group_cols).agg(bounds.alias("bracket"), count("*").alias("size"))
    )
    clamped_value = expr("least(greatest(value, bracket[0]), bracket[1]) AS value")
    counts_df = (
        df.join(bounds_df, group_cols)
        .groupBy(*group_cols, "size", clamped_value)
        .count()
    )
    return (
        counts_df.withColumn(
            "reached",
            F.sum("count").over(Window.partitionBy(*group_cols).orderBy("value")),
        )
        .filter("2 * reached >= size AND 2 * (reached - count) <= size")
        .groupBy(*group_cols)
        .agg(avg("value").alias("median"))
    )


def in_base_currency(
    facts_df: DataFrame, rates_df: DataFrame, base_currency: str
) -> DataFrame:
    """Convert each amount at the receiving currency's latest rate as of the payment date; null if there is no rate."""
    join_keys = ["receiving_currency", "feature_date"]
    quotes_df = rates_df.select(
        "currency", "rate_date", struct("rate_date", "rate")
    ).toDF(*join_keys, "quote")
    asof_window = entity_day_window(*join_keys).rangeBetween(
        Window.unboundedPreceding, 0
    )
    identity_quote = struct(
        col("feature_date").alias("rate_date"), lit(1.0).alias("rate")
    )
    last_quote = last("quote", ignorenulls=True).over(asof_window)
    effective_quote = when(
        col("receiving_currency") == base_currency, identity_quote
    ).otherwise(last_quote)
    filled_df = quotes_df.unionByName(
        facts_df.select(*join_keys).distinct(), allowMissingColumns=True
    ).withColumn("latest", effective_quote)
    effective_rates_df = materialize(
        filled_df.filter("quote IS NULL").select(*join_keys, "latest.*"),
        "rates-in-force",
    )
    return facts_df.join(effective_rates_df, join_keys).selectExpr(
        *PAYMENT_KEY,
        "receiving_currency",
        "rate_date",
        "rate",
        "amount * rate AS base_amount",
    )
