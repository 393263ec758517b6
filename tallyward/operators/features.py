"""Behavioural features per customer and active day.

Payments are first aggregated to one row per customer and day. That step uses partial aggregation before the
shuffle, so even the busiest customer's window partition has at most one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    expr,
    isnull,
    lit,
    stddev,
    when,
)

from tallyward.functions.clock import timestamp_literal
from tallyward.functions.numeric import normalize_stddev
from tallyward.functions.windows import (
    entity_day_window,
    days_since_previous,
    trailing_days_window,
)
from tallyward.schemas import FEATURE_KEY, LABEL

# Lineage metadata that identifies this feature set to downstream consumers.
FEATURE_VERSION = "1.0"
SOURCE_MODEL = "mart_customer_features_gold"

# NAME_Nd aggregates the daily column NAME_1d over N days. Averages are therefore weighted by day, not by
# payment, and unique counts are sums of daily distinct counts. See operators.rolling for exact versions of both.
ROLLING_FEATURES = {
    "tx_count": (F.sum, (7, 30, 90)),
    "tx_amount_sum": (F.sum, (7, 30, 90)),
    "tx_amount_avg": (avg, (7, 30, 90)),
    "tx_amount_max": (F.max, (7, 30, 90)),
    "unique_counterparties": (F.sum, (7, 30, 90)),
    "cross_currency_tx_count": (F.sum, (7, 30, 90)),
    "unique_payment_currencies": (F.sum, (30, 90)),
    "unique_payment_formats": (F.sum, (90,)),
}
LONGEST_WINDOW = max(
    days for _, window_sizes in ROLLING_FEATURES.values() for days in window_sizes
)

RATIO_FEATURES = {
    "cross_currency_ratio_30d": "try_divide(cross_currency_tx_count_30d, tx_count_30d)",
    "cross_currency_ratio_90d": "try_divide(cross_currency_tx_count_90d, tx_count_90d)",
    "counterparty_concentration_30d": "try_divide(unique_counterparties_30d, tx_count_30d)",
    "amount_max_to_avg_ratio_7d": "try_divide(tx_amount_max_7d, tx_amount_avg_7d)",
    "velocity_spike_ratio_7d": "try_divide(tx_count_7d, tx_count_30d / 30)",
}

# The feature table's feature columns, in schema order.
COMPUTED_FEATURES = (
    "tx_count_1d",
    "days_since_last_tx",
    *(f"tx_count_{days}d" for days in (7, 30, 90)),
    *(
        f"tx_amount_{measure}_{days}d"
        for days in (7, 30, 90)
        for measure in ("sum", "avg", "max")
    ),
    *(f"unique_counterparties_{days}d" for days in (1, 7, 30, 90)),
    *(f"cross_currency_tx_count_{days}d" for days in (7, 30, 90)),
    *(f"unique_payment_currencies_{days}d" for days in (30, 90)),
    "unique_payment_formats_90d",
    *RATIO_FEATURES,
)

# Daily inputs to the rolling windows. Those that are not features themselves are stored with the features,
# so an incremental update can recompute the windows without rereading payments for unchanged days.
DAILY_VALUE_COLUMNS = tuple(f"{name}_1d" for name in ROLLING_FEATURES)
INTERMEDIATE_COLUMNS = tuple(
    name for name in DAILY_VALUE_COLUMNS if name not in COMPUTED_FEATURES
)


def aggregate_days(facts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate counts, amounts, distinct counts and ``extra_aggs`` per customer and active day.

    Combining three ``count(DISTINCT)`` with the other aggregates would expand every payment to four rows, each
    with a full aggregation buffer. Instead, distinct values are computed separately and unioned in as extra rows.
    The other fact columns are null in those rows, so ``extra_aggs`` must ignore nulls.
    """
    unpivoted = facts.selectExpr(
        *FEATURE_KEY,
        "stack(3, 1, counterparty_id, 2, payment_format, 3, payment_currency) AS (_kind, _value)",
    )
    distinct_values = unpivoted.filter("_value IS NOT NULL").distinct().drop("_value")
    tx_count = count_if(isnull("_kind"))
    min_amount = F.min("amount")
    max_amount = F.max("amount")
    grouped = facts.unionByName(distinct_values, allowMissingColumns=True).groupBy(
        *FEATURE_KEY
    )
    return grouped.agg(
        tx_count.alias("tx_count_1d"),
        F.sum("amount").alias("tx_amount_sum_1d"),
        avg("amount").alias("tx_amount_avg_1d"),
        max_amount.alias("tx_amount_max_1d"),
        min_amount.alias("tx_amount_min_1d"),
        normalize_stddev(stddev("amount"), tx_count, min_amount, max_amount).alias(
            "tx_amount_std_1d"
        ),
        expr("count_if(_kind = 1) AS unique_counterparties_1d"),
        expr("count_if(_kind = 2) AS unique_payment_formats_1d"),
        expr("count_if(_kind = 3) AS unique_payment_currencies_1d"),
        expr(
            "count_if(payment_currency != receiving_currency) AS cross_currency_tx_count_1d"
        ),
        *extra_aggs,
    )


def add_rolling_features(daily: DataFrame) -> DataFrame:
    """Add recency, rolling and ratio features to daily rows using a single sort."""
    all_window_sizes = {
        days for _, window_sizes in ROLLING_FEATURES.values() for days in window_sizes
    }
    windows = {days: trailing_days_window(days) for days in all_window_sizes}
    feature_cols = {"days_since_last_tx": days_since_previous()}
    for name, (agg_func, window_sizes) in ROLLING_FEATURES.items():
        agg_expr = agg_func(f"{name}_1d")
        feature_cols.update(
            {f"{name}_{days}d": agg_expr.over(windows[days]) for days in window_sizes}
        )
    return daily.withColumns(feature_cols).selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in RATIO_FEATURES.items())
    )


def compute_features(facts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute features per customer day, treating ``facts`` as the full history. Retain the daily columns in ``keep``."""
    return add_rolling_features(aggregate_days(facts)).selectExpr(
        *FEATURE_KEY, *COMPUTED_FEATURES, *keep
    )


def _day_label() -> Column:
    """Return 1 if any payment that day is labelled laundering, else 0 if any is labelled clean, else null."""
    return F.max(when(col(LABEL).isin(0, 1), col(LABEL))).alias(LABEL)


def compute_labelled_features(facts: DataFrame) -> DataFrame:
    """Compute features and daily labels in the same pass. Use for evaluation only, never for serving."""
    daily = aggregate_days(facts, _day_label())
    return add_rolling_features(daily).selectExpr(
        *FEATURE_KEY, *COMPUTED_FEATURES, LABEL
    )


def with_day_labels(features: DataFrame, facts: DataFrame) -> DataFrame:
    """Join daily labels to stored features, matching the output of ``compute_labelled_features``."""
    return features.join(
        facts.groupBy(*FEATURE_KEY).agg(_day_label()), list(FEATURE_KEY), "left"
    )


def add_lineage_columns(features: DataFrame, run_time: datetime) -> DataFrame:
    """Add the feature version, source model and run timestamp columns."""
    return features.withColumns(
        {
            "feature_version": lit(FEATURE_VERSION),
            "source_model": lit(SOURCE_MODEL),
            "feature_created_at": timestamp_literal(run_time),
        }
    )


def is_within_lookback(day: date | Column) -> Column:
    """Return a predicate for facts recent enough to fall in a rolling window ending on or after ``day``."""
    if isinstance(day, date):
        return col("feature_date") > day - timedelta(days=LONGEST_WINDOW)
    return col("feature_date") > date_sub(day, LONGEST_WINDOW)


def compute_features_since(facts: DataFrame, start_date: date | None) -> DataFrame:
    """Return the ``compute_features`` rows from ``start_date`` onwards, without computing the full history.

    Facts older than the longest window only supply each customer's last active day, for recency. They are
    never read if the caller does not use the recency column.
    """
    if start_date is None:
        return compute_features(facts)
    recent = compute_features(facts.filter(is_within_lookback(start_date))).filter(
        col("feature_date") >= start_date
    )
    return _fill_missing_recency(recent, facts.filter(~is_within_lookback(start_date)))


def recompute_affected_features(
    facts: DataFrame, batch: DataFrame, stored_features: DataFrame
) -> DataFrame:
    """Recompute the feature rows affected by a batch of new, late or re-sent facts, matching a full rebuild.

    A fact on day D affects its customer's windows from D to D + 89, and the recency of the next active day
    regardless of the gap. Only the batch's customer days are aggregated from ``facts``, which must include
    the batch. All other days come from ``stored_features``, which includes the intermediate columns, as does
    the result. For best performance, pass ``batch`` as a materialized table of its distinct customer days.
    """
    key_cols = list(FEATURE_KEY)
    changed_keys = batch.select(*key_cols)
    updated = aggregate_days(facts.join(changed_keys, key_cols, "left_semi")).select(
        *key_cols, *DAILY_VALUE_COLUMNS
    )

    first_changes = changed_keys.groupBy("customer_id").agg(
        F.min("feature_date").alias("first_change")
    )
    history = stored_features.select(*key_cols, *DAILY_VALUE_COLUMNS).join(
        first_changes, "customer_id"
    )
    in_lookback = is_within_lookback(col("first_change"))
    # The batch-wide bound is implied by the per-customer bound, but it enables partition pruning.
    in_batch_lookback = is_within_lookback(
        changed_keys.select(F.min("feature_date")).scalar()
    )
    unchanged = history.filter(in_lookback & in_batch_lookback).join(
        changed_keys, key_cols, "left_anti"
    )
    daily = updated.withColumn("change", col("feature_date")).unionByName(
        unchanged, allowMissingColumns=True
    )

    last_change = F.max("change").over(
        entity_day_window().rangeBetween(Window.unboundedPreceding, 0)
    )
    features = add_rolling_features(
        daily.withColumn("change_age", datediff("feature_date", last_change))
    )
    affected = features.filter(
        f"change_age < {LONGEST_WINDOW} OR change_age = days_since_last_tx"
    )
    return _fill_missing_recency(
        affected.select(*key_cols, *COMPUTED_FEATURES, *INTERMEDIATE_COLUMNS),
        history.filter(~in_lookback),
    )


def _fill_missing_recency(features: DataFrame, earlier_days: DataFrame) -> DataFrame:
    """Fill in recency for rows whose previous active day is before the lookback period."""
    last_seen = earlier_days.groupBy("customer_id").agg(
        F.max("feature_date").alias("last_seen")
    )
    recency = coalesce("days_since_last_tx", datediff("feature_date", "last_seen"))
    return (
        features.join(last_seen, "customer_id", "left")
        .withColumn("days_since_last_tx", recency)
        .drop("last_seen")
    )
