"""Build and query the serving table, which exposes the approved features to scoring jobs and analysts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyward.functions.windows import next_active_day
from tallyward.schemas import FEATURE_KEY, FEATURE_METADATA, LABEL

# Approved features, in column order. To publish a new one, compute it in operators.features and add it here.
SERVED_FEATURES = (
    "days_since_last_tx",
    "tx_count_7d",
    "tx_count_30d",
    "tx_count_90d",
    "tx_amount_sum_7d",
    "tx_amount_avg_7d",
    "tx_amount_max_7d",
    "tx_amount_sum_30d",
    "tx_amount_avg_30d",
    "tx_amount_sum_90d",
    "tx_amount_avg_90d",
    "unique_counterparties_7d",
    "unique_counterparties_30d",
    "unique_counterparties_90d",
    "cross_currency_tx_count_30d",
    "cross_currency_tx_count_90d",
    "unique_payment_currencies_30d",
    "unique_payment_formats_90d",
    "cross_currency_ratio_30d",
    "cross_currency_ratio_90d",
    "counterparty_concentration_30d",
    "amount_max_to_avg_ratio_7d",
    "velocity_spike_ratio_7d",
)

# Fill values for null features; recency is undefined on a customer's first day.
NULL_DEFAULTS = {"days_since_last_tx": -1}


class LabelLeakageError(ValueError):
    """Raised when a feature list would leak the label to the models that predict it."""


def build_serving_rows(
    features: DataFrame, feature_names: Sequence[str] = SERVED_FEATURES
) -> DataFrame:
    """Select the key, the listed features with null defaults applied, and any run metadata columns present."""
    label_columns = [name for name in feature_names if LABEL in name.lower()]
    if label_columns:
        raise LabelLeakageError(f"the label must not be served: {label_columns}")
    metadata_columns = [name for name in FEATURE_METADATA if name in features.columns]
    filled_columns = {
        name: coalesce(name, lit(value))
        for name, value in NULL_DEFAULTS.items()
        if name in feature_names
    }
    return features.selectExpr(
        *FEATURE_KEY, *feature_names, *metadata_columns
    ).withColumns(filled_columns)


def filter_latest_day(store: DataFrame) -> DataFrame:
    """Filter to the latest ``feature_date`` overall. On a stored table, only that partition is fully scanned."""
    return store.filter(
        col("feature_date") == store.select(F.max("feature_date")).scalar()
    )


def get_latest_per_customer(store: DataFrame) -> DataFrame:
    """Return the latest row for each customer, regardless of age."""
    return (
        store.withColumn("_next_day", next_active_day())
        .filter("_next_day IS NULL")
        .drop("_next_day")
    )
