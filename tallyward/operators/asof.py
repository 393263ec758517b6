"""Point-in-time joins that attach only the features that were complete before each event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, last, to_date

from tallyward.functions.scoring import risk_score
from tallyward.functions.windows import entity_day_window, next_active_day
from tallyward.operators.serving import SERVED_FEATURES
from tallyward.schemas import FEATURE_KEY, LABEL, PAYMENT_KEY


def _feature_snapshot(feature_cols: Sequence[str]) -> Column:
    return expr(f"struct(feature_date AS features_as_of, {', '.join(feature_cols)})")


def with_prior_features(
    df: DataFrame,
    store_df: DataFrame,
    account: Column,
    day: Column,
    feature_cols: Sequence[str],
    output_col: str = "prior",
) -> DataFrame:
    """Add a struct with the account's latest feature store row strictly before ``day``, or null if there is none.

    Lookup keys are deduplicated by account and day, then unioned and sorted with the feature store rows. The
    window therefore processes at most two rows per account per day, however many input rows share that key.
    """
    keyed_df = df.withColumns({"_account": account, "_day": day})
    join_keys = ["_account", "_day"]
    lookup_keys_df = keyed_df.select(*join_keys).dropna().distinct()
    history_df = store_df.select(
        "customer_id", "feature_date", _feature_snapshot(feature_cols)
    ).toDF(*join_keys, "_row")
    prior_days_window = entity_day_window(*join_keys).rangeBetween(
        Window.unboundedPreceding, -1
    )
    prior_features_df = (
        history_df.unionByName(lookup_keys_df, allowMissingColumns=True)
        .withColumn(output_col, last("_row", ignorenulls=True).over(prior_days_window))
        .filter("_row IS NULL")
    )
    return keyed_df.join(prior_features_df, join_keys, "left").select(
        *df.columns, output_col
    )


def with_sender_features(
    facts_df: DataFrame,
    store_df: DataFrame,
    feature_cols: Sequence[str],
    output_col: str = "prior",
) -> DataFrame:
    """Add each sender's prior features, as in ``with_prior_features``. ``store_df`` must be built from ``facts_df``.

    Every sender and day then has a feature store row, so shifting each row to the next active day is sufficient.
    """
    shifted_df = store_df.select(
        "customer_id", next_active_day(), _feature_snapshot(feature_cols)
    ).toDF(*FEATURE_KEY, output_col)
    return facts_df.join(shifted_df, list(FEATURE_KEY), "left")


def build_training_set(facts_df: DataFrame, store_df: DataFrame) -> DataFrame:
    """Return each payment labelled 0 or 1 with its sender's features from before the payment date."""
    labelled_df = facts_df.filter(col(LABEL).isin(0, 1))
    return with_sender_features(labelled_df, store_df, SERVED_FEATURES).select(
        *PAYMENT_KEY, LABEL, "prior.*"
    )


def lookup_customer_features(requests_df: DataFrame, store_df: DataFrame) -> DataFrame:
    """Return the customer's features and risk score from the last complete day before each scoring request."""
    enriched_df = with_prior_features(
        requests_df,
        store_df,
        col("customer_id"),
        to_date("requested_at"),
        SERVED_FEATURES,
    )
    return enriched_df.select("request_id", "prior.*").withColumn(
        "risk_score", risk_score()
    )
