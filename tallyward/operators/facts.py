"""Build the fact table: one valid, typed row per payment, deduplicated across all ingested versions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnull,
    lit,
    md5,
    replace,
    struct,
    unix_micros,
    when,
)

from tallyward.functions.numeric import is_positive_amount
from tallyward.functions.text import category
from tallyward.operators.numbering import add_row_numbers
from tallyward.schemas import (
    CATEGORY_COLUMNS,
    FACT_COLUMNS,
    LABEL,
    PAIR_KEY,
    PAYMENT_KEY,
    SILVER_KEY,
)

# Deduplication keeps the payment version that sorts highest on these columns; nulls sort lowest.
VERSION_ORDER = ("ingested_at", LABEL, *CATEGORY_COLUMNS)


def is_valid_row() -> Column:
    """Return a predicate for silver rows that have both accounts, a timestamp and a finite, positive amount."""
    has_required_fields = F.expr(
        "account2 IS NOT NULL AND account4 IS NOT NULL AND tx_time IS NOT NULL"
    )
    return has_required_fields & is_positive_amount(col("amount_received"))


def get_payment_versions(silver_df: DataFrame) -> DataFrame:
    """Return valid silver rows with fact table column names and normalised payment formats and currencies."""
    return silver_df.filter(is_valid_row()).select(
        F.expr("CAST(account2 AS string) AS customer_id"),
        F.expr("CAST(account4 AS string) AS counterparty_id"),
        F.expr("CAST(amount_received AS double) AS amount"),
        F.expr("CAST(tx_time AS timestamp) AS event_time"),
        F.expr(f"try_cast({LABEL} AS bigint) AS {LABEL}"),
        *(category(name).alias(name) for name in CATEGORY_COLUMNS),
        "ingested_at",
    )


def transaction_key() -> Column:
    """Build a payment's surrogate key, using epoch microseconds so that it is independent of session settings.

    The delimiter and escape character are escaped in IDs, so distinct payments never produce the same hash input.
    """
    account_ids = [col(name) for name in PAIR_KEY]
    for special_char in "\\|":
        account_ids = [
            replace(account, lit(special_char), lit(f"\\{special_char}"))
            for account in account_ids
        ]
    return md5(concat_ws("|", *account_ids, "amount", unix_micros("event_time")))


def with_transaction_key(payments_df: DataFrame) -> DataFrame:
    """Add or recompute the ``transaction_key`` column."""
    return payments_df.withColumn("transaction_key", transaction_key())


def build_facts(silver_df: DataFrame) -> DataFrame:
    """Return one row per payment, keeping its latest version.

    The version is selected with an aggregate, so duplicates are combined before the shuffle, and the optimizer
    reduces the query to a plain ``distinct`` when the caller selects only the key columns.
    """
    latest_df = (
        get_payment_versions(silver_df)
        # This is a sort aggregate; putting time first avoids sort prefix ties for high-volume customers.
        .groupBy(*reversed(PAYMENT_KEY))
        .agg(F.max(struct(*VERSION_ORDER)).alias("version"))
        .selectExpr("*", "version.*", "to_date(event_time) AS feature_date")
    )
    return with_transaction_key(latest_df).selectExpr(*FACT_COLUMNS)


def filter_transfers(facts_df: DataFrame) -> DataFrame:
    """Return the payments between two different accounts, excluding self-transfers."""
    return facts_df.filter("customer_id != counterparty_id")


def last_day(df: DataFrame, date_col: Column | str = "feature_date") -> date | None:
    """Return the latest date in ``date_col``, or ``None`` if there is none."""
    return df.agg(F.max(date_col)).first()[0]


def get_rejected_rows(silver_df: DataFrame) -> DataFrame:
    """Return the silver rows excluded from the fact table, with all their columns and a rejection ``reason``."""
    reason = (
        when(isnull("account2") | isnull("account4"), "missing_account")
        .when(isnull("tx_time"), "missing_time")
        .when(is_valid_row(), "superseded")
        .otherwise("bad_amount")
    )
    version_cols = [
        category(name) if name in CATEGORY_COLUMNS else col(name)
        for name in VERSION_ORDER
    ]
    order_cols = [
        *version_cols,
        *(name for name in silver_df.columns if name not in SILVER_KEY),
    ]
    superseded_df = add_row_numbers(
        silver_df.filter(is_valid_row()), SILVER_KEY[::-1], order_cols, skip=1
    ).drop("row_num")
    return (
        silver_df.filter(reason != "superseded")
        .unionByName(superseded_df)
        .withColumn("reason", reason)
    )


def rank_payment_versions(silver_df: DataFrame) -> DataFrame:
    """Return silver rows with a positive amount paid, numbering each payment's versions from newest to oldest."""
    key_cols = (
        "tx_time",
        "amount_paid",
        "from_bank",
        "account2",
        "to_bank",
        "account4",
    )
    order_cols = (
        "ingested_at",
        "amount_received",
        "receiving_currency",
        "payment_currency",
        "payment_format",
        LABEL,
    )
    positive_amount_df = silver_df.filter(is_positive_amount(col("amount_paid")))
    return add_row_numbers(positive_amount_df, key_cols, order_cols)


def find_conflicting_versions(silver_df: DataFrame) -> DataFrame:
    """Return payments whose versions differ in format, currency or label, so deduplication loses information."""

    def has_conflict(name: str) -> Column:
        is_partially_null = count(name).between(1, count("*") - 1)
        return is_partially_null | ~F.min(name).eqNullSafe(F.max(name))

    aggregations = {
        "versions": count("*"),
        "first_ingested_at": F.min("ingested_at"),
        "last_ingested_at": F.max("ingested_at"),
        "format_differs": has_conflict("payment_format"),
        "currency_differs": has_conflict("payment_currency")
        | has_conflict("receiving_currency"),
        "label_differs": has_conflict(LABEL),
    }
    return (
        get_payment_versions(silver_df)
        .groupBy(*reversed(PAYMENT_KEY))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select(*PAYMENT_KEY, *aggregations)
        .filter("format_differs OR currency_differs OR label_differs")
    )
