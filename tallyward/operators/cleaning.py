"""Clean payment records from any source schema: parse types, deduplicate and filter out invalid records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, when

from tallyward.functions.clock import timestamp_literal
from tallyward.functions.parsing import (
    finite_or_null,
    parse_amount,
    parse_label,
    parse_time,
)
from tallyward.functions.text import quoted_column
from tallyward.operators.records import normalise_names
from tallyward.schemas import LABEL

# Source column names for each payment field, in order of preference.
SENDER_COLUMN_ALIASES = ("from_id", "from_account", "fromid", "account2", "account")
RECEIVER_COLUMN_ALIASES = ("to_id", "to_account", "toid", "account4", "account0")
AMOUNT_COLUMN_ALIASES = ("amount", "amount_paid", "usd_amount")
TIME_COLUMN_ALIASES = ("timestamp", "date_time", "transaction_date")

# All other columns are strings, so that IDs and bank codes keep their leading zeros.
_COLUMN_PARSERS = {
    **dict.fromkeys((*AMOUNT_COLUMN_ALIASES, "amount_received"), parse_amount),
    LABEL: parse_label,
}


@dataclass(frozen=True)
class ColumnMapping:
    """The source column name for each payment field, or ``None`` if the column is missing."""

    sender: str | None
    receiver: str | None
    amount: str | None
    time: str | None

    @classmethod
    def of(cls, columns: Sequence[str]) -> ColumnMapping:
        """Map each field to the first of its aliases found in the normalised ``columns``."""
        alias_groups = (
            SENDER_COLUMN_ALIASES,
            RECEIVER_COLUMN_ALIASES,
            AMOUNT_COLUMN_ALIASES,
            TIME_COLUMN_ALIASES,
        )
        return cls(
            *(
                next((name for name in aliases if name in columns), None)
                for aliases in alias_groups
            )
        )

    @classmethod
    def of_table(cls, columns: Sequence[str]) -> ColumnMapping:
        """Like ``of``, but fall back to ``amount_received`` and the bronze ``tx_time`` column for stored tables."""
        mapping = cls.of(columns)
        amount, time = (
            name if name in columns else None for name in ("amount_received", "tx_time")
        )
        return replace(
            mapping, amount=mapping.amount or amount, time=mapping.time or time
        )

    @property
    def describes_payments(self) -> bool:
        """Whether the sender, receiver and amount columns are all present. The time column is optional."""
        return None not in (self.sender, self.receiver, self.amount)


def deduplicate_and_classify(
    df: DataFrame, within: Sequence[str] = (), earliest: Sequence[str] = ()
) -> DataFrame:
    """Return one typed row per distinct record, with its count (``_copies``) and validation result (``_outcome``).

    Timestamps are compared as strings and parsed afterwards. ``within`` and ``earliest`` name lineage columns
    that are not part of the record: deduplication is scoped to rows with equal ``within`` values, and each
    ``earliest`` column takes its minimum across duplicates. The sign of ``amount_received`` is never
    validated, even if it is the only amount column.
    """
    data_cols = [name for name in df.columns if name not in (*within, *earliest)]
    mapping = ColumnMapping.of_table(data_cols)
    dtypes = dict(df.dtypes)
    if not mapping.describes_payments:
        raise ValueError(
            f"no sender, receiver and amount among the columns {data_cols}"
        )
    deduplicated_df = df.groupBy(
        *within, *(_parse_column(name, dtypes[name]) for name in data_cols)
    ).agg(count("*").alias("_copies"), *(F.min(name).alias(name) for name in earliest))
    is_incomplete = (
        isnull(mapping.sender) | isnull(mapping.receiver) | isnull(mapping.amount)
    )
    is_non_positive = (col(mapping.amount) <= 0) & lit(
        mapping.amount in AMOUNT_COLUMN_ALIASES
    )
    outcome = (
        when(is_incomplete, "missing_field")
        .when(is_non_positive, "not_positive")
        .otherwise("kept")
    )
    classified_df = deduplicated_df.withColumn("_outcome", outcome)
    return (
        classified_df.withColumn(mapping.time, parse_time(col(mapping.time)))
        if mapping.time
        else classified_df
    )


def _parse_column(name: str, dtype: str) -> Column:
    column = quoted_column(name)
    parser = _COLUMN_PARSERS.get(name)
    if parser is parse_amount and dtype == "double":
        column = finite_or_null(column)
    elif parser is None:
        column = column.cast("string")
    elif (parser, dtype) != (parse_label, "bigint"):
        column = parser(column.cast("string"))
    return column.alias(name)


def filter_valid_records(classified_df: DataFrame) -> DataFrame:
    """Return the records that have both accounts and a valid amount. The timestamp may be null."""
    return classified_df.filter("_outcome = 'kept'").drop("_copies", "_outcome")


def build_cleaning_metrics(time_col: str | None) -> list[Column]:
    """Build aggregates over the output of ``deduplicate_and_classify`` that account for every input record."""
    is_missing_time = isnull(time_col) if time_col else lit(True)
    return [
        expr("coalesce(sum(_copies), 0) AS records_read"),
        expr("coalesce(sum(_copies - 1), 0) AS duplicates"),
        *(
            count_if(col("_outcome") == name).alias(name)
            for name in ("missing_field", "not_positive", "kept")
        ),
        count_if((col("_outcome") == "kept") & is_missing_time).alias(
            "kept_without_time"
        ),
    ]


def clean_payments(
    df: DataFrame, run_time: datetime, metrics: Observation | None = None
) -> DataFrame:
    """Normalise, deduplicate and validate payments from any source schema, and add ``ingested_at``.

    After an action runs on the result, ``metrics`` holds the aggregates from ``build_cleaning_metrics``.
    """
    classified_df = deduplicate_and_classify(df.toDF(*normalise_names(df.columns)))
    if metrics:
        classified_df = classified_df.observe(
            metrics,
            *build_cleaning_metrics(ColumnMapping.of_table(classified_df.columns).time),
        )
    return filter_valid_records(classified_df).withColumn(
        "ingested_at", timestamp_literal(run_time)
    )


def to_common_schema(df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Project cleaned records onto the columns shared by all source schemas, plus ``passthrough_cols``."""
    mapping = ColumnMapping.of(df.columns)
    tx_time = col(mapping.time) if mapping.time else lit(None).cast("timestamp")
    payment_cols = [
        col(getattr(mapping, field)).alias(field)
        for field in ("sender", "receiver", "amount")
    ]
    return df.select(*passthrough_cols, *payment_cols, tx_time.alias("tx_time"))
