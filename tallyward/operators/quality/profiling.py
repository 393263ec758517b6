"""Table profiling: sizes, schemas, null rates, previews and samples. Each report scans its table once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    length,
    lit,
    pmod,
    stddev,
    try_divide,
    when,
    xxhash64,
)

from tallyward.functions.numeric import normalize_stddev
from tallyward.functions.parsing import parse_ledger_time
from tallyward.functions.text import strip
from tallyward.sources.datasets import create_arrow_dataframe

# Time columns used across the layers; a preview sorts by the first one present.
_TIME_COLUMN_CANDIDATES = (
    "event_time",
    "tx_time",
    "last_transaction_at",
    "feature_date",
)

_SAMPLE_RESOLUTION = 2**40


def _date_range_aggs() -> list[Column]:
    return [
        F.min("feature_date").alias("min_date"),
        F.max("feature_date").alias("max_date"),
    ]


def describe_facts(facts: DataFrame) -> DataFrame:
    """Return a one-row summary of a fact table's size, date range and amount statistics."""
    return facts.agg(
        count("*").alias("row_count"),
        count_distinct("customer_id").alias("unique_customers"),
        count_distinct("counterparty_id").alias("unique_counterparties"),
        *_date_range_aggs(),
        avg("amount").alias("avg_amount"),
        normalize_stddev(
            stddev("amount"), count("*"), F.min("amount"), F.max("amount")
        ).alias("std_amount"),
    )


def describe_store(store: DataFrame) -> DataFrame:
    """Return a one-row summary of a serving table's size and date range."""
    return store.agg(
        count("*").alias("row_count"),
        count_distinct("customer_id").alias("unique_customers"),
        *_date_range_aggs(),
    )


def funnel(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return each layer's row count, column count and row reduction factor relative to the first layer."""
    sizes = [
        df.agg(count("*").alias("row_count")).select(
            lit(layer).alias("layer"),
            "row_count",
            lit(len(df.columns)).alias("column_count"),
        )
        for layer, df in layers.items()
    ]
    first_size = F.max(when(col("layer") == next(iter(layers)), col("row_count"))).over(
        Window.partitionBy()
    )
    return reduce(DataFrame.unionByName, sizes).withColumn(
        "reduction", try_divide(first_size, "row_count")
    )


def list_columns(layers: Mapping[str, DataFrame]) -> DataFrame:
    """List the position, name and data type of every column in each layer."""
    columns = [
        (layer, position, name, dtype)
        for layer, df in layers.items()
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    spark = next(iter(layers.values())).sparkSession
    return create_arrow_dataframe(
        spark,
        columns,
        "layer string, ordinal_position int, column_name string, data_type string",
    )


def null_rates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the null rate for each of ``columns``. Rates are null for an empty table."""
    rates = df.agg(*(avg(isnull(name).cast("int")).alias(name) for name in columns))
    return rates.unpivot([], list(columns), "column_name", "null_rate")


def profile_times(df: DataFrame, column: str = "tx_time") -> DataFrame:
    """Return one row with the counts of non-null, non-empty and parseable timestamps, and their range."""
    raw_time = col(column)
    is_string = dict(df.dtypes)[column] == "string"
    times = df.select(
        raw_time.isNotNull().alias("present"),
        (raw_time != "" if is_string else raw_time.isNotNull()).alias("filled"),
        (parse_ledger_time(raw_time) if is_string else raw_time).alias("time"),
    )
    return times.agg(
        count("*").alias("total_rows"),
        count_if("present").alias("not_null_rows"),
        count_if("filled").alias("not_empty_rows"),
        count("time").alias("valid_rows"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
    )


def profile_text(df: DataFrame) -> DataFrame:
    """Return the null, blank, non-blank and distinct counts and the maximum length for each string column."""
    columns = [name for name, dtype in df.dtypes if dtype == "string"]
    value_counts = (
        df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Zero-count placeholders ensure every column gets a result row even if the table is empty.
    zero_rows = [(name, None, 0) for name in columns]
    placeholders = create_arrow_dataframe(
        df.sparkSession, zero_rows, "column_name string, value string, count bigint"
    )
    is_blank = strip("value") == ""
    conditions = {
        "null_count": isnull("value"),
        "blank_count": is_blank,
        "filled_count": ~is_blank,
    }
    return (
        value_counts.unionByName(placeholders)
        .groupBy("column_name")
        .agg(
            *(
                F.sum(when(cond, col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ),
            count("value").alias("distinct_count"),
            F.max(length("value")).cast("bigint").alias("max_length"),
        )
    )


def preview(df: DataFrame, key: Sequence[str] = (), limit: int = 500) -> DataFrame:
    """Return the latest rows of any layer deterministically. Ties are broken by ``key``, or by all columns if empty.

    A scan of the time column alone finds a cutoff, so older rows are never materialized.
    """
    time_col = next(
        (name for name in _TIME_COLUMN_CANDIDATES if name in df.columns), None
    )
    sort_cols = list(key or df.columns)
    if time_col is None:
        return df.orderBy(*sort_cols).limit(limit)
    cutoff = (
        df.select(time_col)
        .distinct()
        .orderBy(desc(time_col))
        .limit(limit)
        .select(F.min(time_col))
        .scalar()
    )
    recent = df.filter((col(time_col) >= cutoff) | isnull(time_col))
    return recent.orderBy(desc(time_col), *sort_cols).limit(limit)


def sample_by_key_hash(
    df: DataFrame, key: Sequence[str], rate: float = 0.001, seed: int = 0
) -> DataFrame:
    """Sample rows with probability ``rate`` by hashing ``key``, so the result is independent of row order."""
    if not 0 <= rate <= 1:
        raise ValueError(f"the rate must lie between 0 and 1, not {rate}")
    hash_bucket = pmod(xxhash64(lit(seed), *key), _SAMPLE_RESOLUTION)
    return df.filter(hash_bucket < rate * _SAMPLE_RESOLUTION)
