"""Rebuild silver rows, or repair just their timestamps, from the bronze table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, count, expr, lit

from tallyward.functions.clock import timestamp_literal
from tallyward.functions.numeric import is_positive_amount
from tallyward.functions.parsing import parse_ledger_time
from tallyward.schemas import SILVER_ACCOUNT_NAMES, SILVER_FIELDS
from tallyward.sources.scratch import ScratchSpace

_JOIN_KEY = ["account2", "account4", "amount_received"]

_BLOOM_FILTER_BITS = 2**25


def to_silver_columns(
    bronze: DataFrame, parse_time: Callable[[Column], Column] = parse_ledger_time
) -> DataFrame:
    """Map bronze columns to their silver names and parse ``tx_time``."""
    renamed = bronze.withColumnsRenamed(SILVER_ACCOUNT_NAMES).select(*SILVER_FIELDS)
    return renamed.withColumn("tx_time", parse_time(col("tx_time")))


def silver_from_bronze(bronze: DataFrame, run_time: datetime) -> DataFrame:
    """Build silver from bronze rows with both accounts, a positive amount received and a non-empty ``tx_time``.

    Rows are not deduplicated. If a timestamp is not in the ledger format, the row is kept with a null ``tx_time``.
    """
    valid_rows = bronze.filter(
        "tx_time != '' AND from_id IS NOT NULL AND to_id IS NOT NULL"
    ).filter(is_positive_amount(col("amount_received")))
    return to_silver_columns(valid_rows).withColumn(
        "ingested_at", timestamp_literal(run_time)
    )


def find_time_fixes(
    silver: DataFrame, bronze: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the silver timestamps that disagree with bronze, each with its ``fixed_time`` and ``rows`` count.

    Rows are joined on sender, receiver and amount. A timestamp is correct if any matching bronze record has it;
    otherwise the fix is the earliest match. A standing order matches many records, so bronze is first aggregated
    to one row per join key to avoid fan-out. Only rows that differ from the earliest match reach the second join.
    """
    bronze_times = to_silver_columns(bronze).select(*_JOIN_KEY, "tx_time")
    bronze_times = bronze_times.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in bronze_times.columns)
    )
    earliest_times = scratch.save(
        bronze_times.groupBy(*_JOIN_KEY).agg(F.min("tx_time").alias("fixed_time"))
    )
    candidates = silver.join(earliest_times, _JOIN_KEY).filter(
        "tx_time IS DISTINCT FROM fixed_time"
    )
    # Avoid an anti-join: Spark would push it below the previous join and shuffle all of silver a second time.
    confirmed_times = scratch.save(
        bronze_times.distinct().withColumn("confirmed", lit(True))
    )
    mismatches = candidates.join(
        confirmed_times, [*_JOIN_KEY, "tx_time"], "left"
    ).filter("confirmed IS NULL")
    return mismatches.groupBy(*_JOIN_KEY, "tx_time", "fixed_time").agg(
        count("*").alias("rows")
    )


def split_fix_candidates(
    silver: DataFrame, fixes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``silver``, without shuffling it, into rows that definitely have no fix and rows that may have one.

    Uses a fixed-size, single-hash Bloom filter. As it fills up, more false positives end up in the second DataFrame.
    """
    bit_index_sql = (
        f"pmod(xxhash64({', '.join(_JOIN_KEY)}, tx_time), {_BLOOM_FILTER_BITS})"
    )
    word_index = expr(f"{bit_index_sql} div 64")
    bit_mask = expr(f"shiftleft(1L, int({bit_index_sql} % 64))")
    bloom_filter = fixes.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = silver.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    is_bit_unset = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) == 0
    return joined.filter(is_bit_unset).select(*silver.columns), joined.filter(
        ~is_bit_unset
    ).select(*silver.columns)


def apply_time_fixes(silver: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return all ``silver`` rows with the timestamp fixes applied."""
    silver_rows = silver.alias("row")
    fixes = fixes.alias("fix")
    key_conditions = [col(f"row.{name}") == col(f"fix.{name}") for name in _JOIN_KEY]
    joined = silver_rows.join(
        fixes, [*key_conditions, expr("row.tx_time <=> fix.tx_time")], "left"
    )
    fixed = joined.select("row.*", "fix.fixed_time").withColumn(
        "tx_time", coalesce("fixed_time", "tx_time")
    )
    return fixed.drop("fixed_time")
