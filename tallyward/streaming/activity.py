"""Daily totals and payment burst detection over a stream of silver rows arriving in ingestion order.

Lateness is determined by a row's event time and ingestion time, not by the watermark, so results do not depend
on micro-batch boundaries. The watermark delay is slightly longer than the allowed lateness, so it never drops
an on-time row and is used only to evict state for finalized results.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, session_window, to_date, window
from pyspark.sql.streaming import StreamingQuery

from tallyward.functions.clock import to_microseconds
from tallyward.operators.facts import is_valid_row, get_payment_versions
from tallyward.plans.warehouse import Warehouse
from tallyward.schemas import FEATURE_KEY, PAYMENT_KEY
from tallyward.sources.files import HadoopDirectory, escape_glob
from tallyward.streaming.runner import StreamRunner

MAX_DELAY = timedelta(hours=72)
BURST_GAP = timedelta(minutes=30)
MIN_BURST_PAYMENTS = 5

_WATERMARK_MARGIN = timedelta(seconds=1)
_BURST_QUERY_NAME = "bursts"


def is_on_time(max_delay: timedelta = MAX_DELAY) -> Column:
    """Check whether a silver row was ingested between its transaction time and ``max_delay`` later, inclusive."""
    return col("ingested_at").between(col("tx_time"), col("tx_time") + max_delay)


def get_on_time_payments(
    silver: DataFrame, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Return a deduplicated stream of valid, on-time payments."""
    payments = get_payment_versions(silver.filter(is_on_time(max_delay))).select(
        *PAYMENT_KEY
    )
    watermark_delay = _format_interval(max_delay + _WATERMARK_MARGIN)
    return (
        _deduplicate_within_batches(payments)
        .withWatermark("event_time", watermark_delay)
        .dropDuplicates()
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming ``dropDuplicates`` has no map-side deduplication and would shuffle all duplicates of a row to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def _format_interval(duration: timedelta) -> str:
    return f"{to_microseconds(duration)} microseconds"


def maintain_daily_totals(
    silver: DataFrame,
    warehouse: Warehouse,
    runner: StreamRunner,
    max_delay: timedelta = MAX_DELAY,
) -> list[StreamingQuery]:
    """Append each customer's updated daily totals to a changelog, including days that are still open.

    Each micro-batch appends only the totals it changed, since merging into a table would rewrite all open days
    every time. Valid rows that are not on time go to a separate sink.
    """
    totals = (
        get_on_time_payments(silver, max_delay)
        .groupBy("customer_id", window("event_time", "1 day").alias("feature_date"))
        .agg(
            count("*").alias("payments"),
            F.sum("amount").alias("total"),
            F.min("amount").alias("least"),
            F.max("amount").alias("greatest"),
        )
        .withColumn("feature_date", to_date("feature_date.start"))
    )

    def append_changes(batch_df: DataFrame, _: int) -> None:
        batch_df.write.mode("append").parquet(warehouse.daily_totals_path)

    late_df = silver.filter(is_valid_row() & ~is_on_time(max_delay))
    return [
        runner.for_each_batch("daily_totals", totals, append_changes, mode="update"),
        runner.to_parquet("late_rows", late_df, warehouse.late_rows_path),
    ]


def read_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Read the latest totals per customer and day from the ``maintain_daily_totals`` changelog.

    Payment counts only increase, so the entry with the highest count is the latest, and duplicate entries
    from a replayed micro-batch do not affect the result.
    """
    payment_count = F.max("payments")
    total_amount = max_by("total", "payments")
    changelog_df = warehouse.spark.read.parquet(
        escape_glob(warehouse.daily_totals_path)
    )
    return changelog_df.groupBy(*FEATURE_KEY).agg(
        payment_count.alias("tx_count_1d"),
        total_amount.alias("tx_amount_sum_1d"),
        (total_amount / payment_count).alias("tx_amount_avg_1d"),
        F.min("least").alias("tx_amount_min_1d"),
        F.max("greatest").alias("tx_amount_max_1d"),
    )


def detect_bursts(
    silver: DataFrame,
    warehouse: Warehouse,
    runner: StreamRunner,
    gap: timedelta = BURST_GAP,
    min_payments: int = MIN_BURST_PAYMENTS,
    max_delay: timedelta = MAX_DELAY,
) -> list[StreamingQuery]:
    """Sessionize payments at most ``gap`` apart, and emit each burst once no on-time payment can extend it."""
    # Open bursts are read from the state store, and Spark's state reader fails on paths that need percent-encoding.
    if (
        "%"
        in (
            checkpoint := HadoopDirectory(
                warehouse.spark, runner.checkpoint(_BURST_QUERY_NAME)
            )
        ).uri
    ):
        raise ValueError(
            f"bursts need a checkpoint path without spaces or special characters, not {checkpoint.path}"
        )
    sessions = (
        get_on_time_payments(silver, max_delay)
        .groupBy("customer_id", session_window("event_time", _format_interval(gap)))
        .agg(count("*").alias("count"), F.sum("amount").alias("sum"))
    )
    return [
        runner.to_parquet(
            _BURST_QUERY_NAME,
            _sessions_to_bursts(sessions, gap, min_payments),
            warehouse.bursts_path,
        )
    ]


def read_bursts(
    warehouse: Warehouse,
    runner: StreamRunner,
    gap: timedelta = BURST_GAP,
    min_payments: int = MIN_BURST_PAYMENTS,
) -> DataFrame:
    """Read the bursts emitted by a stopped ``detect_bursts`` query, plus those still open in its state store."""
    spark = warehouse.spark
    state_df = (
        spark.read.format("statestore")
        .load(runner.checkpoint(_BURST_QUERY_NAME))
        .select("value.*")
    )
    open_bursts = _sessions_to_bursts(state_df, gap, min_payments)
    return (
        spark.read.schema(open_bursts.schema)
        .parquet(escape_glob(warehouse.bursts_path))
        .unionByName(open_bursts)
    )


def _sessions_to_bursts(
    sessions: DataFrame, gap: timedelta, min_payments: int
) -> DataFrame:
    return sessions.filter(col("count") >= min_payments).select(
        "customer_id",
        col("session_window.start").alias("started_at"),
        (col("session_window.end") - gap).alias("ended_at"),
        col("count").alias("tx_count"),
        col("sum").alias("total_amount"),
    )
