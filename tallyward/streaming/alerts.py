"""Streaming alerts for customers with a high risk score on their latest active day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from tallyward.functions.scoring import HIGH_SCORE
from tallyward.operators.facts import VERSION_ORDER, build_facts, is_valid_row
from tallyward.operators.features import compute_features, is_within_lookback
from tallyward.operators.monitoring.risk import score_days
from tallyward.operators.serving import get_latest_per_customer
from tallyward.plans.warehouse import Warehouse
from tallyward.schemas import SILVER_KEY
from tallyward.sources.files import escape_glob
from tallyward.sources.scratch import ScratchSpace
from tallyward.streaming.runner import StreamRunner


def maintain_alerts(
    silver: DataFrame,
    warehouse: Warehouse,
    runner: StreamRunner,
    threshold: float = HIGH_SCORE,
) -> list[StreamingQuery]:
    """Keep the alerts table up to date from a stream of silver rows. Late data is never dropped.

    Input rows are appended to a history partitioned by date. Versions and duplicates, including those from
    replayed micro-batches, are resolved on read, so a micro-batch never rewrites older partitions.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        feature_date = to_date("tx_time").alias("feature_date")
        valid_df = batch_df.filter(is_valid_row()).select(
            *SILVER_KEY, *VERSION_ORDER, feature_date
        )
        sorted_df = valid_df.hint("rebalance", "feature_date").sortWithinPartitions(
            "feature_date", "account2"
        )
        sorted_df.write.mode("append").partitionBy("feature_date").parquet(
            warehouse.alert_inputs_path
        )
        history_df = warehouse.spark.read.schema(valid_df.schema).parquet(
            escape_glob(warehouse.alert_inputs_path)
        )
        rescore(history_df, valid_df, warehouse, threshold)

    return [runner.for_each_batch("alerts", silver, process_batch)]


def rescore(
    history_df: DataFrame,
    batch_df: DataFrame,
    warehouse: Warehouse,
    threshold: float = HIGH_SCORE,
) -> None:
    """Upsert or delete alerts for the senders in ``batch_df``, using ``history_df``, which must include the batch.

    A customer's latest date is no earlier than their latest date in the batch. History is filtered by a lookback
    from that per-customer date before deduplication, so a late row reprocesses only its own sender's history.
    """
    senders = batch_df.groupBy(col("account2").alias("sender")).agg(
        F.max("feature_date").alias("batch_day")
    )
    with ScratchSpace(warehouse.spark, "rescore") as scratch:
        senders, min_batch_day = scratch.save_measured(senders, F.min("batch_day"))
        recent_df = history_df.filter(
            is_within_lookback(min_batch_day) if min_batch_day else lit(False)
        )
        lookback_df = recent_df.join(
            senders,
            expr("account2 = sender") & is_within_lookback(col("batch_day")),
            "left_semi",
        )
        scores = score_days(
            get_latest_per_customer(compute_features(build_facts(lookback_df)))
        )
        warehouse.alerts.merge(scores, delete=col("risk_score") < threshold)
