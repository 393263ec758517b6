"""Replay historical data through the streaming jobs in batches, restarting the jobs before each batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyward.plans.warehouse import Warehouse
from tallyward.queries.common import (
    FIRST_BUILD_TIME,
    load_archived_lines,
    create_temp_warehouse,
    load_silver,
)
from tallyward.sources.archive import restore_files
from tallyward.sources.landing import DAILY_FOLDER, LandingZone, get_daily_folder
from tallyward.sources.scratch import ScratchSpace
from tallyward.streaming import activity, alerts, ingest
from tallyward.streaming.runner import StreamRunner, await_all, replay

StreamingJob = Callable[[DataFrame, Warehouse, StreamRunner], list[StreamingQuery]]


def _create_runner(warehouse: Warehouse) -> StreamRunner:
    return StreamRunner(warehouse.checkpoints_path)


def _replay_silver(spark: SparkSession, data_dir: str, job: StreamingJob) -> Warehouse:
    warehouse = create_temp_warehouse(spark)
    with ScratchSpace(spark, "replay") as replay_dir:
        for stream in replay(load_silver(spark, data_dir), replay_dir):
            await_all(job(stream, warehouse, _create_runner(warehouse)))
    return warehouse


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the daily files in two batches, newer dates first, and return the bronze table."""
    archive = load_archived_lines(spark, data_dir, DAILY_FOLDER)
    warehouse = create_temp_warehouse(spark)
    is_newer = col("file_path") >= get_daily_folder(FIRST_BUILD_TIME.date())
    with ScratchSpace(spark, "landing") as landing_dir:
        landing = LandingZone(spark, landing_dir.path)
        for batch_filter in is_newer, ~is_newer:
            restore_files(archive.filter(batch_filter), landing)
            await_all(
                ingest.ingest_files(landing, warehouse, _create_runner(warehouse))
            )
    return warehouse.bronze.read()


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed silver rows into the fact table and return it. The result matches a full build."""
    return _replay_silver(spark, data_dir, ingest.upsert_facts).fact.read()


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per customer for payments ingested within 72 hours of their event time."""
    return activity.read_daily_totals(
        _replay_silver(spark, data_dir, activity.maintain_daily_totals)
    )


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live alerts table of customers whose latest daily score is high risk."""
    return _replay_silver(spark, data_dir, alerts.maintain_alerts).alerts.read()


def stream_payment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-customer bursts of five or more on-time payments with gaps of at most 30 minutes."""
    warehouse = _replay_silver(spark, data_dir, activity.detect_bursts)
    return activity.read_bursts(warehouse, _create_runner(warehouse))
