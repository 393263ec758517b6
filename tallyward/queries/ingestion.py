"""Bronze and silver ingestion queries, and end-to-end medallion pipeline runs."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.clock import inclusive_date_range
from tallyward.operators.facts import rank_payment_versions
from tallyward.operators.quality.audits import control_totals
from tallyward.plans import bronze, medallion, silver
from tallyward.plans.medallion import RunMode
from tallyward.plans.warehouse import Warehouse
from tallyward.queries.common import (
    RUN_TIME,
    create_temp_warehouse,
    load_bronze,
    load_silver,
    restored_landing,
)
from tallyward.schemas import FEATURE_METADATA
from tallyward.sources.datasets import read_extract
from tallyward.sources.landing import DAILY_FOLDER, FEEDS_FOLDER, HISTORY_FOLDER
from tallyward.sources.scratch import materialize

LAST_HISTORY_DAY = date(2024, 9, 16)
DELIVERY_DAYS = inclusive_date_range(date(2024, 9, 17), date(2024, 9, 30))

# Partitions loaded by the daily queries: one with late-arriving payments, and the latest one.
DAILY_LOADS = (date(2024, 9, 27), date(2024, 9, 30))


def _nightly_run_time(day: date) -> datetime:
    """Return the load time for a daily partition: 02:00 on the following day."""
    return datetime.combine(day + timedelta(days=1), time(2))


def _create_warehouse_with_manifest(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_temp_warehouse(spark)
    warehouse.manifest.append(read_extract(spark, data_dir, "ingestion_manifest"))
    return warehouse


def bronze_load_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all history files, quarantining malformed records, and return the bronze table."""
    warehouse = create_temp_warehouse(spark)
    with restored_landing(spark, data_dir, HISTORY_FOLDER) as landing:
        bronze.load_history(landing, warehouse)
    return warehouse.bronze.read()


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records quarantined by the history load, with their source file, raw text and rejection reason."""
    warehouse = create_temp_warehouse(spark)
    with restored_landing(spark, data_dir, HISTORY_FOLDER) as landing:
        bronze.load_history(landing, warehouse)
    return warehouse.bronze_quarantine.read()


def bronze_load_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history files, append two daily partitions and return the bronze table."""
    warehouse = create_temp_warehouse(spark)
    with restored_landing(spark, data_dir, HISTORY_FOLDER, DAILY_FOLDER) as landing:
        bronze.load_history(landing, warehouse)
        for day in DAILY_LOADS:
            bronze.load_day(landing, warehouse, day)
    return warehouse.bronze.read()


def silver_clean_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from all history files: cast types, deduplicate and drop invalid payments."""
    warehouse = create_temp_warehouse(spark)
    with restored_landing(spark, data_dir, HISTORY_FOLDER) as landing:
        silver.clean(
            landing,
            warehouse,
            full_refresh=True,
            run_time=_nightly_run_time(LAST_HISTORY_DAY),
        )
    return warehouse.silver.read()


def silver_clean_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from partitions not marked as loaded in the manifest, running twice to exercise idempotency."""
    warehouse = _create_warehouse_with_manifest(spark, data_dir)
    silver.create_empty_table(warehouse)
    with restored_landing(spark, data_dir, DAILY_FOLDER) as landing:
        for _ in range(2):
            silver.clean(landing, warehouse, DELIVERY_DAYS, run_time=RUN_TIME)
    return warehouse.silver.read()


def silver_clean_other_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payments from feeds that use different column names and ordering."""
    with restored_landing(spark, data_dir, FEEDS_FOLDER) as landing:
        return materialize(silver.clean_feeds(landing), "feeds")


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from the bronze table."""
    warehouse = create_temp_warehouse(spark)
    silver.rebuild(load_bronze(spark, data_dir), warehouse, RUN_TIME)
    return warehouse.silver.read()


def silver_timestamp_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing and incorrect timestamps from bronze into a stored copy of silver."""
    warehouse = create_temp_warehouse(spark)
    silver.overwrite_with_clean_rows(load_silver(spark, data_dir), warehouse)
    silver.backfill_times(load_bronze(spark, data_dir), warehouse)
    return warehouse.silver.read()


def silver_stage_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table, ranking the versions of each payment without dropping duplicates."""
    table = create_temp_warehouse(spark).silver_staging
    table.replace(rank_payment_versions(load_silver(spark, data_dir)))
    return table.read()


def medallion_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test all six layers from the history files and return their control totals."""
    warehouse = create_temp_warehouse(spark)
    with restored_landing(spark, data_dir, HISTORY_FOLDER) as landing:
        medallion.run(
            landing,
            warehouse,
            RunMode.FULL_REFRESH,
            run_time=_nightly_run_time(LAST_HISTORY_DAY),
        )
    return control_totals(warehouse.read_layers(*warehouse.layers))


def medallion_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving features after a full refresh, two daily runs and a rerun of the first day."""
    warehouse = _create_warehouse_with_manifest(spark, data_dir)
    with restored_landing(spark, data_dir, HISTORY_FOLDER, DAILY_FOLDER) as landing:
        medallion.run(
            landing,
            warehouse,
            RunMode.FULL_REFRESH,
            run_time=_nightly_run_time(LAST_HISTORY_DAY),
        )
        for day in (*DAILY_LOADS, DAILY_LOADS[0]):
            medallion.run(
                landing, warehouse, RunMode.INCREMENTAL, day, _nightly_run_time(day)
            )
    return warehouse.store.read().drop(*FEATURE_METADATA)
