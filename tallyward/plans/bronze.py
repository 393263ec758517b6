"""Ingest payment files into bronze. Every parseable record is cast to the schema but otherwise unchanged."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, lit

from tallyward.functions.clock import yesterday
from tallyward.operators.records import (
    get_invalid_records,
    validate_records,
    get_valid_records,
)
from tallyward.plans.concurrency import run_concurrently
from tallyward.plans.warehouse import Warehouse
from tallyward.sources.landing import (
    HISTORY_FOLDER,
    LandingZone,
    to_original_path,
    get_daily_folder,
)
from tallyward.sources.scratch import ScratchSpace
from tallyward.sources.table import Table

log = logging.getLogger(__name__)

BRONZE_VIEW = "bronze_payments"


@dataclass(frozen=True)
class LoadReport:
    """Counts of loaded and quarantined records, and the total bronze row count after the load."""

    loaded: int
    quarantined: int
    table_rows: int


def load_history(landing: LandingZone, warehouse: Warehouse) -> LoadReport:
    """Overwrite bronze with the payment files in the history folder. No-op if there are none."""
    with ScratchSpace(warehouse.spark, "records") as scratch:
        return replace(parse_files(landing, HISTORY_FOLDER, scratch), warehouse)


def load_day(
    landing: LandingZone,
    warehouse: Warehouse,
    day: date | None = None,
    load_id: str | None = None,
    extra_columns: Mapping[str, Column] | None = None,
) -> LoadReport:
    """Append the payment files delivered on ``day`` (default: yesterday). No-op if there are none.

    Each call appends unless it reuses a ``load_id``, in which case it overwrites that load.
    ``extra_columns`` are added to the table schema and are null for existing rows.
    """
    day = day or yesterday()
    with ScratchSpace(warehouse.spark, "records") as scratch:
        records = parse_files(landing, get_daily_folder(day), scratch).withColumns(
            dict(extra_columns or {})
        )
        return append(records, warehouse, load_id or f"{day}-{uuid.uuid4().hex}")


def parse_files(landing: LandingZone, folder: str, scratch: ScratchSpace) -> DataFrame:
    """Parse and validate a folder's payment files, materialising the result for reuse by all target tables."""
    return scratch.save(
        validate_records(
            landing.payment_lines([folder]).union(landing.blank_payment_lines(folder))
        )
    )


def replace(records: DataFrame, warehouse: Warehouse) -> LoadReport:
    """Overwrite the bronze and quarantine tables with validated records."""
    return _write_records(records, warehouse, HISTORY_FOLDER, Table.replace)


def append(records: DataFrame, warehouse: Warehouse, load_id: str) -> LoadReport:
    """Append validated records to the bronze and quarantine tables, overwriting any load with the same ID."""
    return _write_records(
        records,
        warehouse,
        load_id,
        partial(Table.overwrite_partitions, scope=col("load_id") == load_id),
    )


def split_bronze_and_quarantine(
    records: DataFrame, load_id: str
) -> tuple[DataFrame, DataFrame]:
    """Split validated records into bronze rows and quarantine rows, both tagged with ``load_id``."""
    invalid_records = get_invalid_records(records).withColumn(
        "file_path", to_original_path(col("file_path"))
    )
    return get_valid_records(records).withColumn(
        "load_id", lit(load_id)
    ), invalid_records.withColumn("load_id", lit(load_id))


def _write_records(
    records: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    write: Callable[[Table, DataFrame], None],
) -> LoadReport:
    valid_records, invalid_records = split_bronze_and_quarantine(records, load_id)
    bronze_metrics = Observation()
    quarantine_metrics = Observation()
    row_count = count("*").alias("rows")
    run_concurrently(
        warehouse.spark,
        partial(
            write,
            warehouse.bronze_quarantine,
            invalid_records.observe(quarantine_metrics, row_count),
        ),
        partial(
            write, warehouse.bronze, valid_records.observe(bronze_metrics, row_count)
        ),
    )

    bronze = warehouse.bronze.read()
    bronze.createOrReplaceTempView(BRONZE_VIEW)
    report = LoadReport(
        bronze_metrics.get["rows"], quarantine_metrics.get["rows"], bronze.count()
    )
    log.info("Bronze: %s", report)
    return report
