"""Clean payment files into silver, and repair silver from bronze."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql.functions import coalesce, col, collect_set, expr, isnull, lit

from tallyward.functions.clock import timestamp_literal, now, yesterday
from tallyward.operators import cleaning, repair
from tallyward.operators.quality.profiling import profile_times
from tallyward.operators.records import parse_header, split_fields
from tallyward.plans.warehouse import Warehouse
from tallyward.schemas import (
    BRONZE_COLUMNS,
    PAYMENT_HEADER,
    SILVER_FIELDS,
    SILVER_SCHEMA,
)
from tallyward.sources.datasets import create_arrow_dataframe
from tallyward.sources.landing import (
    DAILY_FOLDER,
    FEEDS_FOLDER,
    HISTORY_FOLDER,
    LandingZone,
    to_original_path,
    get_daily_folder,
    extract_subfolder,
)
from tallyward.sources.scratch import ScratchSpace, materialize

log = logging.getLogger(__name__)

_FEED_SCHEMA = (
    "feed string, sender string, receiver string, amount double, tx_time timestamp"
)


@dataclass(frozen=True)
class CleaningReport:
    """Loaded delivery dates and record counts by outcome for a cleaning run."""

    days: Sequence[date] = ()
    records_read: int = 0
    duplicates: int = 0
    missing_field: int = 0
    not_positive: int = 0
    kept: int = 0
    kept_without_time: int = 0


@dataclass(frozen=True)
class BackfillReport:
    """Silver timestamp profiles before and after a backfill, and the number of rows changed."""

    before: Row
    after: Row
    rows_changed: int


def clean(
    landing: LandingZone,
    warehouse: Warehouse,
    delivery_dates: date | Sequence[date] = (),
    *,
    full_refresh: bool = False,
    use_manifest: bool = True,
    run_time: datetime | None = None,
) -> CleaningReport:
    """Clean payment files into the silver table and its plain Parquet copy.

    A full refresh overwrites both from the history folder. Otherwise the deliveries for ``delivery_dates``
    (default: yesterday) are cleaned as one batch and appended. Dates marked complete in the manifest are skipped,
    and dates without files stay pending. Reloading a delivery, after a failure or with the manifest bypassed,
    overwrites its existing rows.
    """
    delivery_dates = sorted(
        {delivery_dates} if isinstance(delivery_dates, date) else set(delivery_dates)
    )
    run_time = run_time or now()
    if full_refresh:
        if delivery_dates:
            raise ValueError(
                "a full refresh reads the history folder and takes no dates"
            )
        return replace(_read_records(landing, [HISTORY_FOLDER]), warehouse, run_time)
    return _clean_deliveries(
        landing, warehouse, delivery_dates or [yesterday()], use_manifest, run_time
    )


def delivery_date_filter(delivery_dates: Sequence[date]) -> Column:
    """Return a silver partition filter for the given delivery dates."""
    return col("delivery").isin([day.isoformat() for day in delivery_dates])


def replace(
    records: DataFrame, warehouse: Warehouse, run_time: datetime
) -> CleaningReport:
    """Clean historical records in the bronze schema and overwrite silver and its copy with the valid rows."""
    rows, metrics = _clean_with_metrics(records, run_time)
    warehouse.silver_copy.replace(rows)
    warehouse.silver.replace(warehouse.silver_copy.scan())
    return _build_cleaning_report(metrics)


def append(
    records: DataFrame,
    warehouse: Warehouse,
    delivery_dates: Sequence[date],
    run_time: datetime,
) -> CleaningReport:
    """Append the valid records for ``delivery_dates``, overwriting any previous load of those dates."""
    rows, metrics = _clean_with_metrics(records, run_time)
    warehouse.silver_copy.overwrite_partitions(
        rows, delivery_date_filter(delivery_dates)
    )
    warehouse.silver.overwrite_partitions(
        warehouse.silver_copy.scan().filter(delivery_date_filter(delivery_dates)),
        delivery_date_filter(delivery_dates),
    )
    return _build_cleaning_report(metrics, delivery_dates)


def list_loaded_delivery_dates(warehouse: Warehouse) -> list[date]:
    """Return the sorted dates of the daily deliveries that have rows in silver."""
    if not warehouse.silver_copy.exists():
        return []
    warehouse.silver_copy.recover()
    delivery_dates = (
        warehouse.silver_copy.scan()
        .select(col("delivery").try_cast("date"))
        .dropna()
        .distinct()
    )
    return sorted(day for (day,) in delivery_dates.collect())


def _clean_deliveries(
    landing: LandingZone,
    warehouse: Warehouse,
    delivery_dates: Sequence[date],
    use_manifest: bool,
    run_time: datetime,
) -> CleaningReport:
    pending_dates = (
        warehouse.manifest.pending(delivery_dates) if use_manifest else delivery_dates
    )
    delivery_dates = [
        day
        for day in pending_dates
        if any(landing.payment_files(get_daily_folder(day)))
    ]
    if not delivery_dates:
        log.info("Silver: no delivery is waiting")
        return CleaningReport()
    report = append(
        _read_records(landing, [get_daily_folder(day) for day in delivery_dates]),
        warehouse,
        delivery_dates,
        run_time,
    )
    if use_manifest:
        row_counts = dict(
            warehouse.silver_copy.scan()
            .filter(delivery_date_filter(delivery_dates))
            .groupBy("delivery")
            .count()
            .collect()
        )
        warehouse.manifest.record_success(
            {day: row_counts.get(day.isoformat(), 0) for day in delivery_dates},
            run_time,
        )
    return report


def _read_records(landing: LandingZone, folders: Sequence[str]) -> DataFrame:
    return split_fields(landing.payment_lines(folders), BRONZE_COLUMNS, "file_path")


def _clean_with_metrics(
    records: DataFrame, run_time: datetime
) -> tuple[DataFrame, Observation]:
    """Return silver rows, each assigned to its earliest delivery, and the metrics observed when they are written."""
    column_names = parse_header(PAYMENT_HEADER)
    time_column = cleaning.ColumnMapping.of(column_names).time
    delivery_date = extract_subfolder(col("file_path"), DAILY_FOLDER).cast("date")
    renamed_records = records.select(*BRONZE_COLUMNS, delivery_date).toDF(
        *column_names, "delivered"
    )
    classified_records = cleaning.deduplicate_and_classify(
        renamed_records, earliest=["delivered"]
    )
    metrics = Observation()
    valid_records = cleaning.filter_valid_records(
        classified_records.observe(
            metrics, *cleaning.build_cleaning_metrics(time_column)
        )
    )
    delivery = coalesce(col("delivered").cast("string"), lit(HISTORY_FOLDER))
    rows = valid_records.withColumnRenamed(time_column, "tx_time").select(
        *SILVER_FIELDS,
        timestamp_literal(run_time).alias("ingested_at"),
        delivery.alias("delivery"),
    )
    return rows, metrics


def _build_cleaning_report(
    metrics: Observation, delivery_dates: Sequence[date] = ()
) -> CleaningReport:
    report = CleaningReport(delivery_dates, **metrics.get)
    log.info("Silver: %s", report)
    return report


def clean_table(
    records: DataFrame, run_time: datetime | None = None
) -> tuple[DataFrame, CleaningReport]:
    """Clean any payments table using rules inferred from its columns, and return the rows and a cleaning report."""
    metrics = Observation()
    return materialize(
        cleaning.clean_payments(records, run_time or now(), metrics), "cleaned"
    ), _build_cleaning_report(metrics)


def clean_feeds(landing: LandingZone) -> DataFrame:
    """Return cleaned payments from all external feeds, parsing each file using its own header.

    Only distinct headers and their feed names are collected to the driver. Header rows have no valid amount,
    so cleaning drops them.
    """
    cleaned_feeds = [create_arrow_dataframe(landing.spark, [], _FEED_SCHEMA)]
    if not landing.folder.exists(FEEDS_FOLDER):
        return cleaned_feeds[0]
    feed = extract_subfolder(col("file_path"), FEEDS_FOLDER)
    headers = materialize(
        landing.headers(FEEDS_FOLDER).filter(feed.isNotNull()), "headers"
    )
    for header, feeds in headers.groupBy("header").agg(collect_set(feed)).collect():
        column_names = parse_header(header)
        if not cleaning.ColumnMapping.of(column_names).describes_payments:
            log.warning(
                "Passing over files of %s without a sender, receiver or amount: %s",
                feeds,
                header,
            )
            continue
        lines = landing.all_lines([f"{FEEDS_FOLDER}/{unquote(name)}" for name in feeds])
        lines = lines.join(
            headers.filter(col("header") == header), "file_path", "left_semi"
        )
        classified_records = cleaning.deduplicate_and_classify(
            split_fields(lines, column_names, feed.alias("_feed")), within=["_feed"]
        )
        cleaned_feeds.append(
            cleaning.to_common_schema(
                cleaning.filter_valid_records(classified_records),
                to_original_path(col("_feed")).alias("feed"),
            )
        )
    return reduce(DataFrame.unionByName, cleaned_feeds)


def overwrite_with_clean_rows(rows: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the silver table with already cleaned rows, tagged as the history delivery."""
    warehouse.silver.replace(rows.withColumn("delivery", lit(HISTORY_FOLDER)))


def create_empty_table(warehouse: Warehouse) -> None:
    """Create an empty silver table, replacing any existing one."""
    overwrite_with_clean_rows(
        create_arrow_dataframe(warehouse.spark, [], SILVER_SCHEMA), warehouse
    )


def rebuild(
    bronze: DataFrame, warehouse: Warehouse, run_time: datetime | None = None
) -> Row:
    """Rebuild the silver table from valid bronze rows and return its timestamp profile."""
    overwrite_with_clean_rows(
        repair.silver_from_bronze(bronze, run_time or now()), warehouse
    )
    report = profile_times(warehouse.silver.read()).first()
    log.info("Silver rebuilt: %s", report)
    return report


def backfill_times(bronze: DataFrame, warehouse: Warehouse) -> BackfillReport:
    """Backfill silver timestamps from bronze, rewriting only the date partitions that rows move from or to."""
    table = warehouse.silver
    table.recover()
    existing_rows = table.scan()
    profile_before = profile_times(existing_rows).first()
    with ScratchSpace(warehouse.spark, "backfill") as scratch:
        fix_metrics = expr(
            "struct(sum(rows), collect_set(to_date(tx_time)), collect_set(to_date(fixed_time)))"
        )
        fixes, (rows_changed, old_dates, new_dates) = scratch.save_measured(
            repair.find_time_fixes(existing_rows, bronze, scratch), fix_metrics
        )
        if rows_changed:
            partition_filter = col("tx_day").isin(
                sorted({*old_dates, *new_dates})
            ) | isnull("tx_day")
            unaffected_rows, candidate_rows = repair.split_fix_candidates(
                existing_rows.filter(partition_filter), fixes
            )
            repaired_rows = table.rebalanced(
                repair.apply_time_fixes(candidate_rows, fixes)
            )
            table.overwrite_partitions(
                unaffected_rows.unionByName(repaired_rows),
                partition_filter,
                shuffle=False,
            )
    report = BackfillReport(
        profile_before, profile_times(table.read()).first(), rows_changed or 0
    )
    log.info("Silver times backfilled: %s", report)
    return report
