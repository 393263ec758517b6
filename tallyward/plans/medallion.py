"""Orchestrate the end-to-end pipeline, from landing zone files to the tested serving table."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from enum import Enum
from functools import partial

from pyspark.sql.functions import col

from tallyward.functions.clock import timestamp_literal, now, yesterday
from tallyward.operators.facts import build_facts
from tallyward.plans import bronze, facts, gold, silver
from tallyward.plans.concurrency import run_concurrently
from tallyward.plans.warehouse import MODEL_LAYERS, Warehouse
from tallyward.sources.landing import HISTORY_FOLDER, LandingZone, get_daily_folder
from tallyward.sources.scratch import ScratchSpace

log = logging.getLogger(__name__)


class RunMode(str, Enum):
    """Whether a run overwrites or incrementally updates its tables. There is no default, as a mistake is costly."""

    FULL_REFRESH = "full-refresh"
    INCREMENTAL = "incremental"


def run(
    landing: LandingZone,
    warehouse: Warehouse,
    mode: RunMode | str,
    day: date | None = None,
    run_time: datetime | None = None,
    use_manifest: bool = True,
    reload_deliveries: bool = False,
) -> None:
    """Rebuild every layer from the history folder, or incrementally load one day's delivery into all layers.

    ``day`` defaults to yesterday. A failed stage aborts the run, and retrying is always safe: each stage
    overwrites its own previous output, and the day is marked as loaded only after the last stage.

    A full refresh drops previously loaded daily deliveries and lists them in a warning, since the manifest still
    marks them as loaded. Set ``reload_deliveries`` to reload those whose files are still in the landing zone.
    """
    if RunMode(mode) is RunMode.FULL_REFRESH:
        if day:
            raise ValueError(
                "a full refresh reads the history folder and takes no date"
            )
        _refresh_all(
            landing, warehouse, run_time or now(), use_manifest, reload_deliveries
        )
        return
    day = day or yesterday()
    if use_manifest and not warehouse.manifest.pending([day]):
        log.info("The delivery of %s is already loaded", day)
        return
    _load_delivery(landing, warehouse, day, run_time or now())


def build_models(
    warehouse: Warehouse,
    mode: RunMode | str,
    run_time: datetime | None = None,
    models: Sequence[str] = MODEL_LAYERS,
    lookback_days: int = gold.LOOKBACK_DAYS,
) -> None:
    """Build and test the selected model tables (default: all four) from their current upstream tables.

    With no delivery to scope the update, incremental mode merges facts by high-water mark and refreshes the other
    tables over their lookback. Unlike ``run``, it truncates windows and lifetime totals at the lookback start.
    """
    mode, run_time = RunMode(mode), run_time or now()
    if mode is RunMode.FULL_REFRESH:
        steps = {
            "fact": lambda: facts.refresh(warehouse.silver.read(), warehouse),
            "pairs": lambda: gold.refresh_pairs(warehouse.fact.read(), warehouse),
            "features": lambda: gold.refresh_features(
                warehouse.fact.read(), warehouse, run_time
            ),
            "store": lambda: gold.republish_store(warehouse),
        }
    else:
        steps = {
            "fact": lambda: facts.merge_new(warehouse.silver.read(), warehouse),
            "pairs": lambda: gold.merge_recent_pairs(
                warehouse.fact.read(), warehouse, lookback_days
            ),
            "features": lambda: gold.merge_recent_features(
                warehouse.fact.read(), warehouse, run_time, lookback_days
            ),
            "store": lambda: gold.merge_recent_store(
                warehouse.features.read(), warehouse, lookback_days
            ),
        }
    _run_models(
        warehouse, {name: steps[name] for name in models}, mode, run_time.date()
    )


def _refresh_all(
    landing: LandingZone,
    warehouse: Warehouse,
    run_time: datetime,
    use_manifest: bool,
    reload_deliveries: bool,
) -> None:
    stage = partial(_timed_stage, RunMode.FULL_REFRESH, run_time.date())
    # The manifest still lists deliveries that an interrupted refresh has already removed from silver.
    delivery_dates = landing.delivery_days() if use_manifest else []
    loaded_dates = sorted(
        {*delivery_dates} - {*warehouse.manifest.pending(delivery_dates)}
        | {*silver.list_loaded_delivery_dates(warehouse)}
    )
    reload_dates = [
        day
        for day in loaded_dates
        if reload_deliveries and any(landing.payment_files(get_daily_folder(day)))
    ]
    if dropped_dates := [
        day.isoformat() for day in loaded_dates if day not in reload_dates
    ]:
        log.warning(
            "This refresh drops the deliveries of %s; see --reload-deliveries",
            ", ".join(dropped_dates),
        )

    with ScratchSpace(warehouse.spark, "records") as scratch:
        with stage("bronze"):
            records = bronze.parse_files(landing, HISTORY_FOLDER, scratch)
            bronze.replace(records, warehouse)
        with stage("silver"):
            silver.replace(records, warehouse, run_time)
    for offset, day in enumerate(reload_dates, start=1):
        # Offset each run time to preserve load order, which determines the latest version of a payment.
        _append_delivery(
            landing,
            warehouse,
            RunMode.FULL_REFRESH,
            day,
            run_time + timedelta(microseconds=offset),
        )
    build_models(warehouse, RunMode.FULL_REFRESH, run_time)


def _append_delivery(
    landing: LandingZone,
    warehouse: Warehouse,
    mode: RunMode,
    day: date,
    run_time: datetime,
) -> silver.CleaningReport:
    with ScratchSpace(warehouse.spark, "records") as scratch:
        with _timed_stage(mode, day, "bronze"):
            records = bronze.parse_files(landing, get_daily_folder(day), scratch)
            bronze.append(records, warehouse, load_id=day.isoformat())
        with _timed_stage(mode, day, "silver"):
            return silver.append(records, warehouse, [day], run_time)


def _load_delivery(
    landing: LandingZone, warehouse: Warehouse, day: date, run_time: datetime
) -> None:
    report = _append_delivery(landing, warehouse, RunMode.INCREMENTAL, day, run_time)
    # Downstream stages process all delivered rows, because a retry cannot tell which rows changed.
    delivered_rows = warehouse.silver_copy.read(silver.delivery_date_filter([day]))
    versions = delivered_rows if warehouse.fact.exists() else warehouse.silver.read()
    batch = build_facts(delivered_rows)
    steps = {
        "fact": lambda: facts.merge_versions(versions, warehouse),
        "pairs": lambda: gold.update_pairs(warehouse.fact.read(), batch, warehouse),
        "features": lambda: gold.update_features(
            warehouse.fact.read(), batch, warehouse, run_time
        ),
        "store": lambda: gold.update_store(
            warehouse, col("feature_created_at") == timestamp_literal(run_time)
        ),
    }
    _run_models(warehouse, steps, RunMode.INCREMENTAL, day)
    with _timed_stage(RunMode.INCREMENTAL, day, "manifest"):
        warehouse.manifest.record_success({day: report.kept}, run_time)


def _run_models(
    warehouse: Warehouse,
    steps: Mapping[str, Callable[[], None]],
    mode: RunMode,
    day: date,
) -> None:
    """Run the steps in dependency order, with pairs and features in parallel, then test the tables."""

    def run_step(name: str) -> None:
        if name in steps:
            with _timed_stage(mode, day, name):
                steps[name]()

    run_step("fact")
    run_concurrently(
        warehouse.spark, partial(run_step, "pairs"), partial(run_step, "features")
    )
    run_step("store")
    with _timed_stage(mode, day, "tests"):
        warehouse.test(*steps)


@contextmanager
def _timed_stage(mode: RunMode, day: date, name: str) -> Iterator[None]:
    start_time = time.monotonic()
    try:
        yield
    except Exception:
        log.error(
            "Stage %s failed (mode %s, date %s); the run stops", name, mode.value, day
        )
        raise
    log.info(
        "Stage %s took %.1f s (mode %s, date %s)",
        name,
        time.monotonic() - start_time,
        mode.value,
        day,
    )
