"""Build and update the pair, feature and serving tables.

There are two incremental strategies. ``update_*`` recomputes the rows a batch can affect, matching the result
of a full refresh. ``merge_recent_*`` reads only a lookback window from the table's latest date; its cost does
not depend on how late data arrives, but rolling windows and lifetime totals are truncated at the lookback start.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, to_date

from tallyward.operators import features, pairs
from tallyward.operators.facts import last_day
from tallyward.operators.rolling import RollingSpec, compute_rolling_features
from tallyward.operators.serving import SERVED_FEATURES, build_serving_rows
from tallyward.plans.warehouse import Warehouse
from tallyward.schemas import FEATURE_KEY, PAIR_KEY
from tallyward.sources.scratch import ScratchSpace
from tallyward.sources.table import Table

LOOKBACK_DAYS = 90


def refresh_pairs(facts: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the pair table from ``facts``."""
    warehouse.pairs.replace(pairs.summarise_pairs(facts))


def refresh_features(
    facts: DataFrame, warehouse: Warehouse, run_time: datetime
) -> None:
    """Rebuild the feature table from ``facts``."""
    warehouse.features.replace(_build_feature_rows(facts, run_time))


def _build_feature_rows(facts: DataFrame, run_time: datetime) -> DataFrame:
    return features.add_lineage_columns(
        features.compute_features(facts, keep=features.INTERMEDIATE_COLUMNS), run_time
    )


def refresh_store(
    feature_rows: DataFrame,
    warehouse: Warehouse,
    names: Sequence[str] = SERVED_FEATURES,
) -> None:
    """Overwrite the serving table with the listed features."""
    warehouse.store.replace(build_serving_rows(feature_rows, names))


def republish_store(warehouse: Warehouse) -> None:
    """Rebuild the serving table from the feature table. Both have the same partitioning, so no shuffle is needed."""
    warehouse.store.replace(
        build_serving_rows(warehouse.features.read()), shuffle=False
    )


def refresh_rolling(
    facts: DataFrame, table: Table, specs: Sequence[RollingSpec], version: str
) -> None:
    """Overwrite ``table`` with the rolling features defined by ``specs``."""
    table.replace(
        compute_rolling_features(facts, specs).withColumn(
            "feature_version", lit(version)
        )
    )


def update_pairs(facts: DataFrame, batch: DataFrame, warehouse: Warehouse) -> None:
    """Recompute and upsert the pairs in ``batch``. ``facts`` must already include the batch."""
    if not warehouse.pairs.exists():
        refresh_pairs(facts, warehouse)
        return
    with ScratchSpace(warehouse.spark, "touched-pairs") as scratch:
        warehouse.pairs.merge(
            pairs.recompute_pair_summaries(
                facts, scratch.save(batch.select(*PAIR_KEY).distinct())
            )
        )


def update_features(
    facts: DataFrame, batch: DataFrame, warehouse: Warehouse, run_time: datetime
) -> None:
    """Recompute and upsert the feature rows affected by ``batch``. ``facts`` must already include the batch."""
    table = warehouse.features
    if not table.exists():
        refresh_features(facts, warehouse, run_time)
        return
    table.recover()
    with ScratchSpace(warehouse.spark, "changed-days") as scratch:
        changed_keys, changed_dates = scratch.save_measured(
            batch.select(*FEATURE_KEY).distinct(), collect_set("feature_date")
        )
        if changed_dates:
            updates = features.recompute_affected_features(
                facts.filter(col("feature_date").isin(changed_dates)),
                changed_keys,
                table.scan(),
            )
            table.merge(features.add_lineage_columns(updates, run_time))


def update_store(warehouse: Warehouse, run_filter: Column) -> None:
    """Upsert the feature rows matching ``run_filter`` into the serving table, or build it in full if missing."""
    if warehouse.store.exists():
        warehouse.store.merge(build_serving_rows(warehouse.features.read(run_filter)))
    else:
        republish_store(warehouse)


def get_lookback_start(
    table: Table, lookback_days: int, day: Column | str = "feature_date"
) -> date | None:
    """Return the table's latest date minus ``lookback_days``, or ``None`` if the table is missing or empty."""
    table.recover()
    latest_date = last_day(table.read(), day) if table.exists() else None
    return latest_date and latest_date - timedelta(days=lookback_days)


def _filter_since(rows: DataFrame, start_date: date | None) -> DataFrame:
    return rows.filter(col("feature_date") >= start_date) if start_date else rows


def merge_recent_pairs(
    facts: DataFrame, warehouse: Warehouse, lookback_days: int = LOOKBACK_DAYS
) -> None:
    """Upsert recently active pairs, replacing their totals with totals over the lookback window."""
    start_date = get_lookback_start(
        warehouse.pairs, lookback_days, to_date("last_transaction_at")
    )
    warehouse.pairs.merge(pairs.summarise_pairs(_filter_since(facts, start_date)))


def merge_recent_features(
    facts: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Recompute and upsert features for the lookback window, using only the facts within it."""
    recent_facts = _filter_since(
        facts, get_lookback_start(warehouse.features, lookback_days)
    )
    warehouse.features.merge(_build_feature_rows(recent_facts, run_time))


def merge_recent_store(
    feature_rows: DataFrame, warehouse: Warehouse, lookback_days: int = LOOKBACK_DAYS
) -> None:
    """Upsert the feature rows that fall within the serving table's own lookback window."""
    warehouse.store.merge(
        build_serving_rows(
            _filter_since(
                feature_rows, get_lookback_start(warehouse.store, lookback_days)
            )
        )
    )


def recompute_recent_store(
    facts: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Like ``merge_recent_store``, but compute just the lookback dates from ``facts``, with full rolling windows."""
    recent_features = features.compute_features_since(
        facts, get_lookback_start(warehouse.store, lookback_days)
    )
    warehouse.store.merge(
        build_serving_rows(features.add_lineage_columns(recent_features, run_time))
    )


def merge_recent_rolling(
    facts: DataFrame,
    table: Table,
    specs: Sequence[RollingSpec],
    version: str,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Compute the features in ``specs`` for the lookback dates, with full rolling windows, and upsert them.

    A new spec adds a column to the table schema. Earlier dates are not backfilled and are null in that column.
    """
    start_date = get_lookback_start(table, lookback_days)
    input_start_date = start_date and start_date - timedelta(
        days=max(spec.days for spec in specs) - 1
    )
    updates = _filter_since(
        compute_rolling_features(_filter_since(facts, input_start_date), specs),
        start_date,
    )
    table.merge(updates.withColumn("feature_version", lit(version)))
