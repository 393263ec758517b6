"""Roll back a load from silver and all downstream tables."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, to_date

from tallyward.functions.clock import now
from tallyward.operators import features, pairs
from tallyward.operators.facts import build_facts
from tallyward.operators.serving import build_serving_rows
from tallyward.plans.concurrency import run_concurrently
from tallyward.plans.warehouse import Warehouse
from tallyward.schemas import FEATURE_KEY, PAIR_KEY, PAYMENT_KEY, SILVER_KEY
from tallyward.sources.scratch import ScratchSpace
from tallyward.sources.table import Table

log = logging.getLogger(__name__)


def withdraw_load(
    warehouse: Warehouse, load_date: date, run_time: datetime | None = None
) -> int:
    """Delete the silver rows ingested on ``load_date`` and return the number of rows deleted.

    Afterwards the four model tables match a rebuild from the remaining rows: each payment reverts to its
    highest-ranked remaining version, and payments, pairs and customer-days with no source rows are deleted. Only
    affected rows are recomputed. Silver is updated last, so a retry after a failure can still identify them.
    Bronze and the manifest are left unchanged.
    """
    for table in warehouse.layers.values():
        table.recover()
    load_filter = to_date("ingested_at") == load_date
    with ScratchSpace(warehouse.spark, "rollback") as scratch:
        withdrawn_rows, row_count = scratch.save_counted(
            warehouse.silver.read(load_filter)
        )
        if row_count:
            affected_facts, affected_dates = scratch.save_measured(
                build_facts(withdrawn_rows), collect_set("feature_date")
            )
            remaining_rows = warehouse.silver.read(
                col("tx_day").isin(affected_dates) & ~load_filter
            )
            _restore_facts(affected_facts, remaining_rows, warehouse)
            run_concurrently(
                warehouse.spark,
                lambda: _restore_pairs(
                    scratch.save(affected_facts.select(*PAIR_KEY).distinct()), warehouse
                ),
                lambda: _restore_features(
                    affected_facts, warehouse, run_time or now(), scratch
                ),
            )
            for table in filter(
                Table.exists, (warehouse.silver_copy, warehouse.silver)
            ):
                table.delete(load_filter)
    log.info("Withdrew %d rows of the load of %s", row_count, load_date)
    return row_count


def _restore_facts(
    affected_facts: DataFrame, remaining_rows: DataFrame, warehouse: Warehouse
) -> None:
    versions = remaining_rows.join(
        affected_facts.select(*PAYMENT_KEY).toDF(*SILVER_KEY),
        list(SILVER_KEY),
        "left_semi",
    )
    join_keys = ["transaction_key", "feature_date"]
    warehouse.fact.merge(
        affected_facts.select(*join_keys).join(
            build_facts(versions), join_keys, "left"
        ),
        delete=isnull("amount"),
    )


def _restore_pairs(affected_pairs: DataFrame, warehouse: Warehouse) -> None:
    summaries = pairs.recompute_pair_summaries(warehouse.fact.read(), affected_pairs)
    warehouse.pairs.merge(
        affected_pairs.join(summaries, list(PAIR_KEY), "left"),
        delete=isnull("transaction_count"),
    )


def _restore_features(
    affected_facts: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    scratch: ScratchSpace,
) -> None:
    """Recompute features from each customer's earliest affected date, deleting days with no remaining payments."""
    affected_keys = affected_facts.select(*FEATURE_KEY).distinct()
    customers = scratch.save(
        affected_keys.groupBy("customer_id").agg(
            F.min("feature_date").alias("first_change")
        )
    )
    history = warehouse.fact.read().join(customers, "customer_id", "left_semi")
    recomputed = features.compute_features(
        history, keep=features.INTERMEDIATE_COLUMNS
    ).join(customers, "customer_id")
    changed_features = recomputed.filter("feature_date >= first_change").drop(
        "first_change"
    )
    updates = scratch.save(
        features.add_lineage_columns(
            changed_features.join(affected_keys, list(FEATURE_KEY), "full"), run_time
        )
    )
    warehouse.features.merge(updates, delete=isnull("tx_count_7d"))
    warehouse.store.merge(build_serving_rows(updates), delete=isnull("tx_count_7d"))
