"""Build and incrementally update the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tallyward.operators.facts import VERSION_ORDER, build_facts, with_transaction_key
from tallyward.plans.warehouse import Warehouse


def refresh(silver: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the fact table with the payments in ``silver``."""
    # The transaction key is an incompressible hash, so add it after the shuffle into date partitions.
    rebalanced = build_facts(silver).hint("rebalance", *warehouse.fact.partition_by)
    warehouse.fact.replace(with_transaction_key(rebalanced), shuffle=False)


def merge_new(silver: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the silver rows ingested after the fact table's high-water mark.

    A payment's key includes its timestamp, so its date partition never changes. Dates without new rows are untouched.
    """
    table = warehouse.fact
    table.recover()
    high_water_mark = (
        table.read().agg(F.max(unix_micros("ingested_at"))).first()[0]
        if table.exists()
        else None
    )
    if high_water_mark is not None:
        silver = silver.filter(
            col("ingested_at") > timestamp_micros(lit(high_water_mark))
        )
    table.merge(build_facts(silver))


def merge_versions(silver: DataFrame, warehouse: Warehouse) -> None:
    """Upsert possibly out-of-order or duplicate silver rows, replacing a payment only with a newer version."""
    warehouse.fact.merge(build_facts(silver), newest_by=VERSION_ORDER)
