"""Full and incremental builds of the fact and pair tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.currencies import daily_rates, in_base_currency
from tallyward.operators.facts import (
    build_facts,
    find_conflicting_versions,
    get_rejected_rows,
)
from tallyward.plans import facts, gold, medallion
from tallyward.plans.rollback import withdraw_load
from tallyward.plans.silver import overwrite_with_clean_rows
from tallyward.queries.common import (
    RUN_TIME,
    create_temp_warehouse,
    ingested_before,
    ingested_since,
    load_facts,
    load_silver,
)
from tallyward.schemas import FEATURE_METADATA, SILVER_KEY

# Ingestion cutoff for the first of the two incremental fact runs.
FIRST_MERGE_TIME = datetime(2024, 9, 28)

BAD_LOAD = date(2024, 9, 28)
BASE_CURRENCY = "North Crown"


def transaction_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the fact table, keeping the latest version of each payment."""
    warehouse = create_temp_warehouse(spark)
    facts.refresh(load_silver(spark, data_dir), warehouse)
    warehouse.test("fact")
    return warehouse.fact.read()


def transaction_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, then apply two upserts by high-water mark. The result matches a full build."""
    silver = load_silver(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    facts.refresh(ingested_before(silver), warehouse)
    facts.merge_new(ingested_before(silver, FIRST_MERGE_TIME), warehouse)
    facts.merge_new(silver, warehouse)
    return warehouse.fact.read()


def fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the silver rows excluded from the fact table and return them with their rejection reasons."""
    table = create_temp_warehouse(spark).fact_quarantine
    table.replace(get_rejected_rows(load_silver(spark, data_dir)))
    return table.read().select(*SILVER_KEY, "ingested_at", "reason")


def resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments whose versions conflict on format, currency or label."""
    return find_conflicting_versions(load_silver(spark, data_dir))


def pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the table of lifetime totals per sender-receiver pair."""
    warehouse = create_temp_warehouse(spark)
    gold.refresh_pairs(load_facts(spark, data_dir), warehouse)
    warehouse.test("pairs")
    return warehouse.pairs.read()


def pair_summary_lookback_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pair table after a 90-day lookback merge, which truncates active pairs' totals to that window."""
    silver = load_silver(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    gold.refresh_pairs(build_facts(ingested_before(silver)), warehouse)
    gold.merge_recent_pairs(build_facts(silver), warehouse)
    return warehouse.pairs.read()


def pair_summary_incremental_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pair table after recomputing the pairs in a new batch. The result matches a full build."""
    silver = load_silver(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    gold.refresh_pairs(build_facts(ingested_before(silver)), warehouse)
    gold.update_pairs(
        build_facts(silver), build_facts(ingested_since(silver)), warehouse
    )
    return warehouse.pairs.read()


def load_rollback(
    spark: SparkSession, data_dir: str, load_date: date = BAD_LOAD
) -> DataFrame:
    """Return the serving features after rolling back a load. The result matches a rebuild without that load."""
    warehouse = create_temp_warehouse(spark)
    overwrite_with_clean_rows(load_silver(spark, data_dir), warehouse)
    medallion.build_models(warehouse, medallion.RunMode.FULL_REFRESH, RUN_TIME)
    withdraw_load(warehouse, load_date, RUN_TIME)
    return warehouse.store.read().drop(*FEATURE_METADATA)


def base_currency_facts(
    spark: SparkSession, data_dir: str, base_currency: str = BASE_CURRENCY
) -> DataFrame:
    """Convert payments to the base currency using stored daily rates derived from cross-currency payments."""
    silver = load_silver(spark, data_dir)
    rates = create_temp_warehouse(spark).rates
    rates.replace(daily_rates(silver, base_currency))
    return in_base_currency(build_facts(silver), rates.read(), base_currency)
