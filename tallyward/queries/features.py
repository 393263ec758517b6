"""Queries that compute, store, update and serve customer features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import asof
from tallyward.operators.facts import build_facts
from tallyward.operators.features import (
    aggregate_days,
    compute_features,
    add_lineage_columns,
)
from tallyward.operators.quality.audits import predict_lookback_errors
from tallyward.operators.quality.hindsight import replay_lookups
from tallyward.operators.rolling import (
    RollingSpec,
    compute_new_counterparty_features,
    compute_rolling_features,
    compute_inbound_outbound_features,
)
from tallyward.plans import gold
from tallyward.queries.common import (
    FIRST_BUILD_TIME,
    RUN_TIME,
    create_temp_warehouse,
    ingested_before,
    ingested_since,
    load_facts,
    load_requests,
    load_silver,
    load_store,
    served,
)

PAYMENT_STATISTICS = (
    RollingSpec("tx_count_14d", "count", "amount", 14),
    RollingSpec("amount_min_14d", "min", "amount", 14),
    RollingSpec("amount_max_60d", "max", "amount", 60),
    RollingSpec("amount_sum_180d", "sum", "amount", 180),
    *(
        RollingSpec(f"amount_mean_{days}d", "mean", "amount", days)
        for days in (7, 30, 90)
    ),
    RollingSpec("amount_std_30d", "std", "amount", 30),
)

DISTINCT_COUNTS = (
    *(
        RollingSpec(
            f"distinct_counterparties_{days}d", "distinct", "counterparty_id", days
        )
        for days in (7, 30, 90)
    ),
    RollingSpec("distinct_payment_currencies_30d", "distinct", "payment_currency", 30),
    RollingSpec("distinct_payment_formats_90d", "distinct", "payment_format", 90),
)


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by customer and day, as the input to the rolling features."""
    return aggregate_days(load_facts(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the feature table, with windows of 7, 30 and 90 calendar days per customer-day."""
    warehouse = create_temp_warehouse(spark)
    gold.refresh_features(load_facts(spark, data_dir), warehouse, RUN_TIME)
    warehouse.test("features")
    return warehouse.features.read()


def customer_features_lookback_merge(
    spark: SparkSession, data_dir: str, lookback_days: int = gold.LOOKBACK_DAYS
) -> DataFrame:
    """Return the feature table after a lookback merge, which truncates windows at the start of the lookback."""
    silver = load_silver(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    gold.refresh_features(
        build_facts(ingested_before(silver)), warehouse, FIRST_BUILD_TIME
    )
    gold.merge_recent_features(build_facts(silver), warehouse, RUN_TIME, lookback_days)
    return warehouse.features.read()


def customer_features_incremental_exact(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the feature table after recomputing rows affected by a new batch. Feature values match a full build."""
    silver = load_silver(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    gold.refresh_features(
        build_facts(ingested_before(silver)), warehouse, FIRST_BUILD_TIME
    )
    gold.update_features(
        build_facts(silver), build_facts(ingested_since(silver)), warehouse, RUN_TIME
    )
    return warehouse.features.read()


def lookback_error_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily feature error of a lookback merge relative to a full build."""
    silver = load_silver(spark, data_dir)
    return predict_lookback_errors(
        build_facts(ingested_before(silver)), build_facts(silver)
    )


def feature_store_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and validate the serving table, which contains the approved features and excludes the label."""
    warehouse = create_temp_warehouse(spark)
    gold.refresh_store(
        add_lineage_columns(compute_features(load_facts(spark, data_dir)), RUN_TIME),
        warehouse,
    )
    warehouse.test("store")
    return warehouse.store.read()


def feature_store_lookback_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table after republishing its last 90 days from current features."""
    silver = load_silver(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    initial_features = compute_features(build_facts(ingested_before(silver)))
    gold.refresh_store(
        add_lineage_columns(initial_features, FIRST_BUILD_TIME), warehouse
    )
    gold.recompute_recent_store(build_facts(silver), warehouse, RUN_TIME)
    return warehouse.store.read()


def feature_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a feature table after an incremental run adds a column without backfilling its history."""
    silver = load_silver(spark, data_dir)
    table = create_temp_warehouse(spark).features
    count_spec = RollingSpec("tx_count_30d", "count", "amount", 30)
    min_spec = RollingSpec("tx_amount_min_30d", "min", "amount", 30)
    gold.refresh_rolling(
        build_facts(ingested_before(silver)), table, [count_spec], version="1.0"
    )
    gold.merge_recent_rolling(
        build_facts(silver), table, [count_spec, min_spec], version="1.1"
    )
    return table.read()


def rolling_features_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling statistics in ``PAYMENT_STATISTICS``, weighting every payment equally."""
    return compute_rolling_features(load_facts(spark, data_dir), PAYMENT_STATISTICS)


def rolling_distinct_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling distinct counts of counterparties, currencies and formats per customer."""
    return compute_rolling_features(load_facts(spark, data_dir), DISTINCT_COUNTS)


def inbound_outbound_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's inbound and outbound payments over 7, 30 and 90 days."""
    return compute_inbound_outbound_features(load_facts(spark, data_dir))


def new_counterparty_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's rolling count of new counterparties and their share of the amount sent."""
    return compute_new_counterparty_features(load_facts(spark, data_dir))


def labelled_facts_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each labelled payment to its sender's latest features from before the payment date."""
    facts = load_facts(spark, data_dir)
    return asof.build_training_set(facts, served(facts))


def feature_lookup_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the customer's latest complete day of features and its risk score for each scoring request."""
    return asof.lookup_customer_features(
        load_requests(spark, data_dir), load_store(spark, data_dir)
    )


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scoring request's lookup on the data available at request time with one on all current data."""
    return replay_lookups(load_requests(spark, data_dir), load_silver(spark, data_dir))
