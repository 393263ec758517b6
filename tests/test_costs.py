"""Tests for job shuffle volume and memory usage per input row, using synthetic payments."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, dayofmonth, expr, lit, timestamp_seconds

from tallyward.operators.facts import build_facts
from tallyward.operators.graph.exposure import propagate_risk
from tallyward.operators.models import classifier
from tallyward.operators.quality.correlation import compute_pairwise_moments
from tallyward.plans import facts, gold, silver
from tallyward.plans.warehouse import Warehouse
from tallyward.queries import features, statistics
from tallyward.queries.common import load_silver, served
from tallyward.session import configure, get_target_partition_bytes
from tallyward.sources.scratch import materialize
from tests.builders import RUN_TIME
from tests.compare import assert_same_rows
from tests.events import recorded_work

ROW_COUNT = 20_000


@pytest.fixture
def session(spark) -> SparkSession:
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def warehouse(session, tmp_path) -> Warehouse:
    return Warehouse(session, str(tmp_path / "warehouse"))


def make_synthetic_silver(
    session: SparkSession, row_count: int = ROW_COUNT
) -> DataFrame:
    """Build silver rows with unique senders. 1% of rows, spread across all three days, arrive in a later load."""
    return session.range(0, row_count, numPartitions=3).selectExpr(
        "timestamp_seconds(id % 3 * 86400) AS tx_time",
        *(
            "'013' AS from_bank",
            "string(id) AS account2",
            "'13' AS to_bank",
            "string(id % 7) AS account4",
        ),
        *(
            "5D AS amount_received",
            "'Crown' AS receiving_currency",
            "5D AS amount_paid",
            "'Crown' AS payment_currency",
        ),
        *("'Wire' AS payment_format", "0L AS is_laundering"),
        "timestamp_seconds(IF(id % 100 = 0, 9, 5) * 86400) AS ingested_at",
    )


def test_refresh_does_not_shuffle_fact_keys(session, warehouse, tmp_path):
    with recorded_work(session, tmp_path / "keyed") as baseline_metrics:
        warehouse.fact.replace(build_facts(make_synthetic_silver(session)))
    with recorded_work(session, tmp_path / "log") as metrics:
        facts.refresh(make_synthetic_silver(session), warehouse)
    assert (
        sum(metrics.shuffled_bytes)
        < sum(baseline_metrics.shuffled_bytes) - 16 * ROW_COUNT
    )
    assert_same_rows(warehouse.fact.read(), build_facts(make_synthetic_silver(session)))


def test_correlation_task_holds_one_batch_in_memory_at_a_time(session, monkeypatch):
    df = session.range(1).selectExpr("id AS x", "id AS y")
    captured_funcs = []
    original_map_in_arrow = type(df).mapInArrow

    def spy_map_in_arrow(input_df, func, schema):
        captured_funcs.append(func)
        return original_map_in_arrow(input_df, func, schema)

    monkeypatch.setattr(type(df), "mapInArrow", spy_map_in_arrow)
    compute_pairwise_moments(df, ["x", "y"])
    values = np.random.default_rng(0).normal(size=(2, 400_000)).cumsum(axis=1)
    batches = pa.table({"x": values[0], "y": values[1]}).to_batches(4_000)
    tracemalloc.start()
    try:
        summaries = list(captured_funcs[0](iter(batches)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < values.nbytes / 5
    (summary,) = summaries
    np.testing.assert_allclose(
        summary["products"], np.cov(values).ravel() * 399_999, rtol=1e-9
    )


def test_deleting_a_load_does_not_shuffle_retained_rows(session, warehouse, tmp_path):
    silver.overwrite_with_clean_rows(make_synthetic_silver(session), warehouse)
    is_latest_load = dayofmonth("ingested_at") == 10
    with recorded_work(session, tmp_path / "log") as metrics:
        warehouse.silver.delete(is_latest_load)
    assert sum(metrics.shuffled_rows) < ROW_COUNT / 100
    assert_same_rows(
        warehouse.silver.read(), make_synthetic_silver(session).filter(~is_latest_load)
    )


def test_upsert_shuffles_existing_rows_once_and_splits_large_date_partitions(
    session, warehouse, tmp_path
):
    existing_df = make_synthetic_silver(session)
    updates_df = make_synthetic_silver(session, 300).withColumns(
        {
            "ingested_at": timestamp_seconds(lit(7 * 86400)),
            "payment_format": lit("Cash"),
        }
    )
    facts.refresh(existing_df, warehouse)
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "24k")
    with recorded_work(session, tmp_path / "log") as metrics:
        facts.merge_versions(updates_df, warehouse)
    assert sum(metrics.shuffled_rows) < 1.1 * ROW_COUNT
    assert max(metrics.shuffled_rows) < ROW_COUNT / 4
    assert_same_rows(warehouse.fact.read(), build_facts(existing_df.union(updates_df)))


def test_daily_totals_use_bounded_memory_per_payment(session, tmp_path):
    row_count = 10 * ROW_COUNT
    make_synthetic_silver(session, row_count).write.parquet(
        str(tmp_path / "silver_transactions.parquet")
    )
    session.conf.set("spark.sql.shuffle.partitions", "1")
    with recorded_work(session, tmp_path / "log") as metrics:
        features.daily_activity(session, str(tmp_path)).write.format("noop").mode(
            "overwrite"
        ).save()
    assert 0 < max(metrics.memory) < 700 * row_count


def test_backfill_shuffles_valid_rows_only_for_lookup(session, warehouse, tmp_path):
    valid_df = make_synthetic_silver(session)
    bronze_df = make_synthetic_silver(session, 300).withColumnsRenamed(
        {"account2": "from_id", "account4": "to_id"}
    )
    bronze_df = bronze_df.withColumn(
        "tx_time", date_format("tx_time", "yyyy/MM/dd HH:mm")
    )
    # Simulate corruption: set some timestamps to null and shift others by one day.
    corrupt_time_sql = "CASE int(account2) div 100 WHEN 0 THEN NULL WHEN 1 THEN tx_time + INTERVAL 1 DAY ELSE tx_time END"
    silver.overwrite_with_clean_rows(
        valid_df.withColumn("tx_time", expr(corrupt_time_sql)), warehouse
    )
    with recorded_work(session, tmp_path / "log") as metrics:
        assert silver.backfill_times(bronze_df, warehouse).rows_changed == 200
    assert sum(metrics.shuffled_rows) < 1.5 * ROW_COUNT
    assert_same_rows(warehouse.silver.read(), valid_df)


def test_risk_propagation_does_not_broadcast_account_scores(spark, tmp_path):
    flagged_df = make_synthetic_silver(spark, 100).withColumn("is_laundering", lit(1))
    with recorded_work(spark, tmp_path / "log") as metrics:
        exposures_df = propagate_risk(build_facts(flagged_df), steps=2)
    assert not any("BroadcastExchange" in plan for plan in metrics.plans)
    assert exposures_df.agg(F.sum("exposure")).first()[0] == pytest.approx(1)


@pytest.mark.parametrize(
    "query",
    [
        statistics.feature_information_value,
        features.customer_features,
        features.feature_lookup_asof,
        features.feature_store_publish,
        features.labelled_facts_point_in_time,
        features.customer_features_incremental_exact,
        features.customer_features_lookback_merge,
        features.feature_store_lookback_merge,
    ],
)
def test_feature_queries_avoid_multiple_distinct_counts_in_one_aggregate(
    session, tmp_path, query
):
    silver_df = make_synthetic_silver(session, 30)
    requests_df = silver_df.selectExpr(
        "bigint(account2) AS request_id",
        "account2 AS customer_id",
        "tx_time AS requested_at",
    )
    silver_df.write.parquet(str(tmp_path / "silver_transactions.parquet"))
    requests_df.write.parquet(str(tmp_path / "scoring_requests.parquet"))
    with recorded_work(session, tmp_path / "log") as metrics:
        assert query(session, str(tmp_path)).collect()
    assert any("unique_counterparties_1d" in plan for plan in metrics.plans)
    # Spark's Expand operator duplicates each row once per distinct count and numbers the copies in a `gid` column.
    assert not any("gid#" in plan for plan in metrics.plans)


def test_random_forest_trains_in_few_tasks_regardless_of_input_partition_count(
    session, tmp_path
):
    payments_df = build_facts(
        make_synthetic_silver(session, 300).withColumn(
            "is_laundering", expr("bigint(account4 = '0')")
        )
    )
    inputs_df = materialize(
        classifier.build_model_inputs(payments_df, served(payments_df)), "inputs"
    )
    num_partitions = 40
    inputs_df.repartition(num_partitions).write.parquet(str(tmp_path / "inputs"))
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    with recorded_work(session, tmp_path / "log") as metrics:
        classifier.train_model(
            session.read.parquet(str(tmp_path / "inputs")),
            str(tmp_path / "model"),
            classifier.ForestConfig(2, 1),
        )
    # Exclude tasks that only count rows, which shuffle fewer than 100 bytes.
    assert (
        0
        < sum(task_bytes > 100 for task_bytes in metrics.shuffled_bytes)
        < num_partitions
    )


def test_load_silver_defaults_to_small_partitions_unless_session_overrides(
    spark, tmp_path
):
    make_synthetic_silver(spark, 3).write.parquet(
        str(tmp_path / "silver_transactions.parquet")
    )
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
    tuned_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "500"
    )
    for session in (default_session, tuned_session):
        load_silver(session, str(tmp_path))
    assert (
        get_target_partition_bytes(default_session),
        get_target_partition_bytes(tuned_session),
    ) == (16 << 20, 256 << 20)
    assert (
        tuned_session.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        )
        == "500"
    )


@pytest.fixture
def outgrown(session) -> SparkSession:
    """Return a session whose single shuffle partition would far exceed the advisory partition size."""
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    return session


@pytest.mark.parametrize(
    "query",
    [
        statistics.feature_information_value,
        features.customer_features,
        features.feature_lookup_asof,
        features.feature_store_publish,
        features.labelled_facts_point_in_time,
        features.customer_features_incremental_exact,
        features.customer_features_lookback_merge,
        features.feature_store_lookback_merge,
    ],
)
def test_shuffle_partition_count_scales_with_payments(outgrown, tmp_path, query):
    silver_df = make_synthetic_silver(outgrown).withColumn(
        "is_laundering", expr("bigint(account4 = '0')")
    )
    silver_df = silver_df.withColumn(
        "ingested_at", expr("IF(account4 = '1', TIMESTAMP '2024-09-30', ingested_at)")
    )
    requests_df = silver_df.selectExpr(
        "bigint(account2) AS request_id",
        "account2 AS customer_id",
        "tx_time AS requested_at",
    )
    silver_df.write.parquet(str(tmp_path / "silver_transactions.parquet"))
    requests_df.write.parquet(str(tmp_path / "scoring_requests.parquet"))
    with recorded_work(outgrown, tmp_path / "log") as metrics:
        query(outgrown, str(tmp_path)).write.format("noop").mode("overwrite").save()
    assert 0 < max(metrics.shuffled_rows) < ROW_COUNT / 2


def test_shuffle_partition_count_scales_with_stored_facts(spark, outgrown, tmp_path):
    facts.refresh(
        make_synthetic_silver(spark), Warehouse(spark, str(tmp_path / "warehouse"))
    )
    warehouse = Warehouse(outgrown, str(tmp_path / "warehouse"))
    with recorded_work(outgrown, tmp_path / "log") as metrics:
        gold.refresh_features(warehouse.fact.read(), warehouse, RUN_TIME)
    assert 0 < max(metrics.shuffled_rows) < ROW_COUNT / 2
    assert warehouse.features.read().count() == ROW_COUNT


@pytest.mark.parametrize(
    "query", [features.feature_lookup_asof, features.training_serving_skew]
)
def test_shuffle_partition_count_scales_with_requests(outgrown, tmp_path, query):
    requests_df = outgrown.range(0, ROW_COUNT, numPartitions=3).selectExpr(
        "id AS request_id",
        "string(id) AS customer_id",
        "timestamp_seconds(10 * 86400 + id) AS requested_at",
    )
    make_synthetic_silver(outgrown, 30).coalesce(1).write.parquet(
        str(tmp_path / "silver_transactions.parquet")
    )
    requests_df.write.parquet(str(tmp_path / "scoring_requests.parquet"))
    with recorded_work(outgrown, tmp_path / "log") as metrics:
        actual = query(outgrown, str(tmp_path)).collect()
    assert sorted(row.request_id for row in actual) == list(range(ROW_COUNT))
    assert 0 < max(metrics.shuffled_rows) < ROW_COUNT / 4
