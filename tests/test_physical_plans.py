"""Tests for physical plan properties that affect query scalability."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from tallyward.operators.asof import build_training_set
from tallyward.operators.serving import filter_latest_day
from tallyward.plans import gold
from tallyward.queries import features, patterns, quality, risk
from tallyward.queries.common import load_store, served
from tallyward.session import configure
from tests.builders import RUN_TIME, at, make_facts_df, payment
from tests.events import recorded_work


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_features_use_single_window_operator(spark, sample_data, plan_of):
    assert len(re.findall(r"\bWindow ", plan_of(load_store(spark, sample_data)))) == 1


def test_fact_stats_prunes_columns_and_avoids_sort(spark, sample_data, plan_of):
    plan = plan_of(quality.fact_stats(spark, sample_data), "formatted")
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(schema.split(",")) == 4
    assert "GreaterThan(amount_received,0.0)" in plan
    assert "Sort" not in plan


def test_date_and_customer_filters_are_pushed_down(spark, sample_data, plan_of):
    assert "GreaterThanOrEqual(tx_time" in plan_of(
        risk.alert_summary(spark, sample_data), "formatted"
    )
    assert "LessThan(tx_time" in plan_of(
        risk.asof_risk_snapshot(spark, sample_data), "formatted"
    )
    assert "EqualTo(account2,X)" in plan_of(
        risk.behaviour_evolution(spark, sample_data, "X"), "formatted"
    )


def test_store_preview_and_lookback_merge_push_down_date_filter(
    spark, sample_data, tmp_path
):
    with recorded_work(spark, tmp_path / "log") as metrics:
        quality.feature_store_preview(spark, sample_data).collect()
        features.feature_store_lookback_merge(spark, sample_data)
    window_plans = [plan for plan in metrics.plans if "Window" in plan]
    assert ["GreaterThanOrEqual(tx_time" in plan for plan in window_plans] == [
        True,
        False,
        True,
    ]


def test_filter_latest_day_uses_partition_pruning(spark, warehouse, plan_of):
    gold.refresh_features(
        make_facts_df(spark, [payment("A", "B", 1, at(day)) for day in (0, 1)]),
        warehouse,
        RUN_TIME,
    )
    assert re.search(
        r"PartitionFilters: .*feature_date.* = Subquery",
        plan_of(filter_latest_day(warehouse.features.read())),
    )


@pytest.mark.parametrize(
    "query",
    [
        features.rolling_distinct_exact,
        features.feature_lookup_asof,
        features.labelled_facts_point_in_time,
        patterns.rapid_pass_through,
        quality.late_arrival_report,
        quality.pending_partitions,
        risk.risk_score_backtest,
        risk.top_suspicious_accounts,
    ],
)
def test_query_avoids_cross_joins_python_udfs_and_collect_aggregates(
    spark, sample_data, plan_of, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|collect_",
        plan_of(query(spark, sample_data)),
    )


def test_training_set_uses_skew_join_for_hot_key(spark, plan_of):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    facts = session.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 'hot', string(id % 1000)) AS customer_id",
        *(
            f"string(id) AS {name}"
            for name in ("counterparty_id", "payment_currency", "receiving_currency")
        ),
        *("'Wire' AS payment_format", "double(id) AS amount", "0L AS is_laundering"),
        *(
            "timestamp_seconds(80000 + id) AS event_time",
            "to_date(event_time) AS feature_date",
        ),
    )
    joined = build_training_set(facts, served(facts)).selectExpr(
        "sum(amount)", "count(tx_count_7d)"
    )
    ((_, count_with_history),) = joined.collect()
    assert (
        count_with_history
        == facts.filter("feature_date = DATE '1970-01-02'").count()
        > 0
    )
    assert "skew=true" in plan_of(joined)
