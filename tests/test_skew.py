"""Data skew tests on synthetic payments.

With broadcast joins disabled and half of all payments on one hot key, no task should read all rows for that key.
"""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from tallyward.operators.facts import build_facts, rank_payment_versions
from tallyward.operators.graph import (
    cases,
    communities,
    components,
    exposure,
    neighbourhoods,
)
from tallyward.operators.monitoring import flows, register
from tallyward.plans import gold
from tallyward.plans.warehouse import Warehouse
from tallyward.session import configure
from tallyward.sources.scratch import materialize
from tallyward.streaming.alerts import rescore
from tests.builders import RUN_TIME, at, payment, make_silver_df
from tests.compare import assert_same_rows, collect_rows
from tests.events import recorded_work

HOT_KEY_ROWS = 12_000

# AQE detects skew by compressed size, which is small for this hot key, so make it split partitions aggressively.
SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.maxPartitionBytes": "1m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "0",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24k",
}


@pytest.fixture(scope="module")
def session(spark) -> SparkSession:
    session = configure(spark.newSession())
    for name, value in SETTINGS.items():
        session.conf.set(name, value)
    return session


def make_skewed_silver(session: SparkSession, **overrides: str) -> DataFrame:
    """Build one day of silver rows where even rows share a hub sender and odd rows have unique senders.

    ``overrides`` maps column names to SQL expressions that replace the defaults.
    """
    columns = {
        "tx_time": "timestamp_seconds(id)",
        "account2": "IF(id % 2 = 0, 'hub', md5(string(-id)))",
        "account4": "md5(string(id))",
        **dict.fromkeys(("amount_received", "amount_paid"), "5D"),
        **dict.fromkeys(
            (
                "from_bank",
                "to_bank",
                "payment_format",
                "payment_currency",
                "receiving_currency",
            ),
            "'x'",
        ),
        "is_laundering": "1L",
        "ingested_at": "timestamp_seconds(0)",
    }
    df = session.range(0, 2 * HOT_KEY_ROWS, numPartitions=16)
    return df.selectExpr(
        *(f"{sql} AS {name}" for name, sql in (columns | overrides).items())
    )


@pytest.fixture(scope="module")
def facts(session) -> DataFrame:
    return materialize(build_facts(make_skewed_silver(session)), "facts")


@pytest.fixture
def spread_out(session, tmp_path):
    """Collect a job's result and assert that each task's shuffle read is well below the hot key's row count."""

    def run(job) -> list[tuple]:
        with recorded_work(session, tmp_path / "log") as metrics:
            rows = collect_rows(job())
        assert 0 < max(metrics.shuffled_rows) < 0.75 * HOT_KEY_ROWS
        return rows

    return run


@pytest.mark.parametrize(
    "find", [components.find_networks, communities.find_communities]
)
def test_account_grouping_handles_giant_component(facts, spread_out, find):
    assert sorted(size for *_, size in spread_out(lambda: find(facts))) == [
        2
    ] * 2 * HOT_KEY_ROWS + [HOT_KEY_ROWS + 1] * (HOT_KEY_ROWS + 1)


def test_case_assembly_handles_skewed_case_sizes(facts, spread_out):
    shapes = spread_out(
        lambda: cases.assemble_cases(facts).select("shape", "case_accounts")
    )
    assert set(shapes) == {("fan_out", HOT_KEY_ROWS + 1), ("direct", 2)}


def test_risk_propagation_handles_hot_key_and_many_seeds(facts, spread_out):
    assert sum(
        score
        for *_, score in spread_out(lambda: exposure.propagate_risk(facts, steps=3))
    ) == pytest.approx(1)


def test_neighbourhood_metrics_handle_hot_key(facts, spread_out):
    result = spread_out(
        lambda: neighbourhoods.compute_neighbourhood_metrics(facts).select(
            "neighbours", "triangles"
        )
    )
    assert set(result) == {(HOT_KEY_ROWS, 0), (1, 0)}


def test_scatter_gather_handles_hot_key(facts, spread_out):
    funding = facts.limit(1).withColumns(
        {"counterparty_id": lit("hub"), "customer_id": lit("source")}
    )
    assert spread_out(lambda: flows.find_scatter_gather(facts.union(funding))) == []


def test_own_account_transfers_handle_hot_key(facts, spread_out):
    accounts = facts.selectExpr(
        "explode(array(customer_id, counterparty_id)) AS account_id", "1L AS entity_id"
    )
    result = spread_out(lambda: register.find_own_account_transfers(facts, accounts))
    assert result == [
        (1, 2 * HOT_KEY_ROWS, 2 * HOT_KEY_ROWS, 10.0 * HOT_KEY_ROWS, 2 * HOT_KEY_ROWS)
    ]


def test_incremental_feature_and_pair_updates_handle_hot_key(
    session, spread_out, tmp_path
):
    facts = materialize(
        build_facts(make_skewed_silver(session, account4="'shop'")), "facts"
    )
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    gold.refresh_features(facts.limit(1), warehouse, RUN_TIME)
    gold.refresh_pairs(facts.limit(1), warehouse)

    def update() -> DataFrame:
        gold.update_features(facts, facts, warehouse, RUN_TIME)
        gold.update_pairs(facts, facts, warehouse)
        return (
            warehouse.features.read()
            .select("tx_count_1d")
            .union(warehouse.pairs.read().select("transaction_count"))
        )

    assert (
        sorted(spread_out(update)) == [(1,)] * 2 * HOT_KEY_ROWS + [(HOT_KEY_ROWS,)] * 2
    )


def test_rank_payment_versions_is_lazy_and_handles_hot_key(
    session, spread_out, tmp_path
):
    overrides = {
        "account4": "'shop'",
        "tx_time": "timestamp_seconds(0)",
        "amount_received": "double(id)",
    }
    silver = make_skewed_silver(
        session, **overrides, ingested_at="timestamp_seconds(id div 100)"
    )
    with recorded_work(session, tmp_path / "planning") as metrics:
        ranked = rank_payment_versions(silver)
    assert not metrics.plans
    rank_by_amount = {
        amount: rank
        for sender, amount, rank in spread_out(
            lambda: ranked.select("account2", "amount_received", "row_num")
        )
        if sender == "hub"
    }
    assert rank_by_amount == {2.0 * i: HOT_KEY_ROWS - i for i in range(HOT_KEY_ROWS)}


def test_rescoring_late_row_shuffles_only_affected_sender_history(
    spark, warehouse, tmp_path
):
    history = [
        payment(f"c{i}", "B", 5, at(day))
        for i in range(100)
        for day in range(0, 300, 10)
    ]
    late = payment("c7", "B", 9, at(1), ingested_at=at(400))
    silver, batch = (
        make_silver_df(spark, rows).withColumn("feature_date", to_date("tx_time"))
        for rows in ([*history, late], [late])
    )
    silver = materialize(silver, "seen")
    with recorded_work(spark, tmp_path / "log") as metrics:
        rescore(silver, batch, warehouse, threshold=0)
    assert max(metrics.shuffled_rows) <= 4 * 31
    assert_same_rows(
        warehouse.alerts.read().select("customer_id", "feature_date"),
        [("c7", at(290).date())],
    )
