"""Tests for streaming jobs, restarted from their checkpoints between handcrafted micro-batches."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from tallyward.schemas import SILVER_SCHEMA
from tallyward.sources.table import Table
from tallyward.streaming import activity, alerts, ingest
from tallyward.streaming.runner import StreamRunner, await_all
from tests.builders import (
    at,
    make_csv_line,
    make_facts_df,
    on,
    payment,
    make_silver_df,
    write_csv,
)
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def runner(tmp_path) -> StreamRunner:
    """Keep checkpoints outside the warehouse, whose path contains a space that Spark's state reader cannot handle."""
    return StreamRunner(str(tmp_path / "checkpoints"))


@pytest.fixture
def feed(spark, warehouse, runner, tmp_path):
    """Append rows to the stream source and run a job from its checkpoint until they are processed."""

    def append_and_run(job, payments: list[dict]) -> None:
        make_silver_df(spark, payments).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        await_all(
            job(
                spark.readStream.schema(SILVER_SCHEMA).parquet(str(tmp_path / "inbox")),
                warehouse,
                runner,
            )
        )

    return append_and_run


def count_state_rows(spark, runner: StreamRunner, query: str) -> list[int]:
    reader = spark.read.format("statestore")
    return [
        reader.option("operatorId", operator_id).load(runner.checkpoint(query)).count()
        for operator_id in (0, 1)
    ]


def test_file_ingestion_is_idempotent_on_batch_replay(
    landing, landing_dir, warehouse, runner, monkeypatch
):
    original_overwrite = Table.overwrite_partitions

    def overwrite_then_fail(table, df):
        original_overwrite(table, df)
        if table is warehouse.bronze:
            raise InterruptedError

    write_csv(
        landing_dir / "partitions/2024-01-02/a_Trans.csv",
        [make_csv_line("A", "B", 1, at(0)), "cut,short"],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "overwrite_partitions", overwrite_then_fail)
        await_all(ingest.ingest_files(landing, warehouse, runner))

    late_file = landing_dir / "partitions/2024-01-01/a_Trans.csv"
    write_csv(late_file, [make_csv_line("A", "B", 1, at(0))])
    os.utime(late_file, (0, at(0).timestamp()))
    await_all(ingest.ingest_files(landing, warehouse, runner))
    assert_same_rows(
        warehouse.bronze.read().select("partition_date"),
        [("2024-01-01",), ("2024-01-02",)],
    )
    assert collect_rows(warehouse.bronze_quarantine.read().select("line_text")) == [
        ("cut,short",)
    ]


def test_upsert_handles_out_of_order_and_duplicate_versions(spark, warehouse, feed):
    newer = [
        payment("A", "B", 1, at(0), ingested_at=at(5), is_laundering=1),
        payment("A", "B", 2, at(0)),
    ]
    older = [
        payment("A", "B", 1, at(0)),
        payment("A", "B", 2, at(0), payment_format="Zed"),
    ]
    for batch in newer, older, newer:
        feed(ingest.upsert_facts, batch)
    assert_same_rows(warehouse.fact.read(), make_facts_df(spark, newer + older))


def test_daily_totals_deduplicate_quarantine_late_rows_and_evict_state(
    spark, warehouse, runner, feed
):
    first, now = payment("A", "B", 1, at(0)), at(3)
    feed(
        activity.maintain_daily_totals,
        [first, payment("C", "B", 9, now, ingested_at=now)],
    )
    boundary_rows = [
        first | {"ingested_at": now},
        payment("A", "B", 3, at(0), ingested_at=now),
    ]
    out_of_range = [
        payment("A", "B", 4, at(0, seconds=-1), ingested_at=now),
        payment("A", "B", 5, at(99), ingested_at=now),
    ]
    feed(
        activity.maintain_daily_totals,
        [*boundary_rows, *out_of_range, payment("D", "B", 9, at(30))],
    )

    totals = activity.read_daily_totals(warehouse)
    assert totals.count() == 3
    assert collect_rows(totals.filter("customer_id = 'A'")) == [
        ("A", on(0), 2, 4.0, 2.0, 1.0, 3.0)
    ]
    assert_same_rows(
        spark.read.parquet(warehouse.late_rows_path),
        make_silver_df(spark, out_of_range),
    )
    assert count_state_rows(spark, runner, "daily_totals") == [1, 1]


def test_daily_totals_recover_from_uncommitted_batch(warehouse, feed, monkeypatch):
    original_for_each_batch = StreamRunner.for_each_batch

    def failing_for_each_batch(runner, name, stream, handle, mode):
        def handle_then_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise InterruptedError

        return original_for_each_batch(runner, name, stream, handle_then_fail, mode)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamRunner, "for_each_batch", failing_for_each_batch)
        feed(
            activity.maintain_daily_totals,
            [payment("A", "B", 1, at(0)), payment("C", "B", 2, at(0))],
        )
    feed(activity.maintain_daily_totals, [payment("A", "B", 5, at(0, hours=1))])
    expected = [
        ("A", on(0), 2, 6.0, 3.0, 1.0, 5.0),
        ("C", on(0), 1, 2.0, 2.0, 2.0, 2.0),
    ]
    assert_same_rows(activity.read_daily_totals(warehouse), expected)


def test_late_event_merges_bursts_and_closed_bursts_are_evicted_from_state(
    spark, warehouse, runner, feed
):
    def make_payments(*minutes: int) -> list[dict]:
        return [
            payment("A", "B", 1, at(1, minutes=minute), ingested_at=at(2))
            for minute in minutes
        ]

    feed(activity.detect_bursts, make_payments(-40, -30, 30, 40, 71))
    assert collect_rows(activity.read_bursts(warehouse, runner)) == []

    expected = [("A", at(1, minutes=-40), at(1, minutes=40), 5, 5.0)]
    feed(activity.detect_bursts, make_payments(0, 30))
    assert collect_rows(activity.read_bursts(warehouse, runner)) == expected

    feed(activity.detect_bursts, [payment("C", "B", 1, at(30))])
    assert collect_rows(spark.read.parquet(warehouse.bursts_path)) == expected
    assert collect_rows(activity.read_bursts(warehouse, runner)) == expected
    assert count_state_rows(spark, runner, "bursts") == [1, 1]


def test_detect_bursts_rejects_checkpoint_path_with_spaces(spark, warehouse, tmp_path):
    stream = spark.readStream.schema(SILVER_SCHEMA).parquet(str(tmp_path))
    with pytest.raises(ValueError, match="without spaces"):
        activity.detect_bursts(
            stream, warehouse, StreamRunner(warehouse.checkpoints_path)
        )


def test_alerts_are_raised_and_cleared_but_persist_for_inactive_customers(
    warehouse, feed
):
    def get_alerted_customers() -> list[str]:
        return sorted(
            customer
            for (customer,) in collect_rows(
                warehouse.alerts.read().select("customer_id")
            )
        )

    risky = [
        payment(sender, "B", amount, at(0), payment_currency="Mark")
        for sender in "XYZ"
        for amount in (5, 6)
    ]
    feed(alerts.maintain_alerts, risky)
    assert get_alerted_customers() == ["X", "Y", "Z"]

    corrected = [
        row | {"payment_currency": "Crown", "ingested_at": at(400)} for row in risky[:2]
    ]
    feed(alerts.maintain_alerts, [*corrected, payment("Y", "B", 5, at(400))])
    assert get_alerted_customers() == ["Z"]
