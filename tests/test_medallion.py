"""End-to-end tests for incremental runs versus full rebuilds, failure recovery, reports and the CLI."""

from __future__ import annotations

import logging

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallyward import cli
from tallyward.operators.facts import build_facts
from tallyward.operators.features import compute_features
from tallyward.operators.pairs import summarise_pairs
from tallyward.operators.quality.checks import DataQualityError
from tallyward.operators.serving import build_serving_rows
from tallyward.plans import facts, gold, medallion, rollback, silver
from tallyward.plans.reports import DASHBOARD, REPORTS
from tallyward.plans.warehouse import MODEL_LAYERS, Warehouse
from tallyward.schemas import FEATURE_METADATA
from tallyward.sources.datasets import create_arrow_dataframe
from tallyward.sources.landing import NoPaymentFilesError
from tallyward.sources.manifest import Manifest
from tallyward.sources.table import Table
from tests.builders import (
    at,
    make_csv_line,
    list_data_files,
    make_facts_df,
    on,
    payment,
    generate_random_payments,
    make_silver_df,
    write_csv,
)
from tests.compare import assert_same_rows, collect_rows
from tests.events import recorded_work

DAY = on(201)
HISTORY_LINES = [make_csv_line("A", "B", 10 + day, at(day)) for day in (0, 50, 200)] + [
    make_csv_line("C", "A", 5, at(10))
]
DAILY_LINES = [
    make_csv_line("A", "B", 10, at(0), label=1),
    make_csv_line("A", "D", 7, at(60)),
    make_csv_line("E", "A", 8, at(201)),
]


def write_daily_file(landing_dir) -> None:
    write_csv(landing_dir / "raw/all_Trans.csv", HISTORY_LINES)
    write_csv(landing_dir / f"partitions/{DAY}/day_Trans.csv", DAILY_LINES)


def assert_equals_rebuild(warehouse: Warehouse) -> None:
    expected_facts_df = build_facts(warehouse.silver.read())
    assert_same_rows(warehouse.fact.read(), expected_facts_df)
    assert_same_rows(warehouse.pairs.read(), summarise_pairs(expected_facts_df))
    assert_same_rows(
        warehouse.features.read().drop(*FEATURE_METADATA),
        compute_features(expected_facts_df),
    )
    assert_same_rows(
        warehouse.store.read().drop(*FEATURE_METADATA),
        build_serving_rows(compute_features(expected_facts_df)),
    )


def test_incremental_run_recovers_from_failures_and_is_idempotent(
    landing, landing_dir, warehouse, monkeypatch, caplog
):
    def raise_interrupted(*_):
        raise InterruptedError

    write_daily_file(landing_dir)
    medallion.run(landing, warehouse, "full-refresh")
    for target, attr_name, stage in (gold, "update_store", "store"), (
        Manifest,
        "record_success",
        "manifest",
    ):
        with monkeypatch.context() as patch, caplog.at_level(
            logging.ERROR
        ), pytest.raises(InterruptedError):
            patch.setattr(target, attr_name, raise_interrupted)
            medallion.run(landing, warehouse, "incremental", DAY)
        assert f"Stage {stage} failed (mode incremental, date {DAY})" in caplog.text
        assert warehouse.manifest.pending([DAY]) == [DAY]

    medallion.run(landing, warehouse, "incremental", DAY)
    assert (
        warehouse.bronze.read().count()
        == warehouse.silver.read().count()
        == len(HISTORY_LINES + DAILY_LINES)
    )
    assert_equals_rebuild(warehouse)

    files_before = list_data_files(warehouse.root)
    medallion.run(landing, warehouse, "incremental", DAY)
    assert list_data_files(warehouse.root) == files_before


def test_first_run_can_be_incremental(landing, landing_dir, warehouse):
    write_daily_file(landing_dir)
    medallion.run(landing, warehouse, "incremental", DAY)
    assert_equals_rebuild(warehouse)


def test_run_fails_fast_on_missing_delivery(landing, warehouse):
    with pytest.raises(NoPaymentFilesError):
        medallion.run(landing, warehouse, "incremental", DAY)
    assert not any(table.exists() for table in warehouse.layers.values())


def test_full_refresh_logs_dropped_deliveries_or_reloads_them(
    landing, landing_dir, warehouse, caplog
):
    write_daily_file(landing_dir)
    medallion.run(landing, warehouse, "incremental", DAY)
    medallion.run(landing, warehouse, "full-refresh")
    assert f"drops the deliveries of {DAY}" in caplog.text
    assert warehouse.silver.read().count() == len(HISTORY_LINES)

    caplog.clear()
    medallion.run(landing, warehouse, "full-refresh", reload_deliveries=True)
    assert "drops" not in caplog.text
    assert (
        warehouse.bronze.read().count()
        == warehouse.silver.read().count()
        == len(HISTORY_LINES + DAILY_LINES)
    )
    assert_equals_rebuild(warehouse)


def test_run_parses_input_files_once(spark, landing, landing_dir, warehouse, tmp_path):
    write_daily_file(landing_dir)
    with recorded_work(spark, tmp_path / "log") as metrics:
        medallion.run(landing, warehouse, "full-refresh")
    assert (
        sum("Scan csv" in plan for plan in metrics.plans)
        == sum("from_csv" in plan for plan in metrics.plans)
        == 1
    )


def test_rollback_fully_reverts_load_even_after_interruption(
    spark, warehouse, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    retained_rows = [
        payment("A", "B", 1, at(0)),
        payment("A", "B", 2, at(300)),
        payment("untouched", "B", 3, at(40)),
    ]
    bad_load_rows = [
        payment("A", "B", 1, at(0), payment_currency="Mark"),
        payment("A", "C", 4, at(100)),
        payment("D", "B", 5, at(150)),
    ]
    bad_load_rows = [
        row | {"ingested_at": at(200, hours=2)}
        for row in (*bad_load_rows, payment("A", "B", 6, None))
    ]
    silver.overwrite_with_clean_rows(
        make_silver_df(spark, retained_rows + bad_load_rows), warehouse
    )
    medallion.build_models(warehouse, "full-refresh")
    unaffected_files = {
        name for name in list_data_files(warehouse.root) if str(on(40)) in name
    }

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rollback, "_restore_features", raise_interrupted)
        rollback.withdraw_load(warehouse, on(200))
    cli.main(
        ["withdraw-load", "--warehouse", warehouse.root, "--ingested-on", str(on(200))]
    )
    assert_same_rows(warehouse.silver.read(), make_silver_df(spark, retained_rows))
    assert_equals_rebuild(warehouse)

    files_before = list_data_files(warehouse.root)
    assert rollback.withdraw_load(warehouse, on(200)) == 0
    assert unaffected_files < files_before == list_data_files(warehouse.root)


def test_update_pairs_does_not_rewrite_unaffected_files(spark, warehouse):
    existing_rows = [payment(f"c{day}", "B", 1, at(day)) for day in range(0, 70, 7)]
    batch_rows = [payment("c63", "B", 2, at(70)), payment("c7", "B", 2, at(70))]
    gold.refresh_pairs(make_facts_df(spark, existing_rows), warehouse)
    files_before = list_data_files(warehouse.pairs.path)
    gold.update_pairs(
        make_facts_df(spark, existing_rows + batch_rows),
        make_facts_df(spark, batch_rows),
        warehouse,
    )
    assert (
        len(files_before & list_data_files(warehouse.pairs.path))
        == len(files_before) - 2
    )
    assert_same_rows(
        warehouse.pairs.read(),
        summarise_pairs(make_facts_df(spark, existing_rows + batch_rows)),
    )


@pytest.mark.parametrize("merge", [facts.merge_new, facts.merge_versions])
def test_ids_containing_key_separator_do_not_collide_on_merge(spark, warehouse, merge):
    for day, (sender, receiver) in enumerate([("A|B", "C"), ("A", "B|C")], start=1):
        merge(
            make_silver_df(
                spark, [payment(sender, receiver, 5, at(0), ingested_at=at(day))]
            ),
            warehouse,
        )
    assert warehouse.fact.read().select("transaction_key").distinct().count() == 2


def test_failed_quality_check_fails_run(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        "tallyward.operators.facts.transaction_key", lambda: lit("the same for all")
    )
    silver_df = make_silver_df(
        spark, [payment("A", "B", 5, at(0)), payment("A", "C", 5, at(0))]
    )
    warehouse.silver.replace(silver_df.selectExpr("*", "'raw' AS delivery"))
    with pytest.raises(DataQualityError, match=r"fact: unique\(key\)"):
        medallion.build_models(warehouse, "full-refresh")


def test_merge_new_upserts_only_rows_after_high_water_mark(spark, warehouse):
    rows = [payment("A", "B", 1, at(0)), payment("A", "B", 2, at(5))]
    facts.merge_new(make_silver_df(spark, rows), warehouse)
    files_before = list_data_files(warehouse.fact.path)
    rows += [
        payment("A", "B", 3, at(1)),
        payment("A", "B", 1, at(0), is_laundering=1, ingested_at=at(9)),
    ]
    facts.merge_new(make_silver_df(spark, rows), warehouse)
    assert_same_rows(
        warehouse.fact.read().select("amount", "is_laundering"), [(1.0, 1), (2.0, 0)]
    )
    assert [
        name.split("/")[0]
        for name in files_before & list_data_files(warehouse.fact.path)
    ] == [f"feature_date={on(5)}"]

    files_before = list_data_files(warehouse.fact.path)
    facts.merge_new(make_silver_df(spark, rows), warehouse)
    assert list_data_files(warehouse.fact.path) == files_before


def assert_clustered(table: Table) -> None:
    files = list_data_files(table.path)
    assert files
    for name in files:
        rows = (
            pq.ParquetFile(f"{table.path}/{name}")
            .read(list(table.cluster_by))
            .to_pylist()
        )
        cluster_keys = [[row[column] for column in table.cluster_by] for row in rows]
        assert cluster_keys == sorted(cluster_keys), f"{table.path}/{name}"


def test_every_file_is_sorted_by_its_cluster_columns(
    spark, landing, landing_dir, warehouse
):
    payments = generate_random_payments(0, 200, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", [0, 1])
    lines = [
        make_csv_line(
            row["account2"], row["account4"], row["amount_paid"], row["tx_time"]
        )
        for row in payments
    ]
    write_csv(landing_dir / "raw/all_Trans.csv", lines[:100])
    write_csv(landing_dir / f"partitions/{DAY}/day_Trans.csv", lines[100:])
    for run_args in ["full-refresh"], ["incremental", DAY]:
        medallion.run(landing, warehouse, *run_args)
        for layer in "silver", *MODEL_LAYERS:
            assert_clustered(warehouse.layers[layer])
    silver.rebuild(warehouse.bronze.read(), warehouse)
    assert_clustered(warehouse.silver)


@pytest.fixture(scope="module")
def operated(spark, tmp_path_factory) -> Warehouse:
    """Build a warehouse via the CLI: run a full refresh, then process one daily delivery stage by stage."""
    root = tmp_path_factory.mktemp("operated")
    write_daily_file(root / "landing")
    warehouse_args = ["--warehouse", str(root / "warehouse")]
    path_args = ["--landing", str(root / "landing"), *warehouse_args]
    cli.main(
        ["run", *path_args, "--mode", "full-refresh", "--run-time", "2024-07-20T02:00"]
    )
    cli.main(["load-bronze", *path_args, "--date", str(DAY)])
    cli.main(["clean-silver", *path_args, "--dates", str(DAY)])
    cli.main(["backfill-times", *warehouse_args])
    cli.main(["build-models", *warehouse_args, "--mode", "incremental"])
    return Warehouse(spark, str(root / "warehouse"))


def test_audit_reports_late_arriving_rows_missed_by_lookback_build(operated):
    assert_same_rows(operated.fact.read(), build_facts(operated.silver.read()))
    errors_df = REPORTS["lookback-errors"](operated).filter(
        "missing_rows + wrong_recency_rows > 0"
    )
    assert_same_rows(errors_df, [(on(60), 1, 1, 0, 0), (on(200), 1, 0, 0, 1)])


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_stored_tables(spark, operated, tmp_path, name):
    cli.main(
        [
            "report",
            name,
            "--warehouse",
            operated.root,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    expected_empty_reports = {
        *(
            "alert-messages",
            "alert-breakdown",
            "alert-episodes",
            "quarantine",
            "sample",
            "id-variants",
        ),
        *("unusual-days", "structuring", "fans", "corridors", "standing-orders"),
        *(
            "pass-through",
            "scatter-gather",
            "round-trips",
            "case-evidence",
            "case-files",
        ),
    }
    assert bool(collect_rows(spark.read.parquet(str(tmp_path / "report")))) == (
        name not in expected_empty_reports
    )


def test_dashboard_writes_one_directory_per_report(spark, operated, tmp_path):
    cli.main(["dashboard", "--warehouse", operated.root, "--output", str(tmp_path)])
    assert {path.name for path in tmp_path.iterdir()} == set(DASHBOARD)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "top-accounts")),
        DASHBOARD["top-accounts"](operated),
    )


def test_pending_dates_are_listed_with_file_counts(
    spark, operated, landing_dir, tmp_path
):
    write_csv(landing_dir / f"partitions/{on(202)}/day_Trans.csv", DAILY_LINES)
    path_args = [
        "--landing",
        str(landing_dir),
        "--warehouse",
        operated.root,
        "--output",
        str(tmp_path / "pending"),
    ]
    cli.main(["pending", *path_args, "--since", str(on(200)), "--until", str(on(202))])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "pending")),
        [(on(200), 0, None, 0), (on(202), 0, None, 1)],
    )


def test_lookup_joins_scoring_requests_to_serving_table(spark, operated, tmp_path):
    requests_path = str(tmp_path / "asked")
    output_path = str(tmp_path / "answered")
    requests = [(1, "C", at(11)), (2, "C", at(10, hours=23))]
    create_arrow_dataframe(
        spark, requests, "request_id bigint, customer_id string, requested_at timestamp"
    ).write.parquet(requests_path)
    cli.main(
        [
            "lookup",
            "--warehouse",
            operated.root,
            "--requests",
            requests_path,
            "--output",
            output_path,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output_path).select("request_id", "features_as_of"),
        [(1, on(10)), (2, None)],
    )


def test_saved_classifier_reproduces_scores_from_training_run(
    spark, warehouse, tmp_path
):
    payments = generate_random_payments(0, 600, "ABCDEFGH", range(6))
    labelled_payments = [
        row | {"is_laundering": int(row["amount_paid"] >= 9_000)} for row in payments
    ]
    silver.overwrite_with_clean_rows(
        make_silver_df(spark, labelled_payments), warehouse
    )
    medallion.build_models(
        warehouse, "full-refresh", models=["fact", "features", "store"]
    )
    assert not warehouse.pairs.exists()

    options = [
        "--warehouse",
        warehouse.root,
        "--since",
        str(on(4)),
        "--model",
        str(tmp_path / "model"),
    ]
    for command in "train", "score":
        cli.main([command, *options, "--output", str(tmp_path / command)])
    scored_df = spark.read.parquet(str(tmp_path / "score"))
    assert_same_rows(scored_df, spark.read.parquet(str(tmp_path / "train")))
    assert scored_df.select("probability").distinct().count() > 1


def test_layers_can_be_queried_in_sql(spark, operated, tmp_path):
    missing_features_sql = "SELECT feature_date FROM fact ANTI JOIN store USING (customer_id, feature_date)"
    cli.main(
        [
            "sql",
            missing_features_sql,
            "--warehouse",
            operated.root,
            "--output",
            str(tmp_path / "unserved"),
        ]
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "unserved"))) == [(on(60),)]


def test_previews_and_customer_histories_are_printed(operated, capsys):
    cli.main(["preview", "pairs", "--warehouse", operated.root, "--rows", "1"])
    assert "|E " in capsys.readouterr().out
    cli.main(["customer", "C", "--warehouse", operated.root])
    assert str(on(10)) in capsys.readouterr().out


def test_cli_rejects_dates_with_full_refresh():
    with pytest.raises(SystemExit):
        cli.main(
            [
                "clean-silver",
                "--landing",
                "a",
                "--warehouse",
                "b",
                "--full-refresh",
                "--dates",
                "2024-01-01",
            ]
        )
