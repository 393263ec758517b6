"""Tests for ingesting landing files into bronze and silver. All records are synthetic, some deliberately malformed."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tallyward.functions.clock import yesterday
from tallyward.operators.cleaning import to_common_schema, clean_payments
from tallyward.operators.records import parse_header
from tallyward.plans import bronze, silver
from tallyward.schemas import PAYMENT_HEADER
from tallyward.sources.archive import restore_files
from tallyward.sources.datasets import create_arrow_dataframe
from tallyward.sources.landing import HiddenFileError, NoPaymentFilesError
from tallyward.sources.manifest import Manifest
from tests.builders import (
    RUN_TIME,
    at,
    make_csv_line,
    list_data_files,
    on,
    payment,
    make_silver_df,
    write_csv,
)
from tests.compare import assert_same_rows, collect_rows

ARCHIVE_SCHEMA = "file_path string, line_no bigint, line_text string"


def write_daily_file(landing_dir: Path, day: int, *amounts: object) -> None:
    write_csv(
        landing_dir / f"partitions/{on(day)}/day_Trans.csv",
        [make_csv_line("A", "B", amount, at(0)) for amount in amounts],
    )


def read_stored_amounts(table) -> list[float]:
    return sorted(
        amount for (amount,) in collect_rows(table.read().select("amount_paid"))
    )


def test_header_names_are_normalised_and_made_unique():
    assert parse_header(PAYMENT_HEADER)[:5] == [
        "timestamp",
        "from_bank",
        "account2",
        "to_bank",
        "account4",
    ]
    assert parse_header('A,a,A1,"B, C",') == ["a0", "a1", "a1_2", "b,_c", "_4"]


def test_restore_files_preserves_lines_and_splits_large_files(
    spark, landing, landing_dir
):
    files = {
        "raw/short 100%.csv": ["head", " é ", "", '"x"'],
        "raw/long.csv": ["head", *map(str, range(25))],
    }
    archive_rows = [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    restore_files(
        create_arrow_dataframe(spark, archive_rows[::-1], ARCHIVE_SCHEMA),
        landing,
        lines_per_file=10,
    )

    restored_files = {
        path.name: path.read_text().splitlines()
        for path in landing_dir.glob("**/[!.]*.*")
    }
    assert restored_files == {
        "short 100%.csv": files["raw/short 100%.csv"],
        "long.csv": ["head", *map(str, range(10))],
        "~1~long.csv": ["head", *map(str, range(10, 20))],
        "~2~long.csv": ["head", *map(str, range(20, 25))],
    }


def test_quarantined_records_keep_source_path_across_chunks_and_directories(
    spark, landing, warehouse
):
    paths = [
        "raw/a_Trans.csv",
        "raw/_Trans.csv",
        "raw/_old/b_Trans.csv",
        "raw/~1~a_Trans.csv",
    ]
    records = [
        (1, PAYMENT_HEADER),
        (2, make_csv_line("A", "B", 5, at(0))),
        (1_000_002, "cut,short"),
    ]
    restore_files(
        create_arrow_dataframe(
            spark,
            [(path, *record) for path in paths for record in records],
            ARCHIVE_SCHEMA,
        ),
        landing,
    )
    assert bronze.load_history(landing, warehouse).loaded == len(paths)
    assert_same_rows(
        warehouse.bronze_quarantine.read(),
        [(path, "cut,short", "field_count") for path in paths],
    )


@pytest.mark.parametrize(
    "hidden", ["raw/_old/2023/b_Trans.csv", "raw/new/.b_Trans.csv"]
)
def test_load_fails_on_payment_file_hidden_from_spark(
    landing, landing_dir, warehouse, hidden
):
    for path in "raw/a_Trans.csv", "raw/_notes/accounts.csv":
        write_csv(landing_dir / path, [make_csv_line("A", "B", 5, at(0))])
    assert landing.payment_lines(["raw"]).count() == 1
    write_csv(landing_dir / hidden, [make_csv_line("A", "B", 6, at(0))])
    with pytest.raises(HiddenFileError, match=hidden):
        bronze.load_history(landing, warehouse)


def test_restore_files_rejects_path_traversal(spark, landing):
    with pytest.raises(ValueError, match="leads out"):
        restore_files(
            create_arrow_dataframe(
                spark, [("raw/../../x.csv", 1, "head")], ARCHIVE_SCHEMA
            ),
            landing,
        )


def test_bronze_loads_valid_lines_and_quarantines_malformed_lines(
    spark, landing, landing_dir, warehouse
):
    valid_line = make_csv_line("007", "B", 5, "whenever")
    malformed_lines = {
        valid_line + ",surplus": "field_count",
        "  ": "field_count",
        PAYMENT_HEADER: "amount",
        valid_line + ".5": "label",
    }
    write_csv(
        landing_dir / "raw/a b_Trans.csv",
        [valid_line, "", valid_line, *malformed_lines],
        line_end="\r\n",
    )
    write_csv(landing_dir / "raw/accounts.csv", [valid_line])

    assert bronze.load_history(landing, warehouse) == bronze.LoadReport(
        loaded=2, quarantined=4, table_rows=2
    )
    expected_row = (
        "whenever",
        "013",
        "007",
        "13",
        "B",
        5.0,
        "Crown",
        5.0,
        "Crown",
        "Wire",
        0,
    )
    assert_same_rows(spark.table(bronze.BRONZE_VIEW), [expected_row, expected_row])
    assert_same_rows(
        warehouse.bronze_quarantine.read(),
        [("raw/a b_Trans.csv", *item) for item in malformed_lines.items()],
    )


def test_load_without_payment_files_fails_and_leaves_bronze_unchanged(
    landing, landing_dir, warehouse
):
    write_daily_file(landing_dir, 1, 5)
    write_csv(
        landing_dir / f"partitions/{on(2)}/day_trans.csv",
        [make_csv_line("A", "B", 6, at(0))],
    )
    bronze.load_day(landing, warehouse, on(1))
    with pytest.raises(NoPaymentFilesError):
        bronze.load_day(landing, warehouse, on(2))
    with pytest.raises(NoPaymentFilesError):
        bronze.load_history(landing, warehouse)
    assert read_stored_amounts(warehouse.bronze) == [5]


def test_daily_load_defaults_to_yesterday_and_supports_schema_evolution(
    landing, landing_dir, warehouse
):
    write_daily_file(landing_dir, (yesterday() - on(0)).days, 5)
    bronze.load_day(landing, warehouse)
    bronze.load_day(landing, warehouse, extra_columns={"channel": lit("sftp")})
    assert_same_rows(
        warehouse.bronze.read().select("amount_paid", "channel"),
        [(5.0, None), (5.0, "sftp")],
    )
    assert silver.clean(landing, warehouse).days == [yesterday()]


def test_silver_full_refresh_reports_rejection_counts_and_writes_identical_copy(
    landing, landing_dir, warehouse
):
    lines = [
        make_csv_line("A", "B", amount, at(0)) for amount in ("5", "5.00", "0", "n/a")
    ]
    write_csv(
        landing_dir / "raw/a_Trans.csv",
        [*lines, make_csv_line("", "B", 5, at(0)), make_csv_line("A", "B", 6, "lost")],
    )
    report = silver.clean(landing, warehouse, full_refresh=True)
    assert report == silver.CleaningReport(
        records_read=6,
        duplicates=1,
        missing_field=2,
        not_positive=1,
        kept=2,
        kept_without_time=1,
    )
    assert read_stored_amounts(warehouse.silver) == [5, 6]
    assert_same_rows(warehouse.silver_copy.read(), warehouse.silver.read())


def test_silver_full_refresh_rejects_dates(landing, warehouse):
    with pytest.raises(ValueError, match="takes no dates"):
        silver.clean(landing, warehouse, on(1), full_refresh=True)


def test_each_partition_is_loaded_once_with_row_count_in_manifest(
    landing, landing_dir, warehouse
):
    write_daily_file(landing_dir, 1, 5, 6)
    write_daily_file(landing_dir, 2, 6, 7)
    write_daily_file(landing_dir, 3)
    days = [on(day) for day in (1, 2, 3, 4)]
    assert silver.clean(landing, warehouse, days).days == days[:3]
    assert not silver.clean(landing, warehouse, days).days

    assert read_stored_amounts(warehouse.silver) == [5, 6, 7]
    assert warehouse.manifest.pending(days) == [on(4)]
    manifest_df = warehouse.manifest.read().select("partition_date", "row_count")
    assert_same_rows(
        manifest_df, [("2024-01-02", 2), ("2024-01-03", 1), ("2024-01-04", 0)]
    )


def test_retry_after_manifest_write_failure_creates_no_duplicates(
    landing, landing_dir, warehouse, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    write_daily_file(landing_dir, 1, 5, 6)
    write_daily_file(landing_dir, 2, 6)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Manifest, "record_success", raise_interrupted)
        silver.clean(landing, warehouse, on(2))
    silver.clean(landing, warehouse, [on(1), on(2)])
    assert (
        read_stored_amounts(warehouse.silver)
        == read_stored_amounts(warehouse.silver_copy)
        == [5, 6]
    )


def test_corrupt_manifest_raises_unless_bypassed(landing, landing_dir, warehouse):
    write_daily_file(landing_dir, 1, 5)
    write_csv(
        Path(warehouse.manifest.path) / "part-0.parquet", ["this is no Parquet file"]
    )
    with pytest.raises(Exception, match="(?i)parquet"):
        silver.clean(landing, warehouse, on(1))
    assert not warehouse.silver.exists()
    assert silver.clean(landing, warehouse, on(1), use_manifest=False).kept == 1


def test_clean_payments_supports_inferred_schema(spark, tmp_path):
    lines = ["1,2,12000000,2024-01-02"] * 2 + ["1,,5,2024-01-02"]
    write_csv(
        tmp_path / "feed.csv",
        lines,
        header="From Account,To Account,Amount,Transaction Date",
    )
    inferred_df = spark.read.csv(str(tmp_path), header=True, inferSchema=True)
    assert_same_rows(
        to_common_schema(clean_payments(inferred_df, RUN_TIME)),
        [("1", "2", 12e6, at(1))],
    )


def test_clean_table_with_only_amount_received_keeps_any_finite_amount(spark):
    rows = [
        ("A", "B", amount)
        for amount in (5.0, 5.0, 0.0, -1.0, None, float("nan"), float("inf"))
    ] + [("", "B", 1.0)]
    cleaned_df, report = silver.clean_table(
        create_arrow_dataframe(
            spark, rows, "from_id string, to_id string, amount_received double"
        )
    )
    assert_same_rows(
        cleaned_df.select("amount_received"), [(5.0,), (0.0,), (-1.0,), (1.0,)]
    )
    assert (report.duplicates, report.missing_field, report.kept) == (3, 1, 4)


def test_backfill_moves_rows_to_correct_partition_and_skips_unaffected_partitions(
    spark, landing, landing_dir, warehouse
):
    write_csv(
        landing_dir / "raw/a_Trans.csv",
        [make_csv_line("A", "B", 5, at(day)) for day in (3, 3, 2, 4)],
    )
    bronze.load_history(landing, warehouse)
    rows = [payment("A", "B", 5, tx_time) for tx_time in (None, None, at(9), at(4))] + [
        payment("A", "B", 6, at(7))
    ]
    silver.overwrite_with_clean_rows(make_silver_df(spark, rows), warehouse)
    files_before = list_data_files(warehouse.silver.path)

    report = silver.backfill_times(warehouse.bronze.read(), warehouse)
    assert (report.before.valid_rows, report.after.valid_rows, report.rows_changed) == (
        3,
        5,
        3,
    )
    assert_same_rows(
        warehouse.silver.scan().select("tx_time", "tx_day"),
        [(at(day), on(day)) for day in (2, 2, 2, 4, 7)],
    )
    assert len(files_before & list_data_files(warehouse.silver.path)) == 2
    assert silver.backfill_times(warehouse.bronze.read(), warehouse).rows_changed == 0

    rebuild_report = silver.rebuild(warehouse.bronze.read(), warehouse)
    assert (rebuild_report.total_rows, rebuild_report.valid_rows) == (4, 4)
