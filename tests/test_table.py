"""Tests for table replacement, merges, schema evolution and failure recovery."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tallyward.sources.datasets import create_arrow_dataframe
from tallyward.sources.files import HadoopDirectory
from tallyward.sources.scratch import ScratchSpace
from tallyward.sources.table import Table, TableError
from tests.builders import list_data_files
from tests.compare import assert_same_rows
from tests.events import recorded_work

SCHEMA = "id string, day int, value int"
INITIAL_ROWS = [("a", 1, 10), ("b", 1, 20), ("c", 2, 30), ("d", 3, 40)]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(
        spark,
        str(tmp_path / "my table"),
        key=["id"],
        partition_by=["day"],
        cluster_by=["id"],
    )
    table.replace(create_arrow_dataframe(spark, INITIAL_ROWS, SCHEMA))
    return table


def test_replace_removes_existing_rows_and_preserves_column_order(spark, table):
    table.replace(create_arrow_dataframe(spark, [], SCHEMA))
    assert table.read().columns == ["id", "day", "value"]
    assert table.read().count() == 0


def test_merge_rewrites_only_affected_partitions(spark, table):
    files_before = list_data_files(table.path)
    table.merge(create_arrow_dataframe(spark, [("a", 1, 11), ("e", 4, 50)], SCHEMA))
    assert_same_rows(table.read(), [("a", 1, 11), *INITIAL_ROWS[1:], ("e", 4, 50)])
    assert {
        name.split("/")[0] for name in files_before & list_data_files(table.path)
    } == {"day=2", "day=3"}
    assert not list(Path(table.path).glob("_pending/*"))
    assert spark.read.parquet(table.path).count() == 5


def test_merge_updates_null_partition(spark, table):
    table.merge(create_arrow_dataframe(spark, [("x", None, 1), ("y", None, 2)], SCHEMA))
    table.merge(create_arrow_dataframe(spark, [("x", None, 3), ("a", 1, 10)], SCHEMA))
    assert_same_rows(table.read(), [*INITIAL_ROWS, ("x", None, 3), ("y", None, 2)])


def test_merge_keeps_latest_version(spark, table):
    table.merge(
        create_arrow_dataframe(spark, [("a", 1, 9), ("b", 1, 21)], SCHEMA),
        newest_by=["value"],
    )
    assert_same_rows(table.read(col("day") == 1), [("a", 1, 10), ("b", 1, 21)])


def test_deleting_last_row_empties_partition(spark, table):
    batch = create_arrow_dataframe(
        spark, [("a", 1, -1), ("c", 2, -1), ("z", 9, -1)], SCHEMA
    )
    table.merge(batch, delete=col("value") < 0)
    assert_same_rows(table.read(), [("b", 1, 20), ("d", 3, 40)])


def test_added_column_is_null_for_existing_rows(spark, table):
    table.merge(
        create_arrow_dataframe(spark, [("a", 1, 11, "new")], f"{SCHEMA}, note string")
    )
    assert_same_rows(
        table.read(), [("a", 1, 11, "new"), *((*row, None) for row in INITIAL_ROWS[1:])]
    )


def test_merge_rejects_column_type_change(spark, table):
    with pytest.raises(TableError, match="type differs"):
        table.merge(
            create_arrow_dataframe(
                spark, [("a", 1, 1.5)], "id string, day int, value double"
            )
        )
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_merge_writes_once_and_backs_up_replaced_partitions(spark, table, tmp_path):
    with recorded_work(spark, tmp_path / "log") as metrics:
        table.merge(
            create_arrow_dataframe(spark, [("a", 1, 11)], SCHEMA), newest_by=["value"]
        )
    assert (
        sum(
            "InsertIntoHadoopFsRelation" in plan and "my table" in plan
            for plan in metrics.plans
        )
        == 1
    )
    assert [path.name for path in Path(table.path).glob("_replaced/*/*")] == ["day=1"]


@pytest.mark.parametrize("partition_by", [["day"], []])
def test_failed_replace_preserves_table_and_needs_no_cleanup(
    spark, tmp_path, partition_by
):
    table = Table(spark, str(tmp_path / "table"), partition_by=partition_by)
    failing_df = spark.range(9, numPartitions=3).selectExpr(
        "'x' AS id", "1 AS day", "IF(id = 8, raise_error('stop'), id) AS other"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    assert not table.exists()

    table.replace(create_arrow_dataframe(spark, INITIAL_ROWS, SCHEMA))
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    assert_same_rows(table.read(), INITIAL_ROWS)
    table.replace(table.read().filter("day = 2").drop("id"))
    assert_same_rows(table.read(), [(2, 30)])


def test_merge_removes_stale_row_when_key_changes_partition(spark, table):
    replace(table, keys_move=True).merge(
        create_arrow_dataframe(spark, [("a", 5, 11), ("c", 5, 31)], SCHEMA)
    )
    assert_same_rows(
        table.read(), [("a", 5, 11), ("b", 1, 20), ("c", 5, 31), ("d", 3, 40)]
    )


def test_next_merge_completes_interrupted_partition_swap(spark, table, monkeypatch):
    original_move = HadoopDirectory.move

    def move_then_fail(directory, name, target, new_name):
        original_move(directory, name, target, new_name)
        if name == "day=2":
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopDirectory, "move", move_then_fail)
        table.merge(create_arrow_dataframe(spark, [("a", 1, 11), ("c", 2, 31)], SCHEMA))
    with pytest.raises(TableError, match="middle of an update"):
        table.read()

    table.merge(create_arrow_dataframe(spark, [("c", 2, 32)], SCHEMA))
    table.recover()
    assert_same_rows(
        table.read(), [("a", 1, 11), ("b", 1, 20), ("c", 2, 32), ("d", 3, 40)]
    )


def test_writes_reject_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    table = Table(spark, str(tmp_path), partition_by=["day"])
    df = create_arrow_dataframe(spark, INITIAL_ROWS, SCHEMA)
    for write in table.replace, table.overwrite_partitions:
        with pytest.raises(TableError):
            write(df)
    assert (tmp_path / "notes.txt").exists()


def test_scratch_space_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with ScratchSpace(spark, "example") as scratch:
        _, count = scratch.save_counted(spark.range(5))
        assert count == 5
        assert scratch.exists()
        assert spark.conf.get("spark.checkpoint.dir") in scratch.path
    assert not scratch.exists()
