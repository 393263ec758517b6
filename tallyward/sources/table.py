"""Partitioned Parquet tables with overwrite, append and merge support.

A table is a plain Hive-style directory that any engine can read. Spark has no MERGE for Parquet, so an update
stages the affected partitions with a single write in their final layout, then commits them by renaming.
The table is unchanged until the commit. The following are stored alongside the data, under names readers skip:

* ``_schema-N.json`` stores the schema, so that an empty table is readable and adding a column requires
  neither a rewrite of old partitions nor a scan of all file footers.
* ``_pending/`` holds staged partitions, so that an interrupted commit can be resumed.
* ``_replaced/`` archives replaced partitions. The library never deletes stored data; use a retention policy.

Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
import operator
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc_nulls_last,
    expr,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyward.functions.clock import now
from tallyward.session import tune_shuffle_partitions, get_target_partition_bytes
from tallyward.sources.files import HadoopDirectory, TempDirectory, escape_glob
from tallyward.sources.scratch import ScratchSpace

log = logging.getLogger(__name__)

_VISIBLE_FILES_GLOB = "[^_.]*"

# Approximate size of one column value in a compressed shuffle.
_BYTES_PER_VALUE = 8


class TableError(RuntimeError):
    """Raised when a table is missing, incomplete or incompatible with the incoming data."""


@dataclass(frozen=True)
class Table:
    """A Parquet table and its physical layout.

    ``derived`` maps partition columns to the SQL expressions that compute them. ``hidden`` lists
    internal columns that are used only for layout or later updates and are dropped by ``read``.
    ``keys_move`` indicates that an update can move a key to a different partition.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    hidden: Sequence[str] = ()
    keys_move: bool = False

    @cached_property
    def _folder(self) -> HadoopDirectory:
        return HadoopDirectory(self.spark, self.path)

    def exists(self) -> bool:
        """Check whether the table directory exists. A failed initial write does not create it."""
        return self._folder.exists()

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the table without its hidden columns. ``predicate`` may reference them for partition pruning."""
        df = self.scan()
        return (df if predicate is None else df.filter(predicate)).drop(*self.hidden)

    def scan(self) -> DataFrame:
        """Read the table, including its hidden columns."""
        if self._unfinished_updates():
            raise TableError(
                f"{self.path} is in the middle of an update; recover() completes a stopped one"
            )
        schema = self._schema()
        return tune_shuffle_partitions(
            self.spark.read.schema(schema).parquet(escape_glob(self.path))
        ).to(schema)

    def replace(self, df: DataFrame, shuffle: bool = True) -> None:
        """Overwrite the whole table with ``df``. Existing data stays readable during the write and if it fails.

        ``shuffle`` can be disabled if ``df`` is read directly from a table with the same partitioning.
        """
        self.recover()
        df = self._with_layout(df)
        if not self.exists():
            self._create(df, shuffle)
            return
        existing_paths = self._folder.glob(_VISIBLE_FILES_GLOB)
        if existing_paths and not self._schema_files():
            raise TableError(f"{self.path} holds files that are not part of this table")
        self._update(df, df.schema, depth=1, vacated=existing_paths, shuffle=shuffle)

    def overwrite_partitions(
        self, df: DataFrame, scope: Column | None = None, shuffle: bool = True
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop any others that match ``scope``.

        This is the idempotent way to append a load that has its own partitions. New columns are added
        to the table schema. ``df`` may be derived from the table itself, and ``shuffle`` can be
        disabled if its partitioning has not changed since it was read.
        """
        self.recover()
        df = self._with_layout(df)
        if self.exists():
            vacated = [] if scope is None else self._folders_in(scope)
            self._update(
                df, self._widened(df.schema), len(self.partition_by), vacated, shuffle
            )
        else:
            self._create(df, shuffle)

    def merge(
        self,
        source_df: DataFrame,
        newest_by: Sequence[str] = (),
        delete: Column | None = None,
    ) -> None:
        """Upsert ``source_df``, which must have one row per key, rewriting only the affected partitions.

        A source row replaces the target row with the same key. With ``newest_by``, it does so only if it
        is newer according to those columns. A source row that matches ``delete`` deletes its key instead.
        """
        self.recover()
        not_deleted = lit(True) if delete is None else ~coalesce(delete, lit(False))
        if not self.exists():
            self._create(self._with_layout(source_df.filter(not_deleted)))
            return
        key_cols = list(self.key)
        with ScratchSpace(self.spark, "merge") as scratch:
            source_df, affected_partitions = scratch.save_measured(
                self._with_layout(source_df), self._partition_values()
            )
            if not affected_partitions:
                self.add_columns(source_df.schema)
                return
            target_df, keys_df = self.scan(), source_df.select(*key_cols)
            if self.keys_move:
                affected_partitions += (
                    target_df.join(keys_df, key_cols, "left_semi")
                    .agg(self._partition_values())
                    .first()[0]
                )
            scope = self._in_partitions(affected_partitions)
            target_df, drop_scope = target_df.filter(scope), (
                scope if self.keys_move or delete is not None else None
            )
            if newest_by:
                self.overwrite_partitions(
                    self._newest(target_df, source_df, newest_by, not_deleted),
                    drop_scope,
                    shuffle=self.keys_move,
                )
            else:
                unmatched_df = target_df.join(keys_df, key_cols, "left_anti")
                self.overwrite_partitions(
                    unmatched_df.unionByName(
                        source_df.filter(not_deleted), allowMissingColumns=True
                    ),
                    drop_scope,
                )

    def delete(self, predicate: Column) -> None:
        """Delete the rows that match ``predicate``, rewriting only the affected partitions."""
        self.recover()
        if (
            affected_partitions := self.scan()
            .filter(predicate)
            .agg(self._partition_values())
            .first()[0]
        ):
            scope = self._in_partitions(affected_partitions)
            self.overwrite_partitions(
                self.scan().filter(scope & ~predicate.eqNullSafe(True)),
                scope,
                shuffle=False,
            )

    def rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by the partition columns so it can be written together with rows that need no shuffle."""
        return self._with_layout(df).hint("rebalance", *self.partition_by)

    def add_columns(self, source_schema: StructType) -> None:
        """Add missing columns to the table schema without rewriting data, creating the table if needed."""
        self._record_schema(self._widened(source_schema))

    def recover(self) -> None:
        """Complete any commit that was interrupted in an earlier run."""
        for marker in self._unfinished_updates():
            staging_dir = HadoopDirectory(
                self.spark, f"{self.path}/{posixpath.dirname(marker)}"
            )
            self._swap_in(staging_dir)
            log.warning(
                "Completed a stopped update; %s is no longer needed", staging_dir.path
            )

    def _create(self, df: DataFrame, shuffle: bool = True) -> None:
        parent, name = posixpath.split(self._folder.path)
        staging_dir = TempDirectory(self.spark, parent, f"_new-{name}")
        try:
            self._write(df, f"{staging_dir.path}/rows", shuffle)
            staging_dir.write_text(
                f"rows/{_schema_file_name(0)}", df.schema.toNullable().json()
            )
            staging_dir.move("rows", HadoopDirectory(self.spark, parent), name)
        finally:
            staging_dir.discard()

    def _update(
        self,
        df: DataFrame,
        schema: StructType,
        depth: int,
        vacated: list[str],
        shuffle: bool = True,
    ) -> None:
        """Stage ``df``, replace the matching paths ``depth`` levels deep, and archive the ``vacated`` paths."""
        staging_dir = TempDirectory(
            self.spark, f"{self.path}/_pending", f"{now():%Y%m%dT%H%M%S}"
        )
        try:
            self._write(df, f"{staging_dir.path}/rows", shuffle)
        except Exception:
            staging_dir.discard()
            raise
        written = HadoopDirectory(self.spark, f"{staging_dir.path}/rows").glob(
            "/".join([_VISIBLE_FILES_GLOB] * depth)
        )
        plan = {
            "schema": schema.jsonValue(),
            "written": written,
            "vacated": sorted(set(vacated) - set(written)),
        }
        staging_dir.write_text("ready.json", json.dumps(plan))
        self._swap_in(staging_dir)
        staging_dir.discard()

    def _swap_in(self, staging_dir: HadoopDirectory) -> None:
        """Commit staged data using only renames, skipping those completed by an earlier attempt."""
        plan = json.loads(staging_dir.read_text("ready.json"))
        archive_path = f"_replaced/{posixpath.basename(staging_dir.path)}"

        def archive(name: str) -> None:
            if self._folder.exists(name):
                self._folder.move(name, self._folder, f"{archive_path}/{name}")

        for name in plan["written"]:
            if staging_dir.exists(f"rows/{name}"):
                archive(name)
                staging_dir.move(f"rows/{name}", self._folder, name)
        for name in plan["vacated"]:
            archive(name)
        self._record_schema(StructType.fromJson(plan["schema"]))
        staging_dir.move("ready.json", staging_dir, "done.json")

    def _unfinished_updates(self) -> list[str]:
        return self._folder.glob("_pending/*/ready.json")

    def _write(self, df: DataFrame, path: str, shuffle: bool) -> None:
        if self.cluster_by:
            # Like ``repartition``, rebalancing co-locates each partition's rows, but it also splits skewed partitions.
            partitioned_df = df.hint("rebalance", *self.partition_by) if shuffle else df
            df = partitioned_df.sortWithinPartitions(
                *self.partition_by, *self.cluster_by
            )
        df.write.partitionBy(*self.partition_by).parquet(path, compression="zstd")

    def _with_layout(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: expr(sql_expr) for name, sql_expr in self.derived.items()}
        )

    def _in_slices(self, df: DataFrame) -> DataFrame:
        """Shuffle by table partition, salting large ones by key hash into task-sized ``_slice`` buckets."""
        partition_col = self.partition_by[0]
        rows_per_slice = max(
            1,
            get_target_partition_bytes(self.spark)
            // (_BYTES_PER_VALUE * len(df.columns)),
        )
        slice_counts = df.groupBy(col(partition_col).alias("_large")).agg(
            ceil(count("*") / rows_per_slice).alias("_slices")
        )
        joined_df = df.join(
            broadcast(slice_counts.filter("_slices > 1")),
            col(partition_col).eqNullSafe(col("_large")),
            "left",
        )
        salted_df = joined_df.withColumn(
            "_slice", pmod(xxhash64(*self.key), coalesce("_slices", lit(1)))
        )
        return salted_df.drop("_large", "_slices").repartition(partition_col, "_slice")

    def _newest(
        self,
        target_df: DataFrame,
        source_df: DataFrame,
        order_cols: Sequence[str],
        not_deleted: Column,
    ) -> DataFrame:
        """Return the unmatched target rows, plus the latest version of each source key unless it is a delete."""
        old_df = target_df.withColumn("_new", lit(False))
        new_df = source_df.withColumn("_new", lit(True))
        versions = old_df.unionByName(new_df, allowMissingColumns=True)
        window_cols = list(self.key)
        if not self.keys_move:
            # All versions of a key share a partition, so one shuffle serves both the window and the write layout.
            versions = self._in_slices(versions)
            window_cols = list(
                dict.fromkeys([*window_cols, self.partition_by[0], "_slice"])
            )
        window = Window.partitionBy(*window_cols).orderBy(
            *map(desc_nulls_last, order_cols)
        )
        key_in_source = F.max("_new").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        needs_dedup = col("_new") | reduce(
            operator.and_, map(isnotnull, self.key), key_in_source
        )
        should_keep = when(
            needs_dedup, (row_number().over(window) == 1) & not_deleted
        ).otherwise(True)
        return (
            versions.withColumn("_stays", should_keep)
            .filter("_stays")
            .drop("_new", "_slice", "_stays")
        )

    def _partition_values(self) -> Column:
        """Collect the distinct values of the first partition column, wrapped in a struct to preserve nulls."""
        return collect_set(struct(self.partition_by[0]))

    def _in_partitions(self, partitions: Sequence[Row]) -> Column:
        partition_col = col(self.partition_by[0])
        values = [value for (value,) in partitions]
        return partition_col.isin(values) | (
            partition_col.isNull() & lit(None in values)
        )

    def _folders_in(self, scope: Column) -> list[str]:
        """List the partition directories that contain rows matching ``scope``."""
        matching_df = (
            self.spark.read.schema(self._schema())
            .parquet(escape_glob(self.path))
            .filter(scope)
        )
        depth = len(self.partition_by)
        partition_dir = substring_index(
            substring_index("_metadata.file_path", "/", -depth - 1), "/", depth
        )
        return [
            unquote(name)
            for (name,) in matching_df.select(partition_dir).distinct().collect()
        ]

    def _widened(self, source_schema: StructType) -> StructType:
        """Return the table schema with any new columns from ``source_schema`` appended."""
        target_schema = self._schema() if self.exists() else StructType()
        for name in set(source_schema.names) & set(target_schema.names):
            if (
                source_schema[name].dataType.simpleString()
                != target_schema[name].dataType.simpleString()
            ):
                raise TableError(
                    f"{self.path} cannot take {source_schema[name].simpleString()}: the type differs"
                )
        return StructType(
            [
                *target_schema,
                *(
                    column
                    for column in source_schema
                    if column.name not in target_schema.names
                ),
            ]
        )

    def _schema_files(self) -> list[str]:
        return self._folder.glob("_schema-*.json")

    def _schema(self) -> StructType:
        schema_files = self._schema_files()
        if not schema_files:
            raise TableError(
                f"{self.path} holds no table; build it with a full refresh"
            )
        return StructType.fromJson(json.loads(self._folder.read_text(schema_files[-1])))

    def _record_schema(self, schema: StructType) -> None:
        schema_files = self._schema_files()
        if not schema_files or self._schema() != schema.toNullable():
            self._folder.write_text(
                _schema_file_name(len(schema_files)), schema.toNullable().json()
            )


def _schema_file_name(version: int) -> str:
    return f"_schema-{version:05d}.json"
