"""Append-only manifest of daily loads that prevents a delivery date from being loaded twice."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyward.functions.clock import timestamp_literal
from tallyward.schemas import LOAD_SUCCEEDED
from tallyward.sources.datasets import create_arrow_dataframe
from tallyward.sources.files import HadoopDirectory, escape_glob

MANIFEST_SCHEMA = (
    "partition_date string, status string, row_count bigint, processed_at timestamp"
)


@dataclass(frozen=True)
class Manifest:
    """A Parquet dataset with one row per load attempt."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return all load attempts, or an empty DataFrame if there is no manifest yet (first run).

        An unreadable manifest raises an error, since treating it as empty would reload every date.
        """
        if not HadoopDirectory(self.spark, self.path).glob("[^_.]*"):
            return create_arrow_dataframe(self.spark, [], MANIFEST_SCHEMA)
        return self.spark.read.parquet(escape_glob(self.path))

    def pending(self, days: Sequence[date]) -> list[date]:
        """Return the dates in ``days`` with no successful load. A later failure does not override a success."""
        if not days:
            return []
        requested_days = {day.isoformat(): day for day in days}
        loaded_df = (
            self.read().filter(col("status") == LOAD_SUCCEEDED).select("partition_date")
        )
        loaded_rows = (
            loaded_df.filter(col("partition_date").isin(list(requested_days)))
            .distinct()
            .collect()
        )
        return sorted(
            set(days) - {requested_days[row.partition_date] for row in loaded_rows}
        )

    def record_success(
        self, row_counts: Mapping[date, int], processed_at: datetime
    ) -> None:
        """Record a successful load for each date, with the number of rows it added."""
        entries = [
            (day.isoformat(), LOAD_SUCCEEDED, count)
            for day, count in row_counts.items()
        ]
        df = create_arrow_dataframe(
            self.spark,
            entries,
            "partition_date string, status string, row_count bigint",
        )
        # Write a single file so that all dates in the batch are committed atomically.
        self.append(
            df.withColumn("processed_at", timestamp_literal(processed_at)).coalesce(1)
        )

    def append(self, attempts: DataFrame) -> None:
        """Append load attempts unchanged, for example to import an existing manifest."""
        attempts.write.mode("append").parquet(self.path)
