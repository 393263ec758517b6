"""Streaming ingestion of landing zone files into bronze, and of silver rows into the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyward.operators.records import validate_records
from tallyward.plans import bronze, facts
from tallyward.plans.warehouse import Warehouse
from tallyward.sources.landing import (
    DAILY_FOLDER,
    LandingZone,
    to_original_path,
    extract_subfolder,
)
from tallyward.sources.scratch import ScratchSpace
from tallyward.streaming.runner import StreamRunner


def ingest_files(
    landing: LandingZone, warehouse: Warehouse, runner: StreamRunner
) -> list[StreamingQuery]:
    """Append each daily payment file to bronze exactly once, deriving ``partition_date`` from its folder."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stable for the life of the checkpoint, so a replayed batch overwrites only its own output.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with ScratchSpace(warehouse.spark, "records") as scratch:
            valid_df, quarantine_df = bronze.split_bronze_and_quarantine(
                scratch.save(validate_records(batch_df)),
                f"stream-{query_id}-{batch_id}",
            )
            warehouse.bronze_quarantine.overwrite_partitions(quarantine_df)
            warehouse.bronze.overwrite_partitions(valid_df)

    partition_date = to_original_path(extract_subfolder(col("file_path"), DAILY_FOLDER))
    lines = landing.stream_payment_lines().withColumn("partition_date", partition_date)
    tables = warehouse.bronze, warehouse.bronze_quarantine
    for table, df in zip(
        tables, bronze.split_bronze_and_quarantine(validate_records(lines), "stream")
    ):
        table.add_columns(df.schema)
    return [runner.for_each_batch("files", lines, write_batch)]


def upsert_facts(
    silver: DataFrame, warehouse: Warehouse, runner: StreamRunner
) -> list[StreamingQuery]:
    """Upsert a stream of silver rows into the fact table. The table holds the state, so late data is never dropped."""
    return [
        runner.for_each_batch(
            "facts",
            silver,
            lambda batch_df, _: facts.merge_versions(batch_df, warehouse),
        )
    ]
