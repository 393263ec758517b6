"""Shared query input loaders and fixed run timestamps for the extracts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from tallyward.functions.clock import timestamp_literal
from tallyward.operators.facts import build_facts
from tallyward.operators.features import compute_features
from tallyward.operators.serving import build_serving_rows
from tallyward.plans.warehouse import Warehouse
from tallyward.session import WAREHOUSE_SETTINGS, configure, tune_shuffle_partitions
from tallyward.sources.archive import restore_files
from tallyward.sources.datasets import read_extract
from tallyward.sources.landing import LandingZone
from tallyward.sources.scratch import ScratchSpace

# Fixed run times make results reproducible. Incremental queries build their initial table from the rows
# ingested before FIRST_BUILD_TIME.
FIRST_BUILD_TIME = datetime(2024, 9, 24)
RUN_TIME = datetime(2024, 10, 2)


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver, one row per delivered payment version, with the same task sizing as warehouse tables."""
    return tune_shuffle_partitions(
        read_extract(
            configure(spark, WAREHOUSE_SETTINGS), data_dir, "silver_transactions"
        )
    )


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw bronze records."""
    return read_extract(spark, data_dir, "bronze_transactions")


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scoring requests. They can outnumber payments, so shuffle partitions are tuned for them too."""
    return tune_shuffle_partitions(
        read_extract(configure(spark, WAREHOUSE_SETTINGS), data_dir, "scoring_requests")
    )


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment, computed on demand from silver."""
    return build_facts(load_silver(spark, data_dir))


def load_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return serving features for every customer-day, computed on demand from silver."""
    return served(load_facts(spark, data_dir))


def served(facts: DataFrame) -> DataFrame:
    """Compute serving rows from ``facts`` on demand, without lineage columns."""
    return build_serving_rows(compute_features(facts))


def ingested_before(
    silver: DataFrame, cutoff: datetime = FIRST_BUILD_TIME
) -> DataFrame:
    """Return the silver rows ingested before ``cutoff``."""
    return silver.filter(col("ingested_at") < timestamp_literal(cutoff))


def ingested_since(silver: DataFrame, cutoff: datetime = FIRST_BUILD_TIME) -> DataFrame:
    """Return the silver rows ingested at or after ``cutoff``."""
    return silver.filter(col("ingested_at") >= timestamp_literal(cutoff))


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared checkpoint directory."""
    return Warehouse(spark, ScratchSpace(spark, "warehouse").path)


def load_archived_lines(spark: SparkSession, data_dir: str, *folders: str) -> DataFrame:
    """Load the archived lines of all files in the given top-level landing zone folders."""
    return read_extract(spark, data_dir, "landing_lines").filter(
        substring_index("file_path", "/", 1).isin(*folders)
    )


@contextmanager
def restored_landing(
    spark: SparkSession, data_dir: str, *folders: str
) -> Iterator[LandingZone]:
    """Yield a temporary landing zone with the given top-level folders restored from the archive."""
    with ScratchSpace(spark, "landing") as scratch:
        landing = LandingZone(spark, scratch.path)
        restore_files(load_archived_lines(spark, data_dir, *folders), landing)
        yield landing
