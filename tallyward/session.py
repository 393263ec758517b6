"""Spark session creation and configuration."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Each default applies only if the session has not already set that key.
DEFAULT_SETTINGS = {
    # Split join partitions skewed by a hot account, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A small batch can span hundreds of date partitions; avoid writing them all in a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    # Python workers hold an Arrow batch, plus arrays several times its size, outside Spark-managed memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Unlike INT96, this type has Parquet statistics, so high-water-mark filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Merge session windows (payment bursts) locally first to shuffle fewer rows for high-volume customers.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Payments take ten times their compressed size in memory, and most tasks sort or hash their entire input.
WAREHOUSE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
}

# Spark's defaults for these are sized for a cluster; in local mode, use the number of cores instead.
PER_CORE_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)

# Upper estimate of the ratio of shuffle size to Parquet size.
_SHUFFLE_EXPANSION_FACTOR = 4


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.conf.get("spark.master", "").startswith("local")


def get_target_partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def tune_shuffle_partitions(df: DataFrame) -> DataFrame:
    """Size the session's initial shuffle partition count for ``df``, which must be read directly from files.

    Spark coalesces small partitions but never splits aggregate or window partitions, so with a fixed count
    task size would grow with the input. The count is never decreased.
    """
    spark = df.sparkSession
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    input_bytes = int(
        str(
            df._jdf.queryExecution()
            .analyzed()
            .collectLeaves()
            .head()
            .stats()
            .sizeInBytes()
        )
    )
    required_partitions = math.ceil(
        _SHUFFLE_EXPANSION_FACTOR * input_bytes / get_target_partition_bytes(spark)
    )
    if required_partitions > int(
        spark.conf.get(config_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(config_key, str(required_partitions))
    return df


def configure(
    spark: SparkSession, extra_defaults: Mapping[str, str] | None = None
) -> SparkSession:
    """Set the time zone to UTC, used for all dates, and apply the defaults and ``extra_defaults`` to unset keys."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    defaults = {**DEFAULT_SETTINGS, **(extra_defaults or {})}
    if is_local(spark):
        defaults.update(
            dict.fromkeys(PER_CORE_SETTINGS, str(spark.sparkContext.defaultParallelism))
        )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = (
        SparkSession.builder.appName("tallyward")
        .config("spark.ui.enabled", "false")
        # Recording the Python call site of every column doubles the time it takes to build a wide plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # One run generates several hundred classes; keeping them cached preserves their JIT optimisations.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
