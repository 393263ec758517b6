"""Capture Spark task metrics and query plans by enabling an event log for the duration of a block."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Shuffle records read, shuffle bytes written and peak memory per task, plus each action's physical plan."""

    shuffled_rows: list[int] = field(default_factory=list)
    shuffled_bytes: list[int] = field(default_factory=list)
    memory: list[int] = field(default_factory=list)
    plans: list[str] = field(default_factory=list)


@contextmanager
def recorded_work(spark: SparkSession, log_dir: Path) -> Iterator[ExecutionMetrics]:
    """Record execution metrics for the block. The yielded object is only populated when the block exits."""
    log_dir.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "events").read_bytes().splitlines()):
        if "Task Metrics" in event:
            metrics.shuffled_rows.append(
                event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            )
            metrics.shuffled_bytes.append(
                event["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            )
            metrics.memory.append(event["Task Metrics"]["Peak Execution Memory"])
        elif event["Event"].endswith("SQLExecutionStart"):
            metrics.plans.append(event["physicalPlanDescription"])
