"""Submit independent Spark jobs concurrently to make use of otherwise idle cores."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], object], max_workers: int = 4
) -> None:
    """Run the jobs in the caller's job group, wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()
