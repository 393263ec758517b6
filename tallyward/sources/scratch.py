"""Intermediate tables in the shared checkpoint directory.

Materializing a result truncates its lineage in a way that survives executor loss. Unlike a checkpointed
RDD, a Parquet table also gives the optimizer accurate size statistics for choosing broadcast joins.

Materializing also enables skew join handling when joining to an aggregate on the join key. In a direct join,
the aggregate is already partitioned by that key and needs no extra shuffle, so a hot key stays in one task.
"""

from __future__ import annotations

import atexit
import itertools
import shutil
import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallyward.session import is_local
from tallyward.sources.files import TempDirectory, escape_glob


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without one gets one until it exits."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyward-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


class ScratchSpace(TempDirectory):
    """A temporary directory for intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, get_checkpoint_root(spark), f"tallyward-{label}")
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet and return a DataFrame that reads it back."""
        path = f"{self.path}/step-{next(self._numbers)}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))

    def save_measured(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Materialize ``df`` and compute the aggregate ``metric`` in the same pass."""
        observation = Observation()
        saved_df = self.save(df.observe(observation, metric.alias("value")))
        return saved_df, observation.get["value"]

    def save_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``df`` and count its rows in the same pass."""
        return self.save_measured(df, count("*"))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` for later reuse. The files are left in the checkpoint directory."""
    return ScratchSpace(df.sparkSession, label).save(df)
