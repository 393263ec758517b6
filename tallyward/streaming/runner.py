"""Utilities for starting streaming queries and replaying stored data through them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyward.sources.files import HadoopDirectory, escape_glob


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries, each checkpointed in a subdirectory of ``checkpoints`` named after the query.

    With a trigger ``interval`` such as ``"1 minute"``, queries run until stopped. Without one, they process
    all available data and terminate (``availableNow``), which suits scheduled jobs.
    """

    checkpoints: str
    interval: str | None = None

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query, resuming from the checkpoint for ``name`` if one exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint(name))
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch. After a restart, the last batch may be replayed with the same ID."""
        return self.start(
            name, stream_df.writeStream.outputMode(mode).foreachBatch(handler)
        )

    def to_parquet(self, name: str, stream_df: DataFrame, path: str) -> StreamingQuery:
        """Append the stream to a Parquet sink with exactly-once semantics."""
        return self.start(
            name, stream_df.writeStream.format("parquet").option("path", path)
        )

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location that stores a query's progress and state."""
        return f"{self.checkpoints}/{name}"


def await_all(queries: Sequence[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(poll_seconds) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def replay(
    df: DataFrame,
    folder: HadoopDirectory,
    num_batches: int = 3,
    order_col: str = "ingested_at",
) -> Iterator[DataFrame]:
    """Replay ``df`` in batches of roughly equal size, in arrival order as given by ``order_col``.

    After moving each batch to an input directory under ``folder``, yield a stream over that directory. Running
    a job to completion on each stream with the same checkpoint exercises one stop and restart per batch.
    """
    arrival_micros = unix_micros(order_col)
    quantiles = [batch_index / num_batches for batch_index in range(1, num_batches)]
    boundaries = df.agg(percentile_approx(arrival_micros, quantiles)).first()[0] or []
    batch_index_col = sum(
        ((arrival_micros > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    df.withColumn("wave", batch_index_col).write.partitionBy("wave").parquet(
        f"{folder.path}/waiting"
    )

    reader = df.sparkSession.readStream.schema(df.schema).option(
        "recursiveFileLookup", "true"
    )
    for batch_index in range(len(boundaries) + 1):
        if folder.exists(f"waiting/wave={batch_index}"):
            folder.move(f"waiting/wave={batch_index}", folder, f"inbox/{batch_index}")
        else:
            df.limit(0).write.parquet(f"{folder.path}/inbox/{batch_index}")
        yield reader.parquet(escape_glob(f"{folder.path}/inbox"))
