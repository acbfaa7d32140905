"""Helpers for configuring and running streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def foreach_batch_writer(
    stream: DataFrame, path: str, apply_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``apply_batch`` with each micro-batch and its number, checkpointing under ``path``.

    After a restart Spark can replay the last batch with the same number, so ``apply_batch`` must be idempotent.
    Column pruning does not cross ``foreachBatch``, so select the required columns from the stream beforehand.
    """
    return stream.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", f"{path}/checkpoint"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. Call ``writer.start()`` instead to keep the query running."""
    writer.trigger(availableNow=True).start().awaitTermination()
