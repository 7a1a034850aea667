"""Micro-batch processing with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from kerbside.sources.tables import Table


def foreach_batch_idempotent(
    stream: DataFrame, table: Table, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that calls ``handler(batch_df, tag)`` for each micro-batch not yet committed to ``table``.

    ``handler`` must commit to ``table`` with ``tag`` as its last step. Spark retries interrupted batches, and the
    tag acts as an idempotency key, so each batch takes effect exactly once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if not table.has(tag):
            handler(batch_df, tag)

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", table.folder / "_stream"
    )


def run_stream(writer: DataStreamWriter, trigger_interval: str | None = None) -> None:
    """Run a query from its checkpoint. Without ``trigger_interval``, process the available input and stop."""
    configured_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    query = configured_writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
