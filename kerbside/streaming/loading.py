"""Streaming ingestion of responses and staging of their predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from kerbside.ingest.snapshots import append_snapshots, validate_responses
from kerbside.models.staging import stg_arrivals
from kerbside.sources.schemas import SCHEMAS
from kerbside.sources.scratch import checkpoint
from kerbside.sources.tables import Table
from kerbside.streaming.batches import foreach_batch_idempotent


def quarantine_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(
        spark,
        f"{output_dir}/quarantined_responses",
        f"{SCHEMAS['landed_responses']}, reason string",
    )


def load_responses(
    response_stream: DataFrame,
    watched_stops: DataFrame,
    raw_sink: Table,
    quarantine_sink: Table,
) -> DataStreamWriter:
    """Append the first valid response per stop and poll to ``raw_sink``, and invalid ones to ``quarantine_sink``.

    Responses are deduplicated against the raw table itself, so duplicates are dropped however late they arrive
    and the stream has no state that could grow.
    """

    def load_batch(batch_df: DataFrame, tag: str) -> None:
        validation_results = checkpoint(validate_responses(batch_df, watched_stops))
        invalid_responses = validation_results.filter("reason IS NOT NULL").select(
            "response_id", "reason"
        )
        quarantine_sink.append(
            batch_df.join(invalid_responses, "response_id").distinct(), tag
        )
        append_snapshots(raw_sink, batch_df, validation_results, tag)

    return foreach_batch_idempotent(response_stream, raw_sink, load_batch)


def stage_arrivals(raw_stream: DataFrame, path: str) -> DataStreamWriter:
    """Append ``stg_arrivals`` rows to a Parquet directory. The file sink's metadata log ensures exactly-once output."""
    return (
        stg_arrivals(raw_stream)
        .writeStream.format("parquet")
        .options(path=path, checkpointLocation=f"{path}/_stream")
    )
