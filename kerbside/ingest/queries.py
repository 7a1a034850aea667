"""Ingestion jobs. Each writes its tables to ``output``, leaves its input unmodified and reads back the result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbside.ingest import archive, itineraries, network, snapshots
from kerbside.rules import POLL_KEY
from kerbside.sources.inputs import DataDir, Inputs
from kerbside.sources.scratch import resolve_output_dir


def ingest_snapshots(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Append landed responses to the raw history and return every stored row with a hash of its payload.

    A run with a malformed body saves nothing. The first write for each stop and poll wins, so replays are idempotent.
    """
    table = snapshots.ingest_snapshots(
        Inputs(spark, data_dir), resolve_output_dir(spark, output)
    )
    return table.read().selectExpr(
        *POLL_KEY,
        "collector_id",
        "sha2(payload, 256) AS payload_sha256",
        "response_id IS NOT NULL AS is_new",
    )


def ingest_run_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the responses that ingestion would skip, reject and save for each landed polling run."""
    inputs = Inputs(spark, data_dir)
    return snapshots.build_run_report(
        inputs["landed_responses"], inputs["watched_stops"], inputs["raw_arrivals"]
    )


def reference_refresh(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Replace the stored stops, routes and services with a complete download, and return the stored records."""
    table = network.refresh_reference(
        Inputs(spark, data_dir), resolve_output_dir(spark, output)
    )
    return network.with_record_codes(table.read())


def reference_changes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the stops, route stops and services that the pending download would add, remove or change."""
    inputs = Inputs(spark, data_dir)
    old = inputs["raw_reference"]
    new = network.build_refreshed_reference(inputs["reference_pages"], old)
    return network.diff_reference(old, old if new is None else new)


def load_itineraries(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Replace commuters' legs with their latest valid CSV upload, and return the stored legs."""
    return (
        itineraries.load_itineraries(
            Inputs(spark, data_dir), resolve_output_dir(spark, output)
        )
        .read()
        .drop("bucket")
    )


def raw_archive(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    dates: Sequence[str] | None = None,
) -> DataFrame:
    """Archive all or selected dates of the raw history, partitioned by poll date, and return the archive manifest."""
    table = archive.archive_table(spark, resolve_output_dir(spark, output))
    archive.archive_dates(Inputs(spark, data_dir)["raw_arrivals"], table, dates)
    return archive.build_manifest(table.read())
