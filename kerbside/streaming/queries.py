"""Streaming jobs replayed over stored tables in several micro-batches. Each returns its final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from kerbside.functions.clock import to_micros, micros_between
from kerbside.rules import CALL_KEY, MAX_POLL_GAP, POLL_KEY
from kerbside.sources.inputs import DataDir, Inputs
from kerbside.sources.scratch import resolve_output_dir
from kerbside.streaming import jobs


def _run_replay(
    job_builder: jobs.JobBuilder,
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None,
) -> DataFrame:
    return jobs.replay_history(
        job_builder, Inputs(spark, data_dir), resolve_output_dir(spark, output)
    )


def stream_ingest(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Ingest responses in landing order, keeping the first valid response for each stop and poll."""
    is_late = micros_between("polled_at", "landed_at") > to_micros(MAX_POLL_GAP)
    return _run_replay(jobs.ingest, spark, data_dir, output).select(
        *POLL_KEY,
        "collector_id",
        "response_id",
        sha2("payload", 256).alias("payload_sha256"),
        is_late.alias("is_late"),
    )


def stream_arrivals(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Parse each snapshot into typed predictions as soon as it is stored."""
    return _run_replay(jobs.arrivals, spark, data_dir, output)


def stream_bus_calls(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Track buses across snapshots and emit each call as soon as it is final."""
    calls = _run_replay(jobs.bus_calls, spark, data_dir, output)
    return calls.select(
        *CALL_KEY,
        "first_seen_at",
        "last_seen_at",
        "n_sightings",
        "last_eta",
        "outcome",
        "arrived_at",
    )


def stream_gap_alerts(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Emit an alert for every arrival whose headway is longer than the timetable allows."""
    return _run_replay(jobs.gap_alerts, spark, data_dir, output).drop("arrival_date")


def stream_arrival_board(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Maintain the next three buses per service and stop, based on the stop's latest response."""
    return _run_replay(jobs.arrival_board, spark, data_dir, output).drop("bucket")


def stream_feed_volume(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Maintain response, prediction and live-GPS counts per collector in one-hour windows sliding every 15 minutes."""
    return _run_replay(jobs.feed_volume, spark, data_dir, output).drop("window_date")


def stream_polling_spells(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Maintain each stop's sessions of continuous polling and flag the closed sessions."""
    return _run_replay(jobs.polling_spells, spark, data_dir, output)


def stream_request_freshness(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """For each journey request, record the age and prediction count of its stop's latest poll at request time."""
    freshness = _run_replay(jobs.request_freshness, spark, data_dir, output)
    return freshness.select("request_id", "polled_at", "age_seconds", "n_predictions")
