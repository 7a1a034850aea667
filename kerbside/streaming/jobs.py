"""The streaming jobs wired to their sources and tables. The same wiring serves live input and replayed history."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from kerbside.ingest.snapshots import raw_table
from kerbside.models.catalog import Models
from kerbside.models.staging import stg_arrivals
from kerbside.rules import Rules
from kerbside.sources.inputs import Inputs
from kerbside.sources.schemas import SCHEMAS
from kerbside.sources.scratch import spool
from kerbside.streaming import loading, monitors
from kerbside.streaming.alerts import GapAlerts
from kerbside.streaming.calls import StreamingCallTracker
from kerbside.streaming.replay import Replay, run_replays
from kerbside.streaming.requests import RequestFreshness

# Opens an input table as a stream, given its name and the column in whose order its rows come.
Source = Callable[[str, str], DataFrame]


@dataclass(frozen=True)
class LiveJob:
    """A writer to start, a way to read its table at any time, and what to do if the input ends for good."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    finish: Callable[[], None] | None = None


JobBuilder = Callable[[Source, Inputs, str], LiveJob]


def ingest(source: Source, static: Inputs, folder: str) -> LiveJob:
    raw = raw_table(static.spark, folder)
    quarantine = loading.quarantine_table(static.spark, folder)
    landed = source("landed_responses", "landed_at")
    return LiveJob(
        loading.load_responses(landed, static["watched_stops"], raw, quarantine),
        raw.read,
    )


def arrivals(source: Source, static: Inputs, folder: str) -> LiveJob:
    raw = source("raw_arrivals", "id")
    path = f"{folder}/streamed_arrivals"
    schema = stg_arrivals(raw).schema
    return LiveJob(
        loading.stage_arrivals(raw, path),
        lambda: static.spark.read.schema(schema).parquet(path),
    )


def bus_calls(source: Source, static: Inputs, folder: str) -> LiveJob:
    tracker = StreamingCallTracker(static.spark, folder)
    return LiveJob(
        tracker.writer(source("raw_arrivals", "polled_at")),
        tracker.calls.read,
        tracker.finish,
    )


def gap_alerts(source: Source, static: Inputs, folder: str) -> LiveJob:
    job = GapAlerts(static.spark, folder, spool(Models(static).timetables))
    return LiveJob(
        job.writer(source("raw_arrivals", "polled_at")), job.alerts.read, job.finish
    )


def arrival_board(source: Source, static: Inputs, folder: str) -> LiveJob:
    board = monitors.board_table(static.spark, folder)
    return LiveJob(
        monitors.arrival_board(source("raw_arrivals", "id"), board),
        lambda: monitors.read_board(board),
    )


def feed_volume(source: Source, static: Inputs, folder: str) -> LiveJob:
    volumes = monitors.volume_table(static.spark, folder)
    return LiveJob(
        monitors.feed_volume(source("raw_arrivals", "id"), volumes), volumes.read
    )


def polling_spells(source: Source, static: Inputs, folder: str) -> LiveJob:
    spells = monitors.polling_session_table(static.spark, folder)
    max_gap = Rules.of(static.spark).max_gap
    writer = monitors.polling_spells(source("raw_arrivals", "id"), spells, max_gap)
    return LiveJob(writer, lambda: monitors.flag_silent_stops(spells.read(), max_gap))


def request_freshness(source: Source, static: Inputs, folder: str) -> LiveJob:
    job = RequestFreshness(static.spark, folder)
    writer = job.writer(
        source("journey_requests", "requested_at"), source("raw_arrivals", "polled_at")
    )
    return LiveJob(writer, job.answers.read, job.finish)


JOBS: dict[str, JobBuilder] = {
    "stream_ingest": ingest,
    "stream_arrivals": arrivals,
    "stream_bus_calls": bus_calls,
    "stream_gap_alerts": gap_alerts,
    "stream_arrival_board": arrival_board,
    "stream_feed_volume": feed_volume,
    "stream_polling_spells": polling_spells,
    "stream_request_freshness": request_freshness,
}


def inbox(spark: SparkSession, folder: str) -> Source:
    """Live input: Parquet files that land in a subfolder named after their table."""
    return lambda table, order: spark.readStream.schema(SCHEMAS[table]).parquet(
        f"{folder}/{table}"
    )


def replay_history(wiring: JobBuilder, inputs: Inputs, folder: str) -> DataFrame:
    """Run a job over the stored input tables to their end, and return its table."""
    replays = []

    def source(table: str, order: str) -> DataFrame:
        replays.append(
            Replay(inputs[table], order, f"{folder}/replays/{wiring.__name__}/{table}")
        )
        return replays[-1].stream

    job = wiring(source, inputs, folder)
    run_replays(job.writer, *replays)
    if job.finish:
        job.finish()
    return job.read()
