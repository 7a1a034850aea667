"""Live monitoring tables that stay correct when polls arrive out of order.

Each micro-batch is merged into the sink table, so the streams are stateless and need no watermark that could drop rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, window
from pyspark.sql.streaming import DataStreamWriter

from kerbside.functions.clock import (
    to_micros,
    micros_between,
    shift_timestamp,
    utc_date,
)
from kerbside.models import tracking
from kerbside.models.staging import count_predictions
from kerbside.operators.joins import union_all
from kerbside.quality.collectors import merge_intervals, polls_to_intervals
from kerbside.rules import MAX_POLL_GAP, POLL_KEY, SERIES_KEY
from kerbside.sources.scratch import checkpoint
from kerbside.sources.tables import Table
from kerbside.streaming.batches import foreach_batch_idempotent

BOARD_SCHEMA = (
    "bus_stop_code string, service_no string, polled_at timestamp, "
    "eta_1 timestamp, eta_2 timestamp, eta_3 timestamp, bucket int"
)
VOLUME_SCHEMA = (
    "collector_id bigint, window_start timestamp, n_responses bigint, n_empty bigint, n_predictions bigint, "
    "n_live bigint, window_date date"
)
POLLING_SESSION_SCHEMA = "bus_stop_code string, first_polled_at timestamp, last_polled_at timestamp, n_polls bigint, end_date date"

VOLUME_KEY = ["collector_id", "window_start"]
VOLUME_COUNT_COLUMNS = ("n_responses", "n_empty", "n_predictions", "n_live")


def board_table(spark: SparkSession, output_dir: str) -> Table:
    return Table.bucketed(
        spark, f"{output_dir}/arrival_board", BOARD_SCHEMA, "bus_stop_code"
    )


def arrival_board(raw_stream: DataFrame, sink: Table) -> DataStreamWriter:
    """Upsert each stop's latest response into the arrival board. Payloads older than the stored one are not parsed.

    Each stop also has a sentinel row with a null ``service_no``, which records the poll time even if no bus is listed.
    """

    def upsert_board(batch_df: DataFrame, tag: str) -> None:
        latest_responses = batch_df.groupBy("bus_stop_code").agg(
            F.max(struct("polled_at", "id", "payload")).alias("newest")
        )
        stored_poll_times = (
            sink.read()
            .filter("service_no IS NULL")
            .selectExpr("bus_stop_code", "polled_at AS shown_at")
        )
        updates = checkpoint(
            latest_responses.join(stored_poll_times, "bus_stop_code", "left")
            .filter("shown_at IS NULL OR newest.polled_at >= shown_at")
            .select("bus_stop_code", "newest.*")
        )
        queues = tracking.merge_queues(tracking.queues_from_raw(updates)).select(
            *SERIES_KEY, "polled_at", *tracking.ETAS
        )
        board_rows = union_all(
            [queues.filter("service_no IS NOT NULL"), updates.select(*POLL_KEY)]
        )
        sink.merge(board_rows, updates.select("bus_stop_code"), tag)

    return foreach_batch_idempotent(raw_stream, sink, upsert_board)


def read_board(board: Table) -> DataFrame:
    return board.read().filter("service_no IS NOT NULL")


def volume_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(
        spark,
        f"{output_dir}/feed_volume",
        VOLUME_SCHEMA,
        "window_date",
        utc_date("window_start"),
    )


def feed_volume(
    raw_stream: DataFrame,
    sink: Table,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> DataStreamWriter:
    """Count each collector's responses and predictions over sliding windows, adding each batch to the stored counts."""

    def merge_counts(batch_df: DataFrame, tag: str) -> None:
        batch_counts = checkpoint(
            count_predictions(batch_df)
            .groupBy(
                "collector_id", window("polled_at", window_duration, slide_duration)
            )
            .agg(
                count("*").alias("n_responses"),
                expr("count_if(n_predictions = 0) AS n_empty"),
                F.sum("n_predictions").alias("n_predictions"),
                F.sum("n_live").alias("n_live"),
            )
            .select(
                "collector_id",
                col("window.start").alias("window_start"),
                *VOLUME_COUNT_COLUMNS,
            )
        )
        affected_dates = sink.partitions_of(batch_counts)
        sum_exprs = [F.sum(column).alias(column) for column in VOLUME_COUNT_COLUMNS]
        sink.overwrite_partitions(
            union_all([batch_counts, sink.read(affected_dates)])
            .groupBy(*VOLUME_KEY)
            .agg(*sum_exprs),
            affected_dates,
            tag,
        )

    return foreach_batch_idempotent(raw_stream, sink, merge_counts)


def polling_session_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(
        spark,
        f"{output_dir}/polling_spells",
        POLLING_SESSION_SCHEMA,
        "end_date",
        utc_date("last_polled_at"),
    )


def polling_spells(
    raw_stream: DataFrame, sink: Table, max_gap: timedelta = MAX_POLL_GAP
) -> DataStreamWriter:
    """Merge each batch into the stored polling sessions, reading only those recent enough to be affected.

    Spark's session windows are unsuitable because they cannot emit an open session and update it later.
    """

    def merge_sessions(batch_df: DataFrame, tag: str) -> None:
        cutoff_date = batch_df.agg(
            utc_date(shift_timestamp(F.min("polled_at"), -max_gap))
        ).first()[0]
        recent_sessions = (
            sink.read().filter(col("end_date") >= cutoff_date).drop("end_date")
        )
        affected_sessions = recent_sessions.join(
            batch_df.select("bus_stop_code").distinct(), "bus_stop_code"
        )
        merged_sessions = checkpoint(
            merge_intervals(
                affected_sessions.unionByName(polls_to_intervals(batch_df)), max_gap
            )
        )
        sink.merge(
            merged_sessions,
            affected_sessions.select("bus_stop_code", "last_polled_at"),
            tag,
        )

    return foreach_batch_idempotent(
        raw_stream.select("bus_stop_code", "polled_at"), sink, merge_sessions
    )


def flag_silent_stops(
    sessions: DataFrame, max_gap: timedelta = MAX_POLL_GAP
) -> DataFrame:
    """Add ``went_silent``, relative to the latest poll across all stops. Computed on read to avoid rewriting sessions."""
    latest_poll_time = sessions.agg(F.max("last_polled_at")).scalar()
    return sessions.drop("end_date").withColumn(
        "went_silent",
        micros_between("last_polled_at", latest_poll_time) > to_micros(max_gap),
    )
