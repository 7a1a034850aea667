"""Tests for streaming output between micro-batches and recovery after a failure."""

from __future__ import annotations

import os
import random
from datetime import timedelta
from unittest import mock

import pytest

from kerbside import Table
from kerbside.models.staging import count_predictions
from kerbside.operators.joins import union_all
from kerbside.registry import get_package_queries
from kerbside.streaming import loading, replay
from kerbside.streaming.alerts import GapAlerts
from kerbside.streaming.calls import StreamingCallTracker
from kerbside.streaming.requests import RequestFreshness
from tests import building as b
from tests.comparing import assert_matches_sql_definition, assert_same_rows
from tests.traces import make_irregular_polls

QUERIES = get_package_queries("streaming")
# The table that each job commits to last in a micro-batch.
OUTPUT_TABLES = {
    "stream_ingest": "raw_arrivals",
    "stream_bus_calls": "closed_calls",
    "stream_gap_alerts": "gap_alerts",
    "stream_arrival_board": "arrival_board",
    "stream_feed_volume": "feed_volume",
    "stream_polling_spells": "polling_spells",
    "stream_request_freshness": "request_freshness",
}


def batch(spark, queues, stop="A"):
    return b.make_dataframe(spark, "raw_arrivals", b.make_poll_series(stop, queues))


@pytest.mark.parametrize("name", OUTPUT_TABLES)
def test_job_recovers_from_failure_in_second_batch(spark, tiny_data, tmp_path, name):
    with b.stopped_before(f"/{OUTPUT_TABLES[name]}/commit", skip=1):
        QUERIES[name](spark, tiny_data, str(tmp_path))
    assert_matches_sql_definition(
        QUERIES[name](spark, tiny_data, str(tmp_path)), name, tiny_data
    )


def test_replaying_committed_batch_is_idempotent(spark, tiny_data, tmp_path):
    original_overwrite = Table.overwrite_partitions
    commits = []

    def overwrite_then_fail(*args, **kwargs):
        commits.append(original_overwrite(*args, **kwargs))
        if len(commits) == 2:
            raise InterruptedError("stopped for the test")

    with (
        mock.patch.object(Table, "overwrite_partitions", overwrite_then_fail),
        pytest.raises(Exception, match="stopped for the test"),
    ):
        QUERIES["stream_feed_volume"](spark, tiny_data, str(tmp_path))
    assert_matches_sql_definition(
        QUERIES["stream_feed_volume"](spark, tiny_data, str(tmp_path)),
        "stream_feed_volume",
        tiny_data,
    )


def test_staging_runs_in_multiple_batches_and_rerun_is_idempotent(
    spark, tiny_data, tmp_path
):
    for _ in range(2):
        assert_matches_sql_definition(
            QUERIES["stream_arrivals"](spark, tiny_data, str(tmp_path)),
            "stream_arrivals",
            tiny_data,
        )
    batch_ids = [
        name
        for name in os.listdir(tmp_path / "streamed_arrivals" / "_spark_metadata")
        if name.isdigit()
    ]
    assert len(batch_ids) == replay.DEFAULT_BATCHES


def test_quarantines_invalid_responses_and_drops_late_duplicates(spark, tmp_path):
    valid_poll = b.make_poll("A", "07:00")
    # The HTML body is synthetic.
    responses = [
        b.response(valid_poll, 1, body="<html>"),
        b.response(valid_poll, 2),
        b.response(valid_poll, 10**7, body=b.payload(b.service("1"))),
    ]
    landing_dir = b.write_tables(
        tmp_path / "landing",
        landed_responses=responses,
        watched_stops=b.make_watched_stops("A"),
    )
    result = QUERIES["stream_ingest"](spark, landing_dir, str(tmp_path))
    assert b.rows_of(result, "response_id", "is_late") == [
        (responses[1]["response_id"], False)
    ]
    assert b.rows_of(
        loading.quarantine_table(spark, str(tmp_path)).read(), "body", "reason"
    ) == [("<html>", "bad_body")]


def test_calls_close_when_final_and_not_when_first_missing(spark, tmp_path):
    tracker = StreamingCallTracker(spark, str(tmp_path), grace=timedelta(0))

    def process_batch(queues, stop="A"):
        previous_version = tracker.calls.version()
        tracker.advance(batch(spark, queues, stop), f"after-{previous_version}")
        return b.rows_of(
            tracker.calls.read(after=previous_version),
            "call_id",
            "n_sightings",
            "outcome",
        )

    assert (
        process_batch(
            {"09:00": ["09:08", "09:30", "09:40"], "09:05": ["09:08", "09:30"]}
        )
        == []
    )
    assert process_batch({"09:10": ["09:30", "09:40"]}) == []
    assert process_batch({"09:17": ["09:40"]}, stop="B") == [("A|7A|1|1", 2, "arrived")]
    assert process_batch({"09:18": ["09:40"]}, stop="B") == [
        ("A|7A|1|2", 3, "unknown"),
        ("A|7A|1|3", 2, "unknown"),
    ]
    assert process_batch({"09:20": ["09:30"]}) == []

    previous_version = tracker.calls.version()
    tracker.finish()
    tracker.finish()
    assert b.rows_of(tracker.calls.read(after=previous_version), "call_id") == [
        ("A|7A|2|1",),
        ("B|7A|1|1",),
    ]


def test_out_of_order_collectors_cause_no_lost_calls_or_rewrites(spark, tmp_path):
    batches = [
        b.make_poll_series("A", {"07:00:02": ["07:03", "07:20"]}),
        b.make_poll_series("B", {"07:00:01": ["07:04"], "05:00": ["05:04"]})
        + b.make_poll_series("A", {"06:58": ["06:59", "07:03"]}),
    ]
    tracker = StreamingCallTracker(spark, str(tmp_path))
    for batch_id, polls in enumerate(batches):
        tracker.advance(b.make_dataframe(spark, "raw_arrivals", polls), str(batch_id))
    tracker.finish()
    expected = b.make_models(spark, raw_arrivals=batches[0] + batches[1]).fct_bus_calls
    assert_same_rows(tracker.calls.read().drop("seen_date"), expected)
    assert not tracker.calls.last_commit().rewritten


def test_calls_and_alerts_match_batch_for_out_of_order_polls(spark, tmp_path):
    polls = make_irregular_polls(5)
    random.Random(5).shuffle(polls)
    models = b.make_models(
        spark,
        raw_arrivals=polls,
        raw_reference=[*b.route("1", "AB"), b.make_service_record("1", "4")],
    )
    job = GapAlerts(spark, str(tmp_path), models.timetables)
    for batch_id, batch_polls in enumerate([polls[20:], polls[:20]]):
        job.advance(b.make_dataframe(spark, "raw_arrivals", batch_polls), str(batch_id))
    job.finish()
    assert_same_rows(job.tracker.calls.read().drop("seen_date"), models.fct_bus_calls)
    columns = ["bus_stop_code", "session_no", "arrived_at", "headway_minutes"]
    expected = b.rows_of(
        models.headways.filter("headway_minutes > scheduled_max_minutes"), *columns
    )
    assert b.rows_of(job.alerts.read(), *columns) == expected != []


def test_streaming_calls_match_batch_regardless_of_micro_batch_boundaries(
    spark, tmp_path
):
    polls = sorted(make_irregular_polls(11), key=lambda row: row["polled_at"])
    tie_indices = [
        i
        for i in range(1, len(polls))
        if polls[i]["polled_at"] == polls[i - 1]["polled_at"]
    ]
    boundaries = sorted([0, 1, 1, tie_indices[5], tie_indices[-5], len(polls)])
    tracker = StreamingCallTracker(spark, str(tmp_path))
    for start, end in zip(boundaries, boundaries[1:]):
        tracker.advance(
            b.make_dataframe(spark, "raw_arrivals", polls[start:end]), f"{start}-{end}"
        )
    tracker.finish()
    assert_same_rows(
        tracker.calls.read().drop("seen_date"),
        b.make_models(spark, raw_arrivals=polls).fct_bus_calls,
    )


def test_alert_is_retracted_when_later_poll_fills_gap(spark, tmp_path):
    models = b.make_models(
        spark, raw_reference=[*b.route("7A", "A"), b.make_service_record("7A", "4")]
    )
    job = GapAlerts(spark, str(tmp_path), models.timetables, grace=timedelta(0))
    queues = {
        "09:00": ["09:02", "09:08", "09:30"],
        "09:05": ["09:08", "09:30"],
        "09:10": ["09:30"],
        "09:11": ["09:30"],
    }
    job.advance(batch(spark, queues), "1")
    assert b.rows_of(job.alerts.read(), "arrived_at", "excess_minutes") == [
        (b.at("09:08"), 2)
    ]
    job.advance(
        batch(
            spark, {"09:15": ["09:05", "09:50"], "09:20": ["09:50"], "09:21": ["09:50"]}
        ),
        "2",
    )
    assert b.rows_of(job.alerts.read()) == []


def test_requests_wait_for_polls_and_are_answered_once(spark, tmp_path):
    job = RequestFreshness(spark, str(tmp_path), grace=timedelta(minutes=3))
    early = b.make_request("07:06", "A", "B")
    late = b.make_request("07:01", "A", "B")
    last = b.make_request("09:00", "A", "B")

    def process_batch(requests, queues):
        requests_df = b.make_dataframe(
            spark, "journey_requests", requests
        ).withColumnRenamed("from_stop", "bus_stop_code")
        job.advance(
            union_all([requests_df, count_predictions(batch(spark, queues))]),
            f"after-{job.answers.version()}",
        )
        return b.rows_of(job.answers.read(), "age_seconds", "n_predictions")

    assert process_batch([early, early], {"07:00": ["07:30"]}) == []
    assert process_batch([last], {"07:05:30": [None], "07:10": ["07:30"]}) == [(30, 0)]
    assert process_batch([late, early], {}) == [(30, 0), (60, 1)]
    job.finish()
    assert b.rows_of(job.answers.read(), "age_seconds") == [(30,), (60,), (None,)]
    assert process_batch([], {"08:59:59": ["09:30"], "07:00:50": [None]}) == [
        (1, 1),
        (10, 0),
        (30, 0),
    ]
