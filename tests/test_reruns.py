"""Tests for rerunning jobs in the same output directory: after interruption, with more input or with different rules."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from unittest import mock

import pytest

from kerbside import Inputs, Models, Table
from kerbside.ingest import itineraries
from kerbside.plans.incremental import CallHistory
from kerbside.registry import get_all_queries, get_package_queries
from kerbside.rules import GAP_SETTING, TOLERANCE_SETTING, ZONE_SETTING
from kerbside.sources.storage import Folder
from kerbside.streaming.replay import BATCHES_SETTING
from tests import building as b
from tests import odd_town
from tests.comparing import (
    assert_matches_sql_definition,
    assert_same_rows,
    run_sql_definition,
)
from tests.traces import CLEAN_INPUT_TABLES, MORNING_QUEUES

QUERIES = get_all_queries()
INCREMENTAL_QUERIES = [
    *get_package_queries("streaming"),
    "incremental_staging",
    "scorecard_refresh",
    "network_history",
    "feed_health_alerts",
]
# Columns that depend on previous runs rather than on the input alone.
HISTORY_COLUMNS = ("is_new", "change_type")


@pytest.fixture(scope="module")
def regrown(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently, each on two thirds of the edge-case dataset and then on all of it."""
    tables = odd_town.tables()
    partial_tables = {
        name: [row for n, row in enumerate(tables[name]) if n % 3]
        for name in (
            "raw_arrivals",
            "raw_reference",
            "journey_requests",
            "reference_loads",
        )
    }
    partial_tables["landed_responses"] = sorted(
        tables["landed_responses"],
        key=lambda row: (row["landed_at"], row["response_id"]),
    )[:9]
    data_dirs = [
        b.write_tables(tmp_path_factory.mktemp("town"), **tables | overrides)
        for overrides in (partial_tables, {})
    ]

    def run_twice(name, output_dir):
        session = b.make_session(spark, {BATCHES_SETTING: 1})
        return [QUERIES[name](session, data_dir, output_dir) for data_dir in data_dirs][
            -1
        ]

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "regrown" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield data_dirs[-1], {
            name: pool.submit(run_twice, name, str(tmp_path_factory.mktemp(name)))
            for name in query_names
        }


@pytest.mark.parametrize("name", INCREMENTAL_QUERIES)
def test_rerun_with_additional_input_matches_single_full_run(regrown, name):
    data_dir, futures = regrown
    actual = futures[name].result().drop(*HISTORY_COLUMNS)
    assert_same_rows(actual, run_sql_definition(name, data_dir).select(actual.columns))


def test_resumed_merge_reports_same_changes_as_uninterrupted_merge(spark, tmp_path):
    late_responses = [
        b.response(row, 9000)
        for row in b.make_poll_series("A", {"08:12": ["08:26", "08:36"]})
    ]
    landing_dir = b.write_tables(
        tmp_path / "landing", **CLEAN_INPUT_TABLES, landed_responses=late_responses
    )
    lake_dir = str(tmp_path / "lake")
    with b.stopped_before("bus_calls/commit=2"):
        QUERIES["incremental_calls"](spark, landing_dir, lake_dir)
    resumed = QUERIES["incremental_calls"](spark, landing_dir, lake_dir)
    assert_matches_sql_definition(resumed, "incremental_calls", landing_dir)
    assert resumed.count() == 4


def test_older_upload_does_not_overwrite_newer_upload(spark, tmp_path):
    def load_uploads(*uploads):
        header = ",".join(itineraries.COLUMNS)
        rows = [
            {
                "upload_id": upload_id,
                "commuter_id": commuter_id,
                "uploaded_at": b.at(upload_time),
                "csv_text": header + csv_body,
            }
            for upload_id, commuter_id, upload_time, csv_body in uploads
        ]
        table = itineraries.load_itineraries(
            b.make_inputs(spark, itinerary_uploads=rows), str(tmp_path)
        )
        return b.rows_of(table.read(), "commuter_id", "upload_id")

    leg = "\nto_work,A,1,7,1,X,Y"
    assert load_uploads(
        (1, 1, "12:00", leg), (2, 2, "12:00", ""), (3, 3, "12:00", leg)
    ) == [(1, 1), (3, 3)]
    assert load_uploads(
        (4, 1, "08:00", leg), (5, 2, "08:00", leg), (6, 3, "12:00", leg)
    ) == [(1, 1), (3, 6)]


def test_on_time_poll_does_not_read_old_date_partitions(spark, tmp_path):
    def make_morning_polls(stop, day):
        return b.make_poll_series(
            stop,
            {
                b.at(poll_time, day): [eta and b.at(eta, day) for eta in etas]
                for poll_time, etas in MORNING_QUEUES.items()
            },
        )

    history = make_morning_polls("B", 0) + [
        row for day in range(30) for row in make_morning_polls("A", day)
    ]
    new_polls = [
        b.make_poll(stop, b.at("08:22", 29), b.service("7A", b.at("08:36", 29)))
        for stop in "AB"
    ]
    tables = CLEAN_INPUT_TABLES | {"raw_arrivals": history}
    lake_dir = tmp_path / "lake"
    QUERIES["scorecard_refresh"](
        spark, b.write_tables(tmp_path / "first", **tables), str(lake_dir)
    )

    # Corrupt the files in old date partitions so that any attempt to read them fails.
    old_files = [
        path
        for table in ("raw_arrivals", "tracked_polls", "bus_calls")
        for path in lake_dir.glob(f"{table}/*/*=2026-10-*/*.parquet")
    ]
    assert len(old_files) > 3 * 24
    for path in old_files:
        path.write_bytes(b"spoiled")
    landing_dir = b.write_tables(
        tmp_path / "second", **tables, landed_responses=[*map(b.response, new_polls)]
    )
    assert_matches_sql_definition(
        QUERIES["scorecard_refresh"](spark, landing_dir, str(lake_dir)),
        "scorecard_refresh",
        landing_dir,
    )


def test_opening_a_table_reads_one_marker(spark, tmp_path):
    for n in range(4):
        Table(spark, tmp_path).append(spark.range(n, n + 1))
    with mock.patch.object(
        Folder, "read_marker", autospec=True, side_effect=Folder.read_marker
    ) as read_marker_spy:
        assert Table(spark, tmp_path).read().count() == 4
    assert read_marker_spy.call_count == 1


def test_configured_rules_apply_to_batch_incremental_and_streaming_jobs(
    spark, tmp_path
):
    tables = CLEAN_INPUT_TABLES | {
        "raw_reference": [
            *b.route("7A", "AB"),
            b.make_service_record("7A", "30", PM_Offpeak_Freq="5"),
        ],
        "landed_responses": [
            b.response(row) for row in b.make_poll_series("A", {"08:27": ["08:36"]})
        ],
    }
    landing_dir = b.write_tables(tmp_path / "landing", **tables)
    lake_dir = str(tmp_path / "lake")
    session = b.make_session(
        spark,
        {
            GAP_SETTING: 10,
            TOLERANCE_SETTING: 5,
            ZONE_SETTING: "UTC",
            BATCHES_SETTING: 2,
        },
    )
    rules = {
        "max_gap": timedelta(minutes=10),
        "tolerance": timedelta(minutes=5),
        "zone": "UTC",
    }

    QUERIES["incremental_calls"](session, landing_dir, lake_dir)
    merged = CallHistory(session, lake_dir).calls.read().drop("seen_date")
    assert_same_rows(merged, Models(Inputs(spark, lake_dir), **rules).fct_bus_calls)
    assert set(b.rows_of(merged, "session_no", "outcome")) == {
        (1, "arrived"),
        (1, "unknown"),
    }

    alerts = QUERIES["stream_gap_alerts"](session, landing_dir, lake_dir).filter(
        "bus_stop_code = 'A'"
    )
    assert b.rows_of(alerts, "arrived_at", "period") == [
        (b.at(t), "PM off-peak") for t in ("07:43", "07:58", "08:12")
    ]
    with pytest.raises(ValueError, match="other rules need a new folder"):
        QUERIES["stream_gap_alerts"](spark, landing_dir, lake_dir)
