"""Check that merging polls and calls minimises shuffles and that no task buffers its entire input."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from kerbside import Models
from kerbside.ingest.snapshots import open_history
from kerbside.models.tracking import BUSES_PER_POLL
from kerbside.operators.slices import SLICE_ROWS_SETTING
from kerbside.operators.tasks import TASK_ROWS_SETTING
from kerbside.plans.incremental import CallHistory
from kerbside.plans.queries import scorecard_refresh
from tests import building as b
from tests.comparing import assert_same_rows
from tests.plans import get_physical_plan, shuffles, writes
from tests.traces import CLEAN_INPUT_TABLES


@pytest.fixture(scope="module")
def plans(spark, tmp_path_factory):
    late_responses = [
        b.response(row, 9000)
        for row in b.make_poll_series("A", {"08:12": ["08:26", "08:36"]})
    ]
    with writes() as written:
        scorecard_refresh(
            spark,
            b.write_tables(
                tmp_path_factory.mktemp("town"),
                **CLEAN_INPUT_TABLES,
                landed_responses=late_responses,
            ),
        )
    return {
        "/".join(path.split("/")[-2:]): get_physical_plan(df)
        for path, df in written.items()
    }


def test_scorecard_does_not_join_sightings_to_calls(plans):
    plan_lines = plans["service_daily_scorecard/commit=1"].splitlines()
    assert not [line for line in plan_lines if "Join" in line and "bus_index" in line]


def test_merge_of_few_dates_writes_polls_without_shuffle(plans):
    assert "Exchange" not in plans["tracked_polls/commit=2"]
    assert "REBALANCE" not in plans["bus_calls/commit=2"]


def test_history_write_does_not_sort_payloads(spark, tmp_path):
    original_write = DataFrameWriter.parquet

    def write_then_interrupt(writer, path, *args, **options):
        original_write(writer, path, *args, **options)
        raise InterruptedError(path)

    with mock.patch.object(
        DataFrameWriter, "parquet", write_then_interrupt
    ), pytest.raises(InterruptedError):
        scorecard_refresh(spark, b.write_tables(tmp_path, **CLEAN_INPUT_TABLES))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "raw_arrivals/commit=1" in plan and "Sort" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_day_ends_are_computed_without_sorting_polls(plans):
    assert "Sort" not in plans["day_ends/commit=1"]


def test_call_aggregation_task_count_scales_with_polls(spark, tmp_path):
    polls = [
        b.make_poll(str(stop), "07:00", b.service("1", "07:05")) for stop in range(20)
    ]
    polls += b.make_poll_series(
        "hub", {f"07:{minute}": ["07:15", "07:40"] for minute in range(10, 30)}
    )
    session = b.make_session(
        spark, {TASK_ROWS_SETTING: BUSES_PER_POLL, SLICE_ROWS_SETTING: 6}
    )
    inputs = b.make_inputs(session, raw_arrivals=polls)
    history = CallHistory(session, str(tmp_path))
    with writes() as written:
        history.update(open_history(inputs, str(tmp_path)))
    (_, n_tasks), (hub_shuffle_keys, _) = shuffles(
        written[f"{tmp_path}/bus_calls/commit=1"]
    )
    assert n_tasks >= len(polls) and hub_shuffle_keys.endswith("bus_index")
    assert_same_rows(
        history.calls.read().drop("seen_date"), Models(inputs).fct_bus_calls
    )


def test_day_ends_keep_full_latest_poll_with_nulls_and_duplicates(spark, tmp_path):
    polls = b.make_poll_series(
        "A",
        {"07:50": ["07:52", "07:58"], "07:55": ["07:58"], "08:30": ["08:35"]},
        number=None,
    )
    polls.append(
        b.make_poll("B", "07:00", b.service("1", "07:05")) | {"polled_at": None}
    )
    inputs = b.make_inputs(spark, raw_arrivals=polls * 2)
    history = CallHistory(spark, str(tmp_path))
    history.update(open_history(inputs, str(tmp_path)))
    columns = "bus_stop_code", "polled_at", "session_no", "buses_gone", "next_polled_at"
    assert b.rows_of(history.day_ends.read(), *columns) == [
        ("A", b.at("07:55"), 1, 1, b.at("08:30")),
        ("A", b.at("08:30"), 2, 0, None),
        ("B", None, 1, 0, None),
    ]
    assert_same_rows(
        history.calls.read().drop("seen_date"), Models(inputs).fct_bus_calls
    )
