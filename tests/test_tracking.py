"""Tests for tracking buses across polls, using traces with hand-computed results."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kerbside import Models
from kerbside.functions.clock import MINUTE, is_weekday, service_period
from kerbside.models.tracking import ALIGNMENT_COLUMNS, POLL_COLUMNS
from kerbside.operators.slices import TimeSlices
from tests import building as b
from tests.comparing import assert_same_rows
from tests.traces import MORNING_QUEUES, make_irregular_polls

# Input polls and the expected (session_no, bus_index, n_sightings, outcome) of each call.
EDGE_CASES = {
    "a tie goes to the smaller shift": (
        {"09:00": ["09:10", "09:20"], "09:05": ["09:15"]},
        [(1, 1, 2, "unknown"), (1, 2, 1, "vanished")],
    ),
    "no jump is too far": (
        {"09:00": ["09:02"], "09:05": ["09:30"]},
        [(1, 1, 2, "unknown")],
    ),
    "a bus that blinks out keeps its call": (
        {
            "09:00": ["09:20", "09:30", "09:40"],
            "09:05": ["09:20", "09:30"],
            "09:10": ["09:20", "09:30", "09:40"],
        },
        [(1, 1, 3, "unknown"), (1, 2, 3, "unknown"), (1, 3, 2, "unknown")],
    ),
    "a poll that cannot be aligned still witnesses an arrival": (
        {"09:00": ["09:03"], "09:05": [None, "09:20"]},
        [(1, 1, 1, "arrived"), (2, 2, 1, "unknown")],
    ),
    "an empty poll witnesses nothing": (
        {"09:00": ["09:03"], "09:05": [None]},
        [(1, 1, 1, "unknown")],
    ),
    "due a minute after the next poll is an arrival": (
        {"09:00": ["09:06", "09:20"], "09:05": ["09:20"]},
        [(1, 1, 1, "arrived"), (1, 2, 2, "unknown")],
    ),
    "due any later is a ghost": (
        {"09:00": ["09:06:00.000001", "09:20"], "09:05": ["09:20"]},
        [(1, 1, 1, "vanished"), (1, 2, 2, "unknown")],
    ),
    "a microsecond over seven minutes breaks the session": (
        {"09:00": ["09:20"], "09:07:00.000001": ["09:20"]},
        [(1, 1, 1, "unknown"), (2, 1, 1, "unknown")],
    ),
}


@pytest.fixture(scope="module")
def morning(spark):
    network = b.route("7A", ["01005"]) + b.route("7A", ["01005"], direction=2)
    network += [
        b.make_service_record("7A", "08-12"),
        b.make_service_record("7A", "20", direction=2),
    ]
    return b.make_models(
        spark,
        raw_arrivals=b.make_poll_series("01005", MORNING_QUEUES),
        raw_reference=network,
    )


@pytest.fixture(scope="module")
def edge_calls(spark):
    polls = [
        row
        for name, (queues, _) in EDGE_CASES.items()
        for row in b.make_poll_series(name, queues)
    ]
    calls = b.make_models(spark, raw_arrivals=polls).fct_bus_calls
    return b.rows_of(
        calls, "bus_stop_code", "session_no", "bus_index", "n_sightings", "outcome"
    )


def test_aligns_consecutive_polls(morning):
    assert [
        row[3:] for row in b.rows_of(morning.tracked_polls, *ALIGNMENT_COLUMNS)
    ] == [
        (None, None, None, None, True, 1, 0),
        (540, 60, 840, 1, False, 1, 1),
        (40, 450, 900, 0, False, 1, 1),
        (612, 48, 60, 1, False, 1, 2),
        (0, 420, 840, 0, False, 1, 2),
        (0, 420, 840, 0, False, 1, 2),
        (1182, 762, 0, 2, False, 1, 4),
        (690, 0, None, 1, False, 1, 5),
        (60, 540, None, 0, True, 2, 0),
    ]


def test_aggregates_sightings_into_calls(morning):
    assert b.rows_of(
        morning.fct_bus_calls, "call_id", "n_sightings", "outcome", "arrived_at"
    ) == [
        ("01005|7A|1|1", 1, "arrived", b.at("07:33")),
        ("01005|7A|1|2", 3, "arrived", b.at("07:43")),
        ("01005|7A|1|3", 6, "arrived", b.at("07:58")),
        ("01005|7A|1|4", 5, "arrived", b.at("07:59:36")),
        ("01005|7A|1|5", 4, "vanished", None),
        ("01005|7A|1|6", 2, "unknown", None),
        ("01005|7A|1|7", 1, "unknown", None),
        ("01005|7A|2|1", 1, "unknown", None),
        ("01005|7A|2|2", 1, "unknown", None),
    ]


def test_prediction_error_is_null_for_last_sighting(morning):
    predictions = b.rows_of(
        morning.fct_predictions,
        "call_id",
        "polled_at",
        "is_ground_truth",
        "double(error_minutes)",
    )
    assert [error for *_, error in predictions if error is not None] == [
        2,
        1,
        2,
        1,
        1,
        0,
        0,
        1.6,
        0.6,
        0,
        0,
    ]
    assert [error for *_, is_last, error in predictions if is_last] == [None] * 9


def test_headways_use_timetable_of_lowest_direction(morning):
    actual = b.rows_of(
        morning.fct_headways,
        "arrived_at",
        "headway_minutes",
        "period",
        "scheduled_max_minutes",
    )
    assert [row[1:] for row in actual] == [
        (minutes, "AM peak", 12) for minutes in (10, 15, Decimal("1.6"))
    ]


def test_thresholds_are_configurable(morning):
    lenient_models = Models(
        morning.inputs, max_gap=timedelta(minutes=10), tolerance=timedelta(minutes=5)
    )
    assert set(b.rows_of(lenient_models.fct_bus_calls, "session_no", "outcome")) == {
        (1, "arrived"),
        (1, "unknown"),
    }


@pytest.mark.parametrize("name", EDGE_CASES)
def test_edge_case(edge_calls, name):
    assert [row[1:] for row in edge_calls if row[0] == name] == EDGE_CASES[name][1]


def test_period_bounds_and_local_weekdays(spark):
    periods = {
        "AM peak": ["06:30", "08:30"],
        "AM off-peak": ["08:31", "16:59"],
        "PM peak": ["17:00", "19:00"],
        "PM off-peak": ["06:29:59", "08:30:30", "16:59:00.000001", "19:00:01"],
    }
    expected = [
        (b.at(local_time), period, True)
        for period, times in periods.items()
        for local_time in times
    ]
    expected.append((b.at("00:30", day=2), "PM off-peak", False))
    polls_df = b.make_dataframe(
        spark,
        "raw_arrivals",
        [b.make_poll("A", polled_at) for polled_at, *_ in expected],
    )
    assert b.rows_of(
        polls_df.select(
            "polled_at", service_period("polled_at"), is_weekday("polled_at")
        )
    ) == sorted(expected)


@pytest.mark.parametrize("minutes", [1, 13, 240])
def test_time_slicing_preserves_results(spark, minutes):
    unsliced = b.make_models(spark, raw_arrivals=make_irregular_polls(minutes))
    sliced = Models(unsliced.inputs)
    sliced.slices = TimeSlices("bus_stop_code", keys_by_width={minutes * MINUTE: ["A"]})
    columns = list(dict.fromkeys(POLL_COLUMNS + ALIGNMENT_COLUMNS))
    assert_same_rows(
        sliced.tracked_polls.select(columns), unsliced.tracked_polls.select(columns)
    )
    assert_same_rows(sliced.fct_predictions, unsliced.fct_predictions)
    assert_same_rows(sliced.arrival_gaps, unsliced.arrival_gaps)


def test_every_observation_belongs_to_exactly_one_call(spark, tiny_data):
    models = Models.over(spark, tiny_data)
    observations = models.keep("int_bus_observations")
    calls = models.keep("fct_bus_calls")
    assert calls.agg(F.sum("n_sightings")).first()[0] == observations.count()
    assert (
        models.fct_predictions.filter("is_ground_truth").count()
        == calls.filter("call_id IS NOT NULL").count()
    )
