"""Tests that task count, not task size, grows with poll volume, even with few shuffle partitions configured."""

from __future__ import annotations

from datetime import timedelta

import pytest

from kerbside import Models
from kerbside.models import tracking
from kerbside.operators.tasks import TASK_ROWS_SETTING
from kerbside.registry import get_all_queries
from kerbside.reliability import runs
from tests import building as b
from tests.plans import capture_step_input, shuffles

N_TASKS = 200
TRACKING_QUERIES = [
    "stretch_ride_times",
    "vehicle_runs",
    "eta_correction",
    "eta_interval",
    "ghost_risk",
    "fct_predictions",
    "eta_accuracy_by_service",
    "disruption_detection",
    "service_clusters",
    "eta_drift",
    "polling_rate_tradeoff",
    "duplicate_keys",
    "quality_report",
]


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Return a session configured for two polls per task and a data directory that needs ``N_TASKS`` tasks."""
    queues = {b.at("07:00") + timedelta(minutes=5 * i): ["07:30"] for i in range(2)}
    polls = [
        row for stop in range(N_TASKS) for row in b.make_poll_series(str(stop), queues)
    ]
    session = b.make_session(spark, {TASK_ROWS_SETTING: 2 * tracking.BUSES_PER_POLL})
    return session, b.write_tables(tmp_path_factory.mktemp("town"), raw_arrivals=polls)


@pytest.mark.parametrize("name", TRACKING_QUERIES)
def test_tracking_partition_count_scales_with_poll_volume(crowded, name):
    keys, n_partitions = shuffles(
        capture_step_input(
            tracking, "merge_queues", lambda: get_all_queries()[name](*crowded)
        )
    )[0]
    assert keys == "bus_stop_code, service_no" and n_partitions >= N_TASKS


def test_gps_fixes_are_shuffled_once_into_enough_partitions(crowded):
    models = Models.over(*crowded).with_positions()
    _, (keys, n_partitions), _ = shuffles(
        runs.match_calls_by_gps(models.sightings, models.slices)
    )
    assert keys == "service_no, hour" and n_partitions >= N_TASKS
