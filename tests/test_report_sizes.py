"""Tests that task counts downstream of tracking also scale with poll volume when a hub is sliced."""

from __future__ import annotations

from datetime import timedelta

import pytest

from kerbside.learning import clusters, disruptions
from kerbside.operators.slices import SLICE_ROWS_SETTING
from kerbside.operators.tasks import TASK_ROWS_SETTING
from kerbside.registry import get_all_queries
from tests import building as b
from tests import plans

N_TASKS = 12
SESSION_KEY_SQL = "bus_stop_code, service_no, session_no"


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    """Return a session with 30 rows per task and a data directory with a hub and enough calls for ``N_TASKS``."""
    services = [b.service(str(n), "07:10", "07:20", "07:30") for n in range(10)]
    polls = [b.make_poll(str(stop), "07:00", *services) for stop in range(N_TASKS)]
    polls += b.make_poll_series(
        "hub", {b.at("07:00") + timedelta(seconds=n): ["07:30"] for n in range(40)}
    )
    session = b.make_session(spark, {TASK_ROWS_SETTING: 30, SLICE_ROWS_SETTING: 10})
    return session, b.write_tables(tmp_path_factory.mktemp("town"), raw_arrivals=polls)


def test_service_error_counts_and_ranks_use_enough_tasks(town):
    n_tasks = dict(plans.shuffles(get_all_queries()["eta_accuracy_by_service"](*town)))
    assert n_tasks["service_no, is_monitored, horizon, error_minutes"] >= N_TASKS
    assert n_tasks["service_no, is_monitored, horizon"] >= N_TASKS


def test_disruption_signals_use_enough_tasks(town):
    with plans.writes() as written:
        plans.capture_step_input(
            disruptions,
            "find_incidents",
            lambda: get_all_queries()["disruption_detection"](*town),
        )
    (signals,) = [df for df in written.values() if "value" in df.columns]
    assert dict(plans.shuffles(signals))[f"{SESSION_KEY_SQL}, _part"] >= N_TASKS


def test_disruption_baseline_join_uses_enough_tasks(town):
    join_keys = ["bus_stop_code", "service_no", *disruptions.CONTEXT_COLUMNS]
    key_exprs = [f"string(id % {n + 2}) AS {key}" for n, key in enumerate(join_keys)]
    signals = (
        town[0]
        .range(30 * N_TASKS)
        .selectExpr(*key_exprs, "timestamp_seconds(id) AS at", "double(id) AS value")
    )
    baselines = (
        town[0].range(1).selectExpr(*key_exprs, "0D AS normal", "1D AS variance")
    )
    assert (
        dict(plans.shuffles(disruptions.score_windows(signals, baselines)))[
            ", ".join(join_keys)
        ]
        >= N_TASKS
    )


def test_service_clustering_headways_use_enough_tasks(town):
    features = plans.capture_step_input(
        clusters,
        "cluster_services",
        lambda: get_all_queries()["service_clusters"](*town),
    )
    assert dict(plans.shuffles(features))[f"{SESSION_KEY_SQL}, _part"] >= N_TASKS


def test_hub_eta_revisions_use_enough_tasks(town):
    assert (
        dict(plans.shuffles(get_all_queries()["eta_drift"](*town)))[
            f"{SESSION_KEY_SQL}, bus_index, _part"
        ]
        >= N_TASKS
    )
