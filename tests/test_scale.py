"""Tests for physical plan properties that determine whether jobs scale to large datasets."""

from __future__ import annotations

import re
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from kerbside import Models
from kerbside.models import tracking
from kerbside.operators.slices import SLICE_ROWS_SETTING
from kerbside.quality.checks import TRACKED_MODELS, find_check
from kerbside.registry import get_all_queries
from tests import building as b
from tests.traces import MORNING_QUEUES

QUERIES = get_all_queries()


@pytest.fixture(scope="module")
def plan_of(spark, tiny_data):
    session = b.make_session(spark, {"spark.sql.maxMetadataStringLength": 1000})
    return (
        lambda name: QUERIES[name](session, tiny_data)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("stg_arrivals", 0),
        ("int_bus_polls", 1),
        ("int_bus_observations", 1),
        ("fct_bus_calls", 1),
        ("fct_predictions", 1),
        ("eta_drift", 1),
        ("ghost_streaks", 1),
    ],
)
def test_fact_pipeline_scans_feed_once_and_shuffles_at_most_once(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert len([node for node in plan.splitlines() if "from_json" in node]) == 1


@pytest.mark.parametrize(
    "name",
    ["int_bus_observations", "fct_bus_calls", "fct_predictions", "ghost_streaks"],
)
def test_non_hub_stops_shuffle_once_without_checkpoint_when_hub_is_sliced(
    spark, tmp_path, name
):
    session = b.make_session(
        spark, {SLICE_ROWS_SETTING: 20, "spark.sql.maxMetadataStringLength": 1000}
    )
    hub_polls = b.make_poll_series(
        "hub", {b.at("07:00") + timedelta(seconds=n): ["07:30"] for n in range(200)}
    )
    data_dir = b.write_tables(
        tmp_path, raw_arrivals=hub_polls + b.make_poll_series("A", MORNING_QUEUES)
    )
    with mock.patch.object(
        tracking, "checkpoint", wraps=tracking.checkpoint
    ) as checkpoint_spy:
        union_node = (
            QUERIES[name](session, data_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .initialPlan()
        )
    non_hub_plan = union_node.children().head().toString()
    assert (
        union_node.nodeName(),
        non_hub_plan.count("FileScan"),
        non_hub_plan.count("Exchange"),
    ) == ("Union", 1, 1)
    assert re.search(r"PushedFilters: .*Not\(EqualTo\(bus_stop_code,hub", non_hub_plan)
    assert [
        set(b.rows_of(call.args[0], "bus_stop_code"))
        for call in checkpoint_spy.call_args_list
    ] == [{("hub",)}]


@pytest.mark.parametrize("model", TRACKED_MODELS)
def test_tracked_model_uniqueness_check_avoids_shuffling_rows_by_full_key(
    spark, tiny_data, model
):
    violations = find_check(model, "unique").violations(Models.over(spark, tiny_data))
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)",
        violations._jdf.queryExecution().executedPlan().toString(),
    )
    assert [re.sub(r"#\d+", "", key) for key in shuffle_keys] == [
        "key_text",
        "bus_stop_code, service_no",
    ]


def test_keys_that_collide_when_concatenated_count_as_duplicates(spark):
    polls = b.make_poll_series("A|B", {"07:00": ["07:05"]}, "1") + b.make_poll_series(
        "A", {"07:00": ["07:05"]}, "B|1"
    )
    for model in ("stg_arrivals", *TRACKED_MODELS):
        assert b.rows_of(
            find_check(model, "unique").violations(
                b.make_models(spark, raw_arrivals=polls)
            ),
            "n_rows",
        ) == [(2,)]


def test_payloads_of_unselected_stops_are_not_parsed(spark, tmp_path):
    data_dir = b.write_tables(
        tmp_path,
        raw_arrivals=[
            *b.make_poll_series("A", MORNING_QUEUES),
            b.make_poll("B", "07:00", text="made-up junk"),
        ],
    )
    models = Models.over(spark, data_dir, strict=True).at_stops(spark.sql("SELECT 'A'"))
    assert models.fct_bus_calls.count() == 9


def test_join_filters_do_not_reparse_records(plan_of):
    assert plan_of("dim_routes").count("from_json") == 3


@pytest.mark.parametrize(
    "name",
    ["poll_gaps", "outage_windows", "snapshot_completeness", "freshness_and_volume"],
)
def test_collector_monitoring_prunes_payload_column(plan_of, name):
    assert "payload" not in plan_of(name)


def test_tracked_stops_push_down_last_day_filter(plan_of):
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThan\(polled_at", plan_of("dim_stops")
    )


def test_single_service_hub_is_distributed_across_partitions(spark):
    session = b.make_session(
        spark,
        {
            SLICE_ROWS_SETTING: 50,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    )
    polls = b.make_poll_series(
        "hub",
        {b.at("07:00") + timedelta(milliseconds=n): ["07:30"] for n in range(3000)},
    )
    tracked = Models(b.make_inputs(session, raw_arrivals=polls)).tracked_polls
    assert (
        max(
            n
            for (n,) in b.rows_of(
                tracked.groupBy(spark_partition_id()).count(), "count"
            )
        )
        < len(polls) / 3
    )
    assert set(b.rows_of(tracked, "session_no", "buses_gone")) == {(1, 0)}
