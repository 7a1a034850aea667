"""Tests for validating raw rows and building models from the valid ones without redundant computation."""

from __future__ import annotations

from unittest import mock

import pytest

from kerbside.plans.queries import raw_quarantine
from kerbside.plans.warehouse import MODELS, Warehouse
from kerbside.quality.quarantine import screen_arrivals, screen_reference
from tests import building as b
from tests.plans import get_physical_plan, writes
from tests.traces import CLEAN_INPUT_TABLES


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Run the job and return its output directory, physical plans by write path and number of ``count()`` calls."""
    data_dir = b.write_tables(tmp_path_factory.mktemp("town"), **CLEAN_INPUT_TABLES)
    output_dir = str(tmp_path_factory.mktemp("lake"))
    dataframe_cls = type(spark.range(0))
    with writes() as written, mock.patch.object(
        dataframe_cls, "count", autospec=True, side_effect=dataframe_cls.count
    ) as count_spy:
        raw_quarantine(spark, data_dir, output_dir)
    plans = {
        path.removeprefix(f"{output_dir}/"): get_physical_plan(df)
        for path, df in written.items()
    }
    return output_dir, plans, count_spy.call_count


def test_timestamps_are_parsed_once_and_only_malformed_ones_quarantine_a_poll(
    spark, tmp_path
):
    buses = {
        "A": "07:15",
        "B": None,
        "C": {"Monitored": 1},
        "D": {"EstimatedArrival": "n/a", "Monitored": 1},
    }
    polls = [
        b.make_poll(stop, "07:00", b.service("1", "07:05", bus))
        for stop, bus in buses.items()
    ]
    raw = spark.read.parquet(
        f"{b.write_tables(tmp_path, raw_arrivals=polls)}/raw_arrivals.parquet"
    )
    with writes() as written:
        screened = screen_arrivals(raw)
    assert dict(b.rows_of(screened, "bus_stop_code", "reason")) == {
        "A": None,
        "B": None,
        "C": None,
        "D": "unreadable",
    }
    assert (
        sum(get_physical_plan(df).count(" as timestamp)") for df in written.values())
        == 1
    )


def test_all_models_are_published_without_count_actions(spark, built):
    output_dir, _, n_count_calls = built
    assert list(Warehouse(spark.newSession(), f"{output_dir}/warehouse").attach()) == [
        model.name for model in MODELS
    ]
    assert n_count_calls == 0


def test_deduplication_runs_once_for_clean_and_quarantine_outputs(built):
    _, plans, _ = built
    assert sum("partial_min(struct(" in plan for plan in plans.values()) == 1
    assert not [
        plan for plan in plans.values() if "partial_min(id)" in plan and "stem" in plan
    ]


def test_published_models_do_not_reparse_reference_data(built):
    _, plans, _ = built
    for name in ("dim_stops", "dim_routes", "fct_headways"):
        assert "from_json" not in plans[f"warehouse/{name}/commit=1"]


def test_quarantine_reasons_for_polls_with_nulls_and_duplicate_ids(spark):
    valid_poll = b.make_poll("A", "07:00", b.service("1", "07:05"))
    # The malformed payloads are synthetic.
    overrides_by_id = {
        2: {},
        3: {"bus_stop_code": None},
        4: {"polled_at": None},
        5: {"payload": None},
        6: {"payload": ""},
    }
    polls = [valid_poll | {"id": 1}] + [
        valid_poll | {"id": poll_id} | overrides
        for poll_id, overrides in overrides_by_id.items()
    ]
    expected = [
        (1, None),
        (2, "duplicate"),
        (3, None),
        (4, None),
        (5, "unreadable"),
        (6, "unreadable"),
    ]
    screened = screen_arrivals(b.make_dataframe(spark, "raw_arrivals", polls * 2))
    assert b.rows_of(screened, "id", "reason") == [
        row for row in expected for _ in range(2)
    ]


def test_keeps_one_reference_record_per_key_with_duplicates_and_nulls(spark):
    records = [
        b.make_stop_record("A", "alone"),
        *[b.make_stop_record("B", "copy")] * 2,
        b.make_stop_record("C", "earlier"),
        b.make_stop_record("C", "later") | {"loaded_at": b.at("01:00")},
        *[b.make_stop_record(None, "no key")] * 2,
        *[b.record("Taxis", Description="other")] * 2,
        b.make_stop_record("D") | {"payload": None},
    ]
    screened = screen_reference(b.make_dataframe(spark, "raw_reference", records))
    assert b.rows_of(
        screened, "get_json_object(payload, '$.Description')", "reason"
    ) == [
        ("alone", None),
        ("copy", "duplicate"),
        ("copy", None),
        ("earlier", "duplicate"),
        ("later", None),
        *[("no key", "missing_value")] * 2,
        *[("other", None)] * 2,
        (None, "unreadable"),
    ]
