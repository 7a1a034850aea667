"""Tests for the warehouse build, incremental merges and daily pipeline, including recovery after interruption."""

from __future__ import annotations

from datetime import timedelta
from unittest import mock

import pytest

from kerbside import Inputs, Models
from kerbside.ingest import snapshots
from kerbside.models import resuming
from kerbside.plans import queries
from kerbside.plans.daily import DailyRefresh
from kerbside.plans.incremental import CallHistory, staged_table, update_staging
from kerbside.plans.warehouse import MODELS, Warehouse
from kerbside.reliability.queries import service_daily_scorecard
from tests import building as b
from tests.comparing import assert_matches_sql_definition, assert_same_rows
from tests.traces import CLEAN_INPUT_TABLES, MORNING_QUEUES, make_irregular_polls

# The first poll closes the gap between stop A's two sessions, and so renumbers the second.
LATE_POLLS = b.make_poll_series(
    "A", {"08:12": ["08:26", "08:36"]}
) + b.make_poll_series("N", {"07:00": ["07:02"]}, None)
INCREMENTAL_INPUTS = {
    "landed_responses": [b.response(row, delay=9000) for row in LATE_POLLS],
    "reference_pages": [
        b.page("BusServices", 0, [b.make_service_record("7A", "05-08")]),
        b.page("BusServices", 500, []),
    ],
}


def test_failed_check_skips_only_downstream_models(spark, tmp_path):
    clean_dir = b.write_tables(tmp_path / "clean", **CLEAN_INPUT_TABLES)
    output_dir = str(tmp_path / "warehouse")
    assert set(
        b.rows_of(queries.warehouse_gated_build(spark, clean_dir, output_dir), "status")
    ) == {("passed",)}
    new_session = spark.newSession()
    assert list(Warehouse(new_session, output_dir).attach()) == [
        model.name for model in MODELS
    ]
    for model in MODELS:
        assert_matches_sql_definition(
            new_session.table(model.name), model.name, clean_dir
        )

    dirty_tables = {
        "raw_arrivals": b.make_poll_series("A", MORNING_QUEUES),
        "raw_reference": [
            *CLEAN_INPUT_TABLES["raw_reference"],
            b.make_service_record("7A"),
        ],
    }
    dirty_dir = b.write_tables(tmp_path / "dirty", **CLEAN_INPUT_TABLES | dirty_tables)
    report = queries.warehouse_gated_build(spark, dirty_dir, output_dir)
    assert b.rows_of(report.filter("status <> 'passed'"), "status", "model") == [
        ("failed", "stg_bus_services"),
        ("skipped", "commute_legs"),
        ("skipped", "dim_routes"),
        ("skipped", "fct_headways"),
    ]
    published = Warehouse(new_session, output_dir).attach()
    assert_matches_sql_definition(published["fct_headways"], "fct_headways", clean_dir)
    assert_matches_sql_definition(
        published["fct_predictions"], "fct_predictions", dirty_dir
    )


def test_interrupted_build_by_date_resumes_to_same_result(spark, tmp_path):
    clean_dir = b.write_tables(tmp_path / "clean", **CLEAN_INPUT_TABLES)
    output_dir = str(tmp_path / "warehouse")
    with b.stopped_before("fct_bus_calls"):
        queries.warehouse_run(spark, clean_dir, output_dir, by_date=True)
    assert "fct_bus_calls" not in Warehouse(spark, output_dir).attach()

    assert_matches_sql_definition(
        queries.warehouse_run(spark, clean_dir, output_dir, by_date=True),
        "warehouse_run",
        clean_dir,
    )
    predictions = Warehouse(spark, output_dir).table("fct_predictions")
    assert predictions.last_commit().partitions == ["2026-10-07", "2026-10-08"]
    assert_matches_sql_definition(
        predictions.read().drop("utc_date"), "fct_predictions", clean_dir
    )


def test_staging_resumes_without_losing_or_duplicating_rows(spark, tmp_path):
    inputs = b.make_inputs(spark, **CLEAN_INPUT_TABLES, **INCREMENTAL_INPUTS)
    lake_dir = str(tmp_path)
    assert update_staging(
        snapshots.open_history(inputs, lake_dir), staged_table(spark, lake_dir)
    )
    raw = snapshots.ingest_snapshots(inputs, lake_dir)
    with b.stopped_before("staged_arrivals"):
        update_staging(raw, staged_table(spark, lake_dir))

    staged = staged_table(spark, lake_dir)
    assert update_staging(raw, staged)
    assert not update_staging(raw, staged)
    assert staged.read(after=1).count() == 3
    assert_same_rows(
        staged.read().drop("poll_date"), Models.over(spark, lake_dir).stg_arrivals
    )


@pytest.mark.parametrize(
    "stopped_at", ["bus_calls/commit=1", "bus_calls/commit=2", "tracked_polls/commit=2"]
)
def test_merged_calls_match_full_rebuild_after_interruption(
    spark, tmp_path, stopped_at
):
    inputs = b.make_inputs(spark, **CLEAN_INPUT_TABLES, **INCREMENTAL_INPUTS)
    lake_dir = str(tmp_path)

    def run_job():
        history = CallHistory(spark, lake_dir)
        history.update(snapshots.open_history(inputs, lake_dir))
        history.update(snapshots.ingest_snapshots(inputs, lake_dir))
        return history

    with b.stopped_before(stopped_at):
        run_job()
    history = run_job()
    assert_same_rows(
        history.calls.read().drop("seen_date"),
        Models.over(spark, lake_dir).fct_bus_calls,
    )
    assert b.rows_of(
        history.changes.read(),
        "bus_stop_code",
        "session_no",
        "bus_index",
        "change_type",
    ) == [
        ("A", 1, 6, "updated"),
        ("A", 1, 7, "updated"),
        ("A", 2, 1, "deleted"),
        ("A", 2, 2, "deleted"),
        ("N", 1, 1, "inserted"),
    ]


def test_multi_day_merges_of_late_and_new_polls_match_full_rebuild(spark, tmp_path):
    polls = make_irregular_polls(3)
    gap_start = b.at("07:58", day=1)
    gap_end = b.at("08:03", day=1)
    batches = [
        [row for n, row in enumerate(polls) if row["polled_at"] < gap_start and n % 40],
        [row for row in polls if row["polled_at"] >= gap_end],
        [row for row in polls if gap_start <= row["polled_at"] < gap_end],
        [],
        [
            row
            for n, row in enumerate(polls)
            if row["polled_at"] < gap_start and not n % 40
        ],
    ]
    # This bus is listed across midnight UTC, so its first observations are in the partition before its anchor's.
    midnight_polls = b.make_poll_series(
        "C",
        {
            b.at("07:50", day=1) + timedelta(minutes=5 * n): [b.at("08:30", day=1)]
            for n in range(5)
        },
    )
    batches[0] += midnight_polls[:4]
    batches[1] += midnight_polls[4:]

    raw = snapshots.raw_table(spark, str(tmp_path))
    history = CallHistory(spark, str(tmp_path))
    for batch in batches:
        raw.append(b.make_dataframe(spark, "raw_arrivals", batch))
        history.update(raw)
        assert_same_rows(
            history.calls.read().drop("seen_date"),
            Models.over(spark, str(tmp_path)).fct_bus_calls,
        )


def test_merge_resumes_tracking_from_last_poll_before_new_data(spark, tmp_path):
    inputs = b.make_inputs(spark, **CLEAN_INPUT_TABLES, **INCREMENTAL_INPUTS)
    lake_dir = str(tmp_path)
    history = CallHistory(spark, lake_dir)
    history.update(snapshots.open_history(inputs, lake_dir))
    with mock.patch.object(resuming, "track", wraps=resuming.track) as track_spy:
        history.update(snapshots.ingest_snapshots(inputs, lake_dir))
    expected = [
        ("A", b.at("08:07")),
        ("A", b.at("08:12")),
        ("A", b.at("08:17")),
        ("N", b.at("07:00")),
    ]
    assert (
        b.rows_of(track_spy.call_args.args[0], "bus_stop_code", "polled_at") == expected
    )


def test_daily_pipeline_resumes_at_unfinished_stage(spark, tmp_path):
    landing_dir = b.write_tables(
        tmp_path / "landing", **CLEAN_INPUT_TABLES, **INCREMENTAL_INPUTS
    )
    output_dir = str(tmp_path / "lake")
    with b.stopped_before("/models"):
        queries.scorecard_refresh(spark, landing_dir, output_dir)

    pipeline = DailyRefresh(Inputs(spark, landing_dir), output_dir)
    loaded_versions = (pipeline.raw.version(), pipeline.reference.version())
    assert pipeline.markers.names() == ["first_scorecard", "ingest", "network"]
    assert_matches_sql_definition(pipeline.run(), "scorecard_refresh", landing_dir)
    assert (pipeline.raw.version(), pipeline.reference.version()) == loaded_versions

    published_version = pipeline.scorecard.version()
    assert_matches_sql_definition(
        queries.scorecard_refresh(spark, landing_dir, output_dir),
        "scorecard_refresh",
        landing_dir,
    )
    assert pipeline.scorecard.version() == published_version


def test_later_batches_preserve_prediction_errors_and_correct_past_timetables(
    spark, tmp_path
):
    def make_morning_polls(day):
        return b.make_poll_series(
            "A",
            {
                b.at(poll_time, day): [eta and b.at(eta, day) for eta in etas]
                for poll_time, etas in MORNING_QUEUES.items()
            },
        )

    lake_dir = str(tmp_path / "lake")
    batches = [
        {
            "landed_responses": [b.response(row) for row in make_morning_polls(9)],
            "reference_pages": INCREMENTAL_INPUTS["reference_pages"],
        },
        {},
    ]
    for batch_id, batch in enumerate(batches):
        tables = (
            CLEAN_INPUT_TABLES
            | {
                "raw_arrivals": make_morning_polls(0)
                + make_morning_polls(6)
                + make_morning_polls(7)
                + make_morning_polls(8)
            }
            | batch
        )
        refreshed = queries.scorecard_refresh(
            spark, b.write_tables(tmp_path / str(batch_id), **tables), lake_dir
        )
        assert_same_rows(
            refreshed.drop("change_type"), service_daily_scorecard(spark, lake_dir)
        )
    assert (
        b.rows_of(refreshed, "n_scored", "n_over", "change_type")
        == [(11, 2, "same_counts")] * 5
    )
