"""Tests for CLI output and exit codes."""

from __future__ import annotations

from datetime import timedelta

import pytest

from kerbside import Table
from kerbside.cli import main
from kerbside.ingest.itineraries import COLUMNS
from kerbside.registry import get_all_queries
from kerbside.rules import TOLERANCE_SETTING
from tests import building as b
from tests.traces import CLEAN_INPUT_TABLES, MORNING_QUEUES

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def clean(tmp_path_factory):
    return b.write_tables(tmp_path_factory.mktemp("clean"), **CLEAN_INPUT_TABLES)


@pytest.fixture(scope="module")
def dirty(tmp_path_factory):
    polls = b.make_poll_series("A", {"07:00": [b.bus("07:05", Monitored="n/a")]})
    return b.write_tables(
        tmp_path_factory.mktemp("dirty"), **CLEAN_INPUT_TABLES | {"raw_arrivals": polls}
    )


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_all_queries())


@pytest.mark.parametrize(
    "job", ["quality_report", "freshness_and_volume", "warehouse_gated_build"]
)
def test_failed_check_writes_results_and_exits_nonzero(spark, dirty, tmp_path, job):
    assert main(["run", job, "--input", dirty, "--output", str(tmp_path)]) == 1
    assert Table(spark, tmp_path / "results" / job).read().count() > 0


def test_warnings_exit_zero(clean, capsys):
    assert main(["run", "quality_report", "--input", clean]) == 0
    assert capsys.readouterr().out.count("|warn") == 2


def test_follow_resumes_from_previous_run(spark, tmp_path):
    command = [
        "follow",
        "stream_bus_calls",
        "--inbox",
        str(tmp_path / "inbox"),
        "--output",
        str(tmp_path),
    ]
    for queues in (
        {"07:00": ["07:03", "07:20"]},
        {"07:05": ["07:20"], "07:11": ["07:20"]},
    ):
        polls_df = b.make_dataframe(
            spark, "raw_arrivals", b.make_poll_series("A", queues)
        )
        polls_df.write.parquet(str(tmp_path / "inbox" / "raw_arrivals"), mode="append")
        assert main(command) == 0
    assert b.rows_of(Table(spark, tmp_path / "closed_calls").read(), "arrived_at") == [
        (b.at("07:03"),)
    ]


def test_violating_rows_can_be_listed(dirty, capsys):
    assert (
        main(["violations", "stg_arrivals.not_null:is_monitored", "--input", dirty])
        == 0
    )
    assert "|7A" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        (["search", "ROA"], "|Stop"),
        (["route", "7a"], "|Stop (Road)"),
        (["between", "A", "Z"], "|7A"),
    ],
)
def test_lookup_commands_print_matches(clean, capsys, arguments, shown):
    assert main([*arguments, "--input", clean]) == 0
    assert shown in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [["search", ""], ["run", "poll_gaps", "--strict"], ["run", "no_such_job"]],
)
def test_rejects_invalid_arguments(clean, arguments):
    with pytest.raises(SystemExit):
        main([*arguments, "--input", clean])


def test_stopped_feed_is_stale_relative_to_as_of_time(spark, tmp_path):
    polls = [
        b.make_poll("A", b.at("07:00") + timedelta(minutes=5 * n)) for n in range(25)
    ]
    input_args = [
        "--input",
        b.write_tables(
            tmp_path, raw_arrivals=polls, watched_stops=b.make_watched_stops("A")
        ),
    ]
    assert main(["run", "freshness_and_volume", *input_args]) == 0
    assert (
        main(
            [
                "run",
                "freshness_and_volume",
                *input_args,
                "--as-of",
                b.at("10:00").isoformat(),
            ]
        )
        == 1
    )

    alerts_command = [
        "run",
        "feed_health_alerts",
        *input_args,
        "--output",
        str(tmp_path / "lake"),
        "--as-of",
    ]
    assert [
        main([*alerts_command, b.at(as_of).isoformat()]) for as_of in ("09:05", "10:00")
    ] == [0, 1]
    assert b.rows_of(
        Table(spark, tmp_path / "lake/feed_health_alerts").read(),
        "opened_at",
        "closed_at",
        "status",
    ) == [
        (b.at("07:00"), b.at("08:45"), "low_volume"),
        (b.at("09:15"), b.at("09:20"), "low_volume"),
        (b.at("09:20"), None, "stale"),
    ]


def test_load_ingests_only_new_files_on_rerun(spark, tmp_path):
    def write_file(name, text):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)

    def write_responses(polls):
        for row in polls:
            write_file(
                f"responses/1/{int(row['polled_at'].timestamp())}000000/007.json",
                row["payload"],
            )

    polls = b.make_poll_series("007", MORNING_QUEUES)
    lake_dir = str(tmp_path / "lake")
    write_responses(polls[:4])
    write_file("stops.csv", "collector_id,bus_stop_code,stop_type\n1,007,\n")
    write_file(
        "pages/1/BusRoutes/0.json",
        b.page("BusRoutes", 0, b.route("7A", ["007", "008"]))["body"],
    )
    write_file("pages/1/BusRoutes/500.json", '{"value": []}')
    write_file(
        "uploads/commuter_id=1/upload_id=1/uploaded_at=0/mine.csv",
        ",".join(COLUMNS) + "\r\nto_work,A,1,7A,1,007,008",
    )
    command = [
        "load",
        "--output",
        lake_dir,
        "--stops",
        f"{tmp_path}/stops.csv",
        "--responses",
        f"{tmp_path}/responses",
    ]
    assert main(command) == 0

    write_responses(polls[4:])
    assert (
        main(
            [
                *command,
                "--pages",
                f"{tmp_path}/pages",
                "--uploads",
                f"{tmp_path}/uploads",
                "--build",
            ]
        )
        == 0
    )
    counts = dict(
        b.rows_of(
            Table(spark, f"{lake_dir}/results/load").read(), "table_name", "n_rows"
        )
    )
    assert (len(counts), counts["raw_arrivals"], counts["fct_bus_calls"]) == (15, 9, 9)
    assert b.rows_of(
        Table(spark, f"{lake_dir}/commute_legs").read(), "board_stop", "n_stops"
    ) == [("007", 1)]


def test_backfill_resumes_and_preserves_other_partitions(spark, tmp_path):
    # Each day's first bus is due 30 seconds after the poll that omits it, so its outcome depends on the tolerance.
    etas_by_poll = {"09:00": ["09:05:30", "09:20"], "09:05": ["09:20"]}
    polls = [
        b.make_poll(
            "A",
            b.at(t, day),
            b.service("1", *[b.at(eta, day) for eta in etas_by_poll[t]]),
        )
        for day in range(3)
        for t in etas_by_poll
    ]
    io_args = [
        "--input",
        b.write_tables(tmp_path, raw_arrivals=polls),
        "--output",
        str(tmp_path / "lake"),
    ]
    try:
        assert (
            main(["run", "warehouse_run", *io_args, "--by-date", "--tolerance", "0"])
            == 0
        )
    finally:
        spark.conf.unset(TOLERANCE_SETTING)
    main(["run", "raw_archive", *io_args])
    calls = Table(spark, tmp_path / "lake/fct_bus_calls")
    original_files = calls.read(["2026-10-08"]).inputFiles()

    with b.stopped_before("fct_predictions"):
        main(["backfill", "2026-10-09", "2026-10-10", *io_args])
    version = calls.version()
    assert main(["backfill", "2026-10-09", "2026-10-10", *io_args]) == 0
    assert (calls.version(), calls.read(["2026-10-08"]).inputFiles()) == (
        version,
        original_files,
    )
    for table in (calls, Table(spark, tmp_path / "lake/fct_predictions")):
        known_outcomes = b.rows_of(
            table.read().filter("outcome <> 'unknown'"), "day(utc_date)", "outcome"
        )
        assert known_outcomes == [(8, "vanished"), (9, "arrived"), (10, "arrived")]
