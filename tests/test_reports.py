"""Tests of reports against hand-calculated results, covering ties, nulls and boundary conditions."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from kerbside.operators.salting import DEFAULT_SALT_ROWS, SALT_ROWS_SETTING
from kerbside.registry import get_all_queries
from tests import building as b
from tests.comparing import assert_matches_sql_definition
from tests.traces import MORNING_QUEUES, make_arrival_polls

QUERIES = get_all_queries()
LINES = [
    record
    for service_no in "123"
    for record in (
        *b.route(service_no, "AB"),
        b.make_service_record(service_no, "08-12"),
    )
]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, *columns, **tables):
        return b.rows_of(
            QUERIES[name](spark, b.write_tables(tmp_path, **tables)), *columns
        )

    return run_report


def test_eta_accuracy_excludes_final_observations_and_ghost_buses(report):
    # At B, 177 seconds round to three minutes, and the overdue observation at 09:04 falls in the first horizon bucket.
    delayed_etas = {
        "09:00": ["09:02:57", "09:30"],
        "09:04": ["09:03:27", "09:30"],
        "09:05": ["09:05:27", "09:30"],
        "09:06": ["09:30"],
    }
    assert report(
        "eta_accuracy",
        raw_arrivals=b.make_poll_series("A", MORNING_QUEUES)
        + b.make_poll_series("B", delayed_etas),
    ) == [
        ("0-3 min", 1, 2, 2, 2),
        ("10-15 min", 3, 0, 0, approx(1.6)),
        ("15+ min", 5, approx(0.76), 1, approx(1.84)),
        ("3-6 min", 1, 2.5, 2.5, 2.5),
        ("6-10 min", 3, 0, 0, approx(0.8)),
    ]


def test_outcome_shares_count_unknown_calls_and_null_services(report):
    polls = (
        b.make_poll_series("A", MORNING_QUEUES)
        + b.make_poll_series("B", {"09:00": ["09:05"]}, None)
        + b.make_poll_series("C", {"09:00": [None]})
    )
    assert report("outcome_shares", raw_arrivals=polls) == [
        ("A", 9, 4, 1, 4, 4 / 9, 1 / 9, 4 / 9),
        ("B", 1, 0, 0, 1, 0, 0, 1),
        (None, 10, 4, 1, 5, 0.4, 0.1, 0.5),
    ]


def test_bunching_requires_headway_within_two_minutes_then_one_above_schedule(report):
    # Headways in minutes: 2.0 then 12.1; 2.1 then 13; 0 then 13; 1 then exactly 12; 1 then no further arrival.
    arrival_times = [
        "09:05",
        "09:07:02",
        "09:19:05",
        "09:21:08",
        "09:34:08",
        "09:34:08",
        "09:47:08",
        "09:48:08",
        "10:00:08",
        "10:01:08",
    ]
    polls = make_arrival_polls("A", "1", arrival_times) + make_arrival_polls(
        "Z", "1", arrival_times
    )
    assert report("bunching_events", raw_arrivals=polls, raw_reference=LINES) == [
        ("A", "1", 1, b.at("09:07:02"), 2, Decimal("12.1"), 12),
        ("A", "1", 1, b.at("09:34:08"), 0, 13, 12),
    ]


def test_ghost_streak_reports_service_gap_only_between_two_arrivals(report):
    polls = make_arrival_polls(
        "A",
        "1",
        ["09:10", "09:20", "09:30", "09:40", "09:50", "10:00"],
        ghosts=[0, 2, 3, 5],
    )
    assert report("ghost_streaks", raw_arrivals=polls) == [
        ("A", "1", 1, 1, 1, 1, b.at("09:10"), None),
        ("A", "1", 1, 3, 4, 2, b.at("09:30"), 30),
        ("A", "1", 1, 6, 6, 1, b.at("10:00"), None),
    ]


def test_reliability_ranking_gives_equal_ratios_the_same_rank(report):
    arrivals_by_service = {
        "1": ["09:05", "09:06", "09:20"],
        "2": ["10:05", "10:20", "10:32", "10:45", "10:50"],
        "3": ["12:05", "12:17"],
    }
    polls = [
        row
        for service_no, times in arrivals_by_service.items()
        for row in make_arrival_polls("AB"[service_no == "2"], service_no, times)
    ]
    assert report("reliability_ranking", raw_arrivals=polls, raw_reference=LINES) == [
        ("AM off-peak", "1", 2, 1, 0.5, 1, 1),
        ("AM off-peak", "2", 4, 2, 0.5, 1, 0),
        ("AM off-peak", "3", 1, 0, 0, 2, 0),
    ]


def test_worst_hour_excludes_window_start_and_picks_earliest_on_tie(report):
    # Excess minutes: 8 at 09:25, 3 at 09:40 and 8 at 10:25, exactly an hour after the first.
    polls = make_arrival_polls(
        "A", "1", ["09:05", "09:25", "09:40", "09:50", "10:00", "10:05", "10:25"]
    )
    polls += make_arrival_polls("B", "1", ["09:05", "09:17"])
    assert report("worst_service_hour", raw_arrivals=polls, raw_reference=LINES) == [
        ("A", "1", b.at("09:40"), 11, 2)
    ]


def test_bus_after_midnight_belongs_to_previous_service_day(report):
    etas_by_poll = {
        "05:50": ["05:59", "06:00"],
        "22:50": ["23:00", b.at("03:59", 1)],
        b.at("04:00", 2): [b.at("04:10", 2)],
    }
    polls = b.make_poll_series("A", etas_by_poll, "1") + b.make_poll_series(
        "Z", {"12:00": ["12:05"]}, "1"
    )
    thursday = date(2026, 10, 8)
    assert report("first_last_bus", raw_arrivals=polls, raw_reference=LINES) == [
        (
            "A",
            "1",
            thursday,
            4,
            b.at("05:59"),
            b.at("03:59", 1),
            b.at("06:00"),
            b.at("23:00"),
            2,
        ),
        ("Z", "1", thursday, 1, b.at("12:05"), b.at("12:05"), None, None, 0),
    ]


def test_honest_frequencies_classifies_only_lines_with_enough_weekday_samples(report):
    infrequent_arrivals = [
        b.at("09:05") + timedelta(minutes=15 * n + n % 2) for n in range(21)
    ]
    polls = make_arrival_polls("A", "1", infrequent_arrivals) + make_arrival_polls(
        "B", "2", ["09:05", "09:14:30"]
    )
    polls += make_arrival_polls("B", "3", [b.at("09:05", 2), b.at("09:15", 2)])
    assert report("honest_frequencies", raw_arrivals=polls, raw_reference=LINES) == [
        ("1", 1, "AM off-peak", 20, 8, 12, 14, 16, 15, "less_frequent"),
        ("2", 1, "AM off-peak", 1, 8, 12, 9, 10, 9.5, "too_few"),
    ]


INTERSECTING_ROUTES = [
    *b.route("1", "ABCD"),
    *b.route("2", "BCE"),
    *b.route("3", "DXE"),
]


def test_best_transfer_has_fewest_stops_then_lowest_stop_code(report):
    requests = [
        b.make_request("09:00", *endpoints)
        for endpoints in ("AE", "AE", "AD", "EA", "AA", ("A", None))
    ]
    actual = report(
        "one_transfer_journeys",
        journey_requests=requests,
        raw_reference=INTERSECTING_ROUTES,
    )
    assert actual == [("A", "E", "B", "1", 1, "2", 1, 3, 3)]


def test_transfer_options_lie_strictly_inside_both_legs(report):
    legs = [b.leg(1, "1", "A", "C"), b.leg(2, "2", "C", "E"), b.leg(4, "3", "D", "E")]
    legs += [b.leg(1, "1", "B", "C", route="B"), b.leg(2, "2", "B", "C", route="B")]
    actual = report(
        "transfer_options",
        "route",
        "leg",
        "transfer_stop",
        "n_stops",
        "is_planned",
        itinerary_legs=legs,
        raw_reference=INTERSECTING_ROUTES,
    )
    assert actual == [("A", 1, "B", 3, False), ("A", 1, "C", 3, True)]


def test_next_bus_is_earliest_direct_bus_in_poll_at_most_seven_minutes_old(report):
    def make_services(first_service_etas):
        return (
            b.service("1", *first_service_etas),
            b.service("2", "09:08"),
            b.service("9", "09:02"),
        )

    polls = [
        b.make_poll("A", "09:00", *make_services(["09:08", "09:30"])),
        b.make_poll("A", "09:07", *make_services(["09:10", "09:30"])),
    ]
    polls += [b.make_poll("A", "09:12", *make_services(["09:30"]))]
    requests = [
        b.make_request(request_time, "A", destination)
        for request_time, destination in [
            ("09:01", "B"),
            ("09:19", "B"),
            ("09:19:01", "B"),
            ("09:01", "Z"),
        ]
    ]
    actual = report(
        "next_bus_for_requests",
        journey_requests=requests + requests[:1],
        raw_arrivals=polls,
        raw_reference=LINES,
    )
    assert [row[1:] for row in actual] == [
        (b.at("09:00"), "1", 7, 9),
        (b.at("09:12"), "1", 11, None),
        (None, None, None, None),
        (b.at("09:00"), None, None, None),
    ]


def test_leg_waits_combines_services_and_excludes_headways_over_an_hour(report):
    # Combined headways: 0, 10, 60 and 61 minutes.
    polls = make_arrival_polls("A", "1", ["09:05", "09:15"]) + make_arrival_polls(
        "A", "2", ["09:05", "10:15", "11:16"], second=31
    )
    legs = [
        b.leg(1, service_no, "A", "B") for service_no in ("1", "2", "2", "9", None)
    ] + [b.leg(2, "1", "B", "C")]
    actual = report(
        "leg_waits",
        "leg",
        "n_services",
        "n_gaps",
        "expected_wait_minutes",
        itinerary_legs=legs,
        raw_arrivals=polls,
    )
    assert actual == [(1, 3, 3, approx(3700 / 140)), (2, 1, 0, None)]


def test_connection_must_depart_two_to_sixty_minutes_after_arrival(report):
    polls = make_arrival_polls(
        "A", "1", ["09:05", "09:06", "10:05"]
    ) + make_arrival_polls("B", "2", ["09:07", "10:06", "11:06"])
    legs = [
        b.leg(*leg_args, commuter_id=n)
        for leg_args in [(1, "1", "Z", "A"), (2, "2", "B", "C"), (3, "3", "C", "D")]
        for n in (1, 2)
    ]
    assert report("transfer_waits", itinerary_legs=legs, raw_arrivals=polls) == [
        ("A", "1", "B", "2", 3, 2, 31, 60),
        ("C", "2", "C", "3", 0, 0, None, None),
    ]


def test_tracking_confidence_counts_ambiguous_and_poor_matches(report):
    polls = b.make_poll_series("A", MORNING_QUEUES) + b.make_poll_series(
        "B", {"09:00": ["09:02"], "09:05": ["09:30"]}
    )
    polls += b.make_poll_series("C", {"09:00": ["09:02"]})
    assert report("tracking_confidence", raw_arrivals=polls) == [
        ("A", "7A", 9, 2, approx(148 / 7), approx(1 / 7), 0),
        ("B", "7A", 2, 1, 1680, 0, 1),
        ("C", "7A", 1, 1, None, None, None),
    ]


@pytest.mark.parametrize(
    "wrong_queue",
    [["08:54", "09:04", "09:14"], ["09:14", "09:24", "09:34"]],
    ids=["stale", "ahead"],
)
def test_faulty_collector_ranks_worst_regardless_of_poll_order(report, wrong_queue):
    polls = [
        b.make_poll(
            stop,
            f"09:00:{20 * poll_index:02}",
            b.service("1", *queue),
            collector=10 * faulty_index + poll_index,
        )
        for faulty_index, stop in enumerate("ABC")
        for poll_index in range(3)
        for queue in [
            wrong_queue if poll_index == faulty_index else ["09:04", "09:14", "09:24"]
        ]
    ]
    actual = report(
        "collector_agreement",
        "collector_id",
        "n_peers",
        "disagreement_share",
        raw_arrivals=polls,
    )
    assert actual == [
        (10 * faulty_index + poll_index, 2, 1 if poll_index == faulty_index else 0.5)
        for faulty_index in range(3)
        for poll_index in range(3)
    ]


@pytest.mark.parametrize("salt_rows", [DEFAULT_SALT_ROWS, 4], ids=["plain", "salted"])
def test_collector_is_compared_with_all_peers_within_a_minute_at_hot_stop(
    spark, tmp_path, configure, salt_rows
):
    configure(SALT_ROWS_SETTING, salt_rows)
    # The first collector is stale. The last polls 61 seconds after it and exactly a minute after the second.
    poll_times = [
        "09:00:30",
        "09:00:31",
        "09:00:40",
        "09:00:50",
        "09:01:00",
        "09:01:10",
        "09:01:31",
    ]
    polls = [
        b.make_poll(
            "A",
            poll_time,
            b.service("1", "09:04" if n else "08:54", "09:14"),
            collector=n,
        )
        for n, poll_time in enumerate(poll_times)
    ]
    data_dir = b.write_tables(tmp_path, raw_arrivals=polls)
    actual = QUERIES["collector_agreement"](spark, data_dir)
    assert b.rows_of(
        actual, "collector_id", "n_compared", "n_peers", "disagreement_share"
    ) == [
        (0, 5, 5, 1),
        *[(n, 6, 6, approx(1 / 6)) for n in range(1, 6)],
        (6, 5, 5, 0),
    ]
    assert_matches_sql_definition(actual, "collector_agreement", data_dir)
