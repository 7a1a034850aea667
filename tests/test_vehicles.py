"""Tests for vehicle runs, door-to-door times and incidents on a simulated line with known ground truth."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest

from kerbside import Models
from kerbside.commutes.queries import commute_door_to_door
from kerbside.learning.queries import disruption_detection
from kerbside.reliability import queries, runs
from tests import building as b
from tests import known_buses as known


def town(data_dir, polls, **tables):
    return b.write_tables(
        data_dir, **{"raw_arrivals": polls, "raw_reference": known.network()} | tables
    )


@pytest.mark.parametrize("linked_by", ["gps", "time"])
def test_runs_match_ground_truth_and_locate_delay(spark, tmp_path, linked_by):
    fleet = known.make_fleet()
    delay = {"gps": 7, "time": 2}[linked_by]
    for stop in "CD":
        fleet[10].arrivals[stop] += timedelta(minutes=delay)
    result = queries.vehicle_runs(
        spark, town(tmp_path, known.simulate_polls(fleet, gps=linked_by == "gps"))
    )

    arrivals_by_run = defaultdict(dict)
    delays = []
    link_methods = set()
    for run_id, stop, arrived_at, method, lost_minutes in b.rows_of(
        result, "run_id", "bus_stop_code", "arrived_at", "linked_by", "lost_minutes"
    ):
        arrivals_by_run[run_id][stop] = arrived_at
        delays.append((lost_minutes or 0, arrived_at))
        link_methods.add(method)
    # No bus follows the last one, so its arrival is never observed.
    assert sorted(arrivals_by_run.values(), key=lambda run: min(run.values())) == [
        bus.arrivals for bus in fleet[:-1]
    ]
    assert link_methods == {None, linked_by}
    assert max(delays) == (pytest.approx(delay, abs=1), fleet[10].arrivals["C"])


def test_run_continues_past_stop_with_polling_gap(spark, tmp_path):
    fleet = known.make_fleet()
    polls = [
        row
        for row in known.simulate_polls(fleet)
        if row["bus_stop_code"] != "B" or row["polled_at"].hour != 12
    ]
    result = queries.vehicle_runs(spark, town(tmp_path, polls))
    assert len(set(b.rows_of(result, "run_id"))) == len(fleet) - 1
    assert ("A", "C") in b.rows_of(result, "previous_stop", "bus_stop_code")


def collect_vehicle_runs(runs_df) -> list[list]:
    arrivals_by_run = defaultdict(list)
    for run_id, arrived_at in b.rows_of(runs_df, "run_id", "arrived_at"):
        arrivals_by_run[run_id].append(arrived_at)
    return sorted(arrivals_by_run.values())


@pytest.mark.parametrize("gps", [True, False])
def test_stops_polled_for_only_one_hour_do_not_split_runs(spark, tmp_path, gps):
    fleet = known.make_fleet()
    polls = [
        row
        for row in known.simulate_polls(fleet, gps=gps)
        if row["bus_stop_code"] in "AD" or row["polled_at"].hour == 9
    ]
    actual_runs = collect_vehicle_runs(
        queries.vehicle_runs(spark, town(tmp_path, polls))
    )
    assert [(run[0], run[-1]) for run in actual_runs] == [
        (bus.arrivals["A"], bus.arrivals["D"]) for bus in fleet[:-1]
    ]


def test_links_return_trips_and_loops_with_per_stretch_method(spark, tmp_path):
    def make_fleet(visits, start, spacing_minutes=4):
        start_times = [
            b.at(start) + timedelta(minutes=40 * i, seconds=1) for i in range(8)
        ]
        return [
            known.Bus(
                ts.hour * 60 + ts.minute,
                {
                    visit: ts + timedelta(minutes=spacing_minutes * i)
                    for i, visit in enumerate(visits)
                },
            )
            for ts in start_times
        ]

    outbound = make_fleet("ABC", "09:20")
    inbound = make_fleet("CBA", "09:40")
    loop = make_fleet([*"EFG", "E2"], "09:20", 6)
    slow = make_fleet("XY", "09:20", 8)
    polls = (
        known.simulate_polls(outbound + inbound)
        + known.simulate_polls(loop, service="2")
        + known.simulate_polls(slow, gps=False, service="3")
    )
    network = [
        *b.route("1", "ABC"),
        *b.route("1", "CBA", 2),
        *b.route("2", "EFGE", km=2),
        *b.route("3", "XY", km=2),
    ]
    result = queries.vehicle_runs(
        spark, town(tmp_path, polls, raw_reference=network)
    ).cache()
    actual_runs = collect_vehicle_runs(result)
    assert all(
        list(bus.arrivals.values()) in actual_runs
        for bus in outbound + inbound[:-1] + loop[:-1] + slow[:-1]
    )
    assert set(
        b.rows_of(result.filter("bus_stop_code = 'Y'"), "linked_by", "usual_minutes")
    ) == {("time", 8)}


def test_time_based_linking_recovers_most_gps_links(spark, small_data):
    models = Models.over(spark, small_data).with_positions()
    sightings = runs.store_sightings(models.sightings)
    arrivals = runs.extract_arrivals(sightings)
    links_with_gps, links_without_gps = (
        runs.build_vehicle_links(df, arrivals, models.stg_bus_routes, models.slices)
        for df in (sightings, sightings.limit(0))
    )
    ground_truth = set(
        b.rows_of(links_with_gps.filter("shared_fixes > 0"), "from_call", "to_call")
    )
    assert (
        len(ground_truth & set(b.rows_of(links_without_gps, "from_call", "to_call")))
        > 0.8 * len(ground_truth)
        > 1000
    )


def test_ride_times_between_adjacent_stops(spark, tmp_path):
    result = queries.stretch_ride_times(
        spark, town(tmp_path, known.simulate_polls(known.make_fleet(jitter=0)))
    )
    actual = b.rows_of(
        result, "from_stop", "to_stop", "n_rides", "median_minutes", "buffer_minutes"
    )
    assert actual == [
        (*stops, 39, known.STOP_SPACING_MINUTES, 0) for stops in ("AB", "BC", "CD")
    ]


def test_door_to_door_sums_wait_ride_and_transfer_times(spark, tmp_path):
    legs = [b.leg(1, "1", "A", "D")] * 2 + [
        b.leg(1, "1", "A", "B", route="B"),
        b.leg(2, "2", "B", "Z", route="B"),
    ]
    legs += [
        b.leg(1, "1", "A", "B", route="broken"),
        b.leg(2, "1", "D", "B", route="broken"),
        b.leg(1, "1", "A", "B", trip=None),
        b.leg(1, "3", "X", "Y", route="idle"),
    ]
    network = [
        *known.network(),
        *b.route("2", "BZ", km=4),
        b.make_service_record("2", "16"),
        *b.route("3", "XY"),
    ]
    data_dir = town(
        tmp_path,
        known.simulate_polls(known.make_fleet(jitter=0)),
        itinerary_legs=legs,
        raw_reference=network,
    )
    rows = commute_door_to_door(spark, data_dir).collect()
    assert {(row.trip, row.route) for row in rows} == {
        *(("to_work", name) for name in ("A", "B", "idle")),
        (None, "A"),
    }
    assert [(row.basis, row.mean_minutes) for row in rows if row.route == "idle"] == [
        ("no_buses", None)
    ]
    by_route_hour = {
        (row.route, row.departure_hour): row
        for row in rows
        if row.is_weekday and row.trip
    }
    assert set(by_route_hour) == {
        (route, hour) for route in "AB" for hour in range(6, 23)
    }

    direct = by_route_hour["A", 12]
    with_transfer = by_route_hour["B", 12]
    # The headway is exactly ten minutes, so the wait is uniformly distributed between zero and ten minutes.
    assert (direct.wait_minutes, direct.ride_minutes, direct.mean_minutes) == (
        5,
        18,
        23,
    )
    assert (direct.p10_minutes, direct.p90_minutes) == pytest.approx((19, 27), abs=0.6)
    assert (direct.missed_connection_share, direct.observed_share) == (0, 1)
    assert (
        with_transfer.wait_minutes,
        with_transfer.ride_minutes,
        with_transfer.change_minutes,
    ) == (15, 18, 2)
    assert (with_transfer.missed_connection_share, with_transfer.observed_share) == (
        0.125,
        0.5,
    )
    assert by_route_hour["A", 20].observed_share == 0


def test_missed_connection_increases_p90_for_its_departure_hour(spark, tmp_path):
    first_fleet = known.make_fleet(jitter=0)
    connecting_fleet = [
        known.Bus(
            500 + i,
            {
                "B": bus.arrivals["B"] + timedelta(minutes=3),
                "Z": bus.arrivals["B"] + timedelta(minutes=9),
            },
        )
        for i, bus in enumerate(first_fleet)
    ]
    assert first_fleet[19].arrivals["A"].hour == 12
    for stop in "BCD":
        first_fleet[19].arrivals[stop] += timedelta(minutes=2)
    data_dir = town(
        tmp_path,
        known.simulate_polls(first_fleet)
        + known.simulate_polls(connecting_fleet, service="2"),
        itinerary_legs=[b.leg(1, "1", "A", "B"), b.leg(2, "2", "B", "Z")],
        raw_reference=[
            *known.network(),
            *b.route("2", "BZ", km=2),
            b.make_service_record("2", "10"),
        ],
    )
    by_hour = {
        row.departure_hour: row
        for row in commute_door_to_door(spark, data_dir).filter("is_weekday").collect()
    }
    assert (
        by_hour[11].mean_minutes,
        by_hour[11].missed_connection_share,
        by_hour[11].observed_share,
    ) == (20, 0, 1)
    assert by_hour[12].missed_connection_share == pytest.approx(1 / 6, abs=1e-6)
    assert (
        by_hour[12].p90_minutes > by_hour[11].p90_minutes + 4
        and by_hour[13].p90_minutes == by_hour[11].p90_minutes
    )


# With four minutes' notice, poll timing makes a cancellation look like an arrival at A and B.
@pytest.mark.parametrize(("notice", "stops_with_ghosts"), [(8, "ABCD"), (4, "CD")])
def test_detects_only_injected_incident(spark, tmp_path, notice, stops_with_ghosts):
    fleets = {day: known.make_fleet(day) for day in (0, 1, 4)}
    fleets[0][8].optimism = 0.15
    for bus in fleets[1][20:27]:
        bus.optimism = 0.2
    for bus in fleets[1][20:27:2]:
        bus.notice = notice
    polls = [
        row for day, fleet in fleets.items() for row in known.simulate_polls(fleet, day)
    ]
    result = disruption_detection(spark, town(tmp_path, polls))

    [(started_at, ended_at, n_stops)] = set(
        b.rows_of(result, "started_at", "ended_at", "n_stops")
    )
    assert (
        b.at("12:00", 1)
        <= started_at
        <= b.at("13:00", 1)
        < ended_at
        <= b.at("14:30", 1)
    )
    assert (
        n_stops == result.filter("extra_delay_minutes > 0").count() == len(known.STOPS)
    )
    with_ghosts = result.filter("extra_gap_share > 0 AND extra_ghosts > 0")
    assert b.rows_of(with_ghosts, "bus_stop_code") == [
        (stop,) for stop in stops_with_ghosts
    ]
