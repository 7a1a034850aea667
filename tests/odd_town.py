"""A small synthetic bus network covering data quality edge cases. Malformed payloads are intentional."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests import building as b

HUB = "H"
LINES = {
    "1": "AHBC",
    "2": "DHBE",
    "3e": "CFGC",
    "4": "EJK",
    "5": "KL",
    "6": "LM",
    "9": "XY",
}
STOPS_BY_COLLECTOR = {1: "HABC", 2: "HDE", 3: "HF"}
MALFORMED_PAYLOADS = (
    "",
    "<html>busy</html>",
    '{"Services": [{"ServiceNo": "1"',
    '{"Services": []} trailing',
    '[{"Services": []}]',
    '{"services": []}',
    '{"Services": null, "Retry": true}',
    '{"Services": {"ServiceNo": "1"}}',
    "{'Services': []}",
    "7",
)
EDGE_CASE_FIELD_VALUES = {
    "EstimatedArrival": [
        "n/a",
        None,
        "2026-10-08T08:00:00",
        " 2026-10-08T08:00:00Z",
        "2026-02-30T08:00:00Z",
    ],
    "Monitored": ["1", "0", 0, 2, "", None, "yes", " 1", 1.5],
    "Latitude": ["0.0", "0", "", "NaN", 1.25, None],
    "VisitNumber": ["", 2, "two"],
    "Load": ["", "sea", None],
    "Feature": ["", "wab", None, 'say "hi"'],
    "Extra": [[1], {"a": ""}, False],
}


def _make_bus(rng: random.Random, eta: datetime) -> dict:
    location = {
        "Latitude": f"{1.3 + rng.random() / 50:.6f}",
        "Longitude": f"{103.8 + rng.random() / 50:.6f}",
    }
    attributes = {
        "Load": rng.choice(["SEA", "SDA", "LSD"]),
        "Type": rng.choice(["SD", "DD"]),
        "Feature": "WAB",
    }
    bus = b.bus(
        None if rng.random() < 0.12 else eta + timedelta(seconds=rng.randint(-90, 90)),
        **location,
        **attributes,
    )
    if rng.random() < 0.25:
        field = rng.choice(list(EDGE_CASE_FIELD_VALUES))
        bus[field] = rng.choice(EDGE_CASE_FIELD_VALUES[field])
    return bus


def _make_services(rng: random.Random, stop: str, now: datetime) -> list:
    services = []
    for service_no, stops in LINES.items():
        if stop in stops:
            minutes = (
                9 * n + n * n * len(stops) % 11 + 3 * stops.index(stop)
                for n in range(600)
            )
            arrivals = sorted(
                b.at("00:00") + timedelta(minutes=minute) for minute in minutes
            )
            upcoming = [
                eta
                for eta in arrivals
                if eta > now + timedelta(minutes=7 * (eta.minute % 7 == 0))
            ][:3]
            for _ in range(rng.choice([1] * 10 + [0, 2])):
                services.append(
                    b.service(
                        rng.choice([service_no] * 12 + [None]),
                        *[_make_bus(rng, eta) for eta in upcoming],
                    )
                )
    if rng.random() < 0.1:
        services.insert(
            0,
            rng.choice(
                [
                    None,
                    5,
                    "text",
                    [],
                    {"ServiceNo": 8, "NextBus": "", "NextBus2": b.bus(now)},
                ]
            ),
        )
    return services


def _make_polls(rng: random.Random) -> list[dict]:
    polls = []
    for collector, stops in STOPS_BY_COLLECTOR.items():
        for start in (b.at("07:50"), b.at("23:30", day=1)):
            now = start + timedelta(seconds=37 * collector, microseconds=collector)
            for _ in range(14):
                now += timedelta(minutes=rng.choice([5] * 8 + [7, 16]))
                for stop in stops:
                    text = (
                        rng.choice(MALFORMED_PAYLOADS) if rng.random() < 0.08 else None
                    )
                    polls.append(
                        b.make_poll(
                            stop,
                            now,
                            *_make_services(rng, stop, now),
                            text=text,
                            collector=collector,
                        )
                    )
    return polls


def _make_network() -> list[dict]:
    records = [
        row
        for service_no, stops in LINES.items()
        for row in b.route(service_no, stops, km=0.7)
    ]
    records += b.route(
        "1", "CBHA", direction=2, WD_FirstBus="-", WD_LastBus="0030"
    ) + b.route("1", "AH")
    records += b.route("7", ["B", None, "J", "Q"], Distance=None) + b.route(
        "8", "MA", km=-1, WD_FirstBus="2460"
    )
    records += (
        b.route(None, "AX")
        + b.route("10", "YZ", direction=None)
        + b.route("11", "AB", StopSequence="first")
    )
    records += [
        b.make_service_record("1", "06-09", Operator="B"),
        b.make_service_record("1", "8", Operator="A"),
        b.make_service_record("2", "9-"),
    ]
    records += [
        b.make_service_record("1", "-9", direction=2),
        b.make_service_record("3e", "00-00", AM_Peak_Freq="n/a"),
        b.make_service_record("4", "0"),
    ]
    for n, code in enumerate("ABCDEFGHJKLMXYW"):
        records.append(
            b.make_stop_record(
                code, f"Élan {n}% 岚", Latitude=1.3 + n / 1000, Longitude=str(103.8)
            )
        )
    records += [
        b.make_stop_record("A", "Zed_3", None, Latitude=0, Longitude=0),
        b.make_stop_record(None, Latitude="north"),
    ]
    records += [
        b.make_stop_record(code, Latitude=10, Longitude=sign * 179.9997)
        for code, sign in (("East", 1), ("West", -1))
    ]
    records += [
        b.record("BusStops", "not json"),
        b.record("BusRoutes", "[]"),
        b.record("BusDepots", BusStopCode="Q"),
    ]
    return records


def _make_reference_pages(network: list[dict]) -> list[dict]:
    services = [
        b.make_service_record("1", "04-05"),
        b.make_service_record("2", "9-"),
        b.make_service_record("12"),
    ]
    stops = [
        row
        for row in network
        if row["dataset"] == "BusStops" and row["payload"] != "not json"
    ][2:]
    return [
        b.page("BusServices", 0, [], http_status=503),
        b.page("BusServices", 0, services),
        b.page("BusServices", 0, services[:1]),
        b.page("BusServices", 500, [], body='{"value": 3}'),
        b.page("BusServices", 500, []),
        b.page("BusServices", 1000, services),
        b.page("BusStops", 0, stops[:5]),
        b.page("BusStops", 250, stops),
        b.page("BusStops", 500, [*stops[5:], b.make_stop_record("New")]),
        b.page("BusStops", 1000, []),
        b.page("BusDepots", 0, stops, fetched_at=b.at("13:00")),
    ]


def _make_itinerary_legs(rng: random.Random) -> list[dict]:
    rides = [
        (1, "1", "A", "H"),
        (1, "1", "H", "B"),
        (1, "2", "H", "B"),
        (2, "2", "H", "E"),
        (2, "2", "B", "E"),
    ]
    rides += [
        (2, "3e", "F", "C"),
        (2, "1", "B", "C"),
        (3, "3e", "C", "G"),
        (1, "1", "C", "A"),
        (1, "0", "A", "B"),
    ]
    legs = []
    for _ in range(120):
        trip_fields = {
            "commuter_id": rng.randint(1, 14),
            "trip": rng.choice(["to_work", "to_home", "to_gym "]),
        }
        row = b.leg(*rng.choice(rides), route=rng.choice("AAABBBc"), **trip_fields)
        if rng.random() < 0.15:
            row[rng.choice([name for name in row if name != "commuter_id"])] = None
        legs.append(row)
    return legs


def _make_network_snapshots(network: list[dict], polls: list[dict]) -> list[dict]:
    """Build out-of-order network snapshots, some with duplicate timestamps, where records disappear and reappear."""
    rng, snapshots = random.Random(8), []
    timestamps = [
        b.at("00:00", -1),
        *(row["polled_at"] for row in rng.sample(polls, 4)),
    ]
    for feed, dataset in [
        (feed, name)
        for feed in (1, 2)
        for name in sorted({row["dataset"] for row in network})
    ]:
        records = [row for row in network if row["dataset"] == dataset] + [
            {"payload": None}
        ]
        for taken_at in rng.sample(timestamps + timestamps[:2], 6):
            fraction = rng.choice([0, 0.8, 0.9, 1, 1])
            extra = (
                [b.make_service_record("1", rng.choice(["2", "30"]))]
                if dataset == "BusServices"
                else []
            )
            snapshots.append(
                b.load(
                    dataset,
                    taken_at,
                    [row for row in records + extra if rng.random() < fraction],
                    feed,
                )
            )
    return snapshots


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    polls, network = _make_polls(rng), _make_network()
    late_polls = [
        row
        for row in polls
        if row["polled_at"].minute % 5 == 0 and row["polled_at"].minute < 30
    ]
    stored_polls = [
        row for row in polls if row not in late_polls and rng.random() < 0.95
    ]
    for row, poll_id in zip(stored_polls, rng.sample(range(10_000), len(stored_polls))):
        row["id"] = poll_id

    responses = [
        b.response(row, rng.choice([1, 420, 9000]))
        for row in late_polls + stored_polls[:6]
    ]
    faults = [
        {"http_status": None},
        {"http_status": 503},
        {"polled_at": None},
        {"bus_stop_code": None},
        {"body": None},
    ]
    responses += responses[:4] + [
        b.response(row, 1, body=b.payload()) for row in late_polls[:6]
    ]
    responses += [
        b.response(row, **fault) for row, fault in zip(late_polls[::3], faults)
    ]

    watched = [
        row
        for collector, stops in STOPS_BY_COLLECTOR.items()
        for row in b.make_watched_stops(*stops[:3], collector=collector)
    ]
    watched += [
        row | {"stop_type": stop_type}
        for stop_type in ("mid_route", "interchange")
        for row in b.make_watched_stops(HUB, "W")
    ]
    stop_codes = [*"ABCDEFGHHHJKLMXW", " A", None]
    requests = [
        b.make_request(
            rng.choice(polls)["polled_at"] + timedelta(minutes=rng.choice([0, 2, 7])),
            *rng.choices(stop_codes, k=2),
        )
        for _ in range(400)
    ]
    search_texts = [
        "ÉLAN",
        "elan",
        "%",
        "_",
        "岚",
        "1% ",
        ".*",
        "road",
        "n 1",
        "",
        None,
        "road",
        "stoproad",
    ]
    return {
        "raw_arrivals": stored_polls,
        "landed_responses": responses,
        "watched_stops": watched,
        "raw_reference": network,
        "reference_pages": _make_reference_pages(network),
        "reference_loads": _make_network_snapshots(network, polls),
        "itinerary_legs": _make_itinerary_legs(rng),
        "journey_requests": requests + requests[:20],
        "stop_searches": [
            {"search_id": n, "search_text": text} for n, text in enumerate(search_texts)
        ],
    }
