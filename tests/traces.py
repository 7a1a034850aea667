"""Synthetic poll data shared across test modules."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import timedelta

from tests import building as b

# ETAs of the next three buses by poll time: four arrivals, one ghost bus, a polling gap of exactly seven minutes
# and a longer one.
MORNING_QUEUES = {
    "07:30": ["07:33", "07:41", "07:56"],
    "07:35": ["07:42", "07:57", "07:58"],
    "07:40": ["07:43", "07:57", "07:59"],
    "07:45": ["07:58", "07:59:36", "08:12"],
    "07:50": ["07:58", "07:59:36", "08:12"],
    "07:57": ["07:58", "07:59:36", "08:12"],
    "08:02": ["08:12", "08:25", None],
    "08:07": ["08:25", "08:35", None],
    "08:17": ["08:26", "08:36", None],
}

# Passes every data quality check, apart from a warning that route stop Z has no reference record.
CLEAN_INPUT_TABLES = {
    "raw_arrivals": b.make_poll_series("A", MORNING_QUEUES)
    + b.make_poll_series("B", MORNING_QUEUES),
    "raw_reference": [
        b.make_stop_record("A"),
        b.make_stop_record("B"),
        *b.route("7A", "ABZ"),
        b.make_service_record("7A"),
    ],
    "itinerary_legs": [b.leg(1, "7A", "A", "B")],
    "watched_stops": b.make_watched_stops("A", "B", "N"),
}


def make_irregular_polls(seed: int) -> list[dict]:
    """Generate random polls at irregular intervals, covering every queue shift and type of session break."""
    rng, polls = random.Random(seed), []
    for stop in "AB":
        polled_at = b.at("07:00")
        for _ in range(250):
            polled_at += timedelta(minutes=rng.choice([1, 1, 2, 5, 7, 8, 40]))
            queues = [
                [
                    rng.choice(
                        [None, *[polled_at + timedelta(minutes=rng.randint(0, 25))] * 3]
                    )
                    for _ in range(3)
                ]
                for _ in range(3)
            ]
            polls.append(
                b.make_poll(
                    stop,
                    polled_at,
                    *[
                        b.service(rng.choice(["1", "2", None]), *queue)
                        for queue in queues
                    ],
                )
            )
    rng.shuffle(polls)
    return polls


def make_arrival_polls(
    stop: str,
    service_no: str,
    arrival_times: list,
    ghosts: Sequence[int] = (),
    second: int = 30,
) -> list[dict]:
    """Generate one poll per minute for buses arriving exactly at ``arrival_times``.

    Buses whose indices are in ``ghosts`` drop out of the feed five minutes before their ETA.
    """
    etas = [b.at(arrival_time) for arrival_time in arrival_times]
    removal_times = [
        eta - timedelta(minutes=5 * (i in ghosts)) for i, eta in enumerate(etas)
    ]
    polls, polled_at = [], etas[0].replace(second=second) - timedelta(minutes=8)
    while polled_at < etas[-1]:
        polled_at += timedelta(minutes=1)
        upcoming_etas = [
            eta
            for eta, removed_at in zip(etas, removal_times)
            if removed_at > polled_at
        ] + [etas[-1] + timedelta(hours=3)]
        polls.append(
            b.make_poll(stop, polled_at, b.service(service_no, *upcoming_etas[:3]))
        )
    return polls
