"""A synthetic route with ground-truth bus arrivals, and a simulator for its feed."""

from __future__ import annotations

import random
from dataclasses import dataclass
from datetime import datetime, timedelta

from tests import building as b

STOPS = "ABCD"
STOP_SPACING_KM = 2
STOP_SPACING_MINUTES = 6
HEADWAY_MINUTES = 10


@dataclass
class Bus:
    number: int
    # Keyed by stop; a second visit to a stop uses the stop letter plus a digit.
    arrivals: dict[str, datetime]
    # A cancelled bus is removed from the feed this many minutes before it is due.
    notice: int = 0
    # Prediction bias: ETAs are early by this fraction of the remaining time.
    optimism: float = 0.0


def make_fleet(day: int = 0, jitter: int = 40) -> list[Bus]:
    rng, fleet = random.Random(day), []
    for n in range(40):
        start = b.at("09:20", day) + timedelta(minutes=n * HEADWAY_MINUTES)
        offsets = [
            timedelta(
                minutes=k * STOP_SPACING_MINUTES, seconds=rng.randint(0, jitter) + 1
            )
            for k in range(len(STOPS))
        ]
        fleet.append(
            Bus(
                100 * day + n,
                {stop: start + offset for stop, offset in zip(STOPS, offsets)},
            )
        )
    return fleet


def simulate_polls(
    fleet: list[Bus], day: int = 0, gps: bool = True, service: str = "1"
) -> list[dict]:
    polls = []
    for n in range(96):
        now = b.at("09:00", day) + timedelta(minutes=5 * n)
        for stop in sorted({visit[0] for bus in fleet for visit in bus.arrivals}):
            calls = [
                (due_at, bus)
                for bus in fleet
                for visit, due_at in bus.arrivals.items()
                if visit[0] == stop
            ]
            upcoming = [
                (due_at, bus)
                for due_at, bus in calls
                if due_at > now + timedelta(minutes=bus.notice)
            ]
            predictions = []
            for due_at, bus in sorted(upcoming, key=lambda call: call[0])[:3]:
                eta = due_at - (due_at - now) * bus.optimism
                position = {
                    "Latitude": 1 + bus.number / 1000,
                    "Longitude": 103 + n / 1000,
                }
                predictions.append(
                    b.bus(eta, **position) if gps else b.bus(eta, Monitored=0)
                )
            polls.append(b.make_poll(stop, now, b.service(service, *predictions)))
    return polls


def network() -> list[dict]:
    return [
        *b.route("1", STOPS, km=STOP_SPACING_KM),
        b.make_service_record("1", "08-12"),
    ]
