"""Check the sensitivity and polling-rate analyses against model SQL with overridden constants or downsampled polls."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import UTC, time, timedelta

import pytest

from kerbside.quality.queries import polling_rate_tradeoff, tracking_sensitivity
from tests import building as b
from tests import odd_town
from tests.comparing import run_sql_definition

PERIODS = {
    "AM peak": ("06:30", "08:30"),
    "AM off-peak": ("08:31", "16:59"),
    "PM peak": ("17:00", "19:00"),
}


def under(name, data_dir, gap=7, tolerance=1, hours=8):
    replacements = {
        "420000000": f"{gap * 60}000000",
        "<= 60000000": f"<= {tolerance * 60e6}",
        "28800000000": f"{hours * 3600}000000",
    }
    return run_sql_definition(name, data_dir, replacements).to_pylist()


def test_tracking_sensitivity_matches_sql_for_each_setting(spark, tmp_path):
    data_dir = b.write_tables(tmp_path, **odd_town.tables())
    settings = {"default": {}, "zone_utc": {"hours": 0}} | {
        f"gap_{n}": {"gap": n} for n in (6, 11)
    }
    settings |= {f"tolerance_{n}": {"tolerance": n} for n in (0, 2)}
    expected = []
    for name, overrides in settings.items():
        outcomes, headways = defaultdict(Counter), under(
            "fct_headways", data_dir, **overrides
        )
        for call in under("fct_bus_calls", data_dir, **overrides):
            local_time = (
                call["last_eta"].astimezone(UTC)
                + timedelta(hours=overrides.get("hours", 8))
            ).time()
            matching_periods = [
                p
                for p, (start, end) in PERIODS.items()
                if time.fromisoformat(start) <= local_time <= time.fromisoformat(end)
            ]
            outcomes[[*matching_periods, "PM off-peak"][0]][call["outcome"]] += 1
        for period, counts in outcomes.items():
            gaps = [
                (float(row["headway_minutes"]), row["scheduled_max_minutes"])
                for row in headways
                if row["period"] == period
            ]
            mean = (
                pytest.approx(sum(gap for gap, _ in gaps) / len(gaps)) if gaps else None
            )
            n_over_max = sum(
                scheduled_max is not None and gap > scheduled_max
                for gap, scheduled_max in gaps
            )
            expected.append(
                (
                    name,
                    period,
                    counts["arrived"],
                    counts["vanished"],
                    counts["unknown"],
                    len(gaps),
                    mean,
                    n_over_max,
                )
            )
    assert b.rows_of(tracking_sensitivity(spark, data_dir)) == sorted(
        expected, key=lambda row: row[:2]
    )


def test_polling_rate_tradeoff_matches_sql_on_downsampled_polls(spark, tmp_path):
    polls = sorted(odd_town.tables()["raw_arrivals"], key=lambda row: row["polled_at"])
    data_dir = b.write_tables(tmp_path, raw_arrivals=polls)
    baseline_arrivals = [
        call
        for call in under("fct_bus_calls", data_dir)
        if call["call_id"] and call["arrived_at"]
    ]
    expected = []
    for minutes in (5, 10, 15):
        sampled_polls = {
            (row["bus_stop_code"], row["polled_at"].timestamp() // (60 * minutes)): row
            for row in reversed(polls)
        }
        sampled_calls = under(
            "fct_bus_calls",
            b.write_tables(
                tmp_path / str(minutes), raw_arrivals=[*sampled_polls.values()]
            ),
            minutes + 2,
        )
        for stop in {row["bus_stop_code"] for row in polls}:
            stop_polls, stop_calls, stop_baseline = (
                [row for row in rows if row["bus_stop_code"] == stop]
                for rows in (polls, sampled_calls, baseline_arrivals)
            )
            dropped_polls = [
                row for row in stop_polls if row not in sampled_polls.values()
            ]
            counts = Counter(call["outcome"] for call in stop_calls if call["call_id"])
            detected_arrivals = [
                (call["service_no"], call["arrived_at"])
                for call in stop_calls
                if call["arrived_at"]
            ]
            n_recovered = sum(
                any(
                    service_no == call["service_no"]
                    and abs(arrived_at - call["arrived_at"]) <= timedelta(minutes=1)
                    for service_no, arrived_at in detected_arrivals
                )
                for call in stop_baseline
            )
            poll_stats = len(stop_polls) - len(dropped_polls), sum(
                len(row["payload"].encode()) for row in dropped_polls
            )
            expected.append(
                (
                    minutes,
                    stop,
                    *poll_stats,
                    counts.total(),
                    counts["arrived"],
                    counts["vanished"],
                    len(stop_baseline),
                    n_recovered,
                )
            )
    assert b.rows_of(polling_rate_tradeoff(spark, data_dir)) == sorted(expected)
