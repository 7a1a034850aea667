"""Tests for parsing raw JSON into typed columns. The malformed values are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from kerbside import Models
from tests import building as b
from tests.odd_town import MALFORMED_PAYLOADS


def staged(spark, *buses):
    polls = [
        b.make_poll(
            "01005",
            "07:30",
            *[b.service(f"{i:02d}", bus) for i, bus in enumerate(buses)],
        )
    ]
    return b.make_models(spark, raw_arrivals=polls).stg_arrivals


def values(df, column):
    return [value for _, value in b.rows_of(df, "service_no", column)]


def test_parses_populated_and_blank_prediction_fields(spark):
    populated = {
        "Latitude": "1.33",
        "Longitude": 103.77,
        "Load": "SEA",
        "Type": "DD",
        "Feature": "WAB",
    }
    populated |= {"OriginCode": "01001", "DestinationCode": "01009", "VisitNumber": "1"}
    blank = dict.fromkeys(populated, "") | {"Monitored": "0", "Latitude": "0.0"}
    result = staged(spark, b.bus("07:33", **populated), b.bus("07:41", **blank))
    assert b.rows_of(result, *result.columns[5:]) == [
        (b.at("07:33"), 3, True, 1.33, 103.77, "SEA", "DD", True, "01001", "01009", 1),
        (b.at("07:41"), 11, False, None, None, None, None, False, None, None, None),
    ]


def test_preserves_slot_numbers(spark):
    polls = b.make_poll_series(
        "A", {"07:30": [None, "07:40", None], "07:35": [None, None, None]}
    )
    assert b.rows_of(b.make_models(spark, raw_arrivals=polls).stg_arrivals, "slot") == [
        (2,)
    ]


def test_minutes_are_rounded_half_away_from_zero(spark):
    result = staged(spark, "07:29:57", "07:29:57.000001", "07:32:56.999999", "07:32:57")
    assert values(result, "minutes_away") == [
        Decimal(text) for text in ("-0.1", "0", "2.9", "3")
    ]


def test_parses_only_iso_timestamps_with_time_zone(spark):
    valid_timestamps = [
        "2026-10-07T23:33:00Z",
        "2026-10-08T07:33+08:00",
        "2026-10-08T07:33:00.0+0800",
        "2026-10-07T18:33:00-05",
    ]
    invalid_timestamps = [
        "2026-10-08T07:33:00",
        "2026-10-08",
        "now",
        "2026-10-07T23:33:00Z\n",
        "2026-13-08T07:33:00Z",
    ]
    result = staged(
        spark,
        *[{"EstimatedArrival": text} for text in valid_timestamps + invalid_timestamps],
    )
    assert values(result, "estimated_arrival") == [b.at("07:33")] * len(
        valid_timestamps
    )


def test_missing_gps_sentinels_require_exact_match(spark):
    result = staged(
        spark,
        *[
            b.bus("07:33", Latitude=text)
            for text in ("", "0.0", "0", "0.00", " 1", "1e1", "Infinity")
        ],
    )
    assert values(result, "latitude") == [None, None, 0, 0, None, 10, None]


def test_malformed_service_does_not_drop_valid_services(spark):
    malformed_service = {
        "ServiceNo": 7,
        "NextBus": [1],
        "NextBus2": "",
        "NextBus3": b.bus("07:50"),
    }
    polls = [
        b.make_poll(
            "A", "07:30", 5, [], malformed_service, None, b.service("8", "07:33")
        )
    ]
    polls += [b.make_poll("B", "07:30", text=text) for text in MALFORMED_PAYLOADS]
    polls += [
        b.make_poll("C", "07:30", text=b.payload(b.service("9", "07:33")) + " trailing")
    ]
    result = b.make_models(spark, raw_arrivals=polls).stg_arrivals
    assert b.rows_of(result, "service_no", "slot") == [("7", 3), ("8", 1)]


def test_parses_frequency_ranges(spark):
    bounds = {
        "06-11": (6, 11),
        "9": (9, 9),
        "9-": (9, 9),
        "-9": (None, 9),
        "0": (0, 0),
        "11-06": (11, 6),
    }
    bounds |= {"5-x": (5, None), "1-2-3": (1, 2)} | dict.fromkeys(
        ["", "-", "00-00", "n/a", None], (None, None)
    )
    records = [b.make_service_record(f"{i:02d}", text) for i, text in enumerate(bounds)]
    services = b.make_models(spark, raw_reference=records).stg_bus_services
    actual = b.rows_of(services, "service_no", "pm_peak_freq_min", "pm_peak_freq_max")
    assert [row[1:] for row in actual] == list(bounds.values())


def test_parses_route_records(spark):
    records = b.route("7", "A", Distance="1.0005", WD_FirstBus="-") + [
        b.record("BusRoutes", "oops"),
        b.record("busroutes"),
    ]
    routes = b.make_models(spark, raw_reference=records).stg_bus_routes
    assert b.rows_of(
        routes, "distance_km", "weekday_first_bus", "weekday_last_bus"
    ) == [
        (Decimal("1.001"), None, "2300"),
        (None, None, None),
    ]


@pytest.mark.parametrize(
    ("model", "table", "row", "message"),
    [
        (
            "stg_arrivals",
            "raw_arrivals",
            b.make_poll("A", "07:30", text="<html>"),
            "payload: <html>",
        ),
        (
            "stg_arrivals",
            "raw_arrivals",
            b.make_poll("A", "07:30", b.service("1", {"EstimatedArrival": "n/a"})),
            "n/a",
        ),
        (
            "fct_bus_calls",
            "raw_arrivals",
            b.make_poll("A", "07:30", b.service("1", b.bus("07:33", Latitude="?"))),
            "Latitude",
        ),
        (
            "stg_bus_stops",
            "raw_reference",
            b.make_stop_record("A", Longitude="east"),
            "east",
        ),
        ("stg_bus_routes", "raw_reference", b.record("BusRoutes", "[]"), "payload"),
        ("stg_bus_services", "raw_reference", b.make_service_record("1", "5-x"), "5-x"),
    ],
)
def test_strict_mode_raises_even_on_count(spark, model, table, row, message):
    with pytest.raises(Exception, match=f"unreadable .*{message}"):
        Models(b.make_inputs(spark, **{table: [row]}), strict=True)[model].count()


def test_strict_mode_accepts_blank_and_missing_values(spark):
    polls = b.make_poll_series(
        "A", {"07:30": [b.bus("07:33", Latitude="", Monitored=None), None]}
    )
    models = Models(
        b.make_inputs(
            spark, raw_arrivals=polls, raw_reference=[b.make_service_record("1", "-")]
        ),
        strict=True,
    )
    assert models.stg_arrivals.count() == models.stg_bus_services.count() == 1
