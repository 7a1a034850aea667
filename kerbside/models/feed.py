"""Schemas of the feed's JSON documents, and SQL expression builders to parse and validate their fields."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from kerbside.functions.parsing import (
    split_frequency_range,
    null_if_in,
    parse_json_strict,
    parse_json_permissive,
    string_struct_ddl,
    to_instant,
    to_integer,
    to_number,
)

# JSON field names as published by the feed.
SLOTS = {1: "NextBus", 2: "NextBus2", 3: "NextBus3"}
BUS_FIELDS = (
    "EstimatedArrival",
    "Monitored",
    "Latitude",
    "Longitude",
    "Load",
    "Type",
    "Feature",
    "OriginCode",
    "DestinationCode",
    "VisitNumber",
)
FREQUENCY_FIELDS = (
    "AM_Peak_Freq",
    "AM_Offpeak_Freq",
    "PM_Peak_Freq",
    "PM_Offpeak_Freq",
)
RECORD_FIELDS = {
    "BusStops": ("BusStopCode", "Description", "RoadName", "Latitude", "Longitude"),
    "BusRoutes": (
        "ServiceNo",
        "Direction",
        "StopSequence",
        "BusStopCode",
        "Operator",
        "Distance",
        "WD_FirstBus",
        "WD_LastBus",
    ),
    "BusServices": (
        "ServiceNo",
        "Direction",
        "Operator",
        "Category",
        "OriginCode",
        "DestinationCode",
        *FREQUENCY_FIELDS,
    ),
}
DATASETS = tuple(RECORD_FIELDS)
# Sentinel coordinate values meaning "no GPS fix".
MISSING_COORDINATE_VALUES = ("", "0.0")

to_visit_number = partial(to_integer, ddl_type="smallint")
to_kilometres = partial(to_number, ddl_type="decimal(9,3)")


def _is_unparseable(reader: Callable[[str], str], text: str) -> str:
    return f"({text} <> '' AND {reader(text)} IS NULL)"


def _is_malformed_frequency(text: str) -> str:
    return " OR ".join(
        _is_unparseable(to_integer, bound) for bound in split_frequency_range(text)
    )


def _build_parse_checks(
    **parsers: Callable[[str], str],
) -> dict[str, Callable[[str], str]]:
    return {
        field: partial(_is_unparseable, parser) for field, parser in parsers.items()
    }


# Per source, maps each typed field to a check for malformed values that staging would convert to null.
MALFORMED_FIELD_CHECKS: Mapping[str, Mapping[str, Callable[[str], str]]] = {
    "arrivals": _build_parse_checks(
        EstimatedArrival=to_instant,
        Monitored=to_integer,
        Latitude=to_number,
        Longitude=to_number,
        VisitNumber=to_visit_number,
    ),
    "BusStops": _build_parse_checks(Latitude=to_number, Longitude=to_number),
    "BusRoutes": _build_parse_checks(
        Direction=to_integer, StopSequence=to_integer, Distance=to_kilometres
    ),
    "BusServices": _build_parse_checks(Direction=to_integer)
    | dict.fromkeys(FREQUENCY_FIELDS, _is_malformed_frequency),
}


def malformed_field_exprs(source: str, record: str) -> list[str]:
    """Build one expression per typed field of a bus or record: ``(field, value_text)`` if malformed, else null."""
    exprs = []
    for field, is_malformed in MALFORMED_FIELD_CHECKS[source].items():
        text = f"{record}.{field}"
        exprs.append(
            f"if({is_malformed(text)}, struct('{field}' AS field, {text} AS value_text), NULL)"
        )
    return exprs


def has_malformed_field(source: str, record: str) -> str:
    return f"isnotnull(coalesce({', '.join(malformed_field_exprs(source, record))}))"


def is_json_object(text: str) -> str:
    return f"isnotnull({parse_json_strict(text, string_struct_ddl('BusStopCode'))})"


def extract_services_json(payload: str) -> str:
    """Extract the ``Services`` elements as JSON strings, or null if the payload is not an object with that array."""
    return parse_json_strict(payload, "struct<Services: array<string>>") + ".Services"


def services(payload: str, bus_fields: Sequence[str] = BUS_FIELDS) -> str:
    """Parse the ``Services`` array with string leaf fields, or null if the payload is not an object with that array.

    Payloads that match the expected schema are parsed once. Others fall back to per-element parsing, so a single
    malformed service or slot does not invalidate the rest.
    """
    slots_ddl = ", ".join(
        f"{slot_field}: {string_struct_ddl(*bus_fields)}"
        for slot_field in SLOTS.values()
    )
    service_ddl = f"struct<ServiceNo: string, Operator: string, {slots_ddl}>"
    strict_expr = (
        parse_json_strict(payload, f"struct<Services: array<{service_ddl}>>")
        + ".Services"
    )
    return f"coalesce({strict_expr}, transform({extract_services_json(payload)}, text -> {parse_json_permissive('text', service_ddl)}))"


def flatten_buses(services_expr: str) -> str:
    """Flatten all slots of a ``services`` array into one array, which is empty if the payload is unparseable."""
    slots = ", ".join(f"service.{slot_field}" for slot_field in SLOTS.values())
    return f"coalesce(flatten(transform({services_expr}, service -> array({slots}))), array())"


def estimated_arrival(bus: str) -> str:
    return to_instant(f"{bus}.EstimatedArrival")


def is_monitored(bus: str) -> str:
    return to_integer(f"{bus}.Monitored") + " = 1"


def parse_coordinate(bus: str, field: str) -> str:
    return to_number(null_if_in(f"{bus}.{field}", *MISSING_COORDINATE_VALUES))
