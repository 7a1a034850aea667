"""Staging models: parse raw JSON one-to-one into typed rows, without shuffles or business logic.

By default a malformed value becomes null. With ``strict=True`` the job fails and reports the value instead.
``also`` lists additional columns or expressions to pass through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbside.functions.clock import minutes_between_sql
from kerbside.functions.parsing import (
    parse_frequency_bounds,
    parse_json_strict,
    string_struct_ddl,
    to_integer,
    to_number,
)
from kerbside.models import feed
from kerbside.operators.joins import union_all
from kerbside.rules import LINE_KEY


def _parsed_or_raise(parsed_expr: str, source: str) -> str:
    return f"coalesce({parsed_expr}, raise_error('unreadable {source} payload: ' || payload))"


def _raise_if_malformed(source: str, record: str, predicate: str) -> str:
    """Build the validation as a filter predicate, so it runs even when the malformed column is not selected."""
    first_malformed = (
        f"coalesce({', '.join(feed.malformed_field_exprs(source, record))})"
    )
    return f"if({first_malformed} IS NULL, {predicate}, raise_error('unreadable {source} value: ' || to_json({first_malformed})))"


def explode_services(
    raw: DataFrame, bus_fields: Sequence[str] = feed.BUS_FIELDS, strict: bool = False
) -> DataFrame:
    """Explode each payload's ``Services`` array into a ``service`` column that replaces ``payload``."""
    services_expr = feed.services("payload", bus_fields)
    if strict:
        services_expr = _parsed_or_raise(services_expr, "arrivals")
    return raw.selectExpr("* EXCEPT (payload)", f"explode({services_expr}) AS service")


def unpivot_slots(services: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per slot with a valid ETA, adding ``slot``, ``bus`` and ``estimated_arrival``."""
    slot_structs = []
    for slot, slot_field in feed.SLOTS.items():
        bus = f"service.{slot_field}"
        slot_structs.append(
            f"struct({slot} AS slot, {bus} AS bus, {feed.estimated_arrival(bus)} AS estimated_arrival)"
        )
    predicate = "estimated_arrival IS NOT NULL"
    if strict:
        predicate = _raise_if_malformed("arrivals", "bus", predicate)
    return services.selectExpr("*", f"inline(array({', '.join(slot_structs)}))").filter(
        predicate
    )


def stg_arrivals(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Return one typed row per bus prediction. Also supports streaming DataFrames."""
    return unpivot_slots(explode_services(raw, strict=strict), strict).selectExpr(
        "polled_at",
        "bus_stop_code",
        "service.ServiceNo AS service_no",
        "slot",
        "service.Operator AS operator",
        "estimated_arrival",
        f"{minutes_between_sql('polled_at', 'estimated_arrival')} AS minutes_away",
        f"{feed.is_monitored('bus')} AS is_monitored",
        f"{feed.parse_coordinate('bus', 'Latitude')} AS latitude",
        f"{feed.parse_coordinate('bus', 'Longitude')} AS longitude",
        "nullif(bus.Load, '') AS crowd_level",
        "nullif(bus.Type, '') AS bus_type",
        "bus.Feature = 'WAB' AS is_wheelchair_ok",
        "nullif(bus.OriginCode, '') AS origin_code",
        "nullif(bus.DestinationCode, '') AS destination_code",
        f"{feed.to_visit_number('bus.VisitNumber')} AS visit_number",
    )


def count_predictions(raw: DataFrame) -> DataFrame:
    """Replace each payload with its staged row count (``n_predictions``) and the count with GPS (``n_live``)."""
    buses_expr = feed.flatten_buses(
        feed.services("payload", ["EstimatedArrival", "Monitored"])
    )
    predictions_expr = (
        f"filter({buses_expr}, bus -> {feed.estimated_arrival('bus')} IS NOT NULL)"
    )
    return raw.selectExpr("*", f"{predictions_expr} AS shown").selectExpr(
        "* EXCEPT (payload, shown)",
        "bigint(size(shown)) AS n_predictions",
        f"bigint(size(filter(shown, bus -> {feed.is_monitored('bus')}))) AS n_live",
    )


def parse_dataset_records(
    raw_reference: DataFrame, dataset: str, strict: bool = False
) -> DataFrame:
    """Return one dataset's rows with the payload parsed into ``record``, which is null if parsing fails."""
    record_expr = parse_json_strict(
        "payload", string_struct_ddl(*feed.RECORD_FIELDS[dataset])
    )
    # The generator blocks predicate pushdown, so the JSON is parsed once rather than once per predicate.
    generator_expr = f"explode(array({_parsed_or_raise(record_expr, dataset) if strict else record_expr})) AS record"
    records = raw_reference.filter(f"dataset = '{dataset}'").selectExpr(
        "*", generator_expr
    )
    return (
        records.filter(_raise_if_malformed(dataset, "record", "true"))
        if strict
        else records
    )


def stg_bus_stops(
    raw_reference: DataFrame, strict: bool = False, also: Sequence[str] = ()
) -> DataFrame:
    """Return one row per stop record, keeping duplicates and zero coordinates for the data quality checks."""
    return parse_dataset_records(raw_reference, "BusStops", strict).selectExpr(
        "record.BusStopCode AS bus_stop_code",
        "record.Description AS stop_name",
        "record.RoadName AS road_name",
        f"{to_number('record.Latitude')} AS latitude",
        f"{to_number('record.Longitude')} AS longitude",
        "loaded_at",
        *also,
    )


def stg_bus_routes(
    raw_reference: DataFrame, strict: bool = False, also: Sequence[str] = ()
) -> DataFrame:
    """Return one row per route record. First and last bus times remain ``HHMM`` strings; a dash becomes null."""
    return parse_dataset_records(raw_reference, "BusRoutes", strict).selectExpr(
        "record.ServiceNo AS service_no",
        f"{to_integer('record.Direction')} AS direction",
        f"{to_integer('record.StopSequence')} AS stop_sequence",
        "record.BusStopCode AS bus_stop_code",
        "record.Operator AS operator",
        f"{feed.to_kilometres('record.Distance')} AS distance_km",
        "nullif(record.WD_FirstBus, '-') AS weekday_first_bus",
        "nullif(record.WD_LastBus, '-') AS weekday_last_bus",
        "loaded_at",
        *also,
    )


def stg_bus_services(
    raw_reference: DataFrame, strict: bool = False, also: Sequence[str] = ()
) -> DataFrame:
    """Return one row per service record, with the minimum and maximum headway in minutes for each period."""
    frequency_exprs = [
        f"{bound} AS {field.lower()}_{suffix}"
        for field in feed.FREQUENCY_FIELDS
        for suffix, bound in zip(
            ("min", "max"), parse_frequency_bounds(f"record.{field}")
        )
    ]
    return parse_dataset_records(raw_reference, "BusServices", strict).selectExpr(
        "record.ServiceNo AS service_no",
        f"{to_integer('record.Direction')} AS direction",
        "record.Operator AS operator",
        "record.Category AS category",
        "record.OriginCode AS origin_code",
        "record.DestinationCode AS destination_code",
        *frequency_exprs,
        "loaded_at",
        *also,
    )


# Each dataset's staging model and natural key columns.
DATASET_STAGING_SPECS = {
    "BusStops": (stg_bus_stops, ["bus_stop_code"]),
    "BusRoutes": (stg_bus_routes, [*LINE_KEY, "stop_sequence"]),
    "BusServices": (stg_bus_services, LINE_KEY),
}


def build_keyed_records(raw_reference: DataFrame, *also: str) -> DataFrame:
    """Union all three datasets into one schema: ``record_key``, the typed ``content`` as JSON, and quality flags."""
    keyed_dfs = []
    for dataset, (staging_model, key_columns) in DATASET_STAGING_SPECS.items():
        malformed_expr = f"record IS NULL OR {feed.has_malformed_field(dataset, 'record')} AS is_unreadable"
        staged = staging_model(raw_reference, also=["dataset", malformed_expr, *also])
        value_columns = staged.columns[: staged.columns.index("loaded_at")]
        # Adding zero normalises -0.0 to 0.0, so equal values serialise identically.
        normalised_exprs = [
            f"{name} + 0" if dtype == "double" else name
            for name, dtype in staged.dtypes[: len(value_columns)]
        ]
        keyed_dfs.append(
            staged.selectExpr(
                f"* EXCEPT ({', '.join(value_columns)})",
                " || '|' || ".join(key_columns) + " AS record_key",
                f"to_json(struct({', '.join(normalised_exprs)})) AS content",
                (
                    "bus_stop_code IS NULL"
                    if "bus_stop_code" in value_columns
                    else "false"
                )
                + " AS lacks_stop",
            )
        )
    return union_all(keyed_dfs)
