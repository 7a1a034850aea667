"""Builders for small test input tables. All stops, services and responses here are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta, timezone
from itertools import count
from pathlib import Path
from typing import Any
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from kerbside import Inputs, Models
from kerbside.models.feed import SLOTS
from kerbside.session import apply_defaults
from kerbside.sources.schemas import SCHEMAS, column_types
from kerbside.sources.storage import Folder

LOCAL_TZ = timezone(timedelta(hours=8))
THURSDAY = date(2026, 10, 8)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

_ids = count(1)


def at(local_time: str | datetime, day: int = 0) -> datetime:
    """Return the local datetime ``day`` days after ``THURSDAY``. Datetimes are returned unchanged."""
    if isinstance(local_time, datetime):
        return local_time
    return datetime.combine(
        THURSDAY + timedelta(days=day), time.fromisoformat(local_time), LOCAL_TZ
    )


def bus(eta: str | datetime | None, **fields: Any) -> dict[str, Any]:
    return {
        "EstimatedArrival": at(eta).isoformat() if eta else "",
        "Monitored": 1,
        **fields,
    }


def service(number: str | None, *buses: Any) -> dict[str, Any]:
    """Build a service entry. Each bus is an ETA, ``None`` for an empty slot, or a prebuilt dict."""
    slots = {
        name: entry if isinstance(entry, dict) else bus(entry)
        for name, entry in zip(SLOTS.values(), buses)
    }
    return {"ServiceNo": number, "Operator": "OP", **slots}


def payload(*services: Any) -> str:
    return json.dumps({"Services": list(services)})


def make_poll(
    stop: str,
    polled_at: str | datetime,
    *services: Any,
    text: str | None = None,
    collector: int = 1,
) -> dict:
    body = payload(*services) if text is None else text
    return {
        "id": next(_ids),
        "polled_at": at(polled_at),
        "bus_stop_code": stop,
        "payload": body,
        "collector_id": collector,
    }


def make_poll_series(
    stop: str, buses_by_time: dict[str, list[Any]], number: str | None = "7A"
) -> list[dict]:
    """Build polls for one service at one stop from a mapping of poll time to listed buses."""
    return [
        make_poll(stop, polled_at, service(number, *buses))
        for polled_at, buses in buses_by_time.items()
    ]


def response(polled: dict, delay: float = 1, **changes: Any) -> dict:
    """Build the collector response for a poll, landing ``delay`` seconds after the poll time."""
    response_fields = {
        "response_id": next(_ids),
        "http_status": 200,
        "body": polled["payload"],
        "landed_at": polled["polled_at"] + timedelta(seconds=delay),
    }
    return polled | response_fields | changes


def make_watched_stops(*stops: str, collector: int = 1) -> list[dict]:
    return [{"collector_id": collector, "bus_stop_code": stop} for stop in stops]


def record(dataset: str, text: str | None = None, **fields: Any) -> dict:
    return {
        "dataset": dataset,
        "loaded_at": at("00:00"),
        "payload": json.dumps(fields) if text is None else text,
    }


def make_stop_record(
    code: str | None,
    name: str | None = "Stop",
    road: str | None = "Road",
    **fields: Any,
) -> dict:
    return record(
        "BusStops", BusStopCode=code, Description=name, RoadName=road, **fields
    )


def route(
    number: str | None,
    stops: Any,
    direction: int | None = 1,
    km: float = 1.0,
    **fields: Any,
) -> list[dict]:
    """Build the records for a route with stops spaced ``km`` apart."""
    route_fields = {
        "ServiceNo": number,
        "Direction": direction,
        "WD_FirstBus": "0600",
        "WD_LastBus": "2300",
    }
    return [
        record(
            "BusRoutes",
            **(
                route_fields
                | {"StopSequence": n + 1, "BusStopCode": code, "Distance": n * km}
                | fields
            ),
        )
        for n, code in enumerate(stops)
    ]


def make_service_record(
    number: str, headway: str | None = "08-12", direction: int = 1, **fields: Any
) -> dict:
    frequencies = dict.fromkeys(
        ["AM_Peak_Freq", "AM_Offpeak_Freq", "PM_Peak_Freq", "PM_Offpeak_Freq"], headway
    )
    return record(
        "BusServices", ServiceNo=number, Direction=direction, **(frequencies | fields)
    )


def page(dataset: str, skip: int, records: list[dict], **changes: Any) -> dict:
    body = '{"value": [' + ", ".join(row["payload"] for row in records) + "]}"
    request = {
        "page_id": next(_ids),
        "feed_id": 1,
        "dataset": dataset,
        "skip_rows": skip,
    }
    return (
        request
        | {"fetched_at": at("12:00"), "http_status": 200, "body": body}
        | changes
    )


def load(
    dataset: str, loaded_at: str | datetime, records: list[dict], feed_id: int = 1
) -> dict:
    payloads = [row["payload"] for row in records]
    return {
        "load_id": next(_ids),
        "feed_id": feed_id,
        "dataset": dataset,
        "loaded_at": at(loaded_at),
        "records": payloads,
    }


def leg(
    number: int | None,
    service_no: str | None,
    board_stop: str | None,
    alight_stop: str | None,
    **changes: Any,
) -> dict:
    leg_fields = {
        "leg": number,
        "service_no": service_no,
        "direction": 1,
        "board_stop": board_stop,
        "alight_stop": alight_stop,
    }
    return {"commuter_id": 1, "trip": "to_work", "route": "A"} | leg_fields | changes


def make_request(
    requested_at: str | datetime, from_stop: str | None, to_stop: str | None
) -> dict:
    return {
        "request_id": next(_ids),
        "requested_at": at(requested_at),
        "from_stop": from_stop,
        "to_stop": to_stop,
    }


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in column_types(SCHEMAS[name]).items()
    )
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, rows))


def make_inputs(spark: SparkSession, **tables: list[dict]) -> Inputs:
    return Inputs(
        spark,
        **{name: make_dataframe(spark, name, rows) for name, rows in tables.items()},
    )


def make_models(spark: SparkSession, **tables: list[dict]) -> Models:
    return Models(make_inputs(spark, **tables))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps as timezone-aware datetimes."""
    table = result.selectExpr(*(columns or ["*"])).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def make_session(spark: SparkSession, settings: dict[str, Any]) -> SparkSession:
    session = apply_defaults(spark.newSession())
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@contextmanager
def stopped_before(marker: str, skip: int = 0) -> Iterator[None]:
    """Simulate a crash after a job writes its data but before it writes a marker whose path contains ``marker``."""
    original_write = Folder.write_marker
    match_counter = count()

    def write_or_fail(folder: Folder, name: str, content: dict) -> None:
        if marker in folder / name and next(match_counter) == skip:
            raise InterruptedError("stopped for the test")
        original_write(folder, name, content)

    with (
        mock.patch.object(Folder, "write_marker", write_or_fail),
        pytest.raises(Exception, match="stopped for the test"),
    ):
        yield
