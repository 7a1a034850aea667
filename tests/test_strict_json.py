"""Tests for JSON edge cases that parsers often wrongly accept or reject. All payloads are synthetic."""

from __future__ import annotations

import json
from unittest import mock

import pytest
from kerbside.ingest import network
from kerbside.ingest import queries as ingest
from tests import building as b

VALID_PAYLOAD = b.payload(b.service("1", "07:05"))
MALFORMED_PAYLOADS = [
    VALID_PAYLOAD + suffix
    for suffix in (
        "]}",
        "]}<html>",
        '],"x":[1',
        "}}",
        ',"x":null}}',
        '},"docs":{"x":' + VALID_PAYLOAD,
        ",0]",
    )
]
MALFORMED_PAYLOADS.append(VALID_PAYLOAD.replace('"', "'"))
DUPLICATE_KEY_JSON = '{"BusStopCode":"C","RoadName":"x","RoadName":"x"}'


def test_record_with_duplicate_json_key_loads_with_rest_of_page(spark, tmp_path):
    payloads = [
        '{"BusStopCode":"s\\"A","n":[1,"s"]}',
        DUPLICATE_KEY_JSON,
        '"{}"',
        '"s"',
        "12",
        "null",
        "true",
    ]
    pages = [
        b.page("BusStops", 0, [b.record("BusStops", text) for text in payloads]),
        b.page("BusStops", 500, []),
    ]
    inputs = b.make_inputs(
        spark, reference_pages=pages, raw_reference=[b.make_stop_record("old")]
    )
    with mock.patch.object(network, "spool", lambda df: df.limit(2)), pytest.raises(
        ValueError, match="7 records"
    ):
        network.refresh_reference(inputs, str(tmp_path))
    assert network.reference_table(spark, str(tmp_path)).read().count() == 1

    stored = b.rows_of(
        network.refresh_reference(inputs, str(tmp_path)).read(), "payload"
    )
    assert sorted((json.loads(text) for (text,) in stored), key=repr) == sorted(
        map(json.loads, payloads), key=repr
    )
