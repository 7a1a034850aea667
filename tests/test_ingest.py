"""Tests for ingesting responses, network downloads and itineraries. Malformed payloads and files are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
import re
from collections import Counter

import pytest

from kerbside import Inputs, Table
from kerbside.ingest import archive, itineraries, network, queries, snapshots
from tests import building as b
from tests.comparing import run_sql_definition

HEADER = ",".join(itineraries.COLUMNS)


def test_ingest_skips_aborted_runs_keeps_first_write_and_is_idempotent(spark, tmp_path):
    first_payload = b.payload(b.service("1", "07:09"))
    second_payload = b.payload(b.service("2", "07:09"))
    responses = [
        b.response(b.make_poll("A", "07:00", text=second_payload)),
        b.response(b.make_poll("B", "07:00", text=second_payload), delay=9),
        b.response(b.make_poll("B", "07:00", text=first_payload), delay=2),
        b.response(b.make_poll("A", "07:05")),
        b.response(b.make_poll("B", "07:05", text="<html>")),
        b.response(b.make_poll("A", "07:10", text=first_payload)),
        b.response(b.make_poll("B", "07:10", text="<html>"), http_status=503),
        b.response(b.make_poll("C", "07:10", text="<html>")),
    ]
    existing_polls = [b.make_poll("A", "07:00", text=first_payload)]
    inputs = b.make_inputs(
        spark,
        landed_responses=responses * 2,
        watched_stops=b.make_watched_stops(*"ABB"),
        raw_arrivals=existing_polls,
    )

    with b.stopped_before("raw_arrivals/commit=2"):
        snapshots.ingest_snapshots(inputs, str(tmp_path))
    assert snapshots.raw_table(spark, str(tmp_path)).read().count() == 1
    for _ in range(2):
        raw_df = snapshots.ingest_snapshots(inputs, str(tmp_path)).read()
        assert b.rows_of(raw_df, "bus_stop_code", "polled_at", "payload") == [
            ("A", b.at("07:00"), first_payload),
            ("A", b.at("07:10"), first_payload),
            ("B", b.at("07:00"), first_payload),
        ]
    assert len(set(b.rows_of(raw_df, "id"))) == 3
    reasons = b.rows_of(Table(spark, tmp_path / "skipped_responses").read(), "reason")
    assert reasons == [
        ("bad_body",),
        ("http_error",),
        ("run_aborted",),
        ("stop_not_watched",),
    ]


STORED_NETWORK = [b.make_stop_record("old"), *b.route("1", ["old"])]


def run_reference_refresh(spark, output_dir, pages):
    table = network.refresh_reference(
        b.make_inputs(spark, raw_reference=STORED_NETWORK, reference_pages=pages),
        str(output_dir),
    )
    return b.rows_of(
        table.read(), "dataset", "get_json_object(payload, '$.BusStopCode')"
    )


def test_empty_download_truncates_only_its_dataset(spark, tmp_path):
    assert run_reference_refresh(spark, tmp_path, [b.page("BusStops", 0, [])]) == [
        ("BusRoutes", "old")
    ]


@pytest.mark.parametrize(
    "pages", [{0: 1}, {0: 1, 1000: 0}, {500: 0}], ids=["no end", "a hole", "no start"]
)
def test_incomplete_download_leaves_all_datasets_unchanged(spark, tmp_path, pages):
    incomplete_pages = [
        b.page("BusRoutes", offset, b.route("2", ["new"] * n), feed_id=2)
        for offset, n in pages.items()
    ]
    assert run_reference_refresh(
        spark, tmp_path, [b.page("BusStops", 0, []), *incomplete_pages]
    ) == [
        ("BusRoutes", "old"),
        ("BusStops", "old"),
    ]


def test_interrupted_refresh_preserves_existing_network(spark, tmp_path):
    pages = [
        b.page("BusStops", 0, [b.make_stop_record("new")] * 2),
        b.page("BusStops", 500, []),
    ]
    with b.stopped_before("commit=2"):
        run_reference_refresh(spark, tmp_path, pages)
    assert run_reference_refresh(spark, tmp_path, []) == [
        ("BusRoutes", "old"),
        ("BusStops", "old"),
    ]
    for _ in range(2):
        assert run_reference_refresh(spark, tmp_path, pages) == [
            ("BusRoutes", "old"),
            ("BusStops", "new"),
            ("BusStops", "new"),
        ]


def test_refreshed_records_match_downloaded_records(spark, small_data):
    def count_records(table):
        return Counter(
            (
                row["dataset"],
                row["loaded_at"],
                frozenset(json.loads(row["payload"]).items()),
            )
            for row in table.to_pylist()
        )

    actual = queries.reference_refresh(spark, small_data).toArrow()
    assert count_records(actual) == count_records(
        run_sql_definition("refreshed_network", small_data)
    )
    assert all(
        row["service_no"] == json.loads(row["payload"]).get("ServiceNo")
        for row in actual.to_pylist()
    )


def parse_csv_with_python(text):
    """Parse itinerary CSV text into typed rows, or return ``None`` if it is invalid."""
    try:
        rows = [
            row
            for row in csv.reader(
                io.StringIO(text.removeprefix("\N{BOM}"), newline=""), strict=True
            )
            if row
        ]
    except csv.Error:
        return None
    if rows[:1] != [list(itineraries.COLUMNS)]:
        return None
    if not all(
        len(row) == 7 and all(re.fullmatch("[0-9]{0,9}", row[n]) for n in (2, 4))
        for row in rows[1:]
    ):
        return None
    return [
        [
            (int(field) if n in (2, 4) else field) if field else None
            for n, field in enumerate(row)
        ]
        for row in rows[1:]
    ]


def load_uploads_with_python(uploads, legs):
    latest_legs = {}
    for upload in sorted(
        uploads, key=lambda row: (row["uploaded_at"], row["upload_id"])
    ):
        if (rows := parse_csv_with_python(upload["csv_text"])) is not None:
            latest_legs[upload["commuter_id"]] = [
                (upload["commuter_id"], *row, upload["upload_id"]) for row in rows
            ]
    unchanged_legs = [
        (*map(row.get, ["commuter_id", *itineraries.COLUMNS]), None)
        for row in legs
        if row["commuter_id"] not in latest_legs
    ]
    return Counter(
        unchanged_legs + [row for rows in latest_legs.values() for row in rows]
    )


def make_edge_case_csv(rng):
    text_values = [
        "a",
        " a ",
        "",
        '""',
        '"a,b"',
        '"say ""hi"""',
        '""""',
        '"two\nlines"',
        '"two\r\n\r\nlines"',
        '5" bus',
        "#1",
    ]
    text_values += [
        "007",
        "a\\",
        '"a\\"',
        "é岚",
        '" "',
        "\\N",
        "null",
        ' "a"',
        '""" a"',
        '"a"",""b"',
    ]
    numeric_values = ["1", "02", "", '""', '"3"'] * 12 + [
        "one",
        " 1",
        "-1",
        "1234567890",
        "٣",
        '"1\n"',
    ]
    header = rng.choice(
        [HEADER] * 9
        + ['"' + HEADER.replace(",", '","') + '"', HEADER.upper(), HEADER + ",", ""]
    )
    lines = [header]
    for _ in range(rng.randint(0, 4)):
        fields = [
            rng.choice(numeric_values if n in (2, 4) else text_values)
            for n in range(rng.choice([7] * 30 + [6, 8]))
        ]
        lines += [
            ",".join(fields),
            *rng.choice([[]] * 30 + [[""], ["", ""], [" "], ['"open'], ['"a"b,,,,,,']]),
        ]
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\N{BOM}", line_ending])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )


def test_edge_case_uploads_match_python_csv_reader(spark, tmp_path):
    rng = random.Random(5)
    uploads = [
        {
            "upload_id": n,
            "commuter_id": n // 2,
            "uploaded_at": b.at("07:00", rng.randint(0, 1)),
            "csv_text": text,
        }
        for n, text in enumerate(
            ["", "\n", *[make_edge_case_csv(rng) for _ in range(1000)]]
        )
    ]
    legs = [b.leg(1, "1", "A", "B", commuter_id=n) for n in range(0, 600, 2)]
    inputs = b.make_inputs(spark, itinerary_uploads=uploads, itinerary_legs=legs)
    for _ in range(2):
        table = itineraries.load_itineraries(inputs, str(tmp_path))
        assert Counter(
            b.rows_of(table.read().drop("bucket"))
        ) == load_uploads_with_python(uploads, legs)
    rejected = b.rows_of(
        Table(spark, tmp_path / "rejected_uploads").read(), "upload_id", "reason"
    )
    assert [upload_id for upload_id, _ in rejected] == [
        row["upload_id"]
        for row in uploads
        if parse_csv_with_python(row["csv_text"]) is None
    ]
    assert {reason for _, reason in rejected} == {
        "wrong_header",
        "not_seven_fields",
        "not_a_number",
    }


def test_sample_uploads_match_python_csv_reader(spark, small_data):
    uploads, legs = (
        Inputs(spark, small_data)[name].toArrow().to_pylist()
        for name in ("itinerary_uploads", "itinerary_legs")
    )
    assert Counter(
        b.rows_of(queries.load_itineraries(spark, small_data))
    ) == load_uploads_with_python(uploads, legs)


def test_archive_partitions_can_be_overwritten_and_read_independently(spark, tmp_path):
    def make_history(text):
        return b.make_dataframe(
            spark,
            "raw_arrivals",
            [
                b.make_poll("A", poll_time, text=text)
                for poll_time in ("07:59:59.999999", "08:00")
            ],
        )

    table = archive.archive_table(spark, str(tmp_path))
    archive.archive_dates(make_history(" é\r\n"), table)
    original_files = table.read(["2026-10-07"]).inputFiles()
    archive.archive_dates(make_history("new"), table, ["2026-10-08"])
    assert b.rows_of(table.read(), "string(poll_date)", "payload") == [
        ("2026-10-07", " é\r\n"),
        ("2026-10-08", "new"),
    ]
    assert table.read(["2026-10-07"]).inputFiles() == original_files
    assert all("poll_date=2026-10-07" in path for path in original_files)
