"""Tests for tables, input lookup, checkpoint directories and file readers."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from kerbside import Inputs, Table
from kerbside.ingest import network, snapshots
from kerbside.sources import files, scratch
from kerbside.sources.summaries import create_local_dataframe
from kerbside.sources.tables import BUCKETS_SETTING, Commit
from tests import building as b

SCHEMA = "key string, value int, day int"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table", SCHEMA, "day")


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, SCHEMA)


def test_unwritten_table_reads_as_empty_only_with_known_schema(spark, table):
    assert b.rows_of(table.read()) == []
    with pytest.raises(FileNotFoundError):
        Table(spark, table.folder.path).read()


def test_uncommitted_write_is_not_visible(spark, table, rows):
    table.append(rows(("a", 1, 1)))
    with b.stopped_before("_COMMITTED"):
        table.overwrite(rows(("b", 2, 1)))
    assert b.rows_of(Table(spark, table.folder.path).read()) == [("a", 1, 1)]
    table.append(rows(("c", 3, 2)))
    assert b.rows_of(table.read()) == [("a", 1, 1), ("c", 3, 2)]
    assert table.unused_folders() == [table.folder / "commit=2"]


def test_reads_have_snapshot_isolation(table, rows):
    table.overwrite(rows(("a", 1, 1)))
    snapshot = table.read()
    table.overwrite(rows())
    assert (b.rows_of(snapshot), b.rows_of(table.read())) == ([("a", 1, 1)], [])


def test_tagged_write_is_idempotent(table, rows):
    for _ in range(2):
        table.append(rows(("a", 1, 1)), tag="batch-0")
    assert table.read().count() == 1


def test_merge_rewrites_only_affected_partitions(table, rows):
    table.overwrite(rows(("a", 1, 1), (None, 2, 2), ("c", 3, 2), ("d", 4, 3)))
    unaffected_files = table.read([1]).inputFiles()
    table.merge(
        rows((None, 20, 2), ("e", 5, 4)), rows((None, 0, 2), ("d", 0, 3)).drop("value")
    )
    assert b.rows_of(table.read()) == [
        ("a", 1, 1),
        ("c", 3, 2),
        ("e", 5, 4),
        (None, 20, 2),
    ]
    assert table.read([1]).inputFiles() == unaffected_files


def test_incremental_readers_need_full_reload_after_overwrite(table, rows):
    table.overwrite(rows(("a", 1, 1)))
    table.append(rows(("b", 2, 1)))
    assert b.rows_of(table.appended_between(1, 2)) == [("b", 2, 1)]
    table.overwrite(table.read())
    assert table.appended_between(2, 3) is None


def test_compaction_preserves_snapshots_incremental_reads_and_concurrent_appends(
    table, rows
):
    for n in range(3):
        table.append(rows(("a", n, 1)))
    snapshot = table.read()
    with b.stopped_before("_COMMITTED"):
        table.compact("1", 1)

    def read_with_concurrent_append(*args, **kwargs):
        Table(table.spark, table.folder.path, SCHEMA, "day").append(rows(("b", 3, 1)))
        return Table.read(table, *args, **kwargs)

    with mock.patch.object(table, "read", read_with_concurrent_append):
        table.compact("1", 1)
    assert (len(table.read().inputFiles()), table.read().count(), snapshot.count()) == (
        2,
        4,
        3,
    )
    assert b.rows_of(table.appended_between(2, table.version())) == [
        ("a", 2, 1),
        ("b", 3, 1),
    ]


def test_consecutive_appends_do_not_grow_commit_marker(spark, table, rows):
    for n in range(4):
        table.append(rows(("a", n, 1)))
    assert (
        len(
            {
                marker.stat().st_size
                for marker in Path(table.folder.path).glob("commit=*/_COMMITTED")
            }
        )
        == 1
    )
    table.append(rows(("b", 4, 2)))
    table.append(rows(("a", 5, 1)))
    last_commit = Table(spark, table.folder.path).last_commit()
    assert last_commit.live == {"1": [1, 2, 3, 4, 6], "2": [5]}
    assert Commit.from_marker(vars(last_commit)) == last_commit


def test_first_write_determines_bucket_count(spark, tmp_path, rows):
    def open_table(n_buckets):
        return Table.bucketed(
            b.make_session(spark, {BUCKETS_SETTING: n_buckets}),
            tmp_path,
            f"{SCHEMA}, bucket int",
            "key",
        )

    open_table(3).overwrite(rows(*[(key, 1, 1) for key in "abcdef"]))
    updates = rows(*[(key, 2, 1) for key in "abcdef"])
    open_table(7).merge(updates, updates.select("key"))
    assert b.rows_of(open_table(5).read(), "value") == [(2,)] * 6


def test_earlier_input_directory_takes_precedence(spark, tmp_path):
    landing_dir = b.write_tables(
        tmp_path / "landing",
        watched_stops=b.make_watched_stops("A"),
        raw_arrivals=[b.make_poll("old", "07:00")],
    )
    snapshots.open_history(
        b.make_inputs(spark, raw_arrivals=[b.make_poll("new", "07:00")]),
        str(tmp_path / "lake"),
    )
    inputs = Inputs(spark, [tmp_path / "lake", landing_dir])
    assert b.rows_of(inputs["raw_arrivals"], "bus_stop_code") == [("new",)]
    assert inputs["watched_stops"].count() == 1


def make_cluster_session(checkpoint_dir):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    return session


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(make_cluster_session(None))
    session = make_cluster_session("hdfs:///shared")
    scratch.get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def write_files(base_dir: Path, contents_by_path: dict[str, str]) -> str:
    for path, text in contents_by_path.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_text(text, encoding="utf-8")
    return str(base_dir)


def test_response_files_load_into_a_new_raw_table(spark, tmp_path):
    payload = '{\n "Services": [], "Notice": "é"\n}'
    epoch_micros = int(b.at("07:00").timestamp()) * 10**6
    responses = files.read_response_files(
        spark, write_files(tmp_path / "in", {f"4/{epoch_micros}/00042.json": payload})
    )
    watched_stops = b.make_dataframe(
        spark, "watched_stops", b.make_watched_stops("00042", collector=4)
    )
    raw = snapshots.ingest_snapshots(
        Inputs(spark, landed_responses=responses, watched_stops=watched_stops),
        str(tmp_path / "out"),
    )
    assert b.rows_of(
        raw.read(), "collector_id", "polled_at", "bus_stop_code", "payload"
    ) == [(4, b.at("07:00"), "00042", payload)]


def test_page_files_load_into_a_new_reference_table(spark, tmp_path):
    contents_by_path = {
        "1/BusStops/0.json": '{"value": [{"BusStopCode": "01"}]}',
        "1/BusStops/500.json": '{"value": []}',
    }
    pages = files.read_page_files(spark, write_files(tmp_path / "in", contents_by_path))
    reference_table = network.refresh_reference(
        Inputs(spark, reference_pages=pages), str(tmp_path / "out")
    )
    assert b.rows_of(reference_table.read(), "dataset", "payload") == [
        ("BusStops", '{"BusStopCode":"01"}')
    ]


def test_itinerary_reader_preserves_leading_zeros(spark, tmp_path):
    csv_text = "trip,route,leg,service_no,direction,board_stop,alight_stop\nto_work,A,1,07,2,00042,\n"
    legs = files.read_itineraries(
        spark, write_files(tmp_path, {"legs.csv": csv_text}), commuter_id=9
    )
    assert b.rows_of(legs) == [(9, "to_work", "A", 1, "07", 2, "00042", None)]
