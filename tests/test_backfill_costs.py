"""Test that a backfill runs tracking once, shares one poll shuffle across facts, and scans each file once to report."""

from __future__ import annotations

from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from kerbside import Models
from kerbside.ingest.archive import archive_dates
from kerbside.plans.backfill import FactsBackfill
from kerbside.session import BULK_WRITE_SETTINGS
from kerbside.sources.tables import Table
from tests import building as b
from tests.comparing import assert_same_rows
from tests.plans import get_physical_plan, shuffles, writes
from tests.traces import CLEAN_INPUT_TABLES, make_arrival_polls


def test_backfilled_predictions_need_no_join_or_extra_shuffle(spark, tmp_path):
    inputs = b.make_inputs(spark, **CLEAN_INPUT_TABLES)
    job = FactsBackfill(inputs, str(tmp_path))
    archive_dates(inputs["raw_arrivals"], job.archive)
    with writes() as dfs_by_path:
        job.run(b.at("12:00", -1).date(), b.THURSDAY)
    df = dfs_by_path[f"{tmp_path}/fct_predictions/commit=1"]
    assert [keys for keys, _ in shuffles(df)] == [
        "bus_stop_code, service_no"
    ] and "Join" not in get_physical_plan(df)
    assert_same_rows(
        job.tables["fct_predictions"].read().drop("utc_date"),
        Models(inputs).fct_predictions,
    )


def test_facts_reuse_cached_polls_without_shuffling_and_cache_is_released(
    spark, tmp_path
):
    inputs = b.make_inputs(spark, **CLEAN_INPUT_TABLES)
    job = FactsBackfill(inputs, str(tmp_path))
    plans = {}
    archive_dates(inputs["raw_arrivals"], job.archive)
    original_overwrite = Table.overwrite_partitions

    def capture_plan(table, df, *args, **kwargs):
        plans[df] = get_physical_plan(df)
        original_overwrite(table, df, *args, **kwargs)

    with mock.patch.object(Table, "overwrite_partitions", capture_plan):
        job.run(b.THURSDAY, b.THURSDAY)
    assert len(plans) == 3
    for df, plan in plans.items():
        assert (
            "InMemoryTableScan" in plan
            and "Exchange hashpartitioning" not in plan.split("InMemoryTableScan")[0]
        )
        assert "InMemoryTableScan" not in get_physical_plan(df.select("*"))


def test_bulk_write_settings_apply_only_during_backfill(spark, tmp_path):
    session = b.make_session(spark, {})
    for key in BULK_WRITE_SETTINGS:
        session.conf.unset(key)
    inputs = b.make_inputs(session, **CLEAN_INPUT_TABLES)
    job = FactsBackfill(inputs, str(tmp_path))
    archive_dates(inputs["raw_arrivals"], job.archive)
    job.run(b.at("12:00", -1).date(), b.THURSDAY)
    parquet_file = pq.ParquetFile(next(tmp_path.glob("fct_predictions/*/*/*.parquet")))
    assert parquet_file.schema.column(0).physical_type == "INT64"
    assert not any(session.conf.get(key, None) for key in BULK_WRITE_SETTINGS)


@pytest.fixture
def backfilled(spark, tmp_path):
    """Return a job that has overwritten the second of two date partitions in tables with every row duplicated."""
    polls = CLEAN_INPUT_TABLES["raw_arrivals"] + make_arrival_polls(
        "C", "7A", ["09:00", "09:10"]
    )
    inputs = b.make_inputs(spark, **CLEAN_INPUT_TABLES | {"raw_arrivals": polls})
    job = FactsBackfill(inputs, str(tmp_path))
    models = Models(inputs)
    archive_dates(inputs["raw_arrivals"], job.archive)
    for name, table in job.tables.items():
        table.overwrite(models[name])
        table.append(table.read())
    job.run(b.THURSDAY, b.THURSDAY)
    return job


def test_report_scans_unchanged_partitions_once_without_eager_counts(spark, backfilled):
    with mock.patch.object(type(spark.range(0)), "count", side_effect=AssertionError):
        report_df = backfilled.report()
    assert get_physical_plan(report_df).count("FileScan") == 3 * len(backfilled.tables)
    expected = [
        (
            (name, day, n, n // 2, n // 2, 0)
            if day == b.THURSDAY
            else (name, day, n, n, 0, 0)
        )
        for name, table in backfilled.tables.items()
        for day, n in table.read(as_of=2).groupBy("utc_date").count().collect()
    ]
    assert b.rows_of(report_df) == sorted(expected)


def test_report_includes_later_writes_and_excludes_null_dates(backfilled):
    calls_table = backfilled.tables["fct_bus_calls"]
    wednesday = b.at("12:00", -1).date()
    wednesday_df = calls_table.read([wednesday]).drop("utc_date")
    calls_table.append(
        wednesday_df.union(wednesday_df.withColumn("last_seen_at", lit(None)))
    )
    report_df = backfilled.report().filter("model = 'fct_bus_calls'").drop("model")
    n = wednesday_df.count()
    assert [row for row in b.rows_of(report_df) if row[0] != b.THURSDAY] == [
        (wednesday, n, 2 * n, 0, n)
    ]
