"""Jobs that maintain tables in ``output``. Rerunning a job on the same folder resumes where it stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.ingest import snapshots
from kerbside.models.catalog import Models
from kerbside.operators.joins import union_all
from kerbside.plans.daily import DailyRefresh, compute_delivery_id
from kerbside.plans.from_files import MATERIALIZED_MODELS
from kerbside.plans.incremental import CallHistory, staged_table, update_staging
from kerbside.plans.warehouse import Warehouse
from kerbside.quality.quarantine import screen_arrivals, screen_reference
from kerbside.session import BULK_WRITE_SETTINGS, defaults_meanwhile
from kerbside.sources.inputs import DataDir, Inputs
from kerbside.sources.scratch import resolve_output_dir, spool
from kerbside.sources.storage import Folder
from kerbside.sources.summaries import create_local_dataframe
from kerbside.sources.tables import COMMIT_COLUMN, Table


def warehouse_run(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    strict: bool = False,
    by_date: bool = False,
) -> DataFrame:
    """Rebuild and publish all twelve models, and return their row counts."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output), by_date)
    results = warehouse.build(Models.over(spark, data_dir, strict))
    rows = [
        (
            result.model.name,
            result.model.layer,
            result.model.materialized,
            result.n_rows,
        )
        for result in results
    ]
    return create_local_dataframe(
        spark, rows, "model string, layer string, materialized string, n_rows bigint"
    )


def warehouse_gated_build(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    strict: bool = False,
    by_date: bool = False,
) -> DataFrame:
    """Rebuild the models with data quality checks, skipping everything downstream of a failed model."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output), by_date)
    results = warehouse.build(Models.over(spark, data_dir, strict), gated=True)
    rows = [
        (result.model.name, result.status, result.n_rows, result.n_failed_checks)
        for result in results
    ]
    return create_local_dataframe(
        spark,
        rows,
        "model string, status string, n_rows bigint, n_failed_checks bigint",
    )


def raw_quarantine(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Quarantine raw rows that would fail staging or its checks, and run the gated build on the rest.

    Return all raw rows, with a ``reason`` for those that were quarantined.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_dir(spark, output)
    output_dfs = []
    with defaults_meanwhile(spark, BULK_WRITE_SETTINGS):
        for name, validate in (
            ("raw_arrivals", screen_arrivals),
            ("raw_reference", screen_reference),
        ):
            validated = validate(inputs[name])
            clean_table, quarantine_table = (
                Table(spark, f"{folder}/{subdir}/{name}")
                for subdir in ("clean", "quarantine")
            )
            quarantine_table.overwrite(validated.filter("reason IS NOT NULL"))
            clean_table.overwrite(validated.filter("reason IS NULL").drop("reason"))
            output_dfs += [clean_table.read(), quarantine_table.read()]
        models = Models.over(spark, [f"{folder}/clean", *inputs.folders])
        for name in MATERIALIZED_MODELS:
            models.use(name, spool(models[name]))
        Warehouse(spark, f"{folder}/warehouse").build(
            models, gated=True, count_rows=False
        )
    return union_all(output_dfs).selectExpr(
        "coalesce(dataset, 'arrivals') AS source",
        "id",
        "sha2(payload, 256) AS payload_sha256",
        "reason",
    )


def incremental_staging(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Stage the raw history, then ingest the landed responses and stage them incrementally.

    ``is_new`` flags the rows appended since the last full build.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_dir(spark, output)
    staged = staged_table(spark, folder)
    update_staging(snapshots.open_history(inputs, folder), staged)
    raw = snapshots.ingest_snapshots(inputs, folder)
    # Repeat until there are no new raw commits to process.
    while update_staging(raw, staged):
        continue
    columns = [
        "polled_at",
        "bus_stop_code",
        "service_no",
        "slot",
        "estimated_arrival",
        "minutes_away",
        "is_monitored",
    ]
    full_build_version = staged.last_commit().rewritten
    return staged.read(with_commit=True).select(
        *columns, (col(COMMIT_COLUMN) > full_build_version).alias("is_new")
    )


def incremental_calls(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Ingest the landed responses, merge them into the stored bus calls and return the changed calls.

    Resuming or rerunning with the same input returns the same changes.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_dir(spark, output)
    history = CallHistory(spark, folder)
    runs = Folder(spark, f"{folder}/runs")
    start_marker = f"merge-{compute_delivery_id(inputs, ['raw_arrivals', 'landed_responses', 'watched_stops'])}"
    if not runs.exists(start_marker):
        runs.write_marker(start_marker, {"changes_version": history.changes.version()})
    # Finish any interrupted merge at its original raw version first, or its changes would be logged twice.
    history.update(
        snapshots.raw_table(spark, folder)
        if history.is_built()
        else snapshots.open_history(inputs, folder)
    )
    history.update(snapshots.ingest_snapshots(inputs, folder))
    return history.changes.read(after=runs.read_marker(start_marker)["changes_version"])


def scorecard_refresh(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Run the daily pipeline on the landed input and return the scorecard with each row's ``change_type``."""
    return DailyRefresh(
        Inputs(spark, data_dir), resolve_output_dir(spark, output)
    ).run()
