"""Append collectors' landed responses to the raw history.

Responses are validated and selected on narrow rows without the bodies. Only bodies that will be saved are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from kerbside.functions.clock import utc_date
from kerbside.models import feed
from kerbside.operators.joins import union_all
from kerbside.rules import POLL_KEY
from kerbside.sources.inputs import Inputs, fingerprint_expr
from kerbside.sources.rejects import quarantine_rejects
from kerbside.sources.schemas import SCHEMAS
from kerbside.sources.scratch import checkpoint
from kerbside.sources.tables import Table

RUN_KEY = ["collector_id", "polled_at"]

REJECTION_REASON_SQL = """
    CASE WHEN http_status IS NULL THEN 'timeout'
         WHEN http_status <> 200 THEN 'http_error'
         WHEN polled_at IS NULL THEN 'no_poll_time'
         WHEN is_watched IS NULL THEN 'stop_not_watched'
         WHEN n_services IS NULL THEN 'bad_body'
    END
"""


def raw_table(spark: SparkSession, folder: str) -> Table:
    """Return the raw table, partitioned by poll date. Rows loaded from a response record its ID and landing time."""
    schema = f"{SCHEMAS['raw_arrivals']}, response_id bigint, landed_at timestamp, poll_date date"
    return Table(
        spark,
        f"{folder}/raw_arrivals",
        schema,
        "poll_date",
        utc_date("polled_at"),
        regroup=False,
    )


def open_history(inputs: Inputs, folder: str) -> Table:
    """Open the raw table in ``folder`` and backfill missing polls from the input history, if there is one.

    The table metadata stores a fingerprint per input date, and only dates whose fingerprint changed are scanned for
    missing polls. Backfilled rows get new IDs, like any other appended rows.
    """
    table = raw_table(inputs.spark, folder)
    empty_df = table.read(as_of=0).drop("poll_date")
    input_df = inputs["raw_arrivals"] if "raw_arrivals" in inputs else empty_df
    fingerprints = dict(
        input_df.groupBy(utc_date("polled_at").cast("string"))
        .agg(fingerprint_expr(*POLL_KEY))
        .collect()
    )
    stored_fingerprints = table.note("input", {})
    if not table.version():
        table.overwrite(union_all([empty_df, input_df]), input=fingerprints)
    elif changed_dates := [
        day for day in fingerprints if fingerprints[day] != stored_fingerprints.get(day)
    ]:
        missing = input_df.filter(
            utc_date("polled_at").cast("string").isin(changed_dates)
        ).join(table.read(changed_dates), list(POLL_KEY), "left_anti")
        _append(
            table,
            union_all([empty_df, missing]),
            None,
            input=stored_fingerprints | fingerprints,
        )
    return table


def _append(table: Table, df: DataFrame, tag: str | None, **metadata: object) -> None:
    """Append rows with IDs above the stored maximum. Only the previous append is scanned to find that maximum."""
    version, max_id = table.note("highest_id", (0, 0))
    max_id = max(max_id, table.read(after=version).agg(F.max("id")).first()[0] or 0)
    with_ids = df.withColumn("id", monotonically_increasing_id() + max_id + 1)
    table.append(with_ids, tag, highest_id=(table.version(), max_id), **metadata)


def validate_responses(landed: DataFrame, watched_stops: DataFrame) -> DataFrame:
    """Return one row per response, without its body. ``reason`` is set if it fails a response-level check."""
    watched_keys = watched_stops.select(
        "collector_id", "bus_stop_code", lit(True).alias("is_watched")
    ).distinct()
    return (
        landed.withColumn(
            "n_services", array_size(expr(feed.extract_services_json("body")))
        )
        .drop("body")
        .distinct()
        .join(watched_keys, ["collector_id", "bus_stop_code"], "left")
        .withColumn("reason", expr(REJECTION_REASON_SQL))
        .drop("is_watched")
    )


def abort_invalid_runs(validated: DataFrame) -> DataFrame:
    """Mark valid responses as ``run_aborted`` if their run has a malformed body, which makes the run unreliable."""
    aborted = (
        validated.filter("reason = 'bad_body'")
        .select(*RUN_KEY, lit("run_aborted").alias("run_reason"))
        .distinct()
    )
    return (
        validated.join(aborted, RUN_KEY, "left")
        .withColumn("reason", coalesce("reason", "run_reason"))
        .drop("run_reason")
    )


def select_new_responses(validated: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``response_id`` of the first valid response to land for each stop and poll not yet stored."""
    return (
        validated.filter("reason IS NULL")
        .groupBy(*POLL_KEY)
        .agg(
            F.min(struct("landed_at", "response_id"))["response_id"].alias(
                "response_id"
            )
        )
        .join(stored.select(*POLL_KEY), list(POLL_KEY), "left_anti")
        .select("response_id")
    )


def append_snapshots(
    table: Table, landed: DataFrame, validated: DataFrame, tag: str | None = None
) -> None:
    """Append new responses in one commit (first write wins). Only their date partitions are scanned for duplicates."""
    stored = table.read(table.partitions_of(validated))
    new_snapshots = (
        landed.join(select_new_responses(validated, stored), "response_id")
        .distinct()
        .selectExpr(
            "0L AS id",
            "polled_at",
            "bus_stop_code",
            "body AS payload",
            "collector_id",
            "response_id",
            "landed_at",
        )
    )
    _append(table, new_snapshots, tag)


def ingest_snapshots(inputs: Inputs, folder: str) -> Table:
    """Load ``landed_responses`` into the raw table in ``folder`` and quarantine rejects in ``skipped_responses``."""
    table = open_history(inputs, folder)
    landed = inputs["landed_responses"]
    validated = abort_invalid_runs(
        checkpoint(validate_responses(landed, inputs["watched_stops"]))
    )
    quarantine_rejects(
        validated.filter("reason IS NOT NULL"),
        Table(inputs.spark, f"{folder}/skipped_responses"),
    )
    append_snapshots(table, landed, validated)
    return table


def build_run_report(
    landed: DataFrame, watched_stops: DataFrame, stored: DataFrame
) -> DataFrame:
    """Build a dry-run report of the ingestion outcome for each polling run."""
    validated = abort_invalid_runs(
        checkpoint(validate_responses(landed, watched_stops))
    )
    is_valid_response = "reason IS NULL OR reason = 'run_aborted'"
    status = "CASE WHEN n_bad_bodies > 0 THEN 'aborted' WHEN n_saved > 0 THEN 'saved' ELSE 'nothing_new' END"
    return (
        validated.join(
            select_new_responses(validated, stored).withColumn("is_saved", lit(True)),
            "response_id",
            "left",
        )
        .groupBy(*RUN_KEY)
        .agg(
            expr("count(*) AS n_responses"),
            expr("count_if(reason NOT IN ('bad_body', 'run_aborted')) AS n_skipped"),
            expr("count_if(reason = 'bad_body') AS n_bad_bodies"),
            expr(f"sum(if({is_valid_response}, n_services, 0)) AS n_services"),
            expr("count(is_saved) AS n_saved"),
        )
        .withColumn("status", expr(status))
    )
