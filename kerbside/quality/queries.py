"""Data quality reports over the raw tables in a data directory."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.clock import shift_timestamp
from kerbside.models.catalog import TRACKING_INPUT_COLUMNS, Models
from kerbside.models.tracking import OBSERVATION_INPUT_COLUMNS
from kerbside.operators.joins import diff_rows
from kerbside.quality import alerts, checks, collectors, sensitivity, tracking
from kerbside.sources.inputs import DataDir, Inputs
from kerbside.sources.scratch import checkpoint, resolve_output_dir


def _load_staged_models(spark: SparkSession, data_dir: DataDir) -> Models:
    models = Models.over(spark, data_dir)
    models.keep("stg_arrivals", *TRACKING_INPUT_COLUMNS)
    return models


def quality_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the result of every model check, including those that pass."""
    return checks.quality_report(_load_staged_models(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the keys that violate a model's uniqueness constraint."""
    return checks.duplicate_keys(_load_staged_models(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return row and null counts for each required model column."""
    return checks.null_counts(_load_staged_models(spark, data_dir))


def unaccepted_values(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the slots, trips and routes that fail an accepted-values check."""
    return checks.unaccepted_values(Models.over(spark, data_dir))


def orphan_route_stops(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the route rows that reference an unknown stop."""
    return checks.orphan_route_stops(Models.over(spark, data_dir))


def invalid_commute_legs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the commute legs that cannot be travelled as defined, with the reason for each."""
    return checks.invalid_commute_legs(Models.over(spark, data_dir))


def poll_gaps(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each collector's share of on-time snapshots and its longest gap."""
    return collectors.poll_gaps(Inputs(spark, data_dir)["raw_arrivals"])


def outage_windows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the intervals longer than seven minutes in which no collector polled a stop."""
    return collectors.outage_windows(Inputs(spark, data_dir)["raw_arrivals"])


def snapshot_completeness(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report which of a collector's watched stops are missing from each snapshot."""
    inputs = Inputs(spark, data_dir)
    return collectors.snapshot_completeness(
        inputs["raw_arrivals"], inputs["watched_stops"]
    )


def freshness_and_volume(
    spark: SparkSession, data_dir: DataDir, as_of: datetime | None = None
) -> DataFrame:
    """Report the age of each watched stop's latest poll and its poll count over the last two hours."""
    models = Models.over(spark, data_dir, now=as_of)
    return collectors.freshness_and_volume(
        models.inputs["raw_arrivals"], models.inputs["watched_stops"], models.as_of
    )


def gps_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the share of predictions backed by live GPS, by stop type, stop and slot."""
    models = Models.over(spark, data_dir)
    return collectors.gps_coverage(models.stg_arrivals, models.inputs["watched_stops"])


def tracking_confidence(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report how often the tracker's match between polls was ambiguous or poor, per stop and service."""
    return tracking.tracking_confidence(Models.over(spark, data_dir).tracked_polls)


def collector_agreement(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report how well each collector agrees with others that poll the same stop within a minute of it."""
    return tracking.collector_agreement(Inputs(spark, data_dir)["raw_arrivals"])


def feed_health_alerts(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Update stale, low-volume and missing feed alerts through ``as_of`` (default: an hour after the latest poll)."""
    models = Models.over(spark, data_dir, now=as_of)
    now = models.as_of if as_of else shift_timestamp(models.as_of, timedelta(hours=1))
    table = alerts.alert_table(spark, resolve_output_dir(spark, output))
    current_alerts = alerts.feed_health_alerts(
        models.inputs["raw_arrivals"], models.inputs["watched_stops"], now
    )
    changes = checkpoint(diff_rows(table.read(), current_alerts, alerts.ALERT_KEY))
    table.merge(
        changes.filter("new IS NOT NULL").select("new.*"),
        changes.select(*alerts.ALERT_KEY),
    )
    return table.read().drop("opened_date")


def tracking_sensitivity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report outcomes and headways when the session gap, arrival tolerance or time zone is varied, one at a time."""
    return sensitivity.tracking_sensitivity(Models.over(spark, data_dir))


def polling_rate_tradeoff(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the bytes saved and arrivals detected per stop when polling every 5, 10 or 15 minutes."""
    return sensitivity.polling_rate_tradeoff(Models.over(spark, data_dir))
