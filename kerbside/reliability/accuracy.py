"""Accuracy of the app's ETA predictions against observed arrivals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag

from kerbside.functions.clock import (
    to_micros,
    micros_between,
    minutes_between,
    rounded_minutes,
)
from kerbside.functions.stats import exact_mean
from kerbside.models.tracking import BUSES_PER_POLL
from kerbside.network.corridors import get_route_positions
from kerbside.operators.ordered import with_lag_lead
from kerbside.operators.percentiles import exact_percentiles
from kerbside.operators.slices import TimeSlices
from kerbside.rules import CALL_KEY, LINE_KEY, SERIES_KEY

ERROR_QUANTILES = {"p10_minutes": 0.1, "median_minutes": 0.5, "p90_minutes": 0.9}
SETBACK_THRESHOLD = timedelta(minutes=1)
NEAR_MINUTES = 3
STUCK_THRESHOLD = timedelta(minutes=5)


def eta_accuracy(
    predictions: DataFrame, group_cols: Sequence[str] = ("horizon",)
) -> DataFrame:
    """Compute exact percentiles of the signed error of scored predictions, per group."""
    return exact_percentiles(
        predictions, group_cols, "error_minutes", ERROR_QUANTILES
    ).withColumnRenamed("n", "n_scored")


def eta_accuracy_by_service(predictions: DataFrame, n_polls: int = 0) -> DataFrame:
    """Compute bias, mean absolute error, share within one minute and p90 from a single error histogram.

    ``n_polls`` is the number of source polls and is used to size the tasks.
    """
    return exact_percentiles(
        predictions,
        ["service_no", "is_monitored", "horizon"],
        "error_minutes",
        {"p90_minutes": 0.9},
        expr("double(sum(error_minutes * weight)) / sum(weight) AS mean_error_minutes"),
        expr(
            "double(sum(abs(error_minutes) * weight)) / sum(weight) AS mean_abs_error_minutes"
        ),
        expr(
            "sum(if(abs(error_minutes) <= 1, weight, 0)) / sum(weight) AS within_1_min_share"
        ),
        n_rows=n_polls * BUSES_PER_POLL,
    ).withColumnRenamed("n", "n_scored")


def eta_drift(
    sightings: DataFrame,
    slices: TimeSlices,
    setback_threshold: timedelta = SETBACK_THRESHOLD,
) -> DataFrame:
    """Summarize each call's ETA revisions between consecutive sightings."""
    # Only sightings of time-sliced stops have been shuffled since tracking.
    n_shuffled = slices.n_rows * BUSES_PER_POLL if slices else 0
    return (
        with_lag_lead(
            sightings,
            CALL_KEY,
            ["polled_at"],
            slices.of("polled_at"),
            {"previous_eta": "eta"},
            n_rows=n_shuffled,
        )
        .filter("previous_eta IS NOT NULL")
        .withColumn("revision", micros_between("previous_eta", "eta"))
        .groupBy(*CALL_KEY, "call_id", "outcome")
        .agg(
            count("*").alias("n_revisions"),
            count_if(col("revision") > to_micros(setback_threshold)).alias(
                "n_setbacks"
            ),
            rounded_minutes("sum(revision)").alias("net_drift_minutes"),
            rounded_minutes("sum(abs(revision))").alias("total_drift_minutes"),
            rounded_minutes("max(revision)").alias("worst_revision_minutes"),
        )
        .drop(*CALL_KEY)
    )


def stuck_arriving_calls(
    sightings: DataFrame,
    near_minutes: int = NEAR_MINUTES,
    min_duration: timedelta = STUCK_THRESHOLD,
) -> DataFrame:
    """Return calls whose sightings under ``near_minutes`` away span at least ``min_duration``."""
    return (
        sightings.filter(col("minutes_away") < near_minutes)
        .groupBy("call_id", *SERIES_KEY, "outcome")
        .agg(
            F.min("polled_at").alias("near_from"),
            F.max("polled_at").alias("near_until"),
            count("*").alias("n_near"),
        )
        .filter(micros_between("near_from", "near_until") >= to_micros(min_duration))
        .withColumn("stuck_minutes", minutes_between("near_from", "near_until"))
        .select(
            "call_id",
            *SERIES_KEY,
            "near_from",
            "near_until",
            "stuck_minutes",
            "n_near",
            "outcome",
        )
    )


def delay_along_route(predictions: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the mean error at each stop on a line and its change from the previous stop with scored predictions."""
    route_window = Window.partitionBy(*LINE_KEY).orderBy(
        "stop_sequence", "bus_stop_code"
    )
    return (
        predictions.filter("error_minutes IS NOT NULL")
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_scored"),
            exact_mean("error_minutes").alias("mean_error_minutes"),
        )
        .join(get_route_positions(routes), list(SERIES_KEY))
        .select(
            "service_no",
            "bus_stop_code",
            "direction",
            "stop_sequence",
            "n_scored",
            "mean_error_minutes",
            lag("bus_stop_code").over(route_window).alias("previous_stop"),
            (
                col("mean_error_minutes") - lag("mean_error_minutes").over(route_window)
            ).alias("added_error_minutes"),
        )
    )


def aggregate_call_errors(sightings: DataFrame) -> DataFrame:
    """Return one row per call with its outcome and prediction error totals."""
    return sightings.groupBy(*CALL_KEY, "outcome", "arrived_at", "last_seen_at").agg(
        count("error_minutes").alias("n_scored"),
        F.sum("error_minutes").alias("net_error"),
        F.sum(F.abs("error_minutes")).alias("abs_error"),
    )
