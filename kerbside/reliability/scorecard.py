"""Daily dashboard table of ghost bus, prediction error and headway metrics per service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_if, expr

from kerbside.functions.clock import local_date
from kerbside.functions.stats import exact_mean
from kerbside.models.facts import compute_headways, with_schedule
from kerbside.operators.joins import union_all
from kerbside.operators.slices import TimeSlices
from kerbside.reliability.regularity import OVER_SCHEDULE
from kerbside.rules import CALL_KEY, LOCAL_ZONE
from kerbside.sources.scratch import checkpoint
from kerbside.sources.tables import Table

SCORECARD_KEY = ("service_no", "local_date")
COUNT_COLUMNS = (
    "n_calls",
    "n_arrived",
    "n_vanished",
    "n_scored",
    "n_headways",
    "n_over",
)


def scorecard_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/service_daily_scorecard", partition_by="local_date")


def _error_totals() -> list[Column]:
    return [
        count("error_minutes").alias("n_scored"),
        F.sum(F.abs("error_minutes")).alias("abs_error"),
    ]


def compute_daily_errors(sightings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Count scored predictions and sum their absolute errors per service and local poll date."""
    return sightings.groupBy(
        "service_no", local_date("polled_at", zone).alias("local_date")
    ).agg(*_error_totals())


def recover_daily_errors(scorecard: DataFrame) -> DataFrame:
    """Reconstruct the output of :func:`compute_daily_errors` from scorecard rows.

    Errors are multiples of 0.1 minutes, so rounding restores the exact total.
    """
    return scorecard.selectExpr(
        *SCORECARD_KEY,
        "n_scored",
        "cast(mean_abs_error_minutes * n_scored AS decimal(22,1)) AS abs_error",
    )


def assemble_scorecard(
    calls: DataFrame,
    errors: DataFrame,
    timetables: DataFrame,
    slices: TimeSlices,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Aggregate metrics per service and local date. Calls are dated by last sighting and headways by arrival."""
    calls = calls.filter("service_no IS NOT NULL")
    headways = with_schedule(
        compute_headways(calls, slices), timetables, "arrived_at", zone
    )

    def select_with_date(
        df: DataFrame, timestamp_col: str, *measures: str
    ) -> DataFrame:
        return df.select(
            "service_no", local_date(timestamp_col, zone).alias("local_date"), *measures
        )

    metric_inputs = [
        select_with_date(calls, "last_seen_at", "outcome"),
        select_with_date(
            headways, "arrived_at", "headway_minutes", "scheduled_max_minutes"
        ),
        errors.filter("n_scored > 0").select(*SCORECARD_KEY, "n_scored", "abs_error"),
    ]
    return (
        union_all(metric_inputs)
        .groupBy(*SCORECARD_KEY)
        .agg(
            expr("count(outcome) AS n_calls"),
            expr("count_if(outcome = 'arrived') AS n_arrived"),
            expr("count_if(outcome = 'vanished') AS n_vanished"),
            expr("coalesce(sum(n_scored), 0) AS n_scored"),
            expr("double(sum(abs_error)) / sum(n_scored) AS mean_abs_error_minutes"),
            count("headway_minutes").alias("n_headways"),
            exact_mean("headway_minutes").alias("mean_headway_minutes"),
            count_if(expr(OVER_SCHEDULE)).alias("n_over"),
        )
    )


def build_daily_scorecard(
    sightings: DataFrame,
    timetables: DataFrame,
    slices: TimeSlices,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Build the scorecard in a single pass over the sightings by pre-aggregating to one row per call and date."""
    group_keys = [
        *CALL_KEY,
        "outcome",
        "arrived_at",
        "last_seen_at",
        local_date("polled_at", zone).alias("local_date"),
    ]
    is_last_day = bool_or("is_ground_truth").alias("is_last_day")
    daily_calls = checkpoint(
        sightings.groupBy(*group_keys).agg(is_last_day, *_error_totals())
    )
    return assemble_scorecard(
        daily_calls.filter("is_last_day"), daily_calls, timetables, slices, zone
    )
