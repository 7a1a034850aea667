"""Headway regularity metrics and their effect on rider wait times."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
)

from kerbside.functions.clock import is_weekday, service_period, shift_timestamp
from kerbside.functions.stats import (
    exact_mean,
    random_arrival_wait,
    coefficient_of_variation,
)
from kerbside.models.facts import FREQUENCY_COLUMNS, infer_stop_direction
from kerbside.operators.ordered import with_lag_lead, with_running_aggregates
from kerbside.operators.percentiles import exact_percentiles
from kerbside.operators.slices import TimeSlices
from kerbside.rules import LINE_KEY, SERIES_KEY, SESSION_KEY
from kerbside.sources.scratch import checkpoint

OVER_SCHEDULE = "headway_minutes > scheduled_max_minutes"
BUNCHED_MINUTES = 2
MIN_HEADWAYS = 20
WORST_WINDOW = timedelta(minutes=60)
# Shares are ranked within this many buckets first, to avoid sorting a whole period in a single task.
RANK_BANDS = 1024


def flag_bunching(
    headways: DataFrame, slices: TimeSlices, threshold_minutes: float = BUNCHED_MINUTES
) -> DataFrame:
    """Add ``is_bunched``, true if a headway is at most ``threshold_minutes`` and the next is over schedule."""
    lead_columns = {
        "next_headway_minutes": "headway_minutes",
        "next_scheduled_minutes": "scheduled_max_minutes",
    }
    is_bunched = expr(
        f"headway_minutes <= {threshold_minutes} AND next_headway_minutes > next_scheduled_minutes"
    )
    with_next_headway = with_lag_lead(
        headways,
        SESSION_KEY,
        ["arrived_at", "bus_index"],
        slices.of("arrived_at"),
        following=lead_columns,
    )
    return with_next_headway.withColumn("is_bunched", is_bunched)


def bunching_events(
    headways: DataFrame, slices: TimeSlices, threshold_minutes: float = BUNCHED_MINUTES
) -> DataFrame:
    """Return one row per bunched pair, with the next headway and the scheduled maximum it exceeded."""
    return (
        flag_bunching(headways, slices, threshold_minutes)
        .filter("is_bunched")
        .selectExpr(
            *SESSION_KEY,
            "arrived_at",
            "headway_minutes",
            "next_headway_minutes",
            "next_scheduled_minutes AS scheduled_max_minutes",
        )
    )


def reliability_ranking(headways: DataFrame, slices: TimeSlices) -> DataFrame:
    """Dense-rank services within each period by their share of headways over schedule, highest first."""
    service_stats = checkpoint(
        flag_bunching(headways, slices)
        .groupBy("period", "service_no")
        .agg(
            count("scheduled_max_minutes").alias("n_headways"),
            count_if(expr(OVER_SCHEDULE)).alias("n_over"),
            count_if("is_bunched").alias("n_bunching"),
        )
        .filter("n_headways > 0")
        .withColumn("over_share", try_divide("n_over", "n_headways"))
    )
    ranks = with_running_aggregates(
        service_stats.select("period", "over_share").distinct(),
        ["period"],
        [desc("over_share")],
        floor(col("over_share") * -RANK_BANDS),
        sums={"rank": lit(1)},
    )
    return service_stats.join(ranks, ["period", "over_share"]).selectExpr(
        "period",
        "service_no",
        "n_headways",
        "n_over",
        "over_share",
        "int(rank) AS unreliability_rank",
        "n_bunching",
    )


def rider_wait_times(headways: DataFrame) -> DataFrame:
    """Compute headway variability and the expected and excess wait of a random rider, per series and period."""
    headway = col("headway_minutes")
    return (
        headways.filter("service_no IS NOT NULL")
        .groupBy(*SERIES_KEY, "period")
        .agg(
            count("*").alias("n_headways"),
            exact_mean(headway).alias("mean_headway_minutes"),
            coefficient_of_variation(headway).alias("headway_cv"),
            random_arrival_wait(headway).alias("expected_wait_minutes"),
            (random_arrival_wait(headway) - F.max("scheduled_max_minutes") / 2).alias(
                "excess_wait_minutes"
            ),
        )
    )


def reliability_rollup(headways: DataFrame, services: DataFrame) -> DataFrame:
    """Cube headway metrics over operator, period and day type, pre-aggregating by service to reduce the input."""
    operators = services.groupBy("service_no").agg(F.min("operator").alias("operator"))
    return (
        headways.groupBy("service_no", "period", "is_weekday")
        .agg(
            count("*").alias("n"),
            F.sum("headway_minutes").alias("minutes"),
            count("scheduled_max_minutes").alias("n_scheduled"),
            count_if(expr(OVER_SCHEDULE)).alias("n_over"),
        )
        .join(operators, "service_no", "left")
        .fillna({"operator": "unknown"})
        .cube("operator", "period", "is_weekday")
        .agg(
            expr("sum(n) AS n_headways"),
            expr("count(DISTINCT service_no) AS n_services"),
            expr("double(sum(minutes)) / sum(n) AS mean_headway_minutes"),
            expr("try_divide(sum(n_over), sum(n_scheduled)) AS over_share"),
        )
    )


def worst_service_hour(
    headways: DataFrame, slices: TimeSlices, window: timedelta = WORST_WINDOW
) -> DataFrame:
    """Find the sliding window with the most minutes over schedule for each series.

    Each headway's excess is added to a running total at arrival and subtracted one window later. This needs one
    sort, whereas a sliding frame would re-aggregate the whole window for every row.
    """
    excess = expr("greatest(headway_minutes - scheduled_max_minutes, 0)")
    entry_delta = struct(
        col("arrived_at").alias("at"), excess.alias("excess"), lit(1).alias("n")
    )
    exit_delta = struct(
        shift_timestamp("arrived_at", window).alias("at"),
        (-excess).alias("excess"),
        lit(-1).alias("n"),
    )
    deltas = (
        headways.filter("scheduled_max_minutes IS NOT NULL")
        .select(*SERIES_KEY, inline(array(entry_delta, exit_delta)))
        .groupBy(*SERIES_KEY, "at")
        .agg(
            F.sum("excess").alias("excess"),
            F.sum("n").alias("n"),
            expr("max(n) = 1 AS is_arrival"),
        )
    )
    return (
        with_running_aggregates(
            deltas,
            SERIES_KEY,
            ["at"],
            slices.of("at"),
            sums={"lost": "excess", "n_headways": "n"},
        )
        .filter("is_arrival AND lost > 0")
        .groupBy(*SERIES_KEY)
        .agg(expr("min(struct(-lost AS rank, at, lost, n_headways)) AS worst"))
        .selectExpr(
            *SERIES_KEY,
            "worst.at AS window_end",
            "cast(worst.lost AS decimal(12,1)) AS excess_minutes",
            "worst.n_headways",
        )
    )


def honest_frequencies(
    headways: DataFrame, routes: DataFrame, services: DataFrame, zone: str
) -> DataFrame:
    """Compare the published headway range with the observed p10-p90 range, per line and weekday period.

    ``verdict`` classifies the median headway relative to the published range.
    """
    stack_args = ", ".join(
        f"'{period}', {name}_min, {name}_max"
        for period, name in FREQUENCY_COLUMNS.items()
    )
    published = (
        services.selectExpr(
            *LINE_KEY,
            f"stack({len(FREQUENCY_COLUMNS)}, {stack_args}) AS (period, low, high)",
        )
        .groupBy(*LINE_KEY, "period")
        .agg(
            F.min(least("low", "high")).alias("published_min"),
            F.max(greatest("low", "high")).alias("published_max"),
        )
    )
    weekday_headways = (
        headways.filter(is_weekday("arrived_at", zone))
        .join(infer_stop_direction(routes).dropna(), list(SERIES_KEY))
        .withColumn("period", service_period("arrived_at", zone))
    )
    verdict = f"""
        CASE WHEN n < {MIN_HEADWAYS} THEN 'too_few'
             WHEN published_max IS NULL THEN 'unpublished'
             WHEN median > published_max THEN 'less_frequent'
             WHEN median < published_min THEN 'more_frequent'
             ELSE 'as_published'
        END
    """
    quantiles = {"p10": 0.1, "median": 0.5, "p90": 0.9}
    return (
        exact_percentiles(
            weekday_headways, [*LINE_KEY, "period"], "headway_minutes", quantiles
        )
        .withColumns({name: F.round(name, 6) for name in quantiles})
        .join(published, [*LINE_KEY, "period"], "left")
        .selectExpr(
            *LINE_KEY,
            "period",
            "n AS n_headways",
            "published_min",
            "published_max",
            "floor(p10) AS observed_min",
            "ceil(p90) AS observed_max",
            "median AS median_minutes",
            f"{verdict} AS verdict",
        )
    )
