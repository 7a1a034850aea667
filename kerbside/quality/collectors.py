"""Collector health checks for polling cadence and stop coverage. Only GPS coverage reads payloads."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lead,
    lit,
    sort_array,
)

from kerbside.functions.clock import (
    to_micros,
    micros_between,
    minutes_between,
    rounded_minutes,
    shift_timestamp,
    time_bucket,
)
from kerbside.functions.stats import fraction_true
from kerbside.operators.ordered import with_lag_lead
from kerbside.operators.slices import TimeSlices
from kerbside.rules import MAX_POLL_GAP, POLL_INTERVAL

SNAPSHOT_KEY = ["collector_id", "polled_at"]
COLLECTOR_STOP_KEY = ["collector_id", "bus_stop_code"]

ON_TIME_THRESHOLD = timedelta(minutes=5.5)
VOLUME_WINDOW = timedelta(hours=2)
STALE_MINUTES = 15
LOW_VOLUME_SHARE = 0.9


def poll_gaps(
    raw: DataFrame, on_time_threshold: timedelta = ON_TIME_THRESHOLD
) -> DataFrame:
    """Return each collector's longest gap between snapshots and its share of gaps within ``on_time_threshold``."""
    snapshots = raw.select(*SNAPSHOT_KEY).distinct()
    slices = TimeSlices.measure(snapshots, *SNAPSHOT_KEY)
    return (
        with_lag_lead(
            snapshots,
            ["collector_id"],
            ["polled_at"],
            slices.of("polled_at"),
            {"previous": "polled_at"},
        )
        .withColumn("gap", micros_between("previous", "polled_at"))
        .groupBy("collector_id")
        .agg(
            count("*").alias("n_snapshots"),
            F.min("polled_at").alias("first_polled_at"),
            F.max("polled_at").alias("last_polled_at"),
            fraction_true(col("gap") <= to_micros(on_time_threshold)).alias(
                "on_time_share"
            ),
            rounded_minutes("max(gap)").alias("longest_gap_minutes"),
        )
    )


def polls_to_intervals(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(
        "bus_stop_code",
        "polled_at AS first_polled_at",
        "polled_at AS last_polled_at",
        "1L AS n_polls",
    )


def merge_intervals(
    intervals: DataFrame, max_gap: timedelta = MAX_POLL_GAP
) -> DataFrame:
    """Merge each stop's polling intervals that overlap or are at most ``max_gap`` apart.

    Intervals that start in the same ``max_gap``-wide bucket always merge, so they are pre-aggregated map-side.
    This limits the window input to about 200 rows per stop per day, regardless of polling frequency.
    """
    interval_aggs = [
        F.min("first_polled_at").alias("first_polled_at"),
        F.max("last_polled_at").alias("last_polled_at"),
        F.sum("n_polls").alias("n_polls"),
    ]
    stop_window = Window.partitionBy("bus_stop_code").orderBy("first_polled_at")
    covered_until = F.max("last_polled_at").over(
        stop_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(
            "bus_stop_code", time_bucket("first_polled_at", to_micros(max_gap))
        )
        .agg(*interval_aggs)
        .withColumn(
            "follows_gap",
            micros_between(covered_until, "first_polled_at") > to_micros(max_gap),
        )
        .withColumn(
            "spell",
            count_if("follows_gap").over(
                stop_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("bus_stop_code", "spell")
        .agg(*interval_aggs)
        .drop("spell")
    )


def outage_windows(
    raw: DataFrame,
    max_gap: timedelta = MAX_POLL_GAP,
    interval: timedelta = POLL_INTERVAL,
) -> DataFrame:
    """Return the gaps between each stop's merged polling intervals."""
    stop_window = Window.partitionBy("bus_stop_code").orderBy("first_polled_at")
    gap_micros = micros_between("gap_start", "gap_end")
    interval_micros = to_micros(interval)
    return (
        merge_intervals(polls_to_intervals(raw), max_gap)
        .select(
            "bus_stop_code",
            col("last_polled_at").alias("gap_start"),
            lead("first_polled_at").over(stop_window).alias("gap_end"),
        )
        .filter("gap_end IS NOT NULL")
        .withColumn("gap_minutes", minutes_between("gap_start", "gap_end"))
        .withColumn(
            "missed_polls",
            call_function(
                "div", gap_micros + interval_micros // 2, lit(interval_micros)
            )
            - 1,
        )
    )


def snapshot_completeness(raw: DataFrame, watched_stops: DataFrame) -> DataFrame:
    """Check snapshot completeness by stop count, then anti-join only incomplete snapshots to find missing stops."""
    expected_stops = watched_stops.select(
        *COLLECTOR_STOP_KEY, lit(True).alias("is_listed")
    ).distinct()
    polled_stops = raw.select(*SNAPSHOT_KEY, "bus_stop_code")
    snapshot_counts = (
        polled_stops.join(expected_stops, COLLECTOR_STOP_KEY, "left")
        .groupBy(*SNAPSHOT_KEY)
        .agg(expr("count(DISTINCT if(is_listed, bus_stop_code, NULL)) AS n_captured"))
        .join(
            expected_stops.groupBy("collector_id").agg(count("*").alias("n_expected")),
            "collector_id",
            "left",
        )
        .fillna({"n_expected": 0})
        .selectExpr(
            *SNAPSHOT_KEY,
            "n_expected",
            "n_captured",
            "n_expected = n_captured AS is_complete",
        )
    )
    missing_stops = (
        snapshot_counts.filter("NOT is_complete")
        .join(expected_stops, "collector_id")
        .join(polled_stops, polled_stops.columns, "left_anti")
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            array_join(sort_array(collect_list("bus_stop_code")), ",").alias(
                "missing_stops"
            )
        )
    )
    return snapshot_counts.join(missing_stops, SNAPSHOT_KEY, "left").fillna(
        {"missing_stops": ""}
    )


def freshness_and_volume(
    raw: DataFrame,
    watched_stops: DataFrame,
    as_of: Column,
    window: timedelta = VOLUME_WINDOW,
    interval: timedelta = POLL_INTERVAL,
) -> DataFrame:
    """Return the age of each watched stop's latest poll and the share of expected polls received in ``window``."""
    polls_as_of = raw.filter(col("polled_at") <= as_of)
    poll_stats = polls_as_of.groupBy(*COLLECTOR_STOP_KEY).agg(
        F.max("polled_at").alias("last_polled_at"),
        count_if(col("polled_at") > shift_timestamp(as_of, -window)).alias("n_polls"),
    )
    status_sql = f"""
        CASE WHEN last_polled_at IS NULL THEN 'never_polled'
             WHEN age_minutes > {STALE_MINUTES} THEN 'stale'
             WHEN volume_share < {LOW_VOLUME_SHARE} THEN 'low_volume'
             ELSE 'ok'
        END
    """
    return (
        watched_stops.select(*COLLECTOR_STOP_KEY)
        .distinct()
        .join(poll_stats, COLLECTOR_STOP_KEY, "left")
        .fillna({"n_polls": 0})
        .withColumn("as_of", as_of)
        .select(
            *COLLECTOR_STOP_KEY,
            "last_polled_at",
            minutes_between("last_polled_at", "as_of").alias("age_minutes"),
            "n_polls",
            (col("n_polls") / (window / interval)).alias("volume_share"),
        )
        .withColumn("status", expr(status_sql))
    )


def gps_coverage(arrivals: DataFrame, watched_stops: DataFrame) -> DataFrame:
    """Return the live GPS share per stop and slot, with subtotals by stop type and slot, and by stop type."""
    stop_types = watched_stops.groupBy("bus_stop_code").agg(
        F.min("stop_type").alias("stop_type")
    )
    grouping_sets = [
        ("stop_type", "bus_stop_code", "slot"),
        ("stop_type", "slot"),
        ("stop_type",),
    ]
    return (
        arrivals.groupBy("bus_stop_code", "slot", "is_monitored")
        .agg(count("*").alias("n"))
        .join(stop_types, "bus_stop_code", "left")
        .fillna({"stop_type": "unknown"})
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            expr("sum(n) AS n_predictions"),
            expr("sum(if(is_monitored, n, 0)) AS n_live"),
            expr(
                "sum(int(is_monitored) * n) / sum(if(is_monitored IS NULL, NULL, n)) AS live_share"
            ),
        )
    )
