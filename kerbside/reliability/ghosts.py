"""Metrics for ghost buses, which appear in the app but disappear from the feed before they are due."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from kerbside.functions.clock import is_weekday, local_hour, minutes_between
from kerbside.functions.stats import exact_mean, fraction_true
from kerbside.operators.ordered import with_lag_lead, with_running_aggregates
from kerbside.operators.slices import TimeSlices
from kerbside.rules import CALL_KEY, LOCAL_ZONE, SESSION_KEY

OUTCOMES = ("arrived", "vanished", "unknown")


def outcome_shares(
    calls: DataFrame, group_cols: Sequence[str] = ("bus_stop_code",)
) -> DataFrame:
    """Return the count and share of each outcome per group. Rolled-up columns are null in subtotal rows."""
    return (
        calls.rollup(*group_cols)
        .agg(
            count("*").alias("n_calls"),
            *[expr(f"count_if(outcome = '{name}') AS n_{name}") for name in OUTCOMES],
        )
        .selectExpr("*", *[f"n_{name} / n_calls AS {name}_share" for name in OUTCOMES])
    )


def ghost_rate_by_hour(calls: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return the share of calls that vanished, by service, weekday flag and local hour of the last ETA."""
    is_vanished = col("outcome") == "vanished"
    return (
        calls.filter("service_no IS NOT NULL")
        .groupBy(
            "service_no",
            is_weekday("last_eta", zone).alias("is_weekday"),
            local_hour("last_eta", zone).alias("local_hour"),
        )
        .agg(
            count("*").alias("n_calls"),
            count_if(is_vanished).alias("n_vanished"),
            fraction_true(is_vanished).alias("ghost_rate"),
            count_if(is_vanished & col("last_was_gps")).alias("n_vanished_live"),
            exact_mean(when(is_vanished, col("last_minutes_away"))).alias(
                "mean_minutes_away"
            ),
        )
    )


def ghost_streaks(calls: DataFrame, slices: TimeSlices) -> DataFrame:
    """Find streaks of consecutive vanished calls and the gap between the arrivals before and after each streak."""
    slice_id = slices.of_counter("bus_index")
    vanished_calls = with_lag_lead(
        calls.filter("service_no IS NOT NULL").select(
            *CALL_KEY, "outcome", "arrived_at", "last_eta"
        ),
        SESSION_KEY,
        ["bus_index"],
        slice_id,
        previous={"outcome_before": "outcome", "arrived_before": "arrived_at"},
        following={"arrived_after": "arrived_at"},
    ).filter("outcome = 'vanished'")
    streak_start = expr("if(outcome_before <=> 'vanished', NULL, bus_index)")
    gap_minutes = minutes_between(
        "min_by(arrived_before, bus_index)", "max_by(arrived_after, bus_index)"
    )
    return (
        with_running_aggregates(
            vanished_calls,
            SESSION_KEY,
            ["bus_index"],
            slice_id,
            maxima={"first_bus_index": streak_start},
        )
        .groupBy(*SESSION_KEY, "first_bus_index")
        .agg(
            F.max("bus_index").alias("last_bus_index"),
            count("*").alias("n_ghosts"),
            F.min("last_eta").alias("first_due_at"),
            gap_minutes.alias("hole_minutes"),
        )
    )
