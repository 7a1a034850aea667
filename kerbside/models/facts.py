"""Fact models derived from tracked buses: call outcomes, prediction errors and headways."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, expr, last, least, sequence, when

from kerbside.functions.clock import (
    is_weekday,
    to_local_timestamp,
    to_micros,
    minutes_between,
    service_period,
)
from kerbside.models.tracking import CALL_ID_EXPR
from kerbside.operators.ordered import UNBOUNDED_FRAME, with_lag_lead
from kerbside.operators.slices import TimeSlices
from kerbside.rules import (
    ARRIVAL_TOLERANCE,
    CALL_KEY,
    LINE_KEY,
    LOCAL_ZONE,
    SERIES_KEY,
    SESSION_KEY,
)

# Prediction horizon buckets, keyed by exclusive upper bound in minutes. The first matching bucket applies.
HORIZONS = {3: "0-3 min", 6: "3-6 min", 10: "6-10 min", 15: "10-15 min"}
LAST_HORIZON = "15+ min"

# Number of salt buckets, which caps how many tasks process the sightings of a single call at a hub.
CALL_SALTS = 64

FREQUENCY_COLUMNS = {
    "AM peak": "am_peak_freq",
    "AM off-peak": "am_offpeak_freq",
    "PM peak": "pm_peak_freq",
    "PM off-peak": "pm_offpeak_freq",
}
MAX_HEADWAY_COLUMNS = {
    period: f"{prefix}_max" for period, prefix in FREQUENCY_COLUMNS.items()
}

PREDICTION_COLUMNS = (
    "polled_at",
    *SERIES_KEY,
    "call_id",
    "slot",
    "predicted_arrival",
    "minutes_away",
    "is_monitored",
    "outcome",
    "arrived_at",
    "is_ground_truth",
    "error_minutes",
    "horizon",
)
HEADWAY_COLUMNS = (
    *SERIES_KEY,
    "arrived_at",
    "arrived_at_sgt",
    "previous_arrived_at",
    "headway_minutes",
    "is_weekday",
    "period",
    "scheduled_max_minutes",
)


def summarize_calls(observations: DataFrame) -> DataFrame:
    """Aggregate observations to one row per call. ``last_*`` values come from the latest sighting, even if null."""
    return (
        observations.groupBy(*CALL_KEY)
        .agg(
            expr("min(polled_at) AS first_seen_at"),
            expr("max(polled_at) AS last_seen_at"),
            expr("count(*) AS n_sightings"),
            expr("max_by(eta, polled_at) AS last_eta"),
            expr("max_by(is_monitored, polled_at) AS last_was_gps"),
            expr("max_by(next_poll_in_session, polled_at) AS next_poll_after_last"),
        )
        .select(
            expr(CALL_ID_EXPR),
            *CALL_KEY,
            "first_seen_at",
            "last_seen_at",
            "n_sightings",
            "last_eta",
            "last_was_gps",
            minutes_between("last_seen_at", "last_eta").alias("last_minutes_away"),
            "next_poll_after_last",
        )
    )


def classify_outcome(
    calls: DataFrame, tolerance: timedelta = ARRIVAL_TOLERANCE
) -> DataFrame:
    """Classify a call as ``arrived`` if the bus left the feed when it was due, or ``vanished`` if it left earlier.

    The outcome is ``unknown`` if the session has no poll after the last sighting.
    """
    was_due = f"unix_micros(last_eta) - unix_micros(next_poll_after_last) <= {to_micros(tolerance)}"
    return calls.selectExpr(
        "*",
        f"if(next_poll_after_last IS NULL, 'unknown', if({was_due}, 'arrived', 'vanished')) AS outcome",
        f"if({was_due}, last_eta, NULL) AS arrived_at",
    )


def fct_bus_calls(
    observations: DataFrame, tolerance: timedelta = ARRIVAL_TOLERANCE
) -> DataFrame:
    """Return one row per call (a bus approaching a stop), with its outcome."""
    return classify_outcome(summarize_calls(observations), tolerance)


def attach_outcomes(
    observations: DataFrame, calls: DataFrame, slices: TimeSlices, *extra_cols: str
) -> DataFrame:
    """Join each sighting to its row in ``calls``. For time-sliced stops, the join key is salted by slice."""
    outcomes = calls.select(
        *CALL_KEY, "first_seen_at", "last_seen_at", "outcome", "arrived_at", *extra_cols
    )
    join_keys = list(CALL_KEY)
    if slices:
        first_slice = slices.of("first_seen_at")
        last_slice = slices.of("last_seen_at")
        exploded_slices = explode_outer(
            sequence(first_slice, least(last_slice, first_slice + CALL_SALTS - 1))
        )
        salt = expr(f"coalesce(pmod(salt, {CALL_SALTS}), 0)")
        outcomes = outcomes.withColumn("salt", exploded_slices).withColumn("salt", salt)
        observations = observations.withColumn(
            "salt", slices.of("polled_at")
        ).withColumn("salt", salt)
        join_keys.append("salt")
    return observations.join(outcomes, join_keys).drop("salt", "first_seen_at")


def infer_outcomes(
    observations: DataFrame, tolerance: timedelta = ARRIVAL_TOLERANCE
) -> DataFrame:
    """Compute the result of :func:`attach_outcomes` for unsliced series, using a window to avoid a join and shuffle."""
    call_window = (
        Window.partitionBy(*CALL_KEY).orderBy("polled_at").rowsBetween(*UNBOUNDED_FRAME)
    )
    last_value_cols = {
        "last_seen_at": "polled_at",
        "last_eta": "eta",
        "next_poll_after_last": "next_poll_in_session",
    }
    sightings = observations.filter("service_no IS NOT NULL").withColumns(
        {
            output_col: last(source_col).over(call_window)
            for output_col, source_col in last_value_cols.items()
        }
    )
    return classify_outcome(sightings, tolerance).drop(
        "last_eta", "next_poll_after_last"
    )


def horizon(minutes_away_col: str) -> Column:
    """Bucket the predicted wait into a horizon label. Overdue buses fall into the first bucket."""
    when_clauses = " ".join(
        f"WHEN {minutes_away_col} < {limit} THEN '{label}'"
        for limit, label in HORIZONS.items()
    )
    return expr(f"CASE {when_clauses} ELSE '{LAST_HORIZON}' END")


def add_prediction_errors(sightings: DataFrame) -> DataFrame:
    """Add each prediction's error, positive when the bus was late.

    A call's last sighting is not scored, because it is the ground truth for the arrival time.
    """
    return sightings.withColumns(
        {
            "predicted_arrival": col("eta"),
            "is_ground_truth": expr("polled_at = last_seen_at"),
            "error_minutes": when(
                expr("polled_at < last_seen_at"), minutes_between("eta", "arrived_at")
            ),
            "horizon": horizon("minutes_away"),
        }
    )


def compute_headways(
    calls: DataFrame, slices: TimeSlices, n_calls: int = 0
) -> DataFrame:
    """Compute the time between consecutive arrivals within each session, so outages are not counted as headways.

    Materialized calls are no longer partitioned by series; in that case, ``n_calls`` is used to size the partitions.
    """
    arrivals = calls.filter("arrived_at IS NOT NULL").select(*CALL_KEY, "arrived_at")
    order_cols = ["arrived_at", "bus_index"]
    lag_cols = {"previous_arrived_at": "arrived_at"}
    return (
        with_lag_lead(
            arrivals,
            SESSION_KEY,
            order_cols,
            slices.of("arrived_at"),
            lag_cols,
            n_rows=n_calls,
        )
        .filter("previous_arrived_at IS NOT NULL")
        .withColumn(
            "headway_minutes", minutes_between("previous_arrived_at", "arrived_at")
        )
    )


def infer_stop_direction(routes: DataFrame) -> DataFrame:
    """Return the lowest ``direction`` for each stop and service, since the feed does not report one."""
    return routes.groupBy(*SERIES_KEY).agg(F.min("direction").alias("direction"))


def build_stop_timetables(routes: DataFrame, services: DataFrame) -> DataFrame:
    """Return one row per series with the maximum scheduled headway for each period."""
    max_headways = services.groupBy(*LINE_KEY).agg(
        *[F.max(name).alias(name) for name in MAX_HEADWAY_COLUMNS.values()]
    )
    return (
        infer_stop_direction(routes)
        .join(max_headways, list(LINE_KEY))
        .drop("direction")
    )


def with_schedule(
    df: DataFrame, timetables: DataFrame, time_col: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Add the ``period`` of ``time`` and the series' ``scheduled_max_minutes`` for it, null if there is none."""
    when_clauses = " ".join(
        f"WHEN '{period}' THEN {name}" for period, name in MAX_HEADWAY_COLUMNS.items()
    )
    return (
        df.withColumn("period", service_period(time_col, zone))
        .join(timetables, list(SERIES_KEY), "left")
        .withColumn("scheduled_max_minutes", expr(f"CASE period {when_clauses} END"))
        .drop(*MAX_HEADWAY_COLUMNS.values())
    )


def add_scheduled_headways(
    headways: DataFrame, timetables: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Add the scheduled headway, local timestamp and weekday flag, based on the later arrival of each headway."""
    return with_schedule(headways, timetables, "arrived_at", zone).withColumns(
        {
            "arrived_at_sgt": to_local_timestamp("arrived_at", zone),
            "is_weekday": is_weekday("arrived_at", zone),
        }
    )
