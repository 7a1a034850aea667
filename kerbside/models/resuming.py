"""Resume tracking incrementally from stored results instead of from each series' first poll.

An *anchor* is a stored poll whose ``session_no`` and ``buses_gone`` are known to be final. Tracking from the anchor
onward and adding those two values as offsets gives exactly the same result as a full recompute.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from kerbside.functions.clock import to_micros
from kerbside.models import feed
from kerbside.models.facts import fct_bus_calls
from kerbside.models.tracking import (
    OBSERVATION_INPUT_COLUMNS,
    QUEUE_COLUMNS,
    int_bus_observations,
    track,
)
from kerbside.operators.joins import join_null_safe, union_all
from kerbside.operators.slices import TimeSlices
from kerbside.rules import POLL_KEY, SERIES_KEY, Rules

TRACKED_SCHEMA = (
    "bus_stop_code string, service_no string, polled_at timestamp, eta_1 timestamp, eta_2 timestamp, eta_3 timestamp, "
    "gps_1 boolean, gps_2 boolean, gps_3 boolean, next_polled_at timestamp, session_no bigint, buses_gone bigint"
)

# Predicates on rows joined to their series' anchor. The anchor columns are null for a series without one.
IS_AT_OR_AFTER_ANCHOR = "anchor_at IS NULL OR polled_at >= anchor_at"
HAS_OPEN_CALL = f"polled_at < anchor_at AND session_no = anchor_session AND buses_gone + {len(feed.SLOTS)} > anchor_gone"
IS_OPEN_CALL = "anchor_at IS NULL OR session_no > anchor_session OR (session_no = anchor_session AND bus_index > anchor_gone)"


def build_calls(polls: DataFrame, rules: Rules) -> DataFrame:
    return fct_bus_calls(int_bus_observations(polls, rules.max_gap), rules.tolerance)


def get_first_poll_times(new_polls: DataFrame) -> DataFrame:
    return new_polls.groupBy(*SERIES_KEY).agg(F.min("polled_at").alias("first_new_at"))


def get_last_poll_before(polls: DataFrame, cutoff_expr: str) -> DataFrame:
    """Return each series' last poll before the SQL expression ``cutoff_expr``, with anchor column names."""
    last_poll = F.max(
        struct("polled_at", "session_no", "buses_gone", "next_polled_at")
    ).alias("last")
    return (
        polls.filter(f"polled_at < {cutoff_expr}")
        .groupBy(*SERIES_KEY)
        .agg(last_poll)
        .select(*SERIES_KEY, "last.*")
        .toDF(
            *SERIES_KEY, "anchor_at", "anchor_session", "anchor_gone", "after_anchor_at"
        )
    )


def is_within_anchor_gap(timestamp_expr: str, max_gap: timedelta) -> str:
    """Return a SQL predicate that checks whether ``timestamp_expr`` is at most ``max_gap`` after the anchor."""
    return f"coalesce(unix_micros({timestamp_expr}) - unix_micros(anchor_at) <= {to_micros(max_gap)}, false)"


def find_resume_anchors(
    stored_polls: DataFrame, first_poll_times: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return the anchor for each series in :func:`get_first_poll_times`: the last stored poll before its new polls.

    If the gap exceeds ``max_gap``, the first new poll anchors a new session and no earlier polls are needed.
    """
    last_polls = get_last_poll_before(
        join_null_safe(stored_polls, first_poll_times, SERIES_KEY), "first_new_at"
    )
    within_gap = is_within_anchor_gap("first_new_at", max_gap)
    return join_null_safe(first_poll_times, last_polls, SERIES_KEY, "left").selectExpr(
        *SERIES_KEY,
        f"if({within_gap}, anchor_at, first_new_at) AS anchor_at",
        f"if({within_gap}, anchor_session, coalesce(anchor_session, 0) + 1) AS anchor_session",
        f"if({within_gap}, anchor_gone, 0) AS anchor_gone",
    )


def find_affected_days(
    daily_last_polls: DataFrame, first_poll_times: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Filter each series' daily last polls to the dates with polls that the new ones change or depend on."""
    days = join_null_safe(daily_last_polls, first_poll_times, SERIES_KEY)
    within_gap = is_within_anchor_gap("least(after_anchor_at, first_new_at)", max_gap)
    return join_null_safe(
        days, get_last_poll_before(days, "first_new_at"), SERIES_KEY, "left"
    ).filter(
        f"polled_at >= first_new_at OR ({within_gap} AND (polled_at = anchor_at OR {HAS_OPEN_CALL}))"
    )


def resume_tracking(
    anchors: DataFrame,
    stored_polls: DataFrame,
    new_queues: DataFrame,
    max_gap: timedelta,
) -> DataFrame:
    """Track new queues together with the stored polls from each anchor onward, continuing the anchor's numbering.

    ``stored_polls`` must already be joined to its anchors. The anchor offsets are passed through tracking as columns.
    """
    offset_columns = ("anchor_session", "anchor_gone")
    anchored_queues = join_null_safe(new_queues, anchors, SERIES_KEY, "left")
    queues = union_all(
        df.select(*QUEUE_COLUMNS, *offset_columns)
        for df in (stored_polls, anchored_queues)
    )
    slices = TimeSlices.measure(
        stored_polls.select(*POLL_KEY).union(new_queues.select(*POLL_KEY)).distinct(),
        *POLL_KEY,
    )
    tracked = track(queues, slices, max_gap, offset_columns)
    adjusted_counters = {
        "buses_gone": expr(
            "buses_gone + if(session_no = 1, coalesce(anchor_gone, 0), 0)"
        ),
        "session_no": expr("session_no + coalesce(anchor_session - 1, 0)"),
    }
    return tracked.withColumns(adjusted_counters).select(*OBSERVATION_INPUT_COLUMNS)
