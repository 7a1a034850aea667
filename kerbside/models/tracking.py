"""Track buses across polls of a feed that has no vehicle IDs.

Each poll lists a queue of up to three buses per stop and service (a *series*). ETAs change little between
polls, so aligning the new queue with the previous one reveals how many buses left the front (the *shift*).
A running count of departures indexes every bus in a *session*: a run of consecutive polls that could all be aligned.

Rows are shuffled once, by series, with the partition count scaled to the poll count. Series at high-volume stops are
also split into time slices, which are numbered independently and combined using offsets from one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    struct,
)

from kerbside.functions.clock import SECOND, to_micros, minutes_between
from kerbside.models import feed
from kerbside.models.staging import explode_services
from kerbside.operators.joins import join_null_safe
from kerbside.operators.ordered import with_lag_lead
from kerbside.operators.slices import TimeSlices
from kerbside.operators.tasks import spread
from kerbside.rules import MAX_POLL_GAP, SERIES_KEY
from kerbside.sources.scratch import checkpoint, spool

SHIFTS = (0, 1, 2)
ETAS = tuple(f"eta_{slot}" for slot in feed.SLOTS)
GPS_FLAGS = tuple(f"gps_{slot}" for slot in feed.SLOTS)
COORDINATES = {"latitude": "Latitude", "longitude": "Longitude"}
# Optional per-slot columns that are passed through to observations when present.
SLOT_DETAIL_FIELDS = (*COORDINATES, "earlier_eta")
COST_COLUMNS = tuple(f"cost_{shift}" for shift in SHIFTS)
LAG_COLUMNS = {f"prev_{name}": name for name in ("polled_at", *ETAS)}
LEAD_COLUMNS = {"next_polled_at": "polled_at"}

QUEUE_COLUMNS = (*SERIES_KEY, "polled_at", *ETAS, *GPS_FLAGS)
POLL_COLUMNS = (
    *QUEUE_COLUMNS,
    "prev_polled_at",
    "next_polled_at",
    *(f"prev_{eta}" for eta in ETAS),
)
ALIGNMENT_COLUMNS = (
    *SERIES_KEY,
    "polled_at",
    *COST_COLUMNS,
    "shift",
    "starts_session",
    "session_no",
    "buses_gone",
)
# The tracked poll columns required to build observations.
OBSERVATION_INPUT_COLUMNS = (
    *QUEUE_COLUMNS,
    "next_polled_at",
    "session_no",
    "buses_gone",
)

CALL_ID_EXPR = (
    "concat(bus_stop_code, '|', service_no, '|', session_no, '|', bus_index) AS call_id"
)

# Approximate number of buses in a typical poll. Only used to size partitions.
BUSES_PER_POLL = 8


def repartition_feed(df: DataFrame, slices: TimeSlices, *keys: str) -> DataFrame:
    """Repartition poll-derived rows by ``keys``, scaling the partition count to the poll count in ``slices``."""
    return spread(df, slices.n_rows * BUSES_PER_POLL, *keys)


def queues_from_raw(raw: DataFrame, *also: str, positions: bool = False) -> DataFrame:
    """Parse one queue per listed service directly from the JSON, producing a third as many rows as staging.

    With ``positions``, each bus's coordinates are passed through tracking to its observations.
    """
    coordinates = COORDINATES if positions else {}
    eta_exprs, detail_exprs = [], []
    for slot, slot_field in feed.SLOTS.items():
        bus = f"service.{slot_field}"
        eta_exprs.append(f"{feed.estimated_arrival(bus)} AS eta_{slot}")
        field_exprs = {"gps": feed.is_monitored(bus)}
        field_exprs |= {
            name: feed.parse_coordinate(bus, field)
            for name, field in coordinates.items()
        }
        detail_exprs += [
            f"if(eta_{slot} IS NULL, NULL, {expr}) AS {name}_{slot}"
            for name, expr in field_exprs.items()
        ]
    return (
        explode_services(raw, ["EstimatedArrival", "Monitored", *coordinates.values()])
        .selectExpr("*", *eta_exprs)
        .selectExpr(
            "bus_stop_code",
            "service.ServiceNo AS service_no",
            "polled_at",
            *ETAS,
            *detail_exprs,
            *also,
        )
    )


def _get_slot_detail_fields(queues: DataFrame) -> list[str]:
    return [name for name in SLOT_DETAIL_FIELDS if f"{name}_1" in queues.columns]


def queues_from_slots(
    predictions: DataFrame, eta_column: str = "estimated_arrival"
) -> DataFrame:
    """Return one partial queue per staged prediction or observation, to be combined by :func:`merge_queues`."""
    return predictions.selectExpr(
        *SERIES_KEY,
        "polled_at",
        *[
            f"if(slot = {slot}, {eta_column}, NULL) AS eta_{slot}"
            for slot in feed.SLOTS
        ],
        *[
            f"if(slot = {slot}, is_monitored, NULL) AS gps_{slot}"
            for slot in feed.SLOTS
        ],
    )


def merge_queues(queues: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge queues per series and poll, dropping empty ones. A duplicated slot keeps its latest ETA and no position."""
    agg_exprs = [f"max({name}) AS {name}" for name in (*ETAS, *GPS_FLAGS)] + [
        f"if(count(eta_{slot}) = 1, max({name}_{slot}), NULL) AS {name}_{slot}"
        for name in _get_slot_detail_fields(queues)
        for slot in feed.SLOTS
    ]
    return (
        queues.groupBy(*SERIES_KEY, *extra_keys, "polled_at")
        .agg(*map(F.expr, agg_exprs))
        .filter(isnotnull(coalesce(*ETAS)))
    )


def int_bus_polls(queues: DataFrame, slices: TimeSlices) -> DataFrame:
    """Return each poll's queue alongside the previous poll's, regardless of the gap between them."""
    partition_keys = [*SERIES_KEY, "polled_at"] if slices else SERIES_KEY
    polls = merge_queues(repartition_feed(queues, slices, *partition_keys))
    with_neighbours = with_lag_lead(
        polls,
        SERIES_KEY,
        ["polled_at"],
        slices.of("polled_at"),
        LAG_COLUMNS,
        LEAD_COLUMNS,
    )
    return with_neighbours.select(*POLL_COLUMNS)


def align_queues(polls: DataFrame, max_gap: timedelta = MAX_POLL_GAP) -> DataFrame:
    """Add the cost of each shift in seconds, the lowest-cost ``shift`` and ``starts_session``.

    The cost is the mean absolute difference over one to three ETA pairs. Scaling it by six gives an integer number
    of microseconds, so ties are detected exactly. The smaller shift wins a tie.
    """
    scaled_costs = {}
    for shift in SHIFTS:
        eta_pairs = zip(ETAS, ETAS[shift:])
        abs_diffs = [
            f"abs(unix_micros({eta}) - unix_micros(prev_{prev_eta}))"
            for eta, prev_eta in eta_pairs
        ]
        total_diff = " + ".join(f"coalesce({diff}, 0)" for diff in abs_diffs)
        n_pairs = " + ".join(f"int({diff} IS NOT NULL)" for diff in abs_diffs)
        scaled_costs[f"sixfold_{shift}"] = F.expr(
            f"({total_diff}) * (6 div nullif({n_pairs}, 0))"
        )
    shift_cases = " ".join(f"WHEN sixfold_{shift} THEN {shift}" for shift in SHIFTS)
    exceeds_gap = (
        f"unix_micros(polled_at) - unix_micros(prev_polled_at) > {to_micros(max_gap)}"
    )
    return (
        polls.withColumns(scaled_costs)
        .selectExpr(
            f"* EXCEPT ({', '.join(scaled_costs)})",
            *[f"sixfold_{shift} / {6 * SECOND} AS cost_{shift}" for shift in SHIFTS],
            f"CASE least({', '.join(scaled_costs)}) {shift_cases} END AS shift",
        )
        .withColumn("starts_session", F.expr(f"shift IS NULL OR {exceeds_gap}"))
    )


def track(
    queues: DataFrame,
    slices: TimeSlices,
    max_gap: timedelta = MAX_POLL_GAP,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return one row per series and poll with its queue, lag/lead values, alignment, ``session_no`` and ``buses_gone``.

    ``also`` lists pass-through columns, which must be constant within a series.
    """
    slice_keys = ["slice"] if slices else []
    if slices:
        queues = queues.withColumn("slice", slices.of("polled_at"))
    partition_keys = [*SERIES_KEY, *slice_keys]
    polls = merge_queues(
        repartition_feed(queues, slices, *partition_keys), *slice_keys, *also
    )
    aligned = align_queues(
        with_lag_lead(
            polls, partition_keys, ["polled_at"], None, LAG_COLUMNS, LEAD_COLUMNS
        ),
        max_gap,
    )
    running_window = _cumulative_window(partition_keys)
    with_totals = aligned.withColumns(
        {
            "session_no": F.expr("sum(int(starts_session))").over(running_window),
            "departures": F.expr("sum(coalesce(shift, 0))").over(running_window),
        }
    )
    # The departure count is non-decreasing, so its maximum over session starts is its value at the latest start.
    departures_at_start = F.expr("max(if(starts_session, departures, NULL))").over(
        running_window
    )
    numbered = with_totals.withColumn(
        "buses_gone", col("departures") - departures_at_start
    ).drop("departures")
    return _renumber_across_slices(numbered, max_gap) if slices else numbered


def _cumulative_window(
    keys: Sequence[str], frame_end: int = Window.currentRow
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("polled_at")
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _renumber_across_slices(numbered: DataFrame, max_gap: timedelta) -> DataFrame:
    """Convert counters that reset in every slice into counters that continue across the whole series."""
    sliced_polls = checkpoint(numbered.drop(*COST_COLUMNS, "shift", "starts_session"))
    filled_lags = {
        name: F.expr(f"if(prev_polled_at IS NULL, seam.{name}, {name})")
        for name in LAG_COLUMNS
    }
    joined = join_null_safe(
        sliced_polls,
        spool(_compute_slice_boundaries(sliced_polls, max_gap)),
        [*SERIES_KEY, "slice"],
        "left",
    ).withColumns(
        filled_lags
        | {
            "next_polled_at": F.expr("coalesce(next_polled_at, seam.next_polled_at)"),
            "buses_gone": F.expr(
                "buses_gone + if(session_no = 1, coalesce(seam.buses_gone, 0), 0)"
            ),
            "session_no": F.expr("session_no + coalesce(seam.earlier_sessions, 0)"),
        }
    )
    return align_queues(joined.drop("slice", "seam"), max_gap)


def _compute_slice_boundaries(sliced_polls: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return the adjacent polls and counter offsets for each slice of a multi-slice series."""
    summaries = (
        sliced_polls.filter(
            "slice IS NOT NULL AND (prev_polled_at IS NULL OR next_polled_at IS NULL)"
        )
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, "slice")
        .agg(
            *[
                F.expr(f"min_by({name}, polled_at) AS {name}")
                for name in LAG_COLUMNS.values()
            ],
            *[
                F.expr(f"max_by({name}, polled_at) AS last_{name}")
                for name in (*LAG_COLUMNS.values(), "buses_gone")
            ],
            F.max("session_no").alias("n_sessions"),
        )
    )
    slice_lags = {name: f"last_{source}" for name, source in LAG_COLUMNS.items()}
    aligned = align_queues(
        with_lag_lead(
            summaries, SERIES_KEY, ["polled_at"], None, slice_lags, LEAD_COLUMNS
        ),
        max_gap,
    )
    running_window = _cumulative_window(SERIES_KEY)
    with_totals = aligned.withColumns(
        {
            "earlier_sessions": F.expr(
                "sum(n_sessions - 1 + int(starts_session))"
            ).over(running_window)
            - col("n_sessions"),
            "departures": F.expr("sum(coalesce(shift, 0) + last_buses_gone)").over(
                running_window
            )
            - col("last_buses_gone"),
        }
    )
    # The session active at the start of a slice began either at a slice's first poll or within an earlier slice.
    departures_at_start = greatest(
        F.expr("max(if(starts_session, departures, NULL))").over(running_window),
        F.expr("max(if(n_sessions > 1, departures, NULL))").over(
            _cumulative_window(SERIES_KEY, -1)
        ),
    )
    return (
        with_totals.withColumn("buses_gone", col("departures") - departures_at_start)
        .filter("prev_polled_at IS NOT NULL OR next_polled_at IS NOT NULL")
        .select(
            *SERIES_KEY,
            "slice",
            struct(*LAG_COLUMNS, *LEAD_COLUMNS, "earlier_sessions", "buses_gone").alias(
                "seam"
            ),
        )
    )


def with_earlier_etas(tracked: DataFrame) -> DataFrame:
    """Add each bus's ETA from the previous poll, whichever slot it occupied then."""
    prev_etas = "array(" + ", ".join(f"prev_{eta}" for eta in ETAS) + ")"
    return tracked.selectExpr(
        "*",
        *[
            f"if(starts_session, NULL, get({prev_etas}, {slot - 1} + shift)) AS earlier_eta_{slot}"
            for slot in feed.SLOTS
        ],
    )


def int_bus_observations(
    tracked: DataFrame, max_gap: timedelta = MAX_POLL_GAP
) -> DataFrame:
    """Return one row per bus and poll, with a ``call_id`` that is stable across polls.

    ``next_poll_in_session`` only requires the next poll to be within ``max_gap``, soon enough to detect that the bus
    is gone, even if that poll could not be aligned.
    """

    def build_slot_expr(prefix: str) -> str:
        return (
            "CASE slot "
            + " ".join(f"WHEN {slot} THEN {prefix}_{slot}" for slot in feed.SLOTS)
            + " END"
        )

    within_gap = (
        f"unix_micros(next_polled_at) - unix_micros(polled_at) <= {to_micros(max_gap)}"
    )
    return (
        tracked.withColumn("slot", explode(lit(list(feed.SLOTS))))
        .selectExpr(
            "*",
            f"{build_slot_expr('eta')} AS eta",
            f"{build_slot_expr('gps')} AS is_monitored",
        )
        .filter("eta IS NOT NULL")
        .withColumns(
            {
                "bus_index": F.expr("buses_gone + slot"),
                "minutes_away": minutes_between("polled_at", "eta"),
            }
        )
        .selectExpr(
            *SERIES_KEY,
            "session_no",
            "bus_index",
            CALL_ID_EXPR,
            "polled_at",
            "slot",
            "eta",
            "is_monitored",
            "minutes_away",
            f"if({within_gap}, next_polled_at, NULL) AS next_poll_in_session",
            *[
                f"{build_slot_expr(name)} AS {name}"
                for name in _get_slot_detail_fields(tracked)
            ],
        )
    )
