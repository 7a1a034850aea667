"""Detect incidents: periods when headways, delays and ghost buses increase together at adjacent stops.

Each bus produces up to three signals. A baseline for each is fitted per series, period and day type, and shrunk towards
the network mean where a series has few buses. Residuals are summed per stop and half-hour window. A corridor (a pair of
adjacent polled stops) is disrupted when both stops are above baseline and several signals are elevated.
Disrupted corridors adjacent in space or time are merged into one incident, along with their affected neighbours.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, struct, timestamp_micros

from kerbside.functions.clock import is_weekday, to_micros, service_period, time_bucket
from kerbside.models.facts import compute_headways, with_schedule
from kerbside.network.corridors import build_segments
from kerbside.operators.components import connected_components
from kerbside.operators.slices import TimeSlices
from kerbside.operators.tasks import spread
from kerbside.rules import SERIES_KEY, Rules
from kerbside.sources.scratch import checkpoint, spool

SIGNALS = ("gap", "delay", "ghost")
WINDOW = timedelta(minutes=30)
# Weight of the network-wide prior in each series' baseline, as a pseudo-count of buses.
PRIOR_BUSES = 10
# Variance floor per signal, so that small deviations from a perfectly regular history are not flagged as incidents.
MIN_VARIANCE = {"gap": 0.02, "delay": 0.25, "ghost": 0.02}
# Z-score thresholds for an elevated signal, an affected stop and a disrupted corridor.
ELEVATED_THRESHOLD = 1.5
AFFECTED_THRESHOLD = 1.5
DISRUPTED_THRESHOLD = 3.0
MIN_SIGNALS = 2

CONTEXT_COLUMNS = ["signal", "period", "is_weekday"]
SIGNAL_TOTAL_COLUMNS = [
    f"{signal}_{stat}" for signal in SIGNALS for stat in ("n", "surprise", "variance")
]


def compute_bus_signals(
    call_errors: DataFrame, timetables: DataFrame, slices: TimeSlices
) -> DataFrame:
    """Return one row per bus and signal: actual-to-scheduled headway ratio, mean prediction error and ghost flag."""
    ghost_expr = "double(outcome = 'vanished')"
    delay_expr = "try_divide(double(net_error), n_scored)"
    gap_expr = "try_divide(double(headway_minutes), scheduled_max_minutes)"
    outcome_signals = call_errors.filter("outcome <> 'unknown'").selectExpr(
        *SERIES_KEY,
        "last_seen_at AS at",
        f"stack(2, 'ghost', {ghost_expr}, 'delay', {delay_expr}) AS (signal, value)",
    )
    zone = Rules.of(call_errors.sparkSession).zone
    headways = compute_headways(call_errors, slices, call_errors.count())
    gap_signals = with_schedule(headways, timetables, "arrived_at", zone).selectExpr(
        *SERIES_KEY, "arrived_at AS at", "'gap' AS signal", f"{gap_expr} AS value"
    )
    context = {
        "period": service_period("at", zone),
        "is_weekday": is_weekday("at", zone),
    }
    return outcome_signals.unionByName(gap_signals).dropna().withColumns(context)


def fit_baselines(signals: DataFrame) -> DataFrame:
    """Estimate the baseline mean (``normal``) and ``variance`` for each series, signal, period and day type."""
    series_stats = checkpoint(
        signals.groupBy(*SERIES_KEY, *CONTEXT_COLUMNS).agg(
            F.expr("count(*) AS n"),
            F.expr("sum(value) AS total"),
            F.expr("sum(value * value) AS squares"),
        )
    )
    network_stats = series_stats.groupBy(*CONTEXT_COLUMNS).agg(
        F.expr("sum(total) / sum(n) AS mean"),
        F.expr("sum(squares) / sum(n) AS mean_square"),
    )
    floor_cases = " ".join(
        f"WHEN '{signal}' THEN {min_variance}"
        for signal, min_variance in MIN_VARIANCE.items()
    )
    return (
        series_stats.join(network_stats, CONTEXT_COLUMNS)
        .withColumn(
            "normal", F.expr(f"(total + {PRIOR_BUSES} * mean) / (n + {PRIOR_BUSES})")
        )
        .withColumn(
            "spread",
            F.expr(
                f"(squares + {PRIOR_BUSES} * mean_square) / (n + {PRIOR_BUSES}) - normal * normal"
            ),
        )
        .selectExpr(
            *SERIES_KEY,
            *CONTEXT_COLUMNS,
            "normal",
            f"greatest(spread, CASE signal {floor_cases} END) AS variance",
        )
    )


def _scores() -> dict[str, Column]:
    """Build per-signal z-scores and their combined score from ``SIGNAL_TOTAL_COLUMNS``."""
    scores = {
        f"{signal}_score": F.expr(
            f"coalesce({signal}_surprise / sqrt({signal}_variance), 0)"
        )
        for signal in SIGNALS
    }
    return scores | {"score": sum(scores.values()) / len(SIGNALS) ** 0.5}


def score_windows(
    signals: DataFrame, baselines: DataFrame, window: timedelta = WINDOW
) -> DataFrame:
    """Score each signal's deviation from its baseline per stop and time window."""
    stat_exprs = {"n": "1", "surprise": "value - normal", "variance": "variance"}
    agg_exprs = [
        F.expr(f"sum(if(signal = '{signal}', {expr}, NULL)) AS {signal}_{stat}")
        for signal in SIGNALS
        for stat, expr in stat_exprs.items()
    ]
    return (
        spread(signals, signals.count(), *SERIES_KEY, *CONTEXT_COLUMNS)
        .join(baselines, [*SERIES_KEY, *CONTEXT_COLUMNS])
        .groupBy(
            "bus_stop_code", time_bucket("at", to_micros(window)).alias("window_no")
        )
        .agg(*agg_exprs)
        .withColumns(_scores())
    )


def _build_incident_edges(affected: DataFrame, corridors: DataFrame) -> DataFrame:
    """Build the edges between (window, stop) nodes that belong to the same incident."""
    signal_scores = array(*[f"{signal}_score" for signal in SIGNALS])

    def select_endpoint(side: str, node_col: str) -> DataFrame:
        stop = col("bus_stop_code").alias(f"{side}_stop")
        return affected.select(
            stop,
            "window_no",
            col("node").alias(node_col),
            signal_scores.alias(f"{side}_scores"),
        )

    # The same buses pass both stops of a corridor, so average their scores instead of treating them as independent.
    combined_score = (
        f"aggregate(scores, 0D, (total, z) -> total + z) / sqrt({len(SIGNALS)})"
    )
    n_elevated = f"size(filter(scores, z -> z >= {ELEVATED_THRESHOLD}))"
    pairs = spool(
        corridors.join(select_endpoint("from", "a"), "from_stop")
        .join(select_endpoint("to", "b"), ["to_stop", "window_no"])
        .withColumn(
            "scores", F.expr("zip_with(from_scores, to_scores, (x, y) -> (x + y) / 2)")
        )
        .selectExpr(
            "a",
            "b",
            f"{combined_score} >= {DISRUPTED_THRESHOLD} AND {n_elevated} >= {MIN_SIGNALS} AS is_disrupted",
        )
    )
    endpoints = pairs.withColumn("end", explode(array("a", "b")))
    spatial_edges = endpoints.join(
        endpoints.filter("is_disrupted").select("end"), "end", "left_semi"
    ).select("a", "b")
    nodes = spatial_edges.selectExpr("explode(array(a, b)) AS b").distinct()
    temporal_edges = nodes.selectExpr(
        "b AS a", "struct(b.window_no + 1 AS window_no, b.bus_stop_code) AS b"
    )
    return spatial_edges.unionByName(temporal_edges.join(nodes, "b"))


def find_incidents(
    windows: DataFrame, corridors: DataFrame, window: timedelta = WINDOW
) -> DataFrame:
    """Return one row per incident and stop. The incident ID is derived from its first window and stop."""
    node = struct("window_no", "bus_stop_code")
    affected = spool(
        windows.filter(col("score") >= AFFECTED_THRESHOLD).withColumn("node", node)
    )
    stops = checkpoint(
        affected.join(
            connected_components(_build_incident_edges(affected, corridors)), "node"
        )
        .groupBy("component", "bus_stop_code")
        .agg(
            F.min("node").alias("first"),
            F.max("window_no").alias("last_window"),
            *[F.sum(name).alias(name) for name in SIGNAL_TOTAL_COLUMNS],
        )
        .withColumns(_scores())
    )
    incidents = stops.groupBy("component").agg(
        F.expr(
            "concat_ws('|', min(first).window_no, min(first).bus_stop_code) AS incident_id"
        ),
        timestamp_micros(F.min("first.window_no") * to_micros(window)).alias(
            "started_at"
        ),
        timestamp_micros((F.max("last_window") + 1) * to_micros(window)).alias(
            "ended_at"
        ),
        count("*").alias("n_stops"),
        F.round(F.max("score"), 2).alias("severity"),
    )
    return incidents.join(stops, "component").selectExpr(
        *incidents.drop("component").columns,
        "bus_stop_code",
        "coalesce(ghost_n, 0) AS n_calls",
        "round(gap_surprise / gap_n, 2) AS extra_gap_share",
        "round(delay_surprise / delay_n, 2) AS extra_delay_minutes",
        "round(ghost_surprise, 2) AS extra_ghosts",
        *[f"round({signal}_score, 2) AS {signal}_score" for signal in SIGNALS],
    )


def find_adjacent_stops(observed: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the distinct pairs of observed stops that are consecutive on at least one line."""
    return build_segments(observed, routes).select("from_stop", "to_stop").distinct()
