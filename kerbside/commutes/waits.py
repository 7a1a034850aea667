"""Commuter wait times, computed once per distinct stop and service set regardless of how many commuters share it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
    to_json,
)

from kerbside.commutes.routes import align_next_legs
from kerbside.functions.clock import MINUTE, to_micros, micros_between, shift_timestamp
from kerbside.functions.stats import random_arrival_wait
from kerbside.operators.ordered import asof_join, with_lag_lead
from kerbside.operators.salting import salted_join
from kerbside.operators.slices import TimeSlices
from kerbside.rules import COMMUTE_KEY, MAX_WAIT, MIN_CONNECTION, SERIES_KEY
from kerbside.sources.scratch import checkpoint, spool

BOARDING_KEY = [*COMMUTE_KEY, "leg", "board_stop"]
POOL_KEY = ["board_stop", "pool"]
TRANSFER_KEY = ["alight_stop", "from_service", "board_stop", "to_service"]
# Waits within this many minutes are tied, so floating-point error cannot decide the best route.
WAIT_TIE_TOLERANCE = 1e-6


def get_arrival_times(calls: DataFrame) -> DataFrame:
    """Return the arrival times of each series, checkpointed for reuse by downstream steps."""
    return checkpoint(calls.select(*SERIES_KEY, "arrived_at").dropna())


def _join_arrivals(
    df: DataFrame, arrivals: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join each row to all arrivals of its series, salting by output row count to handle skew at busy stops."""
    arrivals = arrivals.withColumnsRenamed(
        dict(zip(SERIES_KEY, join_keys, strict=True))
    )
    with_counts = spool(df.join(arrivals.groupBy(*join_keys).count(), join_keys, how))
    return salted_join(
        with_counts, arrivals, join_keys, df.columns, how, weight=col("count")
    ).drop("count")


def assign_service_pools(legs: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return one row per leg and boarding stop with its ``pool``: the leg's services with observed arrivals there.

    Unobserved services contribute no arrivals. Excluding them limits a pool to the services in one stop's feed.
    """
    observed = arrivals.selectExpr(
        "bus_stop_code AS board_stop", "service_no", "service_no AS seen_service"
    ).distinct()
    return checkpoint(
        legs.select(*BOARDING_KEY, "service_no")
        .dropna()
        .distinct()
        .join(observed, ["board_stop", "service_no"], "left")
        .groupBy(*BOARDING_KEY)
        .agg(
            count("*").alias("n_services"),
            sort_array(collect_list("seen_service")).alias("services"),
        )
        .withColumn("pool", to_json("services"))
    )


def compute_pooled_gaps(
    pools: DataFrame,
    arrivals: DataFrame,
    slices: TimeSlices,
    max_wait: timedelta = MAX_WAIT,
) -> DataFrame:
    """Compute the ``gap`` in minutes between consecutive arrivals in each pool, excluding gaps over ``max_wait``."""
    services = pools.select(
        *POOL_KEY, explode("services").alias("service_no")
    ).distinct()
    pooled = _join_arrivals(services, arrivals, ["board_stop", "service_no"])
    gap = micros_between("previous_at", "arrived_at")
    time_slice = slices.of("arrived_at", "board_stop")
    # Break ties between simultaneous calls so that gap assignment is deterministic under any partitioning.
    order_cols = [
        name
        for name in ("arrived_at", "service_no", "call_id")
        if name in pooled.columns
    ]
    return (
        with_lag_lead(
            pooled, POOL_KEY, order_cols, time_slice, {"previous_at": "arrived_at"}
        )
        .filter(gap <= to_micros(max_wait))
        .withColumn("gap", gap / MINUTE)
        .drop("previous_at")
    )


def leg_waits(
    itineraries: DataFrame,
    calls: DataFrame,
    slices: TimeSlices,
    max_wait: timedelta = MAX_WAIT,
) -> DataFrame:
    """Compute the expected wait at each leg's boarding stop for the first bus of any of its services."""
    arrivals = get_arrival_times(calls)
    pools = assign_service_pools(itineraries, arrivals)
    waits = (
        compute_pooled_gaps(pools, arrivals, slices, max_wait)
        .groupBy(*POOL_KEY)
        .agg(
            count("*").alias("n_gaps"),
            random_arrival_wait(col("gap")).alias("expected_wait_minutes"),
        )
    )
    return (
        pools.join(waits, POOL_KEY, "left")
        .fillna({"n_gaps": 0})
        .select(*BOARDING_KEY, "n_services", "n_gaps", "expected_wait_minutes")
    )


def compare_routes(totals: DataFrame, waits: DataFrame) -> DataFrame:
    """Return complete routes with their total wait, flagging the route with the shortest wait for each trip."""
    route_waits = (
        waits.groupBy(*COMMUTE_KEY, "leg")
        .agg(F.min("expected_wait_minutes").alias("wait"))
        .groupBy(*COMMUTE_KEY)
        .agg(count("wait").alias("n_waits"), F.sum("wait").alias("wait"))
    )
    trip_window = Window.partitionBy("commuter_id", "trip")
    return (
        totals.filter("is_complete AND trip IS NOT NULL AND route IS NOT NULL")
        .join(route_waits, list(COMMUTE_KEY), "left")
        .selectExpr(
            *COMMUTE_KEY,
            "n_stops",
            "ride_km",
            "if(n_waits = n_legs, wait, NULL) AS wait_minutes",
        )
        .withColumn("least_wait", F.min("wait_minutes").over(trip_window))
        .withColumn(
            "bid",
            expr(
                f"if(wait_minutes - least_wait <= {WAIT_TIE_TOLERANCE}, struct(n_stops, route), NULL)"
            ),
        )
        .withColumn(
            "is_best",
            coalesce(col("bid") == F.min("bid").over(trip_window), lit(False)),
        )
        .drop("least_wait", "bid")
    )


def get_planned_transfers(itineraries: DataFrame) -> DataFrame:
    """Return the distinct transfers between consecutive legs across all commuters' routes."""
    inbound = itineraries.selectExpr(
        *COMMUTE_KEY, "leg", "alight_stop", "service_no AS from_service"
    )
    outbound = align_next_legs(itineraries).selectExpr(
        *COMMUTE_KEY, "leg", "board_stop", "service_no AS to_service"
    )
    return (
        inbound.dropna()
        .distinct()
        .join(outbound.dropna().distinct(), [*COMMUTE_KEY, "leg"])
        .select(*TRANSFER_KEY)
        .distinct()
    )


def transfer_waits(
    itineraries: DataFrame,
    calls: DataFrame,
    min_connection: timedelta = MIN_CONNECTION,
    max_wait: timedelta = MAX_WAIT,
) -> DataFrame:
    """For each planned transfer, aggregate the waits from every inbound arrival to the next feasible connection."""
    arrivals = get_arrival_times(calls)
    inbound = _join_arrivals(
        get_planned_transfers(itineraries),
        arrivals,
        ["alight_stop", "from_service"],
        "left",
    )
    inbound = inbound.withColumn(
        "ready_at", shift_timestamp("arrived_at", min_connection)
    )
    departures = arrivals.toDF("board_stop", "to_service", "connected_at")
    timeline = inbound.select("board_stop", "ready_at").union(
        departures.select("board_stop", "connected_at")
    )
    slices = TimeSlices.measure(timeline, "board_stop", "ready_at")
    wait_minutes = micros_between("arrived_at", "connected_at") / MINUTE
    return (
        asof_join(
            inbound,
            departures,
            ["board_stop", "to_service"],
            "ready_at",
            "connected_at",
            max_wait - min_connection,
            slices,
            forward=True,
        )
        .groupBy(*TRANSFER_KEY)
        .agg(
            count("arrived_at").alias("n_arrivals"),
            count("connected_at").alias("n_connected"),
            avg(wait_minutes).alias("mean_wait_minutes"),
            F.max(wait_minutes).alias("max_wait_minutes"),
        )
    )
