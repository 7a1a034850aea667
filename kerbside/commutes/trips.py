"""Simulate rider trips from observed bus arrivals.

A *trip* starts with one observed bus on a route's first leg and represents all riders who arrived during the
preceding headway. It follows that vehicle to the end of the leg, transfers to the next observed bus, and so on.
Unobserved rides and connections are imputed from the leg's estimate for the hour in which the trip reaches it.

Identical routes share a ``shape`` hash. For each leg, a single shuffle by shape covers both selecting each trip's bus
and looking up its estimate.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    map_from_entries,
    percentile,
    size,
    sqrt,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
)

from kerbside.functions.clock import (
    MINUTE,
    is_weekday,
    local_hour,
    micros_between,
    shift_timestamp,
)
from kerbside.operators.joins import union_all
from kerbside.operators.ordered import asof_join, with_lag_lead
from kerbside.operators.slices import TimeSlices
from kerbside.operators.tasks import spread
from kerbside.reliability.runs import resolve_run_ids
from kerbside.rules import MAX_WAIT, MIN_CONNECTION, SESSION_KEY
from kerbside.sources.scratch import spool

MIN_TRANSFER_MINUTES = MIN_CONNECTION / timedelta(minutes=1)
TOTAL_QUANTILES = {"p10_minutes": 0.1, "median_minutes": 0.5, "p90_minutes": 0.9}
WHEN = ("is_weekday", "local_hour")
DEPARTURE_KEY = ("is_weekday", "departure_hour")
# Riders simulated per trip to compute percentiles, spaced evenly over the headway before the first bus.
RIDERS_PER_TRIP = 10

LEG_OPTION_KEY = ("board_stop", "service_no", "alight_stop")
TRIP_KEY = ("shape", "n_legs", "first_stop", "first_call", "started_at", "gap")
TRIP_TOTAL_COLUMNS = ("waited", "ridden", "variance", "n_observed", "caught")


def hour_of_week(timestamp: Column | str, zone: str) -> list[Column]:
    return [
        is_weekday(timestamp, zone).alias("is_weekday"),
        local_hour(timestamp, zone).alias("local_hour"),
    ]


def hour_key(weekday_flag: Column, hour: Column) -> Column:
    """Encode the day type and hour as a single integer key."""
    return hour * 2 + weekday_flag.cast("int")


def build_hourly_lookup(
    df: DataFrame,
    keys: Sequence[str],
    hour: Column | str,
    value: Column | str,
    output_column: str,
) -> DataFrame:
    """Build an hour-to-value map per key, so that joins move one row per key instead of one per hour."""
    return df.groupBy(*keys).agg(
        map_from_entries(collect_list(struct(hour, value))).alias(output_column)
    )


def _add_minutes(timestamp: str, minutes: Column) -> Column:
    return timestamp_micros(
        unix_micros(timestamp) + F.round(minutes * MINUTE).cast("long")
    )


def _elapsed_minutes(start: str, end: str) -> Column:
    return micros_between(start, end) / MINUTE


def simulate_trips(
    first_buses: DataFrame,
    n_trips: int,
    leg_options: DataFrame,
    leg_estimates: DataFrame,
    departures: DataFrame,
    slices: TimeSlices,
    zone: str,
) -> DataFrame:
    """Simulate the trips that start with ``first_buses`` and return travel time statistics per shape and departure hour.

    ``n_trips`` is an approximate trip count, used to size partitions.
    """
    hourly_estimates = build_hourly_lookup(
        leg_estimates, ["shape", "leg"], hour_key(*map(col, WHEN)), "best", "hourly"
    )
    next_leg_options = leg_options.groupBy("shape", expr("leg - 1 AS leg")).agg(
        collect_set(struct(*LEG_OPTION_KEY)).alias("onward")
    )
    leg_lookup = spool(
        hourly_estimates.join(next_leg_options, ["shape", "leg"], "full")
    )

    def simulate_leg(candidates: DataFrame, leg: int) -> DataFrame:
        trips = _select_first_bus(
            spread(_join_alighting_times(candidates, departures), n_trips, "shape")
        )
        enriched = trips.join(
            leg_lookup.filter(col("leg") == leg).drop("leg"), "shape", "left"
        )
        best_estimate = try_element_at(
            "hourly", hour_key(*hour_of_week("ready_at", zone))
        )
        return spool(_accumulate_leg_times(enriched.withColumn("best", best_estimate)))

    initial_columns = {"first_stop": "board_stop", "first_call": "call_id"}
    initial_columns |= dict.fromkeys(
        ["started_at", "ready_at", "left_at"], "arrived_at"
    )
    initial_trips = (
        first_buses.filter("gap > 0")
        .withColumns({name: col(source) for name, source in initial_columns.items()})
        .withColumns(
            {name: lit(float(name == "caught")) for name in TRIP_TOTAL_COLUMNS}
            | {"has_missed": lit(False)}
        )
    )
    leg_results = [simulate_leg(initial_trips, 1)]
    while not (active_trips := leg_results[-1].filter("leg <= n_legs")).isEmpty():
        transfers = active_trips.selectExpr("* EXCEPT (onward)", "inline(onward)")
        leg_results.append(
            simulate_leg(
                _connect(transfers, departures.drop("call_id"), slices),
                len(leg_results) + 1,
            )
        )
    return _summarize_trips(
        spread(
            union_all(leg_results).filter("leg > n_legs"),
            n_trips * RIDERS_PER_TRIP,
            "shape",
        ),
        zone,
    )


def build_observed_departures(
    sightings: DataFrame, links: DataFrame, slices: TimeSlices
) -> DataFrame:
    """Return each arrival as a departure, with its run ID, previous arrival time and polling session start time."""
    sessions = sightings.groupBy(*SESSION_KEY).agg(
        F.min("polled_at").alias("watched_since")
    )
    arrivals = sightings.filter("arrives").select(*SESSION_KEY, "call_id", "arrived_at")
    return (
        with_lag_lead(
            arrivals,
            SESSION_KEY,
            ["arrived_at", "call_id"],
            slices.of("arrived_at"),
            {"previous_at": "arrived_at"},
        )
        .join(sessions, list(SESSION_KEY))
        .join(
            resolve_run_ids(links).withColumnRenamed("to_call", "call_id"),
            "call_id",
            "left",
        )
        .withColumn("run_id", coalesce("run_id", "call_id"))
        .withColumnsRenamed({"bus_stop_code": "board_stop", "arrived_at": "left_at"})
        .drop("session_no")
    )


def _connect(
    transfers: DataFrame, departures: DataFrame, slices: TimeSlices
) -> DataFrame:
    """As-of join each transfer option to its next departure and flag missed connections.

    ``left_at``, ``run_id`` and ``has_missed`` are null unless the stop was polled throughout the wait.
    """
    matched = asof_join(
        transfers,
        departures,
        ["board_stop", "service_no"],
        "ready_at",
        "left_at",
        MAX_WAIT,
        slices,
        True,
    )
    was_watched = col("watched_since") <= col("ready_at")
    observed_columns = {
        "left_at": col("left_at"),
        "run_id": col("run_id"),
        "has_missed": expr("previous_at >= due_at"),
    }
    return matched.withColumns(
        {name: when(was_watched, value) for name, value in observed_columns.items()}
    )


def _join_alighting_times(candidates: DataFrame, departures: DataFrame) -> DataFrame:
    """Join each candidate bus to its arrival times at the alighting stop as ``reached_at`` (null if unobserved)."""
    downstream_arrivals = departures.filter("run_id <> call_id").selectExpr(
        "run_id", "board_stop AS alight_stop", "left_at AS to_at"
    )
    return (
        candidates.withColumn("run_id", coalesce("run_id", "first_call"))
        .join(downstream_arrivals, ["run_id", "alight_stop"], "left")
        .withColumn("reached_at", expr("if(to_at > left_at, to_at, NULL)"))
    )


def _select_first_bus(candidates: DataFrame) -> DataFrame:
    """Select the earliest bus per trip, with its departure (``left_at``) and alighting (``reached_at``) times."""
    bus_expr = "if(left_at IS NULL, NULL, struct(left_at, reached_at IS NULL AS is_lost, reached_at))"
    return (
        candidates.groupBy(*TRIP_KEY, *TRIP_TOTAL_COLUMNS, "leg", "ready_at")
        .agg(
            expr(f"min({bus_expr}) AS bus"),
            expr("coalesce(any(has_missed), false) AS has_missed"),
        )
        .select("*", "bus.*")
    )


def _accumulate_leg_times(trips: DataFrame) -> DataFrame:
    """Add a leg's wait and ride times to each trip's totals. Drop trips with neither observed nor estimated times."""
    wait = coalesce(_elapsed_minutes("ready_at", "left_at"), "best.wait")
    ride = coalesce(_elapsed_minutes("left_at", "reached_at"), "best.ride")
    variance = "CASE WHEN left_at IS NULL THEN best.variance WHEN reached_at IS NULL THEN best.ride_variance ELSE 0 END"
    return trips.filter(isnotnull(wait + ride)).select(
        *TRIP_KEY,
        "onward",
        expr("leg + 1 AS leg"),
        shift_timestamp(_add_minutes("ready_at", wait + ride), MIN_CONNECTION).alias(
            "ready_at"
        ),
        _add_minutes("ready_at", wait + least(ride, "best.ride")).alias("due_at"),
        (col("waited") + wait).alias("waited"),
        (col("ridden") + ride).alias("ridden"),
        expr(f"variance + {variance} AS variance"),
        expr(
            "n_observed + int(left_at IS NOT NULL) + int(reached_at IS NOT NULL) AS n_observed"
        ),
        expr(
            "caught * (1 - if(left_at IS NULL, best.near_miss, int(has_missed))) AS caught"
        ),
    )


def _summarize_trips(trips: DataFrame, zone: str) -> DataFrame:
    """Aggregate trips into headway-weighted statistics per shape and departure hour.

    If a route has several possible first stops, use the one with the lowest mean travel time.
    """
    quantiles = [(n + 0.5) / RIDERS_PER_TRIP for n in range(RIDERS_PER_TRIP)]
    # Give each rider a different quantile of the imputed time, permuted so that it does not track their initial wait.
    z_scores = [
        NormalDist().inv_cdf(quantiles[(3 * n + 3) % RIDERS_PER_TRIP])
        for n in range(RIDERS_PER_TRIP)
    ]
    first_wait = expr("gap * level")
    transfer_minutes = expr(f"double((n_legs - 1) * {MIN_TRANSFER_MINUTES})")
    riders = trips.select(
        "*", inline(arrays_zip(lit(quantiles), lit(z_scores))).alias("level", "luck")
    ).select(
        "*",
        *hour_of_week(_add_minutes("started_at", -first_wait), zone),
        expr("ceil(gap * 60000) AS weight"),
        (
            first_wait
            + expr("greatest(waited + ridden + luck * sqrt(variance), 0)")
            + transfer_minutes
        ).alias("total"),
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("weight")) / F.sum("weight")

    total = col("total")
    percentiles = percentile(total, list(TOTAL_QUANTILES.values()), col("weight"))
    stats = struct(
        weighted_mean(total).alias("mean_minutes"),
        weighted_mean(first_wait + col("waited")).alias("wait_minutes"),
        weighted_mean(col("ridden")).alias("ride_minutes"),
        transfer_minutes.alias("change_minutes"),
        sqrt(
            greatest(weighted_mean(total * total) - weighted_mean(total) ** 2, lit(0.0))
        ).alias("sd_minutes"),
        *[
            get(percentiles, index).alias(name)
            for index, name in enumerate(TOTAL_QUANTILES)
        ],
        (1 - weighted_mean(col("caught"))).alias("missed_connection_share"),
        weighted_mean(expr("n_observed / (2 * n_legs)")).alias("observed_share"),
        size(collect_set("first_call")).cast("long").alias("n_trips"),
    )
    group_keys = ["shape", "n_legs", *DEPARTURE_KEY]
    return (
        riders.withColumnRenamed("local_hour", "departure_hour")
        .groupBy(*group_keys, "first_stop")
        .agg(stats.alias("figures"))
        .groupBy(*group_keys)
        .agg(F.min("figures").alias("figures"))
        .select(*group_keys, "figures.*")
    )
