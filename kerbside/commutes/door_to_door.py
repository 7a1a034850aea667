"""Estimate each commute's travel time and its variability by departure hour.

A leg consists of a wait and a ride, and every leg after the first starts with a transfer time. Where a route's first
bus was observed, trips are simulated from the observed buses (:mod:`kerbside.commutes.trips`). Other hours are
estimated: wait times from observed headways smoothed towards the timetable, and ride times from the pace of tracked
vehicles. Legs are assumed independent, so their means and variances are summed.

Hourly statistics are joined as one map per line or stop. Routes are partitioned by ``shape`` (a hash of their leg
options) before being exploded by hour, so the exploded rows are never shuffled.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    exp,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    product,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from kerbside.commutes.routes import RIDEABLE_CONDITION, compute_route_totals
from kerbside.commutes.trips import (
    MIN_TRANSFER_MINUTES,
    LEG_OPTION_KEY,
    DEPARTURE_KEY,
    TOTAL_QUANTILES,
    WHEN,
    build_hourly_lookup,
    simulate_trips,
    hour_key,
    hour_of_week,
    build_observed_departures,
)
from kerbside.commutes.waits import POOL_KEY, assign_service_pools, compute_pooled_gaps
from kerbside.functions.clock import MINUTE, local_hour, micros_between
from kerbside.models.catalog import Models
from kerbside.network.timetable import (
    compute_hourly_headways,
    to_service_day_minutes,
    compute_service_spans,
)
from kerbside.operators.joins import join_null_safe
from kerbside.operators.tasks import spread
from kerbside.reliability import runs
from kerbside.reliability.runs import DEFAULT_MINUTES_PER_KM, estimate_ride_km
from kerbside.rules import COMMUTE_KEY, LINE_KEY
from kerbside.sources.scratch import spool

# Weight of the timetable prior, as an equivalent number of observed headways.
PRIOR_GAPS = 1
# Prior weight in kilometres, used to smooth line pace towards network pace and hourly pace towards overall pace.
PRIOR_KM = 10
# Default coefficients of variation (standard deviation / mean) for when there are no observations.
DEFAULT_GAP_CV = 0.5
DEFAULT_PACE_CV = 0.25

LEG_KEY = ("shape", "n_legs", "leg")
PACE_SUM_COLUMNS = ("ridden_km", "pace", "pace_squared")
WAIT_STAT_COLUMNS = ("n_gaps", "wait", "wait_squared", "near_miss")
# 24 hours for each day type (weekday and non-weekday).
N_HOURS = 48


def compute_wait_moments(gaps: DataFrame, zone: str) -> DataFrame:
    """Compute the first two moments of a random rider's wait and the near-miss probability, per pool and hour."""
    return (
        gaps.groupBy(*POOL_KEY, *hour_of_week("arrived_at", zone))
        .agg(
            count("*").alias("n_gaps"),
            expr("try_divide(sum(gap * gap), 2 * sum(gap)) AS wait"),
            expr("try_divide(sum(gap * gap * gap), 3 * sum(gap)) AS wait_squared"),
            expr(
                f"try_divide(sum(least(gap, {MIN_TRANSFER_MINUTES})), sum(gap)) AS near_miss"
            ),
        )
        .filter("wait IS NOT NULL")
    )


def aggregate_pace_totals(links: DataFrame, zone: str) -> DataFrame:
    """Compute total distance and the distance-weighted sums of pace (min/km) and its square, per line and hour."""
    pace = micros_between("from_at", "to_at") / MINUTE / col("km")
    return links.groupBy(
        *LINE_KEY, local_hour("from_at", zone).alias("local_hour")
    ).agg(
        F.sum("km").alias("ridden_km"),
        F.sum(pace * col("km")).alias("pace"),
        F.sum(pace * pace * col("km")).alias("pace_squared"),
    )


def compute_pace_moments(pace_totals: DataFrame) -> dict[str, Column]:
    """Return expressions for the first two moments of pace (min/km).

    A line's hourly ``PACE_SUM_COLUMNS`` are smoothed towards the network prior, which is used alone if they are null.
    """
    hourly_totals = pace_totals.groupBy("local_hour").agg(
        *[F.sum(name).alias(name) for name in PACE_SUM_COLUMNS]
    )
    by_hour = {
        row.local_hour: row for row in hourly_totals.orderBy("local_hour").collect()
    }
    defaults = {
        "pace": DEFAULT_MINUTES_PER_KM,
        "pace_squared": DEFAULT_MINUTES_PER_KM**2 * (1 + DEFAULT_PACE_CV**2),
    }

    def smooth(rows: list, moment: str, prior: float) -> float:
        return (sum(row[moment] for row in rows) + PRIOR_KM * prior) / (
            sum(row.ridden_km for row in rows) + PRIOR_KM
        )

    moments = {}
    for moment, default in defaults.items():
        global_prior = smooth(list(by_hour.values()), moment, default)
        hourly_priors = [
            smooth([by_hour[hour]] if hour in by_hour else [], moment, global_prior)
            for hour in range(24)
        ]
        prior = get(lit(hourly_priors), col("local_hour"))
        moments[moment] = coalesce(
            (col(moment) + PRIOR_KM * prior) / (col("ridden_km") + PRIOR_KM), prior
        )
    return moments


def build_hourly_legs(
    leg_options: DataFrame, pace_moments: dict[str, Column]
) -> DataFrame:
    """Compute the scheduled headway, observed wait statistics and ride time per leg, boarding stop and hour."""
    is_running = to_service_day_minutes(col("local_hour") * 60 + 30).between(
        col("first_minute"), col("last_minute")
    )
    hourly_columns = {
        "ridden": try_element_at("paces", col("local_hour")),
        "waited": try_element_at("waits", hour_key(*map(col, WHEN))),
        "buses_per_minute": when(is_running, expr("1 / planned_by_hour[local_hour]")),
    }
    return (
        leg_options.withColumn("local_hour", expr("explode(sequence(0, 23))"))
        .withColumn("is_weekday", explode(lit([True, False])))
        .withColumns(hourly_columns)
        .select("*", "ridden.*", "waited.*")
        .withColumns(pace_moments)
        .groupBy(*LEG_KEY, "board_stop", *WHEN)
        .agg(
            expr("1 / sum(buses_per_minute) AS planned_gap"),
            expr("avg(km * pace) AS ride"),
            expr("avg(km * km * pace_squared) AS ride_squared"),
            expr("any(ridden_km IS NOT NULL) AS is_ride_observed"),
            *[F.max(name).alias(name) for name in WAIT_STAT_COLUMNS],
        )
    )


def smooth_wait_estimates(legs: DataFrame) -> DataFrame:
    """Smooth observed waits, weighted by sample size, towards a gamma distribution around the scheduled headway."""
    cv_squared = DEFAULT_GAP_CV**2
    priors = {
        "wait": f"planned_gap * {(1 + cv_squared) / 2}",
        "wait_squared": f"pow(planned_gap, 2) * {(1 + cv_squared) * (1 + 2 * cv_squared) / 3}",
        "near_miss": f"least({MIN_TRANSFER_MINUTES}, planned_gap) / planned_gap",
    }
    smoothed = {
        name: f"({name} * n_gaps + {PRIOR_GAPS} * {prior}) / (n_gaps + {PRIOR_GAPS})"
        for name, prior in priors.items()
    }
    estimates = {
        name: expr(f"coalesce({smoothed[name]}, {name}, {prior})")
        for name, prior in priors.items()
    }
    return (
        legs.withColumn("is_wait_observed", isnotnull("wait"))
        .withColumns(estimates)
        .filter("wait IS NOT NULL")
    )


def select_best_boarding_stop(leg_estimates: DataFrame) -> DataFrame:
    """Return the fastest boarding stop's estimate as ``best``, per leg and hour."""
    fastest_expr = """min(struct(
        wait + ride AS minutes, wait, ride, near_miss,
        greatest(wait_squared - wait * wait, 0) + greatest(ride_squared - ride * ride, 0) AS variance,
        greatest(ride_squared - ride * ride, 0) AS ride_variance,
        (int(is_wait_observed) + int(is_ride_observed)) / 2 AS observed
    ))"""
    return leg_estimates.groupBy(*LEG_KEY, *WHEN).agg(expr(fastest_expr).alias("best"))


def sum_leg_estimates(leg_estimates: DataFrame) -> DataFrame:
    """Sum leg estimates per shape and hour, keeping only the hours in which every leg has service."""
    return (
        leg_estimates.groupBy(
            "shape", "n_legs", "is_weekday", col("local_hour").alias("departure_hour")
        )
        .agg(
            expr("count(*) AS n_timed"),
            expr("sum(best.wait) AS wait_minutes"),
            expr("sum(best.ride) AS ride_minutes"),
            expr(f"double((n_legs - 1) * {MIN_TRANSFER_MINUTES}) AS change_minutes"),
            expr(
                f"sum(best.minutes) + (n_legs - 1) * {MIN_TRANSFER_MINUTES} AS mean_minutes"
            ),
            expr("sqrt(sum(best.variance)) AS sd_minutes"),
            (1 - product(expr("if(leg = 1, 1, 1 - best.near_miss)"))).alias(
                "missed_connection_share"
            ),
            expr("avg(best.observed) AS observed_share"),
        )
        .filter("n_timed = n_legs")
        .drop("n_timed")
    )


def with_percentiles(totals: DataFrame) -> DataFrame:
    """Add travel time percentiles, assuming a log-normal distribution because journey times are right-skewed."""
    sigma = expr("sqrt(log1p(pow(sd_minutes / mean_minutes, 2)))")
    z_scores = {
        name: NormalDist().inv_cdf(quantile)
        for name, quantile in TOTAL_QUANTILES.items()
    }
    return totals.withColumns(
        {
            name: col("mean_minutes") * exp(sigma * (z_score - sigma / 2))
            for name, z_score in z_scores.items()
        }
    )


def _options(legs: DataFrame, complete_routes: DataFrame) -> DataFrame:
    """Collect each complete route's rideable ``options``, with legs renumbered from 1, and hash them as ``shape``."""
    leg_number = dense_rank().over(Window.partitionBy(*COMMUTE_KEY).orderBy("leg"))
    option_columns = ["leg", *LINE_KEY, "board_stop", "alight_stop"]
    return (
        join_null_safe(legs.filter(RIDEABLE_CONDITION), complete_routes, COMMUTE_KEY)
        .withColumn("leg", leg_number)
        .groupBy(*COMMUTE_KEY, "n_legs", *option_columns)
        .agg(F.min(estimate_ride_km("ride_km", "n_stops")).alias("km"))
        .groupBy(*COMMUTE_KEY, "n_legs")
        .agg(sort_array(collect_list(struct(*option_columns, "km"))).alias("options"))
        .withColumn("shape", xxhash64("options"))
    )


def _build_route_hours(
    routes: DataFrame, simulated: DataFrame, estimated: DataFrame
) -> DataFrame:
    """Join each route to the simulated hourly results for its shape, falling back to estimates for other hours."""
    dtypes = simulated.drop("shape", "n_legs").dtypes
    hour_stats = struct(
        *[
            F.round(name, 6).alias(name) if dtype == "double" else name
            for name, dtype in dtypes
        ]
    )
    for name, totals in (
        ("followed", simulated),
        ("estimated", estimated.withColumn("n_trips", expr("0L"))),
    ):
        # Force a sort-merge join: the planner's size estimate ignores the hourly fan-out and could trigger a broadcast.
        routes = routes.join(
            totals.groupBy("shape")
            .agg(collect_list(hour_stats).alias(name))
            .hint("merge"),
            "shape",
            "left",
        )
    same_hour = " AND ".join(f"seen.{name} = guess.{name}" for name in DEPARTURE_KEY)
    merged_hours = f"concat(followed, filter(estimated, guess -> NOT exists(followed, seen -> {same_hour})))"
    return routes.selectExpr(
        *COMMUTE_KEY,
        "n_legs",
        f"inline_outer(coalesce({merged_hours}, followed, estimated))",
    )


def door_to_door(models: Models) -> DataFrame:
    """Compute travel times per complete route in ``commute_legs``, day type and local hour with service on all legs.

    ``basis`` is ``followed`` for rows simulated from ``n_trips`` observed first buses and ``estimated`` otherwise. A
    route that never has service on all legs gets one row of nulls, marked ``no_buses``. ``missed_connection_share`` is
    the share of riders whose connecting bus left while they were delayed or still transferring; the wait for the next
    bus is included in ``wait_minutes``. ``observed_share`` is the share of waits and rides that were measured.
    Identical routes are deduplicated across commuters and computed once.
    """
    models, zone = models.with_positions(), models.rules.zone
    bus_routes = models.keep("stg_bus_routes")
    sightings = runs.store_sightings(models.sightings)
    links = runs.build_vehicle_links(
        sightings, runs.extract_arrivals(sightings), bus_routes, models.slices
    )
    departures = spool(build_observed_departures(sightings, links, models.slices))
    arrivals = departures.selectExpr(
        "board_stop AS bus_stop_code",
        "service_no",
        "call_id",
        "run_id",
        "left_at AS arrived_at",
    )

    legs = models.keep("commute_legs")
    complete_routes = spool(
        _options(
            legs,
            compute_route_totals(legs)
            .filter("is_complete")
            .select(*COMMUTE_KEY, "n_legs"),
        )
    )
    shapes = complete_routes.dropDuplicates(["shape"]).selectExpr(
        "shape", "n_legs", "inline(options)"
    )
    pools = assign_service_pools(
        shapes.selectExpr("*", "shape AS commuter_id", "'' AS trip", "'' AS route"),
        arrivals,
    )
    gaps = spool(compute_pooled_gaps(pools, arrivals, models.slices))
    boarding_key = ["shape", "leg", "board_stop"]
    pooled_options = shapes.join(
        pools.withColumnRenamed("commuter_id", "shape").select(*boarding_key, "pool"),
        boarding_key,
    )
    service_spans = compute_service_spans(bus_routes).withColumnRenamed(
        "bus_stop_code", "board_stop"
    )
    leg_options = spool(
        pooled_options.join(service_spans, ["board_stop", "service_no"], "left")
    )

    pace_totals = spool(aggregate_pace_totals(links, zone))
    pace_moments = compute_pace_moments(pace_totals)
    paces = build_hourly_lookup(
        pace_totals, LINE_KEY, "local_hour", struct(*PACE_SUM_COLUMNS), "paces"
    )
    headways = spool(compute_hourly_headways(models.stg_bus_services))
    lookup_key = hour_key(*map(col, WHEN))
    waits = spool(
        build_hourly_lookup(
            compute_wait_moments(gaps, zone),
            POOL_KEY,
            lookup_key,
            struct(*WAIT_STAT_COLUMNS),
            "waits",
        )
    )

    def estimate_legs(options: DataFrame) -> DataFrame:
        enriched = (
            options.join(headways, list(LINE_KEY), "left")
            .join(paces, list(LINE_KEY), "left")
            .join(waits, POOL_KEY, "left")
        )
        partitioned = spread(enriched, options.count() * N_HOURS, "shape")
        return select_best_boarding_stop(
            smooth_wait_estimates(build_hourly_legs(partitioned, pace_moments))
        )

    service_key = [*POOL_KEY, "service_no"]
    first_legs = (
        leg_options.filter("leg = 1")
        .select(*LEG_KEY, *LEG_OPTION_KEY, "pool")
        .distinct()
    )
    observed_first_legs = spool(
        first_legs.join(gaps.groupBy(*service_key).count(), service_key)
    )
    n_trips = observed_first_legs.agg(F.sum("count")).first()[0] or 0
    observed_options = spool(
        leg_options.join(observed_first_legs, "shape", "left_semi")
    )
    simulated = simulate_trips(
        observed_first_legs.join(gaps, service_key),
        n_trips,
        observed_options,
        estimate_legs(observed_options),
        departures,
        models.slices,
        zone,
    )
    basis_expr = "CASE WHEN n_trips > 0 THEN 'followed' WHEN n_trips = 0 THEN 'estimated' ELSE 'no_buses' END"
    estimated = with_percentiles(sum_leg_estimates(estimate_legs(leg_options)))
    return _build_route_hours(complete_routes, spool(simulated), estimated).withColumn(
        "basis", expr(basis_expr)
    )
