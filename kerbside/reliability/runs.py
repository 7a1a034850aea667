"""Reconstruct vehicle runs by linking arrivals at successive polled stops.

The feed has no vehicle IDs, but it reports the same GPS fix for a bus at every stop that it is approaching. Calls
that share a fix in one snapshot therefore belong to the same vehicle. These GPS links give the expected ride time
of each segment. The remaining calls are matched to the downstream arrival closest to that time: first at the next
observed stop, then falling back to any later stop that was being polled at the time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lead,
    lit,
    median,
    timestamp_micros,
    unix_micros,
    when,
)

from kerbside.functions.clock import (
    HOUR,
    MINUTE,
    is_weekday,
    micros_between,
    minutes_between,
    service_period,
    time_bucket,
)
from kerbside.models.tracking import repartition_feed
from kerbside.network.corridors import SEGMENT_KEY, build_segments
from kerbside.operators.joins import union_all
from kerbside.operators.ordered import UNBOUNDED_FRAME, asof_join
from kerbside.operators.percentiles import exact_percentiles
from kerbside.operators.slices import TimeSlices
from kerbside.reliability.operations import HAS_GPS_FIX
from kerbside.rules import LINE_KEY, LOCAL_ZONE, MAX_WAIT, SERIES_KEY, SESSION_KEY
from kerbside.sources.scratch import spool

GPS_FIX_KEY = ["polled_at", "latitude", "longitude"]
LINK_COLUMNS = [*SEGMENT_KEY, "from_call", "to_call", "from_at", "to_at"]

# Fallbacks for when the route data has no distance, or the feed has too few GPS fixes to measure a pace.
KM_PER_STOP = 0.5
DEFAULT_MINUTES_PER_KM = 3.0
# Prior weight in km. Smooths the network pace towards the default, and each service's pace towards the network's.
PRIOR_KM = 10
# Match tolerance: a ride time may differ from the expected time by at most the larger of these.
SLACK_MINUTES = 3
SLACK_SHARE = 0.5


def estimate_ride_km(km: str, n_stops: str) -> Column:
    """Return the ride distance in km, estimated from the stop count if the route data has no usable distance."""
    return expr(f"double(if({km} > 0, {km}, greatest({n_stops}, 1) * {KM_PER_STOP}))")


def _alias_as_endpoint(arrivals: DataFrame, side: str) -> DataFrame:
    return arrivals.withColumnsRenamed(
        {
            "bus_stop_code": f"{side}_stop",
            "call_id": f"{side}_call",
            "arrived_at": f"{side}_at",
        }
    )


def match_calls_by_gps(sightings: DataFrame, slices: TimeSlices) -> DataFrame:
    """Pair consecutive arrived calls that share a GPS fix, and count the snapshots supporting each pair.

    Calls that share a fix are ordered by ETA. A fix that appears more than once at a stop is ambiguous and is
    dropped, because buses queueing at a terminal all report the terminal's position.
    """
    # Partitioning by hour lets both windows share a shuffle and co-locates most snapshots of a link.
    fix_window = Window.partitionBy("service_no", "hour", *GPS_FIX_KEY).orderBy(
        "eta", "from_at", "from_stop"
    )
    fixes = sightings.filter(HAS_GPS_FIX).withColumn(
        "hour", time_bucket("polled_at", HOUR)
    )
    unambiguous_fixes = (
        repartition_feed(fixes, slices, "service_no", "hour")
        .withColumn(
            "n", count("*").over(Window.partitionBy(*SERIES_KEY, "hour", *GPS_FIX_KEY))
        )
        .filter("n = 1 AND arrived_at IS NOT NULL")
    )
    return (
        _alias_as_endpoint(unambiguous_fixes, "from")
        .withColumns(
            {
                f"to_{name}": lead(f"from_{name}").over(fix_window)
                for name in ("stop", "call", "at")
            }
        )
        .filter("from_at < to_at")
        .groupBy(*LINK_COLUMNS)
        .agg(count("*").alias("shared_fixes"))
    )


def with_expected_minutes(segments: DataFrame, links: DataFrame) -> DataFrame:
    """Add each segment's median ride time from ``links``, falling back to its distance times the service's pace."""
    duration = minutes_between("from_at", "to_at").cast("double")
    stats = spool(
        links.groupBy(*SEGMENT_KEY, "km").agg(
            median(duration).alias("measured"), count("*").alias("n")
        )
    )
    minutes, km = (
        F.sum(expr(f"cast({name} * n AS decimal(20,3))")).cast("double")
        for name in ("measured", "km")
    )

    def smoothed_pace(prior: float) -> Column:
        return coalesce(
            (minutes + PRIOR_KM * prior) / (km + PRIOR_KM), lit(prior)
        ).alias("pace")

    network_pace = stats.agg(smoothed_pace(DEFAULT_MINUTES_PER_KM)).first().pace
    return (
        segments.join(stats.select(*SEGMENT_KEY, "measured"), SEGMENT_KEY, "left")
        .join(
            stats.groupBy("service_no").agg(smoothed_pace(network_pace)),
            "service_no",
            "left",
        )
        .withColumn(
            "usual_minutes",
            coalesce("measured", col("km") * coalesce("pace", lit(network_pace))),
        )
        .drop("measured", "pace")
    )


def match_calls_by_time(
    from_calls: DataFrame, to_calls: DataFrame, slices: TimeSlices
) -> DataFrame:
    """Match each call to the nearest downstream arrivals before and after its expected time, within tolerance."""
    expected_at = timestamp_micros(
        unix_micros("from_at") + (col("usual_minutes") * MINUTE).cast("long")
    )
    candidates = union_all(
        asof_join(
            from_calls,
            to_calls,
            ["to_stop", "service_no"],
            expected_at,
            "to_at",
            MAX_WAIT,
            slices,
            forward,
        )
        for forward in (False, True)
    )
    tolerance = greatest(lit(SLACK_MINUTES), col("usual_minutes") * SLACK_SHARE)
    same_direction = "coalesce(from_direction, direction) = direction AND coalesce(to_direction, direction) = direction"
    matches = candidates.filter(f"from_at < to_at AND {same_direction}").filter(
        _travel_time_error() <= tolerance
    )
    return matches.drop("from_direction", "to_direction")


def _travel_time_error() -> Column:
    return F.abs(micros_between("from_at", "to_at") / MINUTE - col("usual_minutes"))


def select_best_links(links: DataFrame, *order_by: Column | str) -> DataFrame:
    """Keep at most one outgoing and one incoming link per call, choosing the first by ``order_by``."""
    for call_col in ("from_call", "to_call"):
        row_number = F.row_number().over(
            Window.partitionBy(call_col).orderBy(*order_by, "from_call", "to_call")
        )
        links = links.withColumn("choice", row_number).filter("choice = 1")
    return spool(links.drop("choice"))


def resolve_run_ids(links: DataFrame) -> DataFrame:
    """Map each call with an incoming link to its ``run_id``, the ID of the first call in its run.

    Uses pointer jumping: each self-join doubles the path length covered. Resolved calls remain available for
    lookups but are not rewritten in later iterations.
    """
    resolved = []
    pending = links.selectExpr("to_call", "from_call AS run_id", "true AS may_move")
    while not pending.isEmpty():
        ancestors = union_all([*resolved, pending]).selectExpr(
            "to_call AS run_id", "run_id AS earlier", "may_move"
        )
        updated = spool(
            pending.drop("may_move")
            .join(ancestors, "run_id", "left")
            .selectExpr(
                "to_call",
                "coalesce(earlier, run_id) AS run_id",
                "may_move IS TRUE AS may_move",
            )
        )
        resolved.append(updated.filter("NOT may_move"))
        pending = updated.filter("may_move")
    return union_all(resolved or [pending]).drop("may_move")


def store_sightings(sightings: DataFrame) -> DataFrame:
    """Materialise the columns that linking reads repeatedly. ``sightings`` must include the position columns."""
    is_arrival = expr("is_ground_truth AND arrived_at IS NOT NULL AS arrives")
    return spool(
        sightings.select(
            *SESSION_KEY,
            *GPS_FIX_KEY,
            "eta",
            "is_monitored",
            "call_id",
            "arrived_at",
            is_arrival,
        )
    )


def extract_arrivals(sightings: DataFrame) -> DataFrame:
    """Return one row per arrived call in the stored sightings."""
    return spool(
        sightings.filter("arrives").select(*SERIES_KEY, "call_id", "arrived_at")
    )


def build_vehicle_links(
    sightings: DataFrame, arrivals: DataFrame, routes: DataFrame, slices: TimeSlices
) -> DataFrame:
    """Build one row per vehicle ride between two polled stops from the output of :func:`store_sightings`."""
    routes = spool(
        routes.select(*LINE_KEY, "stop_sequence", "bus_stop_code", "distance_km")
    )

    def get_segments(pairs: DataFrame | None = None) -> DataFrame:
        return build_segments(arrivals, routes, pairs).withColumn(
            "km", estimate_ride_km("km", "to_sequence - from_sequence")
        )

    def find_unlinked(side: str, links: DataFrame) -> DataFrame:
        """Return calls that are not on this side of any link, with the direction of their opposite link, if any."""
        call_col = f"{side}_call"
        other_col = "to_call" if side == "from" else "from_call"
        directions = links.selectExpr(
            f"{other_col} AS {call_col}", f"direction AS {side}_direction"
        )
        return spool(
            _alias_as_endpoint(arrivals, side)
            .join(links, call_col, "left_anti")
            .join(directions, call_col, "left")
        )

    gps_pairs = spool(match_calls_by_gps(sightings, slices))
    gps_links = select_best_links(
        gps_pairs.join(get_segments(gps_pairs), SEGMENT_KEY),
        "hops",
        desc("shared_fixes"),
    )

    adjacent, from_calls, to_calls = (
        spool(get_segments()),
        find_unlinked("from", gps_links),
        find_unlinked("to", gps_links),
    )

    def link_to_next_stop(segments: DataFrame, reference_links: DataFrame) -> DataFrame:
        departures = spool(
            from_calls.join(
                with_expected_minutes(segments, reference_links), SEGMENT_KEY[:2]
            )
        )
        return select_best_links(
            match_calls_by_time(departures, to_calls, slices), _travel_time_error()
        )

    # Segments without GPS links start from an estimated pace, so their first-pass links only calibrate ride times.
    seed_links = link_to_next_stop(
        adjacent.join(gps_links, SEGMENT_KEY, "left_anti"), gps_links
    )
    primary_links = union_all(
        [gps_links, link_to_next_stop(adjacent, union_all([gps_links, seed_links]))]
    )

    from_calls, to_calls = find_unlinked("from", primary_links), find_unlinked(
        "to", primary_links
    )
    candidates = spool(_join_candidate_stops(from_calls, to_calls))
    departures = spool(
        candidates.join(
            with_expected_minutes(get_segments(candidates), primary_links), SEGMENT_KEY
        )
    )
    links = union_all(
        [
            primary_links,
            select_best_links(
                match_calls_by_time(departures, to_calls, slices),
                "hops",
                _travel_time_error(),
            ),
        ]
    )
    return spool(
        with_expected_minutes(
            _drop_inferred_turnarounds(links).drop("usual_minutes"), links
        )
    )


def _drop_inferred_turnarounds(links: DataFrame) -> DataFrame:
    """Drop time-matched links that change direction, as timing alone cannot confirm a turnaround at a shared stop."""
    incoming_directions = links.selectExpr(
        "to_call AS from_call", "direction AS came_in"
    )
    return (
        links.join(incoming_directions, "from_call", "left")
        .filter("shared_fixes IS NOT NULL OR coalesce(came_in, direction) = direction")
        .drop("came_in")
    )


def _join_candidate_stops(from_calls: DataFrame, to_calls: DataFrame) -> DataFrame:
    """Join each departing call to every stop where its service has an unlinked arrival in the same or next hour."""
    hour = time_bucket("to_at", HOUR)
    stop_hours = to_calls.select(
        "service_no", "to_stop", explode(array(hour, hour - 1)).alias("hour")
    ).distinct()
    return (
        from_calls.withColumn("hour", time_bucket("from_at", HOUR))
        .join(stop_hours, ["service_no", "hour"])
        .drop("hour")
    )


def vehicle_runs(links: DataFrame) -> DataFrame:
    """Return one row per call in each run of at least two calls, with the delay against the expected ride time.

    A run is one vehicle's continuous sequence of calls, so window partitions stay small. Its ``direction`` changes
    only where GPS shows that one call both ends a trip and begins the next.
    """
    explode_calls = """inline(array(
        if(from_call = run_id, struct(
            from_call AS call_id, from_stop AS bus_stop_code, from_sequence AS stop_sequence, from_at AS arrived_at
        ), NULL),
        struct(to_call AS call_id, to_stop AS bus_stop_code, to_sequence AS stop_sequence, to_at AS arrived_at)
    ))"""
    has_previous_stop = col("call_id") == col("to_call")
    run_window = Window.partitionBy("run_id").orderBy("arrived_at")
    full_run_window = run_window.rowsBetween(*UNBOUNDED_FRAME)
    delay = col("lost_minutes")
    return (
        links.join(resolve_run_ids(links), "to_call")
        .selectExpr("*", explode_calls)
        .filter("call_id IS NOT NULL")
        .select(
            "run_id",
            *LINE_KEY,
            "stop_sequence",
            "bus_stop_code",
            "call_id",
            "arrived_at",
            when(has_previous_stop, col("from_stop")).alias("previous_stop"),
            when(
                has_previous_stop, expr("if(shared_fixes IS NULL, 'time', 'gps')")
            ).alias("linked_by"),
            when(has_previous_stop, minutes_between("from_at", "to_at")).alias(
                "ride_minutes"
            ),
            when(has_previous_stop, col("usual_minutes").cast("decimal(12,1)")).alias(
                "usual_minutes"
            ),
        )
        .withColumn(
            "lost_minutes", expr("cast(ride_minutes - usual_minutes AS decimal(12,1))")
        )
        .withColumns(
            {
                "stop_no": F.row_number().over(run_window),
                "lost_so_far_minutes": coalesce(
                    F.sum(delay).over(run_window), lit(0)
                ).cast("decimal(12,1)"),
                "lost_most_here": coalesce(
                    (delay > 0) & (delay == F.max(delay).over(full_run_window)),
                    lit(False),
                ),
            }
        )
    )


def stretch_ride_times(links: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute ride-time percentiles between successive polled stops. ``buffer_minutes`` is p90 minus the median."""
    rides = links.withColumns(
        {
            "is_weekday": is_weekday("from_at", zone),
            "period": service_period("from_at", zone),
            "ride_minutes": minutes_between("from_at", "to_at"),
        }
    )
    keys = [*LINE_KEY, "from_stop", "to_stop", "is_weekday", "period"]
    quantiles = {"p10_minutes": 0.1, "median_minutes": 0.5, "p90_minutes": 0.9}
    return exact_percentiles(rides, keys, "ride_minutes", quantiles).selectExpr(
        *keys,
        "n AS n_rides",
        *quantiles,
        "p90_minutes - median_minutes AS buffer_minutes",
    )
