"""Network-wide graph searches. Traversal alternates between stops and lines to avoid enumerating all possible rides."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, expr, lit, struct

from kerbside.network.lookup import STOP_PAIR_KEY
from kerbside.operators.components import connected_components
from kerbside.operators.joins import meet, union_all
from kerbside.operators.salting import salted_join
from kerbside.rules import LINE_KEY, SERIES_KEY
from kerbside.sources.scratch import checkpoint, spool

# Journey cost is RIDE_COST per ride plus 1 per metre, which ranks journeys by ride count, then by distance.
RIDE_COST = 10**12
# Stops with more route visits than this are hubs. Each hub is searched once instead of once per journey through it.
HUB_VISITS = 64
# Materialise the breadth-first search levels as one table once this many accumulate, to keep query plans small.
MAX_LOOSE_LEVELS = 8


def get_most_watched_stop(watched_stops: DataFrame) -> DataFrame:
    """Return the single stop watched by the most collectors."""
    collector_counts = watched_stops.groupBy("bus_stop_code").agg(
        count_distinct("collector_id").alias("n")
    )
    return (
        collector_counts.orderBy(desc("n"), "bus_stop_code")
        .limit(1)
        .select("bus_stop_code")
    )


def compute_min_rides(origins: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute the minimum ride count from any of ``origins`` to each reachable stop, using breadth-first search.

    Boarding a line at its earliest reached stop covers every later boarding, so each level needs two linear-size joins.
    """
    visits = spool(
        routes.select(*LINE_KEY, "stop_sequence", "bus_stop_code").dropna().distinct()
    )
    frontier = spool(origins.select("bus_stop_code", lit(0).alias("n_rides")))
    levels = [frontier]
    for n_rides in count(1):
        if frontier.isEmpty():
            return union_all(levels)
        boardings = (
            visits.join(frontier, "bus_stop_code")
            .groupBy(*LINE_KEY)
            .agg(F.min("stop_sequence").alias("boarded"))
        )
        frontier = spool(
            visits.join(boardings, list(LINE_KEY))
            .filter("stop_sequence > boarded")
            .groupBy("bus_stop_code")
            .agg(F.min(lit(n_rides)).alias("n_rides"))
            .join(union_all(levels), "bus_stop_code", "left_anti")
        )
        levels = (
            [*levels, frontier]
            if len(levels) < MAX_LOOSE_LEVELS
            else [spool(union_all(levels)), frontier]
        )


def _build_bidirectional_visits(routes: DataFrame) -> DataFrame:
    """Return each route visit both forward (``way`` 1) and reversed (``way`` -1), to support backward search."""
    return (
        routes.selectExpr(
            *LINE_KEY, "bus_stop_code AS stop", "stop_sequence", "distance_km"
        )
        .dropna()
        .distinct()
        .selectExpr("*", "explode(array(1L, -1L)) AS way")
        .selectExpr(
            "way",
            *LINE_KEY,
            "stop",
            "way * stop_sequence AS step",
            "way * bigint(distance_km * 1000) AS metres",
        )
    )


def _prune_dominated_boardings(boardings: DataFrame) -> DataFrame:
    """Drop boardings dominated by an earlier boarding on the same line. Usually only one remains."""
    preceding_window = (
        Window.partitionBy("way", "anchor", *LINE_KEY)
        .orderBy("boarded_step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        boardings.withColumn("entry", expr("cost - boarded_metres"))
        .withColumn(
            "rival", F.min(struct("entry", "boarded_metres")).over(preceding_window)
        )
        .filter(
            "rival IS NULL OR entry < rival.entry OR boarded_metres < rival.boarded_metres"
        )
    )


def _expand_frontier(
    reached: DataFrame, frontier: DataFrame, visits: DataFrame
) -> DataFrame:
    """Extend ``reached`` (way, anchor, stop, cost) by one ride from each row in ``frontier``."""
    boardings = frontier.join(visits, ["way", "stop"]).selectExpr(
        "way",
        "anchor",
        *LINE_KEY,
        "cost",
        "step AS boarded_step",
        "metres AS boarded_metres",
    )
    alightings = (
        _prune_dominated_boardings(boardings)
        .join(visits, ["way", *LINE_KEY])
        .filter("step > boarded_step AND metres >= boarded_metres")
        .selectExpr(
            "way",
            "anchor",
            "stop",
            f"cost + {RIDE_COST} + metres - boarded_metres AS cost",
        )
    )
    return spool(
        reached.unionByName(alightings)
        .groupBy("way", "anchor", "stop")
        .agg(F.min("cost").alias("cost"))
    )


def _search(anchors: DataFrame, visits: DataFrame, max_rides: int) -> DataFrame:
    reached = anchors.selectExpr(
        "way", "anchor", "anchor AS stop", "0L AS cost"
    ).distinct()
    for depth in range(max_rides):
        reached = _expand_frontier(
            reached, reached.filter(f"cost >= {depth * RIDE_COST}"), visits
        )
    return reached


def _unpivot_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        *STOP_PAIR_KEY,
        "stack(2, 1L, from_stop, to_stop, -1L, to_stop, from_stop) AS (way, anchor, goal)",
    )


def _join_frontiers(pairs: DataFrame, reached: DataFrame) -> DataFrame:
    forward = reached.filter("way = 1").selectExpr(
        "anchor AS from_stop", "stop", "cost AS cost_out"
    )
    backward = reached.filter("way = -1").selectExpr(
        "anchor AS to_stop", "stop", "cost AS cost_in"
    )
    return meet(pairs, forward, backward, ["stop"]).selectExpr(
        *STOP_PAIR_KEY, "cost_out + cost_in AS cost"
    )


def _min_cost_per_pair(*candidates: DataFrame) -> DataFrame:
    return (
        union_all(candidates).groupBy(*STOP_PAIR_KEY).agg(F.min("cost").alias("cost"))
    )


def find_shortest_journeys(
    pairs: DataFrame, routes: DataFrame, hub_visits: int = HUB_VISITS
) -> DataFrame:
    """Find each pair's minimum ride count (up to four) and shortest distance for that count; null if unreachable.

    Runs a bidirectional search one ride deep, then expands a second ride for unresolved pairs only. The second ride
    never starts at a hub, because the hub's reachable set would be duplicated for every stop near it. Journeys that
    transfer at a hub are still found exactly, using a single three-ride search per hub.
    """
    visits = spool(_build_bidirectional_visits(routes))
    one_ride = _search(_unpivot_endpoints(pairs), visits, 1)
    initial_costs = spool(_min_cost_per_pair(pairs, _join_frontiers(pairs, one_ride)))
    unresolved_pairs = initial_costs.filter("cost IS NULL").select(*STOP_PAIR_KEY)

    hubs = spool(
        visits.groupBy("way", "stop")
        .count()
        .filter(f"count > {hub_visits}")
        .drop("count")
    )
    reached = one_ride.join(
        _unpivot_endpoints(unresolved_pairs).select("way", "anchor").distinct(),
        ["way", "anchor"],
    )
    two_rides = _expand_frontier(
        reached,
        reached.filter("cost > 0").join(hubs, ["way", "stop"], "left_anti"),
        visits,
    )
    candidates = [initial_costs, _join_frontiers(unresolved_pairs, two_rides)]
    if not hubs.isEmpty():
        costs_from_hubs = _search(hubs.toDF("way", "anchor"), visits, 3).toDF(
            "way", "stop", "goal", "rest"
        )
        candidates.append(
            _unpivot_endpoints(unresolved_pairs)
            .join(one_ride.join(hubs, ["way", "stop"]), ["way", "anchor"])
            .join(costs_from_hubs, ["way", "stop", "goal"])
            .selectExpr(*STOP_PAIR_KEY, "cost + rest AS cost")
        )
    return _min_cost_per_pair(*candidates).selectExpr(
        *STOP_PAIR_KEY,
        f"int(cost div {RIDE_COST}) AS n_rides",
        f"try_cast(cost % {RIDE_COST} * 0.001BD AS decimal(9,3)) AS ride_km",
    )


def network_islands(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Label each stop with its connected component, identified by the component's smallest stop code.

    The graph uses services as nodes because there are far fewer services than stops. Linking a stop's services to
    one representative gives the same connectivity as linking all pairs.
    """
    stop_services = checkpoint(
        union_all([routes.select(*SERIES_KEY), stops.select("bus_stop_code")]).dropna(
            subset=["bus_stop_code"]
        )
    )
    representatives = stop_services.groupBy("bus_stop_code").agg(
        F.min("service_no").alias("node")
    )
    edges = (
        stop_services.dropna()
        .join(representatives, "bus_stop_code")
        .selectExpr("service_no AS a", "node AS b")
    )
    service_components = spool(connected_components(edges))
    stop_components = spool(representatives.join(service_components, "node", "left"))
    component_stats = (
        stop_components.groupBy("component")
        .agg(
            F.min("bus_stop_code").alias("island_id"),
            F.count("*").alias("island_stops"),
        )
        .join(
            service_components.groupBy("component").agg(
                F.count("*").alias("island_services")
            ),
            "component",
        )
    )
    return salted_join(
        stop_components, component_stats, ["component"], ["bus_stop_code"], "left"
    ).selectExpr(
        "bus_stop_code",
        "coalesce(island_id, bus_stop_code) AS island_id",
        "coalesce(island_stops, 1) AS island_stops",
        "coalesce(island_services, 0) AS island_services",
    )
