"""Commute metrics derived from the static route network, without arrival observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    lit,
    sort_array,
    try_subtract,
)

from kerbside.network.journeys import alias_positions
from kerbside.rules import COMMUTE_KEY, LINE_KEY

RIDEABLE_CONDITION = "board_sequence < alight_sequence"


def compute_route_totals(legs: DataFrame) -> DataFrame:
    """Sum the stops and kilometres of each route in ``commute_legs``, using the shortest option for each leg."""
    shortest_ride_expr = f"min(if({RIDEABLE_CONDITION}, struct(n_stops, ride_km IS NULL AS unmeasured, ride_km), NULL)) AS ride"
    return (
        legs.groupBy(*COMMUTE_KEY, "leg")
        .agg(expr(shortest_ride_expr))
        .groupBy(*COMMUTE_KEY)
        .agg(
            expr("count(*) AS n_legs"),
            expr("every(ride IS NOT NULL) AS is_complete"),
            expr("if(every(ride IS NOT NULL), sum(ride.n_stops), NULL) AS n_stops"),
            expr(
                "if(every(ride.ride_km IS NOT NULL), try_cast(sum(ride.ride_km) AS decimal(9,3)), NULL) AS ride_km"
            ),
        )
    )


def align_next_legs(itineraries: DataFrame) -> DataFrame:
    """Decrement ``leg`` so that each leg can be equi-joined to the previous one."""
    return itineraries.withColumn("leg", try_subtract("leg", lit(1)))


def transfer_options(itineraries: DataFrame, positions: DataFrame) -> DataFrame:
    """Find every stop where a commuter could transfer between consecutive legs.

    Each leg is pre-aggregated to its shortest ride per service and stop, so the final join produces no extra rows.
    """

    def find_shortest_rides(
        legs: DataFrame,
        prefix: str,
        fixed_end: str,
        transfer_end: str,
        n_stops_expr: str,
    ) -> DataFrame:
        return (
            legs.distinct()
            .join(
                alias_positions(positions, fixed_end), [*LINE_KEY, f"{fixed_end}_stop"]
            )
            .join(alias_positions(positions, "transfer"), list(LINE_KEY))
            .filter(f"{n_stops_expr} > 0")
            .groupBy(
                *COMMUTE_KEY,
                "leg",
                "transfer_stop",
                col("service_no").alias(f"{prefix}_service"),
            )
            .agg(
                expr(f"min({n_stops_expr}) AS {prefix}_stops"),
                expr(f"any({transfer_end}_stop <=> transfer_stop) AS {prefix}_planned"),
            )
        )

    arriving_rides = find_shortest_rides(
        itineraries, "from", "board", "alight", "transfer_position - board_position"
    )
    departing_rides = find_shortest_rides(
        align_next_legs(itineraries),
        "to",
        "alight",
        "board",
        "alight_position - transfer_position",
    )
    return arriving_rides.join(
        departing_rides, [*COMMUTE_KEY, "leg", "transfer_stop"]
    ).selectExpr(
        *COMMUTE_KEY,
        "leg",
        "from_service",
        "to_service",
        "transfer_stop",
        "from_stops + to_stops AS n_stops",
        "from_planned AND to_planned AS is_planned",
    )


def build_watch_list(
    legs: DataFrame, routes: DataFrame, watched_stops: DataFrame
) -> DataFrame:
    """List the stops to poll: each leg's endpoints and midpoint, plus the stop upstream of boarding to detect delays."""
    rideable_legs = legs.filter(RIDEABLE_CONDITION)
    candidate_stops = rideable_legs.selectExpr(
        "commuter_id",
        *LINE_KEY,
        """stack(4,
            'board', board_stop, bigint(NULL),
            'alight', alight_stop, bigint(NULL),
            'upstream', string(NULL), board_sequence - 1L,
            'midpoint', string(NULL), floor((bigint(board_sequence) + alight_sequence) / 2)
        ) AS (role, named_stop, stop_sequence)""",
    )
    route_stops = routes.select(*LINE_KEY, "stop_sequence", "bus_stop_code").distinct()
    return (
        candidate_stops.join(route_stops, [*LINE_KEY, "stop_sequence"], "left")
        .groupBy(coalesce("named_stop", "bus_stop_code").alias("bus_stop_code"))
        .agg(
            array_join(sort_array(collect_set("role")), ",").alias("roles"),
            count_distinct("commuter_id").alias("n_commuters"),
        )
        .filter("bus_stop_code IS NOT NULL")
        .join(
            watched_stops.select(
                "bus_stop_code", lit(True).alias("is_watched")
            ).distinct(),
            "bus_stop_code",
            "left",
        )
        .fillna({"is_watched": False})
    )
