"""Denormalized dimension models for stops, routes and commute legs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, lit

from kerbside.functions.clock import shift_timestamp
from kerbside.rules import COMMUTE_KEY, LINE_KEY

TRACKED_LOOKBACK = timedelta(days=1)
PEAK_FREQUENCIES = (
    "am_peak_freq_min",
    "am_peak_freq_max",
    "pm_peak_freq_min",
    "pm_peak_freq_max",
)


def count_services_per_stop(routes: DataFrame) -> DataFrame:
    return routes.groupBy("bus_stop_code").agg(
        count_distinct("service_no").alias("n_services")
    )


def get_tracked_stops(
    arrivals: DataFrame, as_of: Column, lookback: timedelta = TRACKED_LOOKBACK
) -> DataFrame:
    """Return stops with a recent prediction. The time filter is pushed down, so older payloads are never parsed."""
    return (
        arrivals.filter(col("polled_at") > shift_timestamp(as_of, -lookback))
        .select("bus_stop_code")
        .distinct()
    )


def dim_stops(
    stops: DataFrame, routes: DataFrame, arrivals: DataFrame, as_of: Column
) -> DataFrame:
    """Enrich each stop record with its service count and whether it had a prediction in the day before ``as_of``."""
    tracked_stops = get_tracked_stops(arrivals, as_of).withColumn(
        "is_tracked", lit(True)
    )
    return (
        stops.drop("loaded_at")
        .join(count_services_per_stop(routes), "bus_stop_code", "left")
        .join(tracked_stops, "bus_stop_code", "left")
        .fillna({"n_services": 0, "is_tracked": False})
    )


def dim_routes(routes: DataFrame, stops: DataFrame, services: DataFrame) -> DataFrame:
    """Add names and peak frequencies to route stops. Unmatched rows are kept; duplicate join keys cause fan-out."""
    return (
        routes.join(
            stops.select("bus_stop_code", "stop_name", "road_name"),
            "bus_stop_code",
            "left",
        )
        .join(
            services.select(*LINE_KEY, "category", *PEAK_FREQUENCIES),
            list(LINE_KEY),
            "left",
        )
        .select(
            *LINE_KEY,
            "stop_sequence",
            "bus_stop_code",
            "stop_name",
            "road_name",
            "distance_km",
            "operator",
            "category",
            *PEAK_FREQUENCIES,
        )
    )


def commute_legs(legs: DataFrame, routes: DataFrame) -> DataFrame:
    """Join each leg's boarding and alighting stops to ``dim_routes``.

    A stop visited twice on a loop route produces one row per visit.
    """

    def select_route_stops(prefix: str, *extra_cols: str) -> DataFrame:
        return routes.selectExpr(
            *LINE_KEY,
            f"bus_stop_code AS {prefix}_stop",
            f"stop_name AS {prefix}_stop_name",
            f"stop_sequence AS {prefix}_sequence",
            f"distance_km AS {prefix}_km",
            *extra_cols,
        )

    return (
        legs.join(
            select_route_stops("board", "am_peak_freq_min", "am_peak_freq_max"),
            [*LINE_KEY, "board_stop"],
            "left",
        )
        .join(select_route_stops("alight"), [*LINE_KEY, "alight_stop"], "left")
        .selectExpr(
            *COMMUTE_KEY,
            "leg",
            *LINE_KEY,
            "board_stop",
            "board_stop_name",
            "alight_stop",
            "alight_stop_name",
            "board_sequence",
            "alight_sequence",
            "try_subtract(alight_sequence, board_sequence) AS n_stops",
            "try_cast(alight_km - board_km AS decimal(9,3)) AS ride_km",
            "am_peak_freq_min",
            "am_peak_freq_max",
        )
    )
