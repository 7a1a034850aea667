"""Locate polled stops along their routes and build the segments between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from kerbside.rules import LINE_KEY, SERIES_KEY

SEGMENT_KEY = ["service_no", "from_stop", "to_stop"]


def get_route_positions(routes: DataFrame) -> DataFrame:
    """Return one route position per series: its first visit in the lowest-numbered direction that serves the stop."""
    return (
        routes.dropna(subset=["direction", "stop_sequence"])
        .groupBy(*SERIES_KEY)
        .agg(
            expr(
                "min(struct(direction, stop_sequence, distance_km IS NULL AS unmeasured, distance_km)) AS place"
            )
        )
        .select(
            *SERIES_KEY, "place.direction", "place.stop_sequence", "place.distance_km"
        )
    )


def _observed_visits(observed_series: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each line's visits to stops where its service is observed, numbered in route order as ``place``."""
    return (
        routes.dropna(subset=["direction", "stop_sequence"])
        .join(observed_series.select(*SERIES_KEY).distinct(), list(SERIES_KEY))
        .groupBy(*LINE_KEY, "bus_stop_code", "stop_sequence")
        .agg(F.min("distance_km").alias("km"))
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy(*LINE_KEY).orderBy("stop_sequence", "bus_stop_code")
            ),
        )
    )


def build_segments(
    observed_series: DataFrame, routes: DataFrame, pairs: DataFrame | None = None
) -> DataFrame:
    """Return each service's shortest segment between two observed stops, across all directions and loop visits.

    Segments connect consecutive observed stops unless ``pairs`` specifies them by ``service_no``, ``from_stop``
    and ``to_stop``. ``hops`` counts the observed stops on a segment, excluding its origin.
    """
    visits = _observed_visits(observed_series, routes)
    origins, destinations = (
        visits.toDF(
            *LINE_KEY,
            *[f"{prefix}_{name}" for name in ("stop", "sequence", "km", "place")],
        )
        for prefix in ("from", "to")
    )
    if pairs is None:
        candidates = origins.withColumn("to_place", col("from_place") + 1).join(
            destinations, [*LINE_KEY, "to_place"]
        )
    else:
        candidates = (
            pairs.select(*SEGMENT_KEY)
            .distinct()
            .join(origins, SEGMENT_KEY[:2])
            .join(destinations, [*LINE_KEY, "to_stop"])
        )
    segment_struct = "struct(to_place - from_place AS hops, direction, from_sequence, to_sequence, double(to_km - from_km) AS km)"
    return (
        candidates.filter("from_place < to_place AND from_stop <> to_stop")
        .groupBy(*SEGMENT_KEY)
        .agg(expr(f"min({segment_struct}) AS ride"))
        .select(*SEGMENT_KEY, "ride.*")
    )
