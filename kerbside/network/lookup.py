"""Look up stops by name, list routes, and find stops within walking distance of each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    lit,
    lower,
    regexp_extract_all,
    struct,
    substring,
)

from kerbside.functions.geo import to_cartesian, metres_between
from kerbside.operators.joins import meet
from kerbside.rules import LINE_KEY, SERIES_KEY
from kerbside.sources.scratch import checkpoint

GRAM_LENGTH = 3
WALK_METRES = 150
STOP_PAIR_KEY = ["from_stop", "to_stop"]


def refused_searches(searches: DataFrame) -> DataFrame:
    """Return searches rejected for null or empty text, which would match every stop."""
    return searches.filter("search_text IS NULL OR search_text = ''").selectExpr(
        "search_id", "if(search_text IS NULL, 'no_text', 'empty_text') AS reason"
    )


def _ngrams(column: str) -> Column:
    """Return all character n-grams of length 1 to ``GRAM_LENGTH``."""
    text = coalesce(column, lit(""))
    return concat(
        *[
            regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}}))"))
            for n in range(1, GRAM_LENGTH + 1)
        ]
    )


def search_stops(searches: DataFrame, stops: DataFrame) -> DataFrame:
    """Return stops whose name or road contains the search text as a literal, case-insensitive substring.

    Any match must contain the text's leading n-gram, so an equi-join on that n-gram finds the candidates,
    which are then filtered on the full text.
    """
    search_terms = searches.filter("search_text <> ''").select(
        "search_id", lower("search_text").alias("needle")
    )
    return (
        stops.withColumns({"name": lower("stop_name"), "road": lower("road_name")})
        .withColumn("gram", explode(array_union(_ngrams("name"), _ngrams("road"))))
        .join(
            search_terms.withColumn("gram", substring("needle", 1, GRAM_LENGTH)), "gram"
        )
        .filter("contains(name, needle) OR contains(road, needle)")
        .select("search_id", "bus_stop_code", "stop_name", "road_name")
    )


def route_listing(
    routes: DataFrame, stops: DataFrame, service: str | None = None
) -> DataFrame:
    """List stops in route order with a ``Name (Road)`` label, optionally filtered to one service."""
    route_stops = routes.filter("service_no IS NOT NULL AND direction IN (1, 2)")
    if service is not None:
        route_stops = route_stops.filter(col("service_no") == service.upper())
    labels = stops.groupBy("bus_stop_code").agg(
        expr("max(concat(stop_name, ' (', road_name, ')')) AS label")
    )
    route_order = [asc_nulls_last("stop_sequence"), asc_nulls_last("bus_stop_code")]
    # Pre-aggregate duplicates so the window holds one row per stop on a line, regardless of the duplicate count.
    return (
        route_stops.groupBy(*LINE_KEY, "stop_sequence", "bus_stop_code")
        .agg(count("*").alias("copies"))
        .join(labels, "bus_stop_code", "left")
        .withColumn(
            "last_line",
            F.sum("copies").over(Window.partitionBy(*LINE_KEY).orderBy(*route_order)),
        )
        .withColumn(
            "line_no",
            expr("explode(sequence(int(last_line - copies + 1), int(last_line)))"),
        )
        .selectExpr(
            *LINE_KEY,
            "line_no",
            "stop_sequence",
            "bus_stop_code",
            "coalesce(label, '?') AS label",
        )
    )


def find_nearby_stops(
    stops: DataFrame, radius_metres: float = WALK_METRES
) -> DataFrame:
    """Return ordered pairs of distinct stops at most ``radius_metres`` apart.

    The spatial join uses a 3D grid with cells twice as wide as the radius, so each stop probes exactly eight cells.
    """
    stop_locations = checkpoint(
        stops.filter("bus_stop_code IS NOT NULL AND latitude <> 0 AND longitude <> 0")
        .filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
        .groupBy("bus_stop_code")
        .agg(F.min(struct("latitude", "longitude")).alias("at"))
        .select("bus_stop_code", "at.*")
    )
    stop_cells = stop_locations.toDF("to_stop", "to_lat", "to_lon").withColumns(
        {
            axis: floor(coordinate / (2 * radius_metres))
            for axis, coordinate in to_cartesian("to_lat", "to_lon").items()
        }
    )
    probe_cells = stop_locations.toDF("from_stop", "from_lat", "from_lon")
    for axis, coordinate in to_cartesian("from_lat", "from_lon").items():
        min_cell = floor((coordinate - radius_metres) / (2 * radius_metres))
        probe_cells = probe_cells.withColumn(
            axis, explode(array(min_cell, min_cell + 1))
        )
    return (
        probe_cells.join(stop_cells, ["x", "y", "z"])
        .select(
            *STOP_PAIR_KEY,
            metres_between("from_lat", "from_lon", "to_lat", "to_lon").alias(
                "walk_metres"
            ),
        )
        .filter(f"from_stop <> to_stop AND walk_metres <= {radius_metres}")
    )


def walking_transfers(
    stops: DataFrame, routes: DataFrame, radius_metres: float = WALK_METRES
) -> DataFrame:
    """Return walkable stop pairs with the number of services that call at the destination but not the origin."""
    nearby_pairs = checkpoint(find_nearby_stops(stops, radius_metres))
    stop_services = checkpoint(routes.select(*SERIES_KEY).dropna().distinct())
    from_services = stop_services.toDF("from_stop", "service_no")
    to_services = stop_services.toDF("to_stop", "service_no")
    shared_counts = (
        meet(
            nearby_pairs.select(*STOP_PAIR_KEY),
            from_services,
            to_services,
            ["service_no"],
        )
        .groupBy(*STOP_PAIR_KEY)
        .agg(count("*").alias("n_shared"))
    )
    return (
        nearby_pairs.join(
            to_services.groupBy("to_stop").agg(count("*").alias("n_there")),
            "to_stop",
            "left",
        )
        .join(shared_counts, STOP_PAIR_KEY, "left")
        .selectExpr(
            *STOP_PAIR_KEY,
            "walk_metres",
            "coalesce(n_there, 0) - coalesce(n_shared, 0) AS n_new_services",
        )
    )
