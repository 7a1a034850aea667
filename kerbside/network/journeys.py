"""Plan direct and one-transfer journeys for rider requests, and look up the predictions shown in the app."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, row_number, struct

from kerbside.functions.clock import minutes_between
from kerbside.models.tracking import ETAS
from kerbside.network.lookup import STOP_PAIR_KEY
from kerbside.operators.joins import meet
from kerbside.operators.ordered import UNBOUNDED_FRAME, asof_join
from kerbside.operators.slices import TimeSlices
from kerbside.rules import LINE_KEY, MAX_POLL_GAP, MAX_WAIT, POLL_KEY, SERIES_KEY
from kerbside.sources.scratch import checkpoint


def get_stop_positions(routes: DataFrame) -> DataFrame:
    """Return each stop's first position per service and direction. Later visits on a loop route are ignored."""
    valid_routes = routes.dropna(subset=[*LINE_KEY, "stop_sequence", "bus_stop_code"])
    return valid_routes.groupBy(*LINE_KEY, "bus_stop_code").agg(
        F.min("stop_sequence").alias("position")
    )


def alias_positions(positions: DataFrame, prefix: str) -> DataFrame:
    """Rename the stop and position columns to ``<prefix>_stop`` and ``<prefix>_position``."""
    return positions.toDF(*LINE_KEY, f"{prefix}_stop", f"{prefix}_position")


def get_distinct_pairs(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null origin-destination pairs in ``requests``."""
    return requests.select(*STOP_PAIR_KEY).dropna().distinct()


def find_direct_services(pairs: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the services that call at each pair's origin before its destination."""
    return (
        meet(
            pairs,
            alias_positions(positions, "from"),
            alias_positions(positions, "to"),
            LINE_KEY,
        )
        .filter("from_position < to_position")
        .selectExpr(*STOP_PAIR_KEY, *LINE_KEY, "to_position - from_position AS n_stops")
    )


def _rides_to_transfers(
    pairs: DataFrame, positions: DataFrame, endpoint: str, n_stops_expr: str
) -> DataFrame:
    """Return the shortest leg and the leg count per requested endpoint, transfer stop and service.

    ``place`` ranks the services between the two stops, and ``n_all`` is the total leg count across those services.
    """
    stop_column = f"{endpoint}_stop"
    rank_window = Window.partitionBy(stop_column, "transfer_stop").orderBy(
        "n_stops", "service_no"
    )
    return checkpoint(
        alias_positions(positions, endpoint)
        .join(pairs.select(stop_column).distinct(), stop_column)
        .join(alias_positions(positions, "transfer"), list(LINE_KEY))
        .filter(f"{n_stops_expr} > 0")
        .repartition(stop_column, "transfer_stop")
        .groupBy(stop_column, "transfer_stop", "service_no")
        .agg(
            count("*").alias("n"),
            expr(f"min(struct({n_stops_expr} AS n_stops, direction)) AS best"),
        )
        .select(stop_column, "transfer_stop", "service_no", "n", "best.*")
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "n_all": F.sum("n").over(rank_window.rowsBetween(*UNBOUNDED_FRAME)),
            }
        )
    )


def one_transfer_journeys(pairs: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the shortest one-transfer journey for each pair that has no direct service.

    Leg combinations are counted without being materialised: the count is the product of the leg counts on each side,
    minus same-service combinations. The best journey is always among each side's top two services.
    """
    pairs = checkpoint(
        pairs.filter("from_stop <> to_stop").join(
            find_direct_services(pairs, positions), STOP_PAIR_KEY, "left_anti"
        )
    )
    first_legs = _rides_to_transfers(
        pairs, positions, "from", "transfer_position - from_position"
    )
    second_legs = _rides_to_transfers(
        pairs, positions, "to", "to_position - transfer_position"
    )

    leg_struct = "struct(n_stops, service_no, direction, place, n_all)"
    top_first_legs = first_legs.filter("place <= 2").selectExpr(
        "from_stop", "transfer_stop", f"{leg_struct} AS a"
    )
    top_second_legs = second_legs.filter("place <= 2").selectExpr(
        "to_stop", "transfer_stop", f"{leg_struct} AS b"
    )
    journey_struct = """struct(
        a.n_stops + b.n_stops AS n_stops, transfer_stop, a.service_no AS first_service,
        a.direction AS first_direction, b.service_no AS second_service, b.direction AS second_direction
    )"""
    best_journeys = (
        meet(pairs, top_first_legs, top_second_legs, ["transfer_stop"])
        .groupBy(*STOP_PAIR_KEY)
        .agg(
            expr(
                f"min(if(a.service_no <> b.service_no, {journey_struct}, NULL)) AS best"
            ),
            expr(
                "sum(if(a.place = 1 AND b.place = 1, a.n_all * b.n_all, 0)) AS n_combinations"
            ),
        )
    )

    join_keys = ["transfer_stop", "service_no"]
    first_counts = first_legs.selectExpr("from_stop", *join_keys, "n AS a")
    second_counts = second_legs.selectExpr("to_stop", *join_keys, "n AS b")
    same_service_counts = (
        meet(pairs, first_counts, second_counts, join_keys)
        .groupBy(*STOP_PAIR_KEY)
        .agg(expr("sum(a * b) AS n_unchanged"))
    )

    journey_fields = [
        "transfer_stop",
        "first_service",
        "first_direction",
        "second_service",
        "second_direction",
        "n_stops",
    ]
    return (
        best_journeys.filter("best IS NOT NULL")
        .join(same_service_counts, STOP_PAIR_KEY, "left")
        .selectExpr(
            *STOP_PAIR_KEY,
            *[f"best.{name}" for name in journey_fields],
            "n_combinations - coalesce(n_unchanged, 0) AS n_options",
        )
    )


def next_bus_for_requests(
    requests: DataFrame,
    raw: DataFrame,
    queues: DataFrame,
    calls: DataFrame,
    positions: DataFrame,
    max_age: timedelta = MAX_POLL_GAP,
    max_wait: timedelta = MAX_WAIT,
) -> DataFrame:
    """Return the next direct bus displayed at each request's stop, with the predicted and actual wait times."""
    stop_requests = requests.selectExpr(
        "request_id", "requested_at", "from_stop AS bus_stop_code", "to_stop"
    )
    polls = raw.select(*POLL_KEY)
    slices = TimeSlices.measure(
        polls.union(stop_requests.select("bus_stop_code", "requested_at")), *POLL_KEY
    )
    request_polls = checkpoint(
        asof_join(
            stop_requests.distinct(),
            polls,
            ["bus_stop_code"],
            "requested_at",
            "polled_at",
            max_age,
            slices,
        )
    )
    pairs = (
        request_polls.filter("polled_at IS NOT NULL")
        .selectExpr("bus_stop_code AS from_stop", "to_stop")
        .distinct()
    )
    direct_services = find_direct_services(pairs, positions).selectExpr(
        "from_stop AS bus_stop_code", "to_stop", "service_no"
    )
    predictions = (
        request_polls.join(direct_services.distinct(), ["bus_stop_code", "to_stop"])
        .join(queues, [*POLL_KEY, "service_no"])
        .withColumn("estimated_arrival", explode(array(*ETAS)))
        .filter("estimated_arrival >= requested_at")
        .groupBy("request_id", "requested_at", "bus_stop_code")
        .agg(F.min(struct("estimated_arrival", "service_no")).alias("first"))
        .select("request_id", "requested_at", "bus_stop_code", "first.*")
    )
    arrivals = calls.select(*SERIES_KEY, "arrived_at")
    waits = asof_join(
        predictions,
        arrivals,
        SERIES_KEY,
        "requested_at",
        "arrived_at",
        max_wait,
        slices,
        forward=True,
    ).select(
        "request_id",
        "service_no",
        minutes_between("requested_at", "estimated_arrival").alias(
            "promised_wait_minutes"
        ),
        minutes_between("requested_at", "arrived_at").alias("actual_wait_minutes"),
    )
    return request_polls.select("request_id", "polled_at").join(
        waits, "request_id", "left"
    )
