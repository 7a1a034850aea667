"""Tests for journey planning on networks with loops, hubs and long chains."""

from __future__ import annotations

import pytest

from kerbside import Models
from kerbside.network import journeys, reach
from kerbside.quality.checks import invalid_commute_legs
from kerbside.sources.scratch import checkpoint
from tests import building as b
from tests.comparing import assert_matches_sql_definition


def test_journey_to_last_stop_of_loop_route(spark):
    requests = [b.make_request("07:00", "B", "A"), b.make_request("07:00", "A", "C")]
    models = b.make_models(
        spark,
        raw_reference=b.route("1", "ABCA"),
        itinerary_legs=[b.leg(1, "1", "B", "A")],
    )
    pairs_df = journeys.get_distinct_pairs(
        b.make_dataframe(spark, "journey_requests", requests)
    )
    direct_df = journeys.find_direct_services(
        pairs_df, journeys.get_stop_positions(models.stg_bus_routes)
    )
    assert b.rows_of(direct_df) == [("A", "C", "1", 1, 2)]
    assert b.rows_of(reach.find_shortest_journeys(pairs_df, models.stg_bus_routes)) == [
        ("A", "C", 1, 2),
        ("B", "A", 1, 2),
    ]
    assert b.rows_of(models.commute_legs, "n_stops") == [(-1,), (2,)]
    assert b.rows_of(invalid_commute_legs(models), "alight_sequence", "reason") == [
        (1, "wrong_order")
    ]


@pytest.mark.parametrize("hub_visits", [0, 6])
def test_shortest_journeys_are_independent_of_hub_threshold(
    spark, small_data, hub_visits
):
    models = Models.over(spark, small_data)
    pairs_df = checkpoint(
        journeys.get_distinct_pairs(models.inputs["journey_requests"])
    )
    assert_matches_sql_definition(
        reach.find_shortest_journeys(pairs_df, models.stg_bus_routes, hub_visits),
        "journey_shortest_rides",
        small_data,
    )


def test_search_from_hub_has_no_depth_limit(spark):
    stops = [f"{n:02d}" for n in range(reach.MAX_LOOSE_LEVELS + 3)]
    chain = [
        row
        for pair in zip(stops, stops[1:])
        for row in b.route(pair[0], [*pair, stops[0]])
    ]
    models = b.make_models(
        spark, raw_reference=chain + b.route("in", ["upstream", stops[0]])
    )
    hub = reach.get_most_watched_stop(
        b.make_dataframe(spark, "watched_stops", b.make_watched_stops("01", "01", "00"))
    )
    assert b.rows_of(reach.compute_min_rides(hub, models.stg_bus_routes)) == [
        (stop, n) for n, stop in enumerate(stops)
    ]
