"""Lookups and journey planning over the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.models.catalog import Models
from kerbside.network import history, journeys, lookup, reach
from kerbside.sources.inputs import DataDir, Inputs
from kerbside.sources.rejects import quarantine_rejects
from kerbside.sources.scratch import checkpoint, resolve_output_dir
from kerbside.sources.tables import Table


def _pairs(models: Models) -> DataFrame:
    return checkpoint(journeys.get_distinct_pairs(models.inputs["journey_requests"]))


def _checkpoint_stop_positions(models: Models) -> DataFrame:
    return checkpoint(journeys.get_stop_positions(models.stg_bus_routes))


def search_stops(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Return the stops matching each saved search. Searches without text are quarantined in ``refused_searches``."""
    models = Models.over(spark, data_dir)
    searches = models.inputs["stop_searches"]
    quarantine_rejects(
        lookup.refused_searches(searches),
        Table(spark, f"{resolve_output_dir(spark, output)}/refused_searches"),
    )
    return lookup.search_stops(searches, models.stg_bus_stops)


def route_listing(
    spark: SparkSession, data_dir: DataDir, service: str | None = None
) -> DataFrame:
    """List the labelled stops of each service in route order, optionally filtered to one ``service``."""
    models = Models.over(spark, data_dir)
    return lookup.route_listing(models.stg_bus_routes, models.stg_bus_stops, service)


def walking_transfers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return stop pairs at most 150 metres apart, with the number of additional services reachable by walking."""
    models = Models.over(spark, data_dir)
    return lookup.walking_transfers(models.stg_bus_stops, models.stg_bus_routes)


def direct_services(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the services that connect each requested stop pair without a transfer."""
    models = Models.over(spark, data_dir)
    return journeys.find_direct_services(
        _pairs(models), _checkpoint_stop_positions(models)
    )


def one_transfer_journeys(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the one-transfer journey with the fewest stops for each requested pair that has no direct service."""
    models = Models.over(spark, data_dir)
    return journeys.one_transfer_journeys(
        _pairs(models), _checkpoint_stop_positions(models)
    )


def next_bus_for_requests(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the direct bus shown in the app as of each request, with the predicted and actual wait times."""
    models = Models.over(spark, data_dir)
    models = models.at_stops(models.inputs["journey_requests"].select("from_stop"))
    queues = models.keep("queues")
    requests = models.inputs["journey_requests"]
    raw_arrivals = models.inputs["raw_arrivals"]
    return journeys.next_bus_for_requests(
        requests,
        raw_arrivals,
        queues,
        models.fct_bus_calls,
        _checkpoint_stop_positions(models),
    )


def rides_from_hub(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the minimum number of rides to each stop from the stop watched by the most collectors."""
    models = Models.over(spark, data_dir)
    return reach.compute_min_rides(
        reach.get_most_watched_stop(models.inputs["watched_stops"]),
        models.stg_bus_routes,
    )


def journey_shortest_rides(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find each requested pair's minimum ride count (up to four) and the shortest distance for that count."""
    models = Models.over(spark, data_dir)
    return reach.find_shortest_journeys(_pairs(models), models.stg_bus_routes)


def network_islands(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each stop's connected component and the size of that component."""
    models = Models.over(spark, data_dir)
    return reach.network_islands(models.stg_bus_stops, models.stg_bus_routes)


def network_history(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Merge the network snapshots into the history table and return all record versions with their validity ranges."""
    loads = Inputs(spark, data_dir)["reference_loads"]
    history_store = history.NetworkHistory(spark, resolve_output_dir(spark, output))
    if not history_store.versions.version():
        # Commit the initial build in two batches by load_id, so an interruption loses at most one batch.
        median_load_id = loads.selectExpr("percentile_approx(load_id, 0.5)").first()[0]
        history_store.merge(loads.filter(loads["load_id"] <= median_load_id))
    history_store.merge(loads)
    return history_store.versions.read().drop("bucket")


def timetable_change_impact(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Evaluate headways against the timetable in effect at arrival, and count those the current one misclassifies."""
    models = Models.over(spark, data_dir)
    versions = history.build_record_versions(models.inputs["reference_loads"])
    return history.timetable_change_impact(
        models.arrival_gaps, versions, models.rules.zone
    )
