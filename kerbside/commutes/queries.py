"""Commute reports over the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from kerbside.commutes import routes, waits
from kerbside.commutes.door_to_door import door_to_door
from kerbside.models.catalog import Models
from kerbside.network.journeys import get_stop_positions
from kerbside.sources.inputs import DataDir
from kerbside.sources.scratch import checkpoint


def _load_models_for_leg_stops(
    spark: SparkSession, data_dir: DataDir, *stop_columns: str
) -> Models:
    models = Models.over(spark, data_dir)
    return models.at_stops(
        models.inputs["itinerary_legs"].select(explode(array(*stop_columns)))
    )


def commute_route_totals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the leg count, stop count and distance in kilometres of each commute route."""
    return routes.compute_route_totals(Models.over(spark, data_dir).commute_legs)


def transfer_options(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List all stops shared by consecutive legs, where a commuter could transfer earlier or later than planned."""
    models = Models.over(spark, data_dir)
    return routes.transfer_options(
        models.inputs["itinerary_legs"],
        checkpoint(get_stop_positions(models.stg_bus_routes)),
    )


def watch_list_from_commutes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the stops that collectors should poll to cover commute routes, flagging those already watched."""
    models = Models.over(spark, data_dir)
    return routes.build_watch_list(
        models.commute_legs, models.stg_bus_routes, models.inputs["watched_stops"]
    )


def leg_waits(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each leg's observed wait, assuming the commuter boards the first of its services to arrive."""
    models = _load_models_for_leg_stops(spark, data_dir, "board_stop")
    return waits.leg_waits(
        models.inputs["itinerary_legs"], models.fct_bus_calls, models.slices
    )


def commute_route_comparison(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List each commuter's alternative routes with their total wait, flagging the best for each trip."""
    models = _load_models_for_leg_stops(spark, data_dir, "board_stop")
    waits_per_leg = waits.leg_waits(
        models.inputs["itinerary_legs"], models.fct_bus_calls, models.slices
    )
    return waits.compare_routes(
        routes.compute_route_totals(models.commute_legs), waits_per_leg
    )


def transfer_waits(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the observed wait for the connecting bus at each planned transfer."""
    models = _load_models_for_leg_stops(spark, data_dir, "board_stop", "alight_stop")
    return waits.transfer_waits(models.inputs["itinerary_legs"], models.fct_bus_calls)


def commute_door_to_door(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate each commute route's total travel time and its variability by departure hour."""
    return door_to_door(Models.over(spark, data_dir))
