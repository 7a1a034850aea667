"""Entry points that compute each model directly from the raw tables in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.models.catalog import Models
from kerbside.models.tracking import ALIGNMENT_COLUMNS
from kerbside.sources.inputs import DataDir


def stg_arrivals(
    spark: SparkSession, data_dir: DataDir, strict: bool = False
) -> DataFrame:
    """Return one typed row per bus prediction in the raw feed."""
    return Models.over(spark, data_dir, strict).stg_arrivals


def stg_bus_stops(
    spark: SparkSession, data_dir: DataDir, strict: bool = False
) -> DataFrame:
    """Return typed stop records from the reference data."""
    return Models.over(spark, data_dir, strict).stg_bus_stops


def stg_bus_routes(
    spark: SparkSession, data_dir: DataDir, strict: bool = False
) -> DataFrame:
    """Return typed route records from the reference data, one row per stop of each service and direction."""
    return Models.over(spark, data_dir, strict).stg_bus_routes


def stg_bus_services(
    spark: SparkSession, data_dir: DataDir, strict: bool = False
) -> DataFrame:
    """Return service records with frequency ranges parsed into minimum and maximum headways in minutes."""
    return Models.over(spark, data_dir, strict).stg_bus_services


def dim_stops(
    spark: SparkSession, data_dir: DataDir, as_of: datetime | None = None
) -> DataFrame:
    """Return each stop with its service count and whether it had a prediction in the last day."""
    return Models.over(spark, data_dir, now=as_of).dim_stops


def dim_routes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return route stops enriched with stop names, service category and peak frequencies."""
    return Models.over(spark, data_dir).dim_routes


def commute_legs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return commute legs joined to their routes, with the stop count and distance in kilometres."""
    return Models.over(spark, data_dir).commute_legs


def int_bus_polls(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the current and previous three-bus queue for each poll of a stop and service."""
    return Models.over(spark, data_dir).int_bus_polls


def queue_alignment(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return tracker diagnostics per poll: the cost of each candidate shift, the selected shift and the session."""
    return Models.over(spark, data_dir).tracked_polls.select(*ALIGNMENT_COLUMNS)


def int_bus_observations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each prediction with a bus ID that is stable across polls."""
    return Models.over(spark, data_dir).int_bus_observations


def fct_bus_calls(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one row per call (a bus approaching a stop), classified as arrived, vanished or unknown."""
    return Models.over(spark, data_dir).fct_bus_calls


def fct_predictions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each prediction shown to riders, with its call outcome and prediction error."""
    return Models.over(spark, data_dir).fct_predictions


def fct_headways(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the observed headway before each arrival and the maximum scheduled headway for that period."""
    return Models.over(spark, data_dir).fct_headways
