"""ML jobs over the raw tables in a data directory. Models and their holdout metrics are saved in ``output``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerbside.learning import clusters, disruptions, forecast, predictions
from kerbside.models.catalog import Models
from kerbside.reliability.accuracy import aggregate_call_errors
from kerbside.rules import MAX_POLL_GAP
from kerbside.sources.inputs import DataDir
from kerbside.sources.scratch import resolve_output_dir, spool
from kerbside.sources.tables import Table


def _load_error_splits(
    spark: SparkSession, data_dir: DataDir
) -> tuple[DataFrame, DataFrame]:
    models = Models.over(spark, data_dir).with_earlier_etas()
    examples = predictions.with_features(models.sightings)
    return predictions.split_by_time(examples, "error_minutes", models.as_of)


def eta_correction(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Train a model of ETA error and predict the error of each ETA in the last day."""
    return predictions.ETA_CORRECTION.run(
        *_load_error_splits(spark, data_dir), resolve_output_dir(spark, output)
    )


def eta_interval(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Fit an 80% prediction interval for ETA error and return its bounds for each ETA in the last day."""
    return predictions.ETA_INTERVAL.run(
        *_load_error_splits(spark, data_dir), resolve_output_dir(spark, output)
    )


def ghost_risk(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Train a ghost bus classifier and predict the probability of vanishing for each sighting in the last day."""
    models = Models.over(spark, data_dir).with_earlier_etas()
    is_ghost = expr("nullif(outcome, 'unknown') = 'vanished'")
    examples = predictions.with_features(models.sightings).withColumn(
        "is_ghost", is_ghost
    )
    # Avoid leakage: an outcome is only known at the poll after the last sighting, which must precede the holdout.
    train, holdout = predictions.split_by_time(
        examples, "is_ghost", models.as_of, margin=MAX_POLL_GAP
    )
    return predictions.GHOST_RISK.run(train, holdout, resolve_output_dir(spark, output))


def headway_forecast(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Forecast the mean headway for each stop, service and hour of the last day, training on the preceding days."""
    models = Models.over(spark, data_dir)
    features = forecast.build_hourly_features(
        models.arrival_gaps, models.stg_bus_routes, models.stg_bus_services
    )
    return forecast.HEADWAY_FORECAST.run(
        *forecast.split_by_hour(features, models.as_of),
        resolve_output_dir(spark, output),
    )


def _materialize_call_errors(models: Models) -> DataFrame:
    """Materialise per-call errors, aggregated in the call-tracking tasks before hubs are combined with other stops."""
    return spool(
        models.per_stop(lambda subset: aggregate_call_errors(subset.sightings))
    )


def service_clusters(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Group services into four clusters by ghost rate, prediction error and headway CV, and save the centroids."""
    models = Models.over(spark, data_dir)
    features = clusters.compute_service_features(
        _materialize_call_errors(models), models.slices
    )
    clustered = clusters.cluster_services(features)
    centroids_table = Table(
        spark, f"{resolve_output_dir(spark, output)}/service_cluster_centres"
    )
    centroids_table.overwrite(clusters.compute_centroids(clustered))
    return clustered


def disruption_detection(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Detect incidents where adjacent stops performed much worse than baseline, with one row per affected stop."""
    models = Models.over(spark, data_dir)
    signals = spool(
        disruptions.compute_bus_signals(
            _materialize_call_errors(models), models.timetables, models.slices
        )
    )
    baselines_table = Table(
        spark, f"{resolve_output_dir(spark, output)}/normal_behaviour"
    )
    baselines_table.overwrite(disruptions.fit_baselines(signals))
    corridors = disruptions.find_adjacent_stops(
        baselines_table.read(), models.stg_bus_routes
    )
    return disruptions.find_incidents(
        disruptions.score_windows(signals, baselines_table.read()), corridors
    )
