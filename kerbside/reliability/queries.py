"""Reliability reports over the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.models.catalog import Models
from kerbside.reliability import (
    accuracy,
    ghosts,
    operations,
    regularity,
    runs,
    scorecard,
    sketches,
)
from kerbside.rules import Rules
from kerbside.sources.inputs import DataDir
from kerbside.sources.scratch import resolve_output_dir
from kerbside.sources.tables import Table


def eta_accuracy(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute exact ETA error percentiles by prediction horizon."""
    return accuracy.eta_accuracy(Models.over(spark, data_dir).fct_predictions)


def eta_accuracy_by_service(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute prediction error per service and horizon, separately for GPS-based and schedule-based ETAs."""
    models = Models.over(spark, data_dir)
    return accuracy.eta_accuracy_by_service(
        models.fct_predictions, models.slices.n_rows
    )


def eta_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure how often and by how much each bus's ETA changed while it was in the feed."""
    models = Models.over(spark, data_dir)
    return models.per_stop(
        lambda subset: accuracy.eta_drift(subset.sightings, subset.slices)
    )


def stuck_arriving_calls(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find calls whose predicted wait stayed under three minutes for at least five minutes."""
    return Models.over(spark, data_dir).per_stop(
        lambda subset: accuracy.stuck_arriving_calls(subset.sightings)
    )


def delay_along_route(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the mean prediction error at each polled stop of a route and its change from the previous stop."""
    models = Models.over(spark, data_dir)
    return accuracy.delay_along_route(models.fct_predictions, models.stg_bus_routes)


def outcome_shares(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarise arrived, vanished and unknown calls per stop. The grand total row has a null stop."""
    return ghosts.outcome_shares(Models.over(spark, data_dir).fct_bus_calls)


def ghost_rate_by_hour(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the share of vanished calls per service, day type and local hour."""
    models = Models.over(spark, data_dir)
    return ghosts.ghost_rate_by_hour(models.fct_bus_calls, models.rules.zone)


def ghost_streaks(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find streaks of consecutive ghost buses and how long the stop went without an arrival."""
    models = Models.over(spark, data_dir)
    return models.per_stop(
        lambda subset: ghosts.ghost_streaks(subset.fct_bus_calls, subset.slices)
    )


def bunching_events(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find buses that arrived within two minutes of each other, followed by a longer headway than scheduled."""
    models = Models.over(spark, data_dir)
    return models.per_stop(
        lambda subset: regularity.bunching_events(subset.headways, subset.slices)
    )


def reliability_ranking(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank services within each period by how often their headways exceed the scheduled maximum."""
    models = Models.over(spark, data_dir)
    return regularity.reliability_ranking(models.headways, models.slices)


def rider_wait_times(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the expected wait of a rider arriving at a random time, per stop, service and period."""
    return regularity.rider_wait_times(Models.over(spark, data_dir).fct_headways)


def reliability_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate headway adherence by operator, period and day type. Null dimensions mark subtotal rows."""
    models = Models.over(spark, data_dir)
    return regularity.reliability_rollup(models.fct_headways, models.stg_bus_services)


def worst_service_hour(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the 60-minute window with the most headway minutes over schedule for each stop and service."""
    models = Models.over(spark, data_dir)
    return models.per_stop(
        lambda subset: regularity.worst_service_hour(subset.fct_headways, subset.slices)
    )


def honest_frequencies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each line's observed headway range with its published range."""
    models = Models.over(spark, data_dir)
    network = models.stg_bus_routes, models.stg_bus_services
    return regularity.honest_frequencies(
        models.arrival_gaps, *network, models.rules.zone
    )


def crowding_and_fleet(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarise how crowded the next bus is and how often it is a double-decker or wheelchair accessible."""
    models = Models.over(spark, data_dir)
    return operations.crowding_and_fleet(models.stg_arrivals, models.rules.zone)


def traffic_hotspots(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate bus speeds by grid cell (about 1 km) and local hour to identify slow roads."""
    models = Models.over(spark, data_dir).with_positions()
    return operations.traffic_hotspots(
        models.int_bus_observations, models.slices, zone=models.rules.zone
    )


def _vehicle_links(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    models = Models.over(spark, data_dir).with_positions()
    sightings = runs.store_sightings(models.sightings)
    return runs.build_vehicle_links(
        sightings,
        runs.extract_arrivals(sightings),
        models.stg_bus_routes,
        models.slices,
    )


def vehicle_runs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconstruct vehicle runs across stops, with the actual ride time and delay on each segment."""
    return runs.vehicle_runs(_vehicle_links(spark, data_dir))


def stretch_ride_times(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute ride-time percentiles between successive polled stops."""
    return runs.stretch_ride_times(
        _vehicle_links(spark, data_dir), Rules.of(spark).zone
    )


def first_last_bus(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each weekday's first and last bus at a stop with the published times."""
    models = Models.over(spark, data_dir)
    return operations.first_last_bus(
        models.fct_bus_calls, models.stg_bus_routes, models.rules.zone
    )


def service_daily_scorecard(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Write ghost bus, prediction error and headway metrics per service and day, partitioned by date."""
    models = Models.over(spark, data_dir)
    table = scorecard.scorecard_table(spark, resolve_output_dir(spark, output))
    table.overwrite(
        scorecard.build_daily_scorecard(
            models.sightings, models.timetables, models.slices, models.rules.zone
        )
    )
    return table.read()


def approx_error_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate error percentiles per stop and horizon in bounded memory."""
    return sketches.approx_error_quantiles(Models.over(spark, data_dir).fct_predictions)


def approx_rolling_headways(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Write a headway sketch per service and day, then estimate rolling three-day percentiles from the sketches."""
    table = Table(
        spark,
        f"{resolve_output_dir(spark, output)}/daily_headway_sketches",
        partition_by="local_date",
    )
    models = Models.over(spark, data_dir)
    table.overwrite(
        sketches.daily_headway_sketches(models.arrival_gaps, models.rules.zone)
    )
    return sketches.compute_rolling_headways(table.read())


def approx_feed_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate distinct counts of stops, services and series in the feed, per day and in total."""
    models = Models.over(spark, data_dir)
    return sketches.approx_feed_coverage(models.stg_arrivals, models.rules.zone)
