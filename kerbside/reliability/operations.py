"""Operational metrics: crowding, fleet mix, bus speeds, and first and last bus times."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor

from kerbside.functions.clock import (
    HOUR,
    local_date,
    local_hour,
    local_instant,
    to_micros,
    micros_between,
    service_period,
    shift_timestamp,
)
from kerbside.functions.geo import metres_between
from kerbside.functions.stats import fraction_true
from kerbside.network.timetable import SERVICE_DAY_START, compute_service_spans
from kerbside.operators.ordered import with_lag_lead
from kerbside.operators.slices import TimeSlices
from kerbside.rules import CALL_KEY, LOCAL_ZONE, MAX_POLL_GAP, SERIES_KEY

# Feed load codes: seats available, standing available, limited standing.
CROWD_LEVELS = {"seated_share": "SEA", "standing_share": "SDA", "packed_share": "LSD"}
DOUBLE_DECK = "DD"
HAS_GPS_FIX = "is_monitored AND latitude <> 0 AND longitude <> 0"
CELLS_PER_DEGREE = 100


def crowding_and_fleet(arrivals: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Summarize next-bus load and vehicle type. Buses without live GPS are timetable estimates and are excluded."""
    return (
        arrivals.filter("slot = 1 AND service_no IS NOT NULL AND is_monitored")
        .groupBy(
            "service_no", service_period("estimated_arrival", zone).alias("period")
        )
        .agg(
            count("*").alias("n_predictions"),
            *[
                fraction_true(col("crowd_level") == code).alias(name)
                for name, code in CROWD_LEVELS.items()
            ],
            fraction_true(col("bus_type") == DOUBLE_DECK).alias("double_deck_share"),
            fraction_true(col("is_wheelchair_ok")).alias("wheelchair_share"),
        )
    )


def traffic_hotspots(
    observations: DataFrame,
    slices: TimeSlices,
    max_gap: timedelta = MAX_POLL_GAP,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Compute the mean speed between a tracked bus's consecutive GPS fixes, by grid cell and hour of the later fix."""
    positions = observations.filter("service_no IS NOT NULL").withColumn(
        "has_fix", expr(HAS_GPS_FIX)
    )
    lag_cols = {
        f"previous_{name}": name
        for name in ("polled_at", "has_fix", "latitude", "longitude")
    }
    return (
        with_lag_lead(
            positions, CALL_KEY, ["polled_at"], slices.of("polled_at"), lag_cols
        )
        .filter("has_fix AND previous_has_fix")
        .select(
            floor(col("latitude") * CELLS_PER_DEGREE).try_cast("int").alias("cell_lat"),
            floor(col("longitude") * CELLS_PER_DEGREE)
            .try_cast("int")
            .alias("cell_lon"),
            local_hour("polled_at", zone).alias("local_hour"),
            metres_between(
                "previous_latitude", "previous_longitude", "latitude", "longitude"
            ).alias("metres"),
            micros_between("previous_polled_at", "polled_at").alias("elapsed"),
        )
        .filter(col("elapsed") <= to_micros(max_gap))
        .groupBy("cell_lat", "cell_lon", "local_hour")
        .agg(
            count("*").alias("n_moves"),
            expr(f"sum(metres / 1000) / sum(elapsed / {HOUR}) AS speed_kmh"),
        )
    )


def first_last_bus(
    calls: DataFrame, routes: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compare observed and scheduled first and last bus times for each weekday. A service day starts at 04:00."""
    return (
        calls.filter("service_no IS NOT NULL AND outcome <> 'vanished'")
        .withColumn(
            "service_date",
            local_date(shift_timestamp("last_eta", -SERVICE_DAY_START), zone),
        )
        .filter("weekday(service_date) < 5")
        .join(compute_service_spans(routes), list(SERIES_KEY), "left")
        .withColumn("opens", local_instant("service_date", col("first_minute"), zone))
        .withColumn("closes", local_instant("service_date", col("last_minute"), zone))
        .groupBy(*SERIES_KEY, "service_date")
        .agg(
            count("*").alias("n_calls"),
            F.min("last_eta").alias("first_due_at"),
            F.max("last_eta").alias("last_due_at"),
            F.min("opens").alias("scheduled_first_at"),
            F.max("closes").alias("scheduled_last_at"),
            expr("count_if(last_eta < opens OR last_eta > closes) AS n_outside"),
        )
    )
