"""Collector health alerts, evaluated at fixed clock intervals so that a feed outage is also detected."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    expr,
    inline,
    lag,
    lead,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
)

from kerbside.functions.clock import MINUTE, to_micros, utc_date
from kerbside.operators.joins import union_all
from kerbside.quality.collectors import (
    LOW_VOLUME_SHARE,
    STALE_MINUTES,
    VOLUME_WINDOW,
    COLLECTOR_STOP_KEY,
)
from kerbside.rules import POLL_INTERVAL
from kerbside.sources.tables import Table

CHECK_INTERVAL_MICROS = to_micros(POLL_INTERVAL)
# Ages are rounded to a tenth of a minute before they are compared with the threshold.
STALE_THRESHOLD_MICROS = STALE_MINUTES * MINUTE + MINUTE // 20
ALERT_KEY = [*COLLECTOR_STOP_KEY, "opened_at"]
ALERT_SCHEMA = (
    "collector_id bigint, bus_stop_code string, opened_at timestamp, closed_at timestamp, status string, "
    "n_checks bigint, opened_date date"
)


def alert_table(spark: SparkSession, folder: str) -> Table:
    return Table(
        spark,
        f"{folder}/feed_health_alerts",
        ALERT_SCHEMA,
        "opened_date",
        utc_date("opened_at"),
    )


def _ceil_to_check_interval(epoch_micros: Column) -> Column:
    return epoch_micros + pmod(-epoch_micros, lit(CHECK_INTERVAL_MICROS))


def feed_health_alerts(
    raw_df: DataFrame, watched_stops: DataFrame, as_of: Column
) -> DataFrame:
    """Return one alert per run of consecutive checks in which a watched stop had the same unhealthy status.

    Checks occur every five minutes up to ``as_of`` but are never enumerated. Each poll increments the running counts
    at one check and decrements them at two later ones, and the status can only change at those points. Each
    (collector, stop) window partition therefore holds at most one row per check, regardless of polling frequency.
    """
    poll_micros = unix_micros("polled_at")
    first_poll_micros = raw_df.agg(unix_micros(F.min("polled_at"))).first()[0]
    deltas = [
        struct(
            _ceil_to_check_interval(poll_micros + offset).alias("check"),
            lit(fresh).alias("fresh"),
            lit(recent).alias("recent"),
        )
        for offset, fresh, recent in (
            (0, 1, 1),
            (STALE_THRESHOLD_MICROS, -1, 0),
            (to_micros(VOLUME_WINDOW), 0, -1),
        )
    ]
    watched_keys = watched_stops.select(*COLLECTOR_STOP_KEY).distinct()
    events = [
        raw_df.select(*COLLECTOR_STOP_KEY, "polled_at")
        .join(watched_keys, COLLECTOR_STOP_KEY)
        .select(*COLLECTOR_STOP_KEY, inline(array(*deltas))),
        watched_keys.withColumn(
            "check", _ceil_to_check_interval(lit(first_poll_micros).cast("long"))
        ),
    ]
    status_expr = f"""
        CASE WHEN fresh IS NULL THEN 'never_polled'
             WHEN fresh = 0 THEN 'stale'
             WHEN recent < {math.ceil(LOW_VOLUME_SHARE * (VOLUME_WINDOW / POLL_INTERVAL))} THEN 'low_volume'
             ELSE 'ok'
        END
    """
    window = Window.partitionBy(*COLLECTOR_STOP_KEY).orderBy("check")
    end_micros = coalesce("closed", _ceil_to_check_interval(unix_micros(as_of) + 1))
    return (
        union_all(events)
        .filter(col("check") <= unix_micros(as_of))
        .groupBy(*COLLECTOR_STOP_KEY, "check")
        .agg(F.sum("fresh").alias("fresh"), F.sum("recent").alias("recent"))
        .withColumns({name: F.sum(name).over(window) for name in ("fresh", "recent")})
        .withColumn("status", expr(status_expr))
        .withColumn("before", lag("status").over(window))
        .filter("NOT status <=> before")
        .withColumn("closed", lead("check").over(window))
        .filter("status <> 'ok'")
        .select(
            *COLLECTOR_STOP_KEY,
            timestamp_micros("check").alias("opened_at"),
            timestamp_micros("closed").alias("closed_at"),
            "status",
            call_function(
                "div", end_micros - col("check"), lit(CHECK_INTERVAL_MICROS)
            ).alias("n_checks"),
        )
    )
