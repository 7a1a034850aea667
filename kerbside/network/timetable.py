"""Transformations that prepare the published timetable for joins with bus observations."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from kerbside.functions.clock import OTHER_PERIOD, PERIODS
from kerbside.functions.parsing import to_clock_minutes
from kerbside.models.facts import FREQUENCY_COLUMNS
from kerbside.rules import LINE_KEY, SERIES_KEY

SERVICE_DAY_START = timedelta(hours=4)


def _minutes_by_period(hour: int) -> Counter[str]:
    def get_period(time_of_day: timedelta) -> str:
        return next(
            (
                name
                for name, (start, end) in PERIODS.items()
                if start <= time_of_day <= end
            ),
            OTHER_PERIOD,
        )

    return Counter(
        get_period(timedelta(hours=hour, minutes=minute)) for minute in range(60)
    )


def compute_hourly_headways(services: DataFrame) -> DataFrame:
    """Compute ``planned_by_hour`` per line: the scheduled headway in minutes per local hour, null if unpublished.

    Each period's rate (buses per minute) comes from the midpoint of its headway range. An hour combines the rates
    of the periods it overlaps, weighted by minutes of overlap.
    """
    rate_exprs = [
        expr(
            f"try_divide(2, coalesce(min({name}_min) + max({name}_max), 2 * max({name}_max))) AS {name}"
        )
        for name in FREQUENCY_COLUMNS.values()
    ]
    headway_exprs = []
    for hour in range(24):
        overlaps = {
            FREQUENCY_COLUMNS[period]: minutes
            for period, minutes in _minutes_by_period(hour).items()
        }
        covered_minutes_sql = " + ".join(
            f"if({rate} IS NULL, 0, {minutes})" for rate, minutes in overlaps.items()
        )
        bus_count_sql = " + ".join(
            f"coalesce({rate} * {minutes}, 0)" for rate, minutes in overlaps.items()
        )
        headway_exprs.append(f"try_divide({covered_minutes_sql}, {bus_count_sql})")
    return (
        services.groupBy(*LINE_KEY)
        .agg(*rate_exprs)
        .selectExpr(*LINE_KEY, f"array({', '.join(headway_exprs)}) AS planned_by_hour")
    )


def to_service_day_minutes(minutes: Column) -> Column:
    """Convert minutes after midnight to service-day minutes, which run past 24:00 so that 00:30 sorts after 23:30."""
    start_minute = SERVICE_DAY_START // timedelta(minutes=1)
    return pmod(minutes - start_minute, lit(24 * 60)) + start_minute


def compute_service_spans(routes: DataFrame) -> DataFrame:
    """Compute the earliest first bus and latest last bus on weekdays for each series, in service-day minutes."""
    return routes.groupBy(*SERIES_KEY).agg(
        F.min(
            to_service_day_minutes(expr(to_clock_minutes("weekday_first_bus")))
        ).alias("first_minute"),
        F.max(to_service_day_minutes(expr(to_clock_minutes("weekday_last_bus")))).alias(
            "last_minute"
        ),
    )
