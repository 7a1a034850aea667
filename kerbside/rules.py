"""Thresholds and keys shared across jobs. Functions take the thresholds as default arguments."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import SparkSession

LOCAL_ZONE = "+08:00"

POLL_INTERVAL = timedelta(minutes=5)
# Polls further apart than this are not compared: too many buses could have passed unobserved between them.
MAX_POLL_GAP = timedelta(minutes=7)
# A bus that drops out of the feed counts as arrived if its ETA was at most this long after the first poll without it.
ARRIVAL_TOLERANCE = timedelta(minutes=1)
# A longer wait means that service or polling had stopped, not that a bus was late.
MAX_WAIT = timedelta(minutes=60)
# Minimum transfer time between getting off one bus and boarding the next.
MIN_CONNECTION = timedelta(minutes=2)

POLL_KEY = ("bus_stop_code", "polled_at")
SERIES_KEY = ("bus_stop_code", "service_no")
SESSION_KEY = (*SERIES_KEY, "session_no")
CALL_KEY = (*SESSION_KEY, "bus_index")
LINE_KEY = ("service_no", "direction")
COMMUTE_KEY = ("commuter_id", "trip", "route")

GAP_SETTING = "spark.kerbside.gapMinutes"
TOLERANCE_SETTING = "spark.kerbside.toleranceMinutes"
ZONE_SETTING = "spark.kerbside.zone"


@dataclass(frozen=True)
class Rules:
    """Configuration for deriving calls and headways from polls."""

    max_gap: timedelta = MAX_POLL_GAP
    tolerance: timedelta = ARRIVAL_TOLERANCE
    zone: str = LOCAL_ZONE

    @classmethod
    def of(cls, spark: SparkSession) -> Rules:
        """Load the rules from the session config. They apply to batch, incremental and streaming jobs."""

        def get_duration(key: str, default: timedelta) -> timedelta:
            minutes = spark.conf.get(key, None)
            return default if minutes is None else timedelta(minutes=float(minutes))

        zone = spark.conf.get(ZONE_SETTING, LOCAL_ZONE)
        return cls(
            get_duration(GAP_SETTING, MAX_POLL_GAP),
            get_duration(TOLERANCE_SETTING, ARRIVAL_TOLERANCE),
            zone,
        )

    def __str__(self) -> str:
        return f"gap {self.max_gap}, tolerance {self.tolerance}, zone {self.zone}"
