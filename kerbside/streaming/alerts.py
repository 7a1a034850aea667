"""Raise alerts about long gaps between live-tracked buses."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from kerbside.functions.clock import utc_date
from kerbside.models import facts
from kerbside.operators.slices import TimeSlices
from kerbside.reliability.regularity import OVER_SCHEDULE
from kerbside.rules import CALL_KEY, SERIES_KEY, SESSION_KEY
from kerbside.sources.scratch import spool
from kerbside.sources.tables import Table
from kerbside.streaming.batches import foreach_batch_idempotent
from kerbside.streaming.calls import GRACE_PERIOD, StreamingCallTracker

_SESSION_SCHEMA = "bus_stop_code string, service_no string, session_no bigint"
ARRIVAL_SCHEMA = f"{_SESSION_SCHEMA}, bus_index bigint, arrived_at timestamp, seen_date date, arrival_date date"
ALERT_SCHEMA = (
    f"{_SESSION_SCHEMA}, arrived_at timestamp, headway_minutes decimal(12,1), period string, "
    "scheduled_max_minutes int, excess_minutes decimal(12,1), arrival_date date"
)
ARRIVAL_COLUMNS = (*CALL_KEY, "arrived_at", "seen_date")


class GapAlerts:
    """Incrementally maintain ``alerts``, the headways between closed calls that exceed the scheduled maximum.

    The state holds the latest arrival per series and the earliest ``seen_date`` of its session. In-order arrivals only
    append alerts. An out-of-order arrival may split a gap that was already reported, so that session is recomputed
    from the closed calls and its stale alerts are retracted. Series corrected by the tracker are recomputed likewise.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        timetables: DataFrame,
        grace: timedelta = GRACE_PERIOD,
    ):
        partition_spec = "arrival_date", utc_date("arrived_at")
        self.timetables = timetables
        self.alerts = Table(
            spark, f"{output_dir}/gap_alerts", ALERT_SCHEMA, *partition_spec
        )
        self.latest = Table(
            spark,
            f"{output_dir}/gap_alert_state/latest_arrivals",
            ARRIVAL_SCHEMA,
            *partition_spec,
        )
        self.tracker = StreamingCallTracker(
            spark, f"{output_dir}/gap_alert_state", grace
        )

    def writer(self, raw_stream: DataFrame) -> DataStreamWriter:
        return foreach_batch_idempotent(raw_stream, self.alerts, self.advance)

    def advance(self, batch_df: DataFrame, tag: str) -> None:
        if not self.tracker.calls.has(tag):
            self._catch_up()
            self.tracker.advance(batch_df, tag)
        self._catch_up(tag)

    def finish(self) -> None:
        """Close all open calls and update the alerts. A bus that dropped out of the feed may now count as arrived."""
        self.tracker.finish()
        self._catch_up()

    def _catch_up(self, tag: str | None = None) -> None:
        """Update the alerts from the tracker's latest commit, unless it has already been processed."""
        calls_version = self.tracker.calls.version()
        if self.alerts.note("calls_version", 0) == calls_version:
            return
        call_changes = (
            self.tracker.news.read()
            .filter("service_no IS NOT NULL")
            .withColumn("seen_date", utc_date("last_seen_at"))
        )
        latest_arrivals = self.latest.read(
            as_of=self.alerts.note("latest_version", 0)
        ).join(call_changes, list(SERIES_KEY), "left_semi")
        arrivals = latest_arrivals.select(*ARRIVAL_COLUMNS).union(
            call_changes.select(*ARRIVAL_COLUMNS).dropna()
        )
        delete_keys = self.alerts.read([]).select(*SESSION_KEY, "arrived_at")

        series_to_recompute = spool(
            _find_series_to_recompute(call_changes, latest_arrivals)
        )
        if start_date := series_to_recompute.agg(F.min("from_date")).first()[0]:

            def filter_affected_sessions(df: DataFrame) -> DataFrame:
                return df.join(series_to_recompute, list(SERIES_KEY)).filter(
                    "session_no >= from_session"
                )

            reloaded_calls = filter_affected_sessions(
                self.tracker.calls.read().filter(col("seen_date") >= start_date)
            )
            arrivals = arrivals.join(
                series_to_recompute, list(SERIES_KEY), "left_anti"
            ).union(reloaded_calls.select(*ARRIVAL_COLUMNS).dropna())
            delete_keys = spool(
                filter_affected_sessions(self.alerts.read()).select(
                    *delete_keys.columns
                )
            )

        arrivals = spool(arrivals)
        self.latest.merge(
            _get_latest_arrivals(arrivals),
            latest_arrivals.select(*SERIES_KEY, "arrival_date"),
            f"step-{calls_version}",
        )
        alerts = self._overlong(arrivals)
        self.alerts.merge(
            alerts,
            delete_keys,
            tag,
            latest_version=self.latest.version(),
            calls_version=calls_version,
        )

    def _overlong(self, arrivals: DataFrame) -> DataFrame:
        headways = facts.compute_headways(
            arrivals, TimeSlices.measure(arrivals, "bus_stop_code", "arrived_at")
        )
        return (
            facts.with_schedule(
                headways, self.timetables, "arrived_at", self.tracker.rules.zone
            )
            .filter(OVER_SCHEDULE)
            .select(
                *SESSION_KEY,
                "arrived_at",
                "headway_minutes",
                "period",
                "scheduled_max_minutes",
            )
            .withColumn(
                "excess_minutes",
                expr("cast(headway_minutes - scheduled_max_minutes AS decimal(12,1))"),
            )
        )


def _find_series_to_recompute(
    call_changes: DataFrame, latest_arrivals: DataFrame
) -> DataFrame:
    """Return the series whose past headways may have changed, with the session and date to recompute from."""
    corrected_series = call_changes.filter("session_no IS NULL").select(
        *SERIES_KEY, lit(0).cast("long"), lit(date(1900, 1, 1))
    )
    out_of_order = (
        call_changes.selectExpr(*SESSION_KEY, "struct(arrived_at, bus_index) AS closed")
        .filter("closed.arrived_at IS NOT NULL")
        .join(latest_arrivals, list(SESSION_KEY))
        .filter("closed < struct(arrived_at, bus_index)")
        .select(*SESSION_KEY, "seen_date")
    )
    lower_bounds = F.min("session_no").alias("from_session"), F.min("seen_date").alias(
        "from_date"
    )
    return out_of_order.union(corrected_series).groupBy(*SERIES_KEY).agg(*lower_bounds)


def _get_latest_arrivals(arrivals: DataFrame) -> DataFrame:
    latest_arrival = F.max(struct("session_no", "arrived_at", "bus_index")).alias(
        "last"
    )
    session_start_date = F.min(struct(-col("session_no"), "seen_date"))[
        "seen_date"
    ].alias("seen_date")
    return (
        arrivals.groupBy(*SERIES_KEY)
        .agg(latest_arrival, session_start_date)
        .select("*", "last.*")
        .select(*ARRIVAL_COLUMNS)
    )
