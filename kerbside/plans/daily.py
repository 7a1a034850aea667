"""Daily pipeline: ingest responses, refresh network reference data, update bus calls and upsert the scorecard."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from kerbside.ingest import network, snapshots
from kerbside.models import facts, staging, tracking
from kerbside.operators.joins import diff_rows, union_all
from kerbside.operators.slices import TimeSlices
from kerbside.plans.incremental import CallHistory
from kerbside.reliability import scorecard
from kerbside.rules import POLL_KEY, SERIES_KEY, Rules
from kerbside.session import BULK_WRITE_SETTINGS, defaults_meanwhile
from kerbside.sources.inputs import Inputs, compute_fingerprint
from kerbside.sources.scratch import checkpoint, spool
from kerbside.sources.storage import Folder

log = logging.getLogger(__name__)

# The columns of each input table that are hashed to identify a delivery.
DELIVERY_KEYS = {
    "landed_responses": ["response_id", "landed_at"],
    "reference_pages": ["page_id", "fetched_at"],
    "watched_stops": ["collector_id", "bus_stop_code"],
    "raw_arrivals": POLL_KEY,
    "raw_reference": ["dataset", "loaded_at", "payload"],
}
# Maximum number of services to broadcast when filtering the stored tables.
MAX_BROADCAST_SERVICES = 1_000_000


def compute_delivery_id(inputs: Inputs, tables: Iterable[str] = DELIVERY_KEYS) -> str:
    """Fingerprint the inputs and rules. The same fingerprint resumes a run; a different one starts a new run."""
    rules = lit(str(Rules.of(inputs.spark)))
    available = (name for name in tables if name in inputs)
    return compute_fingerprint(
        union_all(
            inputs[name].select(
                xxhash64(rules, lit(name), *DELIVERY_KEYS[name]).alias("row")
            )
            for name in available
        )
    )


def _compute_daily_errors(
    polls: DataFrame, calls: DataFrame, slices: TimeSlices, rules: Rules
) -> DataFrame:
    """Compute daily prediction errors.

    Outcomes can be inferred from a series' later polls, so only observations at time-sliced stops are joined to calls.
    """

    def is_sliced(time_col: str) -> Column:
        return isnotnull(slices.of(time_col)) if slices else lit(False)

    unsliced_polls = tracking.repartition_feed(
        polls.filter(~is_sliced("polled_at")), slices, *SERIES_KEY
    )
    observations = facts.infer_outcomes(
        tracking.int_bus_observations(unsliced_polls, rules.max_gap), rules.tolerance
    )
    if slices:
        sliced = tracking.int_bus_observations(
            polls.filter(is_sliced("polled_at")), rules.max_gap
        )
        observations = observations.unionByName(
            facts.attach_outcomes(
                sliced, calls.filter(is_sliced("last_seen_at")), slices
            )
        )
    return scorecard.compute_daily_errors(
        facts.add_prediction_errors(observations), rules.zone
    )


def _get_distinct_services(df: DataFrame) -> DataFrame:
    services = spool(df.select("service_no").distinct())
    return (
        broadcast(services) if services.count() <= MAX_BROADCAST_SERVICES else services
    )


class DailyRefresh:
    """A single run of the daily pipeline over the tables in ``folder``.

    A completed stage writes a marker under ``runs/RUN_ID`` and is skipped on reruns. Every stage is also
    idempotent, in case the run fails between the stage's last write and its marker.
    """

    def __init__(self, inputs: Inputs, folder: str, run_id: str | None = None):
        spark = inputs.spark
        self.inputs = inputs
        self.folder = folder
        self.rules = Rules.of(spark)
        self.markers = Folder(
            spark, f"{folder}/runs/{run_id or compute_delivery_id(inputs)}"
        )
        self.raw = snapshots.raw_table(spark, folder)
        self.reference = network.reference_table(spark, folder)
        self.history = CallHistory(spark, folder)
        self.scorecard = scorecard.scorecard_table(spark, folder)

    def stages(self) -> dict[str, Callable[[], object]]:
        return {
            "first_scorecard": self._first_scorecard,
            "ingest": lambda: snapshots.ingest_snapshots(self.inputs, self.folder),
            "network": lambda: network.refresh_reference(self.inputs, self.folder),
            "models": lambda: self.history.update(self.raw),
            "scorecard": self._upsert_scorecard,
        }

    def run(self) -> DataFrame:
        """Run the pending stages and return the stored scorecard with each row's ``change_type`` for this run."""
        for name, stage in self.stages().items():
            if not self.markers.exists(name):
                log.info("running stage %s", name)
                with defaults_meanwhile(self.inputs.spark, BULK_WRITE_SETTINGS):
                    stage()
                self.markers.write_marker(
                    name, {"scorecard_version": self.scorecard.version()}
                )
        baseline = self.scorecard.read(
            as_of=self.markers.read_marker("first_scorecard")["scorecard_version"]
        )
        counts = struct(*scorecard.COUNT_COLUMNS)
        change_type = (
            when(isnull("before"), "inserted")
            .when(col("before") == counts, "same_counts")
            .otherwise("updated")
        )
        return (
            self.scorecard.read()
            .join(
                baseline.select(*scorecard.SCORECARD_KEY, counts.alias("before")),
                list(scorecard.SCORECARD_KEY),
                "left",
            )
            .withColumn("change_type", change_type)
            .drop("before")
        )

    def _versions(self) -> dict[str, object]:
        tables = {
            "raw": self.raw,
            "reference": self.reference,
            "polls": self.history.polls,
        }
        return {
            f"{name}_version": table.version() for name, table in tables.items()
        } | {"rules": str(self.rules)}

    def _timetables(self, version: int | None = None) -> DataFrame:
        records = self.reference.read(as_of=version)
        return facts.build_stop_timetables(
            staging.stg_bus_routes(records), staging.stg_bus_services(records)
        )

    def _first_scorecard(self) -> None:
        if self.scorecard.note("raw_version") is not None:
            return
        snapshots.open_history(self.inputs, self.folder)
        network.open_reference(self.inputs, self.folder)
        self.history.update(self.raw)
        scores = self._score(
            self.history.polls.read(), self.history.calls.read(), self._timetables()
        )
        self.scorecard.overwrite(scores, **self._versions())

    def _score(
        self, polls: DataFrame, calls: DataFrame, timetables: DataFrame
    ) -> DataFrame:
        slices = TimeSlices.measure(polls.select(*POLL_KEY).distinct(), *POLL_KEY)
        errors = _compute_daily_errors(polls, calls, slices, self.rules)
        return scorecard.assemble_scorecard(
            calls, errors, timetables, slices, self.rules.zone
        )

    def _upsert_scorecard(self) -> None:
        """Recompute rows that new polls or timetable changes may affect, and rewrite the date partitions that differ."""
        timetables = checkpoint(self._timetables())
        # A local date can overlap the adjacent UTC dates, so allow a one-day margin for each conversion.
        first_changed = self.history.first_changed_date(
            self.scorecard.note("polls_version")
        )
        is_recent = expr(f"local_date >= DATE '{first_changed}' - 1")
        comparisons = [
            self._rescore_polled(
                expr(f"DATE '{first_changed}' - 2"), is_recent, timetables
            )
        ]
        if self.scorecard.note("reference_version") != self.reference.version():
            comparisons.append(self._rescore_retimed(comparisons[0], timetables))

        stored, recomputed = (union_all(dfs) for dfs in zip(*comparisons))
        changes = checkpoint(diff_rows(stored, recomputed, scorecard.SCORECARD_KEY))
        upserts = changes.filter("new IS NOT NULL").select("new.*")
        self.scorecard.merge(
            upserts, changes.select(*scorecard.SCORECARD_KEY), **self._versions()
        )

    def _rescore_polled(
        self, start_date: Column, is_recent: Column, timetables: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored and recomputed recent scorecard rows for services with new polls.

        Headways need complete sessions, so calls are also read from earlier dates for sessions that span ``start_date``.
        """
        new_queues = tracking.queues_from_raw(
            self.raw.read(after=self.scorecard.note("raw_version"))
        )
        rules_changed = self.scorecard.note("rules") != str(self.rules)
        services = _get_distinct_services(
            self.history.day_ends.read() if rules_changed else new_queues
        )

        def filter_by_services(df: DataFrame) -> DataFrame:
            return df.join(services, "service_no", "left_semi")

        polls = filter_by_services(
            self.history.polls.read().filter(col("poll_date") >= start_date)
        )
        day_ends = filter_by_services(self.history.day_ends.read())
        first_sessions = (
            day_ends.filter(col("last_shown_date") >= start_date)
            .groupBy(*SERIES_KEY)
            .agg(F.min("first_session").alias("oldest"))
        )
        dates = self.history.polls.partitions_of(
            day_ends.join(first_sessions, list(SERIES_KEY)).filter(
                "session_no >= oldest"
            )
        )
        recomputed = self._score(
            polls, filter_by_services(self.history.calls.read(dates)), timetables
        )
        return filter_by_services(self.scorecard.read().filter(is_recent)), spool(
            recomputed.filter(is_recent)
        )

    def _rescore_retimed(
        self, processed: Iterable[DataFrame], timetables: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored and recomputed scorecard rows for services whose timetable changed.

        Keys already in ``processed`` are excluded, and the stored prediction errors are reused.
        """
        timetable_diff = diff_rows(
            self._timetables(self.scorecard.note("reference_version")),
            timetables,
            SERIES_KEY,
        )
        services = _get_distinct_services(timetable_diff)
        dates = [] if services.isEmpty() else None
        calls, stored = (
            t.read(dates).join(services, "service_no", "left_semi")
            for t in (self.history.calls, self.scorecard)
        )
        slices = TimeSlices.measure(calls, "bus_stop_code", "last_seen_at")
        recomputed = scorecard.assemble_scorecard(
            calls,
            scorecard.recover_daily_errors(stored),
            timetables,
            slices,
            self.rules.zone,
        )
        return tuple(
            df.join(union_all(processed), list(scorecard.SCORECARD_KEY), "left_anti")
            for df in (stored, recomputed)
        )
