"""Incrementally update derived tables from the raw rows appended since their last run.

The high-water mark is the raw table's version, recorded in the same commit as the derived rows. It does not
depend on poll times, so late-arriving rows are processed like any others.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    trunc,
    unix_micros,
)

from kerbside.functions.clock import utc_date
from kerbside.models import facts, resuming, tracking
from kerbside.models.catalog import Models
from kerbside.models.staging import stg_arrivals
from kerbside.operators.joins import diff_rows, join_null_safe, union_all
from kerbside.rules import CALL_KEY, SERIES_KEY, Rules
from kerbside.sources.inputs import Inputs
from kerbside.sources.scratch import checkpoint, spool
from kerbside.sources.tables import Table

SERIES_DAY_KEY = (*SERIES_KEY, "poll_date")
CHANGE_DETAIL_EXPRS = (
    "change_type",
    "old.outcome AS old_outcome",
    "new.outcome",
    "new.n_sightings",
    "new.arrived_at",
)
CHANGE_SCHEMA = (
    "bus_stop_code string, service_no string, session_no bigint, bus_index bigint, change_type string, "
    "old_outcome string, outcome string, n_sightings bigint, arrived_at timestamp"
)


def staged_table(spark: SparkSession, folder: str) -> Table:
    return Table(
        spark,
        f"{folder}/staged_arrivals",
        None,
        "poll_date",
        utc_date("polled_at"),
        regroup=False,
    )


def update_staging(raw: Table, staged: Table) -> bool:
    """Parse and stage the unprocessed raw rows. Return False if staging was already up to date."""
    processed_version = staged.note("raw_version", 0)
    raw_version = raw.version()
    if processed_version == raw_version:
        return False
    appended = raw.appended_between(processed_version, raw_version)
    if appended is None:
        staged.overwrite(
            stg_arrivals(raw.read(as_of=raw_version)), raw_version=raw_version
        )
    else:
        staged.append(stg_arrivals(appended), raw_version=raw_version)
    return True


class CallHistory:
    """Stored bus calls, the tracked polls they are derived from, and a change log of each merge.

    ``day_ends`` is a small index table holding each series' last poll per date. Merges use it for partition
    pruning, reading only the dates they need.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.rules = Rules.of(spark)
        self.polls = Table(
            spark, f"{folder}/tracked_polls", None, "poll_date", utc_date("polled_at")
        )
        self.day_ends = Table(
            spark, f"{folder}/day_ends", None, "poll_month", trunc("poll_date", "month")
        )
        self.calls = Table(
            spark, f"{folder}/bus_calls", None, "seen_date", utc_date("last_seen_at")
        )
        self.changes = Table(spark, f"{folder}/bus_call_changes", CHANGE_SCHEMA)

    def is_built(self) -> bool:
        """Return whether the tables exist and were built with the current rules."""
        return (
            self.day_ends.note("rules") == self.polls.note("rules") == str(self.rules)
        )

    def update(self, raw: Table) -> bool:
        """Merge the unprocessed raw rows. Return False if the history was already up to date.

        The high-water mark is committed with ``day_ends``, which is written last. A run interrupted before then can
        be retried safely, and only finds the differences that remain.
        """
        processed_version = self.day_ends.note("raw_version") if self.is_built() else 0
        raw_version = raw.version()
        if processed_version == raw_version:
            return False
        appended = raw.appended_between(processed_version, raw_version)
        if appended is None:
            self._rebuild(
                raw.read(as_of=raw_version),
                raw.last_commit(raw_version).partitions,
                raw_version,
            )
        else:
            self._merge(appended, raw_version)
        return True

    def first_changed_date(self, polls_version: int) -> date:
        """Return a lower bound on the UTC date of any observation, call or arrival changed since ``polls_version``."""
        versions = range(polls_version + 1, self.polls.version() + 1)
        return min(
            (
                date.fromisoformat(self.polls.last_commit(v).notes["since"])
                for v in versions
            ),
            default=date.max,
        )

    def _rebuild(self, raw_df: DataFrame, dates: list[str], raw_version: int) -> None:
        models = Models(Inputs(raw_df.sparkSession, raw_arrivals=raw_df))
        tracked_polls = models.tracked_polls.select(*tracking.OBSERVATION_INPUT_COLUMNS)
        self.polls.spanning(dates).overwrite(
            tracked_polls, since=str(date.min), rules=str(self.rules)
        )
        stored_polls = models.use("tracked_polls", self.polls.read())
        self.calls.spanning(dates).overwrite(
            models.per_stop(_build_calls_from_stored_polls)
        )
        self.day_ends.overwrite(
            _get_last_poll_per_day(stored_polls), **self._progress(raw_version)
        )

    def _progress(self, raw_version: int) -> dict[str, object]:
        return {
            "raw_version": raw_version,
            "polls_version": self.polls.version(),
            "rules": str(self.rules),
        }

    def _merge(self, appended: DataFrame, raw_version: int) -> None:
        """Resume tracking each affected series from its anchor, the last poll before the new ones.

        Stored JSON is never re-parsed. The stored polls are joined to their anchors once, and later steps filter
        that result.
        """
        max_gap = self.rules.max_gap
        new_polls = spool(tracking.merge_queues(tracking.queues_from_raw(appended)))
        first_times = resuming.get_first_poll_times(new_polls)
        day_ends = spool(
            join_null_safe(
                self.day_ends.read(), first_times, SERIES_KEY, "left_semi"
            ).drop("poll_month")
        )
        dates = self.polls.partitions_of(
            resuming.find_affected_days(day_ends, first_times, max_gap), new_polls
        )
        stored_polls = self.polls.read(dates, as_of=self.day_ends.note("polls_version"))
        anchors = spool(
            resuming.find_resume_anchors(
                union_all([stored_polls, day_ends]), first_times, max_gap
            )
        )
        anchored = spool(join_null_safe(stored_polls, anchors, SERIES_KEY, "left"))
        retracked = spool(
            resuming.resume_tracking(
                anchors, anchored.filter("polled_at >= anchor_at"), new_polls, max_gap
            )
        )

        def filter_open_calls(df: DataFrame) -> DataFrame:
            return (
                join_null_safe(df, anchors, SERIES_KEY)
                .filter(resuming.IS_OPEN_CALL)
                .select(*df.columns)
            )

        def union_with_retracked(stored_filter: Column | str) -> DataFrame:
            return (
                anchored.filter(stored_filter)
                .select(*retracked.columns)
                .unionByName(retracked)
            )

        prior_observations = filter_open_calls(
            tracking.int_bus_observations(
                anchored.filter(resuming.HAS_OPEN_CALL), max_gap
            )
        )
        observations = prior_observations.unionByName(
            tracking.int_bus_observations(retracked, max_gap)
        )
        old_calls = filter_open_calls(self.calls.read(dates))
        new_calls = facts.fct_bus_calls(observations, self.rules.tolerance)
        changes = checkpoint(diff_rows(old_calls, new_calls, CALL_KEY))

        self.changes.append(
            changes.selectExpr(*CALL_KEY, *CHANGE_DETAIL_EXPRS),
            tag=f"raw-{raw_version}",
        )
        replaced_keys = changes.filter("old IS NOT NULL").select(
            *CALL_KEY, "old.last_seen_at"
        )
        self.calls.spanning(dates).merge(
            changes.filter("new IS NOT NULL").select("new.*"), replaced_keys
        )

        min_event_date = utc_date(F.min(least("polled_at", *tracking.ETAS)))
        first_changed = (
            union_with_retracked(resuming.HAS_OPEN_CALL).agg(min_event_date).first()[0]
        )
        partitions = self.polls.partitions_of(retracked)
        is_pre_anchor = expr("polled_at < anchor_at")
        polls = union_with_retracked(
            col("poll_date").cast("string").isin(partitions)
            & (isnull("anchor_at") | is_pre_anchor)
        )
        self.polls.spanning(partitions).overwrite_partitions(
            polls, partitions, since=str(first_changed or date.max)
        )
        new_day_ends = checkpoint(
            _get_last_poll_per_day(
                union_with_retracked(
                    is_pre_anchor & (col("poll_date") == utc_date("anchor_at"))
                )
            )
        )
        self.day_ends.merge(
            new_day_ends,
            new_day_ends.select(*SERIES_DAY_KEY),
            **self._progress(raw_version),
        )


def _build_calls_from_stored_polls(part: Models) -> DataFrame:
    """Aggregate stored polls into bus calls.

    Unsliced stops have too many calls for one scan task to hold, so they are repartitioned first. A time-sliced hub
    has few calls, so it is aggregated without repartitioning.
    """
    polls = part.tracked_polls
    return resuming.build_calls(
        (
            polls
            if part.slices
            else tracking.repartition_feed(polls, part.slices, *SERIES_KEY)
        ),
        part.rules,
    )


def _get_last_poll_per_day(polls: DataFrame) -> DataFrame:
    """Return the last poll per series and date, with that day's first session and latest poll or ETA date.

    A series has one row per poll, so ``max_by`` can be applied per column. Applying it to a struct would sort all rows.
    """
    # max_by ignores null ordering values. A poll with a null timestamp is the only row in its group, so 0 is safe.
    poll_micros = coalesce(unix_micros("polled_at"), lit(0))
    return polls.groupBy(*SERIES_KEY, utc_date("polled_at").alias("poll_date")).agg(
        *[
            max_by(name, poll_micros).alias(name)
            for name in ("polled_at", "session_no", "buses_gone", "next_polled_at")
        ],
        F.min("session_no").alias("first_session"),
        utc_date(F.max(greatest("polled_at", *tracking.ETAS))).alias("last_shown_date"),
    )
