"""Track bus calls from a stream of polls.

Each micro-batch resumes the batch tracker from the saved state of its series. State is stored in a table because a
keyed state store would send all of a busy stop's polls to one task. This lets skewed stops be time-sliced as in batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_date,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from kerbside.functions.clock import to_micros, utc_date
from kerbside.models import resuming, tracking
from kerbside.operators.joins import diff_rows, join_null_safe, union_all
from kerbside.rules import CALL_KEY, SERIES_KEY, Rules
from kerbside.sources.scratch import checkpoint, spool
from kerbside.sources.tables import Table
from kerbside.streaming.batches import foreach_batch_idempotent

MIN_POLL_TIME_SENTINEL = -(2**55)
MAX_BUS_INDEX_SENTINEL = 2**62
# Allowed lateness: collector files can arrive this far out of order without forcing corrections to published rows.
GRACE_PERIOD = timedelta(minutes=5)

STATE_SCHEMA = f"{resuming.TRACKED_SCHEMA}, latest_date date"
_CALL_NUMBER = "struct(session_no, bus_index)"


class StreamingCallTracker:
    """Append each call to ``calls`` once it is final as of the watermark (the latest poll time minus ``grace``).

    ``polls`` is the state table, holding the polls that each series' open calls depend on. Only series with new polls
    are reprocessed and upserted. A poll is late only if it falls within its own series' published range. That series
    is then reprocessed from ``log``, which stores every parsed queue, and its calls are corrected. ``news`` holds the
    latest batch's changes: the newly closed calls, plus a key-only row for each corrected series.

    Every commit to ``calls`` records the watermark (as ``horizon``) and the matching version of ``polls``, so output
    and state advance atomically.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, grace: timedelta = GRACE_PERIOD
    ):
        self.rules, self.grace = Rules.of(spark), grace
        self.polls = Table(
            spark, f"{output_dir}/polls_in_play", STATE_SCHEMA, "latest_date"
        )
        self.log = Table(spark, f"{output_dir}/queue_log")
        self.news = Table(spark, f"{output_dir}/call_news")
        empty_calls = resuming.build_calls(
            self.polls.read(as_of=0), self.rules
        ).withColumn("seen_date", current_date())
        self.calls = Table(
            spark,
            f"{output_dir}/closed_calls",
            empty_calls.schema,
            "seen_date",
            utc_date("last_seen_at"),
        )
        if self.calls.note("rules", str(self.rules)) != str(self.rules):
            raise ValueError(
                f"{output_dir} was tracked with {self.calls.note('rules')}; other rules need a new folder"
            )

    def writer(self, raw_stream: DataFrame) -> DataStreamWriter:
        return foreach_batch_idempotent(raw_stream, self.calls, self.advance)

    def advance(self, batch_df: DataFrame, tag: str) -> None:
        if self.calls.has(tag):
            return
        self.log.append(
            tracking.queues_from_raw(batch_df).filter(
                isnotnull(coalesce(*tracking.ETAS))
            ),
            tag,
        )
        queues = self.log.read(after=self.log.version() - 1)
        stored_polls, watermark = self._state()
        batch_series = spool(
            join_null_safe(
                resuming.get_first_poll_times(queues),
                self._settled(stored_polls, watermark),
                SERIES_KEY,
                "left",
            ).selectExpr(
                *SERIES_KEY,
                "first_new_at",
                "coalesce(unix_micros(first_new_at) <= settled_until, false) AS is_late",
            )
        )
        late_series = (
            None
            if batch_series.filter("is_late").isEmpty()
            else batch_series.filter("is_late").select(*SERIES_KEY)
        )
        if late_series is not None:
            queue_history = self.log.read(as_of=self.log.version() - 1)
            queues = queues.unionByName(
                join_null_safe(queue_history, late_series, SERIES_KEY, "left_semi")
            )

        anchors = spool(
            resuming.find_resume_anchors(
                stored_polls, batch_series.filter("NOT is_late"), self.rules.max_gap
            )
        )
        affected_polls = join_null_safe(stored_polls, anchors, SERIES_KEY)
        resumed_polls = resuming.resume_tracking(
            anchors,
            affected_polls.filter(resuming.IS_AT_OR_AFTER_ANCHOR),
            queues,
            self.rules.max_gap,
        )
        updated_polls = spool(
            affected_polls.filter("polled_at < anchor_at")
            .select(*resumed_polls.columns)
            .unionByName(resumed_polls)
        )

        max_event_time = batch_df.agg(unix_micros(F.max("polled_at"))).first()[0]
        new_watermark = (
            watermark
            if max_event_time is None
            else max(watermark, max_event_time - to_micros(self.grace))
        )
        delete_keys = join_null_safe(
            stored_polls, batch_series, SERIES_KEY, "left_semi"
        ).select(*SERIES_KEY, "latest_date")
        self.polls.merge(self._in_play(updated_polls, new_watermark), delete_keys, tag)
        unchanged_polls = join_null_safe(
            self._unsettled(stored_polls, watermark),
            batch_series,
            SERIES_KEY,
            "left_anti",
        )
        self._publish(
            updated_polls.unionByName(unchanged_polls.drop("latest_date")),
            late_series,
            new_watermark,
            tag,
        )

    def finish(self) -> None:
        """Close all open calls by advancing the watermark until every series has timed out."""
        if self.calls.version() and not self.calls.note("is_finished"):
            stored_polls, watermark = self._state()
            self._publish(
                self._unsettled(stored_polls, watermark),
                None,
                watermark + to_micros(self.grace + self.rules.max_gap) + 1,
            )

    def _state(self) -> tuple[DataFrame, int]:
        return self.polls.read(
            as_of=self.calls.note("polls_version", 0)
        ), self.calls.note("horizon", MIN_POLL_TIME_SENTINEL)

    def _settled(self, polls: DataFrame, watermark: int) -> DataFrame:
        """Return ``final`` per series: the last (session, bus) that no poll at or after ``watermark`` can change.

        A bus is final once it leaves the front of the queue, not when it first goes missing, because it may reappear.
        A late poll at or before ``settled_until`` would invalidate finalized calls.
        """
        max_gap = self.rules.max_gap
        watermark_expr = f"timestamp_micros({watermark})"
        is_session_open = resuming.is_within_anchor_gap(watermark_expr, max_gap)
        return resuming.get_last_poll_before(polls, watermark_expr).selectExpr(
            "*",
            f"struct(anchor_session AS session_no, if({is_session_open}, anchor_gone, {MAX_BUS_INDEX_SENTINEL}) AS bus_index) AS final",
            f"unix_micros(anchor_at) + if({is_session_open}, 0, {to_micros(max_gap)}) AS settled_until",
        )

    def _unsettled(self, stored_polls: DataFrame, watermark: int) -> DataFrame:
        """Return the polls of series that have not timed out as of ``watermark``."""
        cutoff = timestamp_micros(lit(watermark - to_micros(self.rules.max_gap)))
        recent_polls = stored_polls.filter(col("latest_date") >= utc_date(cutoff))
        return join_null_safe(
            recent_polls,
            recent_polls.filter(col("polled_at") >= cutoff).select(*SERIES_KEY),
            SERIES_KEY,
            "left_semi",
        )

    def _in_play(self, polls: DataFrame, watermark: int) -> DataFrame:
        anchors = resuming.get_last_poll_before(polls, f"timestamp_micros({watermark})")
        latest_dates = polls.groupBy(*SERIES_KEY).agg(
            utc_date(F.max("polled_at")).alias("latest_date")
        )
        return (
            join_null_safe(
                polls,
                join_null_safe(latest_dates, anchors, SERIES_KEY, "left"),
                SERIES_KEY,
            )
            .filter(f"{resuming.IS_AT_OR_AFTER_ANCHOR} OR ({resuming.HAS_OPEN_CALL})")
            .select(*polls.columns, "latest_date")
        )

    def _publish(
        self,
        polls: DataFrame,
        late_series: DataFrame | None,
        watermark: int,
        tag: str | None = None,
    ) -> None:
        """Append the newly finalized calls in ``polls`` and replace the calls of ``late_series``."""
        published_bounds = self._settled(*self._state()).selectExpr(
            *SERIES_KEY, "final AS published"
        )
        if late_series is not None:
            published_bounds = join_null_safe(
                published_bounds, late_series, SERIES_KEY, "left_anti"
            )
        bounds = join_null_safe(
            self._settled(polls, watermark).select(*SERIES_KEY, "final"),
            published_bounds,
            SERIES_KEY,
            "left",
        )
        calls = resuming.build_calls(polls, self.rules)
        closed_calls = (
            join_null_safe(calls, bounds, SERIES_KEY)
            .filter(
                f"{_CALL_NUMBER} <= final AND (published IS NULL OR {_CALL_NUMBER} > published)"
            )
            .select(*calls.columns)
        )
        self.news.overwrite(
            closed_calls
            if late_series is None
            else union_all([closed_calls, late_series])
        )
        closed_calls = self.news.read().filter("session_no IS NOT NULL")

        metadata = {
            "horizon": watermark,
            "is_finished": tag is None,
            "rules": str(self.rules),
        }
        if tag:
            metadata["polls_version"] = self.polls.version()
        if late_series is None:
            self.calls.append(closed_calls, tag, **metadata)
        else:
            changes = checkpoint(
                diff_rows(
                    join_null_safe(
                        self.calls.read(), late_series, SERIES_KEY, "left_semi"
                    ),
                    closed_calls,
                    CALL_KEY,
                )
            )
            delete_keys = changes.filter("old IS NOT NULL").select(
                *CALL_KEY, "old.last_seen_at"
            )
            self.calls.merge(
                changes.filter("new IS NOT NULL").select("new.*"),
                delete_keys,
                tag,
                **metadata,
            )
