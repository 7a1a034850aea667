"""As-of join of the journey request stream to the poll stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from kerbside.functions.clock import (
    SECOND,
    to_micros,
    micros_between,
    shift_timestamp,
    utc_date,
)
from kerbside.models.staging import count_predictions
from kerbside.operators.joins import union_all
from kerbside.operators.ordered import asof_join
from kerbside.operators.slices import TimeSlices
from kerbside.rules import MAX_POLL_GAP, POLL_KEY
from kerbside.sources.scratch import checkpoint
from kerbside.sources.tables import Table
from kerbside.streaming.batches import foreach_batch_idempotent
from kerbside.streaming.calls import MIN_POLL_TIME_SENTINEL, GRACE_PERIOD

POLL_SCHEMA = (
    "bus_stop_code string, polled_at timestamp, n_predictions bigint, poll_date date"
)
REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, bus_stop_code string"
ANSWER_SCHEMA = f"{REQUEST_SCHEMA}, polled_at timestamp, n_predictions bigint, age_seconds double, request_date date"
REQUEST_COLUMNS = ["request_id", "requested_at", "bus_stop_code"]


class RequestFreshness:
    """Writes each request to ``answers`` once, joined to its stop's latest poll as of the request time.

    Either stream may run ahead: a request is buffered until the watermark (latest poll time minus ``grace``) passes
    it. Late polls still update the affected results. A stream-stream join would pair each request with every poll
    from the preceding minutes, and the hub stop has thousands of those.
    """

    def __init__(
        self, spark: SparkSession, folder: str, grace: timedelta = GRACE_PERIOD
    ):
        self.grace = grace
        self.answers = Table(
            spark,
            f"{folder}/request_freshness",
            ANSWER_SCHEMA,
            "request_date",
            utc_date("requested_at"),
        )
        self.polls = Table(
            spark,
            f"{folder}/request_state/polls",
            POLL_SCHEMA,
            "poll_date",
            utc_date("polled_at"),
        )
        self.waiting = Table(spark, f"{folder}/request_state/waiting", REQUEST_SCHEMA)

    def writer(self, requests: DataFrame, raw_polls: DataFrame) -> DataStreamWriter:
        request_events = requests.withColumnRenamed(
            "from_stop", "bus_stop_code"
        ).select(*REQUEST_COLUMNS)
        poll_events = count_predictions(raw_polls).select(*POLL_KEY, "n_predictions")
        return foreach_batch_idempotent(
            union_all([request_events, poll_events]), self.answers, self.advance
        )

    def advance(self, events: DataFrame, batch_tag: str) -> None:
        events = checkpoint(events)
        self.polls.append(
            events.filter("request_id IS NULL").select(*POLL_KEY, "n_predictions"),
            batch_tag,
        )
        self.waiting.overwrite(
            self._unanswered()
            .union(events.filter("request_id IS NOT NULL").select(*REQUEST_COLUMNS))
            .distinct()
        )
        poll_micros = unix_micros("polled_at")
        earliest, latest = events.agg(F.min(poll_micros), F.max(poll_micros)).first()
        if earliest is not None and earliest <= self.answers.note(
            "answered_until", MIN_POLL_TIME_SENTINEL
        ):
            self._correct(events.filter("request_id IS NULL"))
        watermark = (
            self._clock()
            if latest is None
            else max(self._clock(), latest - to_micros(self.grace))
        )
        ready_requests = self.waiting.read().filter(
            unix_micros("requested_at") < watermark
        )
        self._publish(
            ready_requests,
            batch_tag,
            clock=watermark,
            waiting_version=self.waiting.version(),
        )

    def finish(self) -> None:
        """Flush the pending requests once no more polls are expected."""
        if self.answers.note("waiting_version"):
            self._publish(self._unanswered(), None, waiting_version=0)

    def _publish(
        self, requests: DataFrame, batch_tag: str | None, **metadata: int
    ) -> None:
        """Append results for new requests, scanning only the requests' date partitions for existing results."""
        existing = self.answers.read(self.answers.partitions_of(requests))
        previous_max = lit(self.answers.note("answered_until", MIN_POLL_TIME_SENTINEL))
        max_request_micros = requests.agg(
            greatest(F.max(unix_micros("requested_at")), previous_max)
        ).first()[0]
        new_requests = requests.join(existing, "request_id", "left_anti")
        self.answers.append(
            self._answer(new_requests),
            batch_tag,
            answered_until=max_request_micros,
            **metadata,
        )

    def _correct(self, polls: DataFrame) -> None:
        """Recompute results for the stops and dates these polls can affect, and upsert those that changed."""
        time_bounds = explode(
            array("polled_at", shift_timestamp("polled_at", MAX_POLL_GAP))
        ).alias("requested_at")
        existing = self.answers.read(
            self.answers.partitions_of(polls.select(time_bounds))
        )
        affected = existing.join(polls, "bus_stop_code", "left_semi").selectExpr(
            *REQUEST_COLUMNS, "polled_at AS given_at"
        )
        corrected = checkpoint(
            self._answer(affected).filter("NOT polled_at <=> given_at").drop("given_at")
        )
        self.answers.merge(corrected, corrected.select("request_id", "requested_at"))

    def _clock(self) -> int:
        return self.answers.note("clock", MIN_POLL_TIME_SENTINEL)

    def _unanswered(self) -> DataFrame:
        buffered_requests = self.waiting.read(
            as_of=self.answers.note("waiting_version", 0)
        )
        return buffered_requests.filter(unix_micros("requested_at") >= self._clock())

    def _answer(self, requests: DataFrame) -> DataFrame:
        """As-of join requests to polls and add the poll age, reading only the date partitions that can match."""
        date_range = requests.agg(
            utc_date(shift_timestamp(F.min("requested_at"), -MAX_POLL_GAP)),
            utc_date(F.max("requested_at")),
        ).first()
        polls = (
            self.polls.read()
            .filter(col("poll_date").between(*date_range))
            .drop("poll_date")
        )
        slices = TimeSlices.measure(
            polls.select(*POLL_KEY).union(
                requests.select("bus_stop_code", "requested_at")
            ),
            *POLL_KEY,
        )
        matched = asof_join(
            requests,
            polls,
            ["bus_stop_code"],
            "requested_at",
            "polled_at",
            MAX_POLL_GAP,
            slices,
        )
        return matched.withColumn(
            "age_seconds", micros_between("polled_at", "requested_at") / SECOND
        )
