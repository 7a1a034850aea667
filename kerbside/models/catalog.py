"""How the models depend on each other."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from datetime import datetime, timedelta
from functools import cached_property, wraps

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, timestamp_micros, unix_micros

from kerbside.functions.clock import timestamp_literal
from kerbside.models import dimensions, facts, staging, tracking
from kerbside.operators.joins import union_all
from kerbside.operators.slices import TimeSlices
from kerbside.rules import Rules
from kerbside.sources.inputs import DataDir, Inputs
from kerbside.sources.scratch import checkpoint, spool

# The columns of stg_arrivals that the models built on it read.
TRACKING_INPUT_COLUMNS = (
    "polled_at",
    "bus_stop_code",
    "service_no",
    "slot",
    "estimated_arrival",
    "is_monitored",
)
# The models whose rows each depend on the polls of one stop alone.
HUB_SPLIT_MODELS = {"stg_arrivals", "queues"}
# Stop codes that may be broadcast to filter the raw scan.
MAX_LISTED_STOPS = 1_000_000


def _by_stop(plan: Callable[[Models], DataFrame]) -> cached_property:
    """A model that is planned apart for hubs and for ordinary stops."""
    HUB_SPLIT_MODELS.add(plan.__name__)

    @wraps(plan)
    def whole(models: Models) -> DataFrame:
        return (
            models.per_stop(lambda part: part[plan.__name__])
            if models._parts
            else plan(models)
        )

    return cached_property(whole)


class Models:
    """Every model over one set of inputs, each a DataFrame that is planned when first asked for.

    Left alone, a model is one plan from the raw tables. :meth:`use` and :meth:`keep` put stored rows in a
    model's place, and models planned afterwards build on those. ``max_gap``, ``tolerance`` and ``zone`` override
    the session's :class:`Rules`.
    """

    def __init__(
        self,
        inputs: Inputs,
        strict: bool = False,
        now: datetime | None = None,
        **rules: timedelta | str,
    ):
        self.inputs = inputs
        self.strict = strict
        self.now = now
        self.rules = replace(Rules.of(inputs.spark), **rules)
        self._stored: set[str] = set()
        self._has_earlier_etas = False

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: DataDir,
        strict: bool = False,
        now: datetime | None = None,
    ) -> Models:
        return cls(Inputs(spark, data_dir), strict, now)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def use(self, name: str, rows: DataFrame) -> DataFrame:
        if not isinstance(getattr(Models, name, None), cached_property):
            raise KeyError(f"no model called {name}")
        setattr(self, name, rows)
        self._stored.add(name)
        for stops, part in vars(self).get("_parts", []):
            part.use(name, rows.filter(stops) if name in HUB_SPLIT_MODELS else rows)
        return rows

    def is_stored(self, name: str) -> bool:
        return name in self._stored

    def keep(self, name: str, *columns: str) -> DataFrame:
        """Compute a model now, or only some of its columns, because several steps are about to read it."""
        if name in self._stored:
            return self[name]
        return self.use(name, checkpoint(self[name].select(*(columns or ["*"]))))

    @contextmanager
    def keep_tracking(self) -> Iterator[Models]:
        """Track the polls and sum up their calls only once for all the facts that are built within the block.

        Both are cached on the executors' disks, where they stay partitioned by series, so that no fact shuffles an
        ordinary stop's polls again. Polls are a third as many as their observations.
        """
        with ExitStack() as kept:

            def cached(rows: DataFrame) -> DataFrame:
                kept.callback(rows.unpersist)
                return rows.persist(StorageLevel.DISK_ONLY)

            for part in [part for _, part in self._parts] or [self]:
                polls = cached(
                    part.tracked_polls.select(*tracking.OBSERVATION_INPUT_COLUMNS)
                )
                part.int_bus_observations = tracking.int_bus_observations(
                    polls, self.rules.max_gap
                )
                part.fct_bus_calls = cached(part.fct_bus_calls)
            yield self

    def per_stop(self, report: Callable[[Models], DataFrame]) -> DataFrame:
        """A ``report`` that treats each stop alone, planned apart for the sliced hubs and for all other stops.

        Only the hubs then pay for slicing. The others keep the plan with one shuffle and no checkpoint.
        """
        return (
            union_all(report(part) for _, part in self._parts)
            if self._parts
            else report(self)
        )

    @cached_property
    def _parts(self) -> list[tuple[Column, Models]]:
        is_hub = self.slices.is_cut()
        if is_hub is None:
            return []
        parts = [(~is_hub, self._like()), (is_hub, self._like())]
        for (stops, part), slices in zip(parts, (self.slices.uncut(), self.slices)):
            part._parts, part.slices, part.queues = (
                [],
                slices,
                self.queues.filter(stops),
            )
            for name in list(self._stored):
                part.use(
                    name,
                    (
                        self[name].filter(stops)
                        if name in HUB_SPLIT_MODELS
                        else self[name]
                    ),
                )
        return parts

    def _like(self, inputs: Inputs | None = None, **rules: timedelta | str) -> Models:
        other = Models(
            inputs or self.inputs, self.strict, self.now, **vars(self.rules) | rules
        )
        other._has_earlier_etas = self._has_earlier_etas
        return other

    def under(self, **rules: timedelta | str) -> Models:
        """The same polls and network, tracked under other rules."""
        other = self._like(**rules)
        other.slices, other.queues = self.slices, self.queues
        for name in self._stored - HUB_SPLIT_MODELS:
            other.use(name, self[name])
        return other

    def at_stops(self, stops: DataFrame) -> Models:
        """The models of at least the stops in a one-column table; the payloads of others are not parsed.

        The scan is filtered by broadcast, so that no payload is shuffled. Too many stops for that filter nothing.
        """
        listed = spool(stops.toDF("bus_stop_code").distinct())
        if listed.count() > MAX_LISTED_STOPS:
            return self
        raw = self.inputs["raw_arrivals"].join(
            broadcast(listed), "bus_stop_code", "left_semi"
        )
        return self._like(self.inputs.replacing(raw_arrivals=raw))

    def with_positions(self) -> Models:
        """The same models, except that observations and sightings also have ``latitude`` and ``longitude``."""
        located = self._like()
        located.queues = tracking.queues_from_raw(
            self.inputs["raw_arrivals"], positions=True
        )
        return located

    def with_earlier_etas(self) -> Models:
        """The same models, except that observations and sightings also have the bus's time at the poll before."""
        revised = self.under()
        revised._has_earlier_etas = True
        return revised

    @cached_property
    def as_of(self) -> Column:
        """The given ``now``, or else the latest poll, so that results do not depend on when a job runs."""
        if self.now:
            return timestamp_literal(self.now)
        latest = (
            self.inputs["raw_arrivals"].agg(unix_micros(F.max("polled_at"))).first()[0]
        )
        return timestamp_micros(lit(latest).cast("long"))

    @cached_property
    def slices(self) -> TimeSlices:
        return TimeSlices.measure(
            self.inputs["raw_arrivals"], "bus_stop_code", "polled_at"
        )

    @cached_property
    def stg_arrivals(self) -> DataFrame:
        return staging.stg_arrivals(self.inputs["raw_arrivals"], self.strict)

    @cached_property
    def stg_bus_stops(self) -> DataFrame:
        return staging.stg_bus_stops(self.inputs["raw_reference"], self.strict)

    @cached_property
    def stg_bus_routes(self) -> DataFrame:
        return staging.stg_bus_routes(self.inputs["raw_reference"], self.strict)

    @cached_property
    def stg_bus_services(self) -> DataFrame:
        return staging.stg_bus_services(self.inputs["raw_reference"], self.strict)

    @cached_property
    def queues(self) -> DataFrame:
        if self.strict or "stg_arrivals" in self._stored:
            return tracking.queues_from_slots(self.stg_arrivals)
        return tracking.queues_from_raw(self.inputs["raw_arrivals"])

    @_by_stop
    def int_bus_polls(self) -> DataFrame:
        return tracking.int_bus_polls(self.queues, self.slices)

    @_by_stop
    def tracked_polls(self) -> DataFrame:
        tracked = tracking.track(self.queues, self.slices, self.rules.max_gap)
        return (
            tracking.with_earlier_etas(tracked) if self._has_earlier_etas else tracked
        )

    @_by_stop
    def int_bus_observations(self) -> DataFrame:
        return tracking.int_bus_observations(self.tracked_polls, self.rules.max_gap)

    @_by_stop
    def fct_bus_calls(self) -> DataFrame:
        return facts.fct_bus_calls(self.int_bus_observations, self.rules.tolerance)

    @_by_stop
    def sightings(self) -> DataFrame:
        """``fct_predictions`` with the call's key columns and ``last_seen_at`` still attached."""
        if self.slices or "fct_bus_calls" in self._stored:
            joined = facts.attach_outcomes(
                self.int_bus_observations, self.fct_bus_calls, self.slices
            )
        else:
            joined = facts.infer_outcomes(
                self.int_bus_observations, self.rules.tolerance
            )
        return facts.add_prediction_errors(joined)

    @_by_stop
    def fct_predictions(self) -> DataFrame:
        return self.sightings.select(*facts.PREDICTION_COLUMNS)

    @cached_property
    def timetables(self) -> DataFrame:
        return facts.build_stop_timetables(self.stg_bus_routes, self.stg_bus_services)

    @_by_stop
    def arrival_gaps(self) -> DataFrame:
        """Headways without the timetable."""
        return facts.compute_headways(self.fct_bus_calls, self.slices)

    @_by_stop
    def headways(self) -> DataFrame:
        """``fct_headways`` with the key columns of the later call still attached."""
        return facts.add_scheduled_headways(
            self.arrival_gaps, self.timetables, self.rules.zone
        )

    @_by_stop
    def fct_headways(self) -> DataFrame:
        return self.headways.select(*facts.HEADWAY_COLUMNS)

    @cached_property
    def dim_stops(self) -> DataFrame:
        return dimensions.dim_stops(
            self.stg_bus_stops, self.stg_bus_routes, self.stg_arrivals, self.as_of
        )

    @cached_property
    def dim_routes(self) -> DataFrame:
        return dimensions.dim_routes(
            self.stg_bus_routes, self.stg_bus_stops, self.stg_bus_services
        )

    @cached_property
    def commute_legs(self) -> DataFrame:
        return dimensions.commute_legs(self.inputs["itinerary_legs"], self.dim_routes)
