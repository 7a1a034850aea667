"""Confidence metrics for bus tracking. The tracker always picks a shift, even when the fit is poor."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    avg,
    bitmap_count,
    bitmap_or_agg,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    monotonically_increasing_id,
    posexplode,
    sequence,
    try_divide,
    unix_micros,
    when,
)

from kerbside.functions.clock import SECOND, to_micros, shift_timestamp, time_bucket
from kerbside.functions.stats import fraction_true
from kerbside.models.tracking import COST_COLUMNS, ETAS, merge_queues, queues_from_raw
from kerbside.operators.joins import join_null_safe
from kerbside.quality.peers import SUM_COLUMNS, TOTALS_SCHEMA, compute_collector_totals
from kerbside.rules import SERIES_KEY
from kerbside.sources.scratch import spool

# A shift is ambiguous if another costs at most AMBIGUOUS_SECONDS more, and forced if its cost exceeds FORCED_SECONDS.
AMBIGUOUS_SECONDS = 60
FORCED_SECONDS = 180
# Polls within this tolerance should report the same buses. They disagree if mean ETA drift exceeds DISAGREEMENT_SECONDS.
SIMULTANEOUS_TOLERANCE = timedelta(minutes=1)
DISAGREEMENT_SECONDS = 60
# A bus may leave the queue between two polls if its ETA is within this margin of them.
DUE_WITHIN = timedelta(minutes=2)
# Width of the time spans in which a stop's polls are compared, as a multiple of the maximum gap between compared polls.
SPAN_WIDTH_FACTOR = 30


def tracking_confidence(tracked_polls: DataFrame) -> DataFrame:
    """Return each series' mean cost of matching consecutive polls and its shares of ambiguous and forced shifts."""
    sorted_costs = when(~col("starts_session"), array_sort(array(*COST_COLUMNS)))
    best_cost = get("costs", 0)
    second_best_cost = get("costs", 1)
    is_ambiguous = F.round(second_best_cost - best_cost, 6) <= AMBIGUOUS_SECONDS
    return (
        tracked_polls.withColumn("costs", sorted_costs)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_polls"),
            count_if("starts_session").alias("n_sessions"),
            avg(best_cost).alias("mean_cost_seconds"),
            try_divide(count_if(is_ambiguous), count(best_cost)).alias(
                "doubtful_share"
            ),
            fraction_true(best_cost > FORCED_SECONDS).alias("forced_share"),
        )
    )


def collector_agreement(
    raw: DataFrame, max_gap: timedelta = SIMULTANEOUS_TOLERANCE
) -> DataFrame:
    """For each collector with a peer, compare its queues with its peers' near-simultaneous polls of the same stop.

    A disagreement counts against both collectors, so one with a stale cache or clock skew has the highest
    ``disagreement_share``. A bus may only leave the queue if it was due between the two polls; an overdue bus that
    is still listed counts as a disagreement. With only two collectors, ``overdue_share`` identifies the lagging one.

    All pairs of polls in a series at most ``max_gap`` apart are counted without being materialized: polls with the
    same queue are compared as a group (:mod:`kerbside.quality.peers`), and peer sets are shuffled as bitmaps.
    """
    thresholds = (
        to_micros(max_gap),
        to_micros(DUE_WITHIN),
        DISAGREEMENT_SECONDS * SECOND,
    )

    def compare_polls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from compute_collector_totals(pa.Table.from_batches(batches), *thresholds)

    return (
        _polls_by_span(raw, max_gap)
        .groupBy("bus_stop_code", "span")
        .applyInArrow(compare_polls, TOTALS_SCHEMA)
        .select(
            "collector_id",
            *SUM_COLUMNS,
            posexplode("peers").alias("nth", "block", "bits"),
        )
        .groupBy("collector_id", "block")
        .agg(
            bitmap_count(bitmap_or_agg("bits")).alias("n_peers"),
            *[expr(f"sum(if(nth = 0, {name}, 0)) AS {name}") for name in SUM_COLUMNS],
        )
        .groupBy("collector_id")
        .agg(
            expr("bigint(sum(n_compared)) AS n_compared"),
            expr("sum(n_peers) AS n_peers"),
            expr(f"sum(apart) / {SECOND} / sum(n_compared) AS mean_seconds_apart"),
            expr(
                f"sum(sixfold_difference) / {6 * SECOND} / sum(n_compared) AS mean_difference_seconds"
            ),
            expr("sum(n_disagreeing) / sum(n_compared) AS disagreement_share"),
            expr("try_divide(sum(n_overdue), sum(n_with_first_bus)) AS overdue_share"),
        )
    )


def _polls_by_span(raw: DataFrame, max_gap: timedelta) -> DataFrame:
    """Bucket each stop's queues into time spans padded by ``max_gap``, keeping spans with multiple collectors."""
    keys = ["bus_stop_code", "span"]
    span_width = SPAN_WIDTH_FACTOR * to_micros(max_gap)
    raw = raw.dropna(subset=["collector_id", "polled_at"])
    spans = explode(
        sequence(
            *[
                time_bucket(shift_timestamp("polled_at", offset), span_width)
                for offset in (-max_gap, max_gap)
            ]
        )
    )
    shared_spans = spool(
        raw.withColumn("span", spans)
        .groupBy(*keys)
        .agg(expr("min(collector_id) < max(collector_id) AS is_shared"))
        .filter("is_shared")
    )
    # Consecutive numbers keep the bitmaps compact regardless of the collector ID values.
    collector_numbers = spool(
        raw.select("collector_id")
        .distinct()
        .withColumn("number", monotonically_increasing_id())
    )
    queues = join_null_safe(
        queues_from_raw(raw, "collector_id").withColumn("span", spans),
        shared_spans,
        keys,
        "left_semi",
    )
    origin = col("span") * span_width - to_micros(max_gap)
    return (
        merge_queues(queues, "collector_id", "span")
        .join(collector_numbers, "collector_id")
        .select(
            *keys,
            "service_no",
            "collector_id",
            "number",
            (time_bucket("polled_at", span_width) == col("span")).alias("is_own"),
            (unix_micros("polled_at") - origin).alias("at"),
            *[(unix_micros(eta) - origin).cast("double").alias(eta) for eta in ETAS],
        )
    )
