"""Sensitivity of the results to the tracking rules and polling frequency."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    expr,
    flatten,
    floor,
    lit,
    octet_length,
    unix_micros,
)

from kerbside.functions.clock import MINUTE, micros_between, service_period, time_bucket
from kerbside.functions.stats import exact_mean
from kerbside.models.catalog import Models
from kerbside.operators.joins import union_all
from kerbside.reliability.regularity import OVER_SCHEDULE
from kerbside.rules import CALL_KEY, POLL_KEY, SERIES_KEY
from kerbside.sources.scratch import spool

SCENARIOS: Mapping[str, Mapping[str, timedelta | str]] = {
    "default": {},
    "gap_6": {"max_gap": timedelta(minutes=6)},
    "gap_11": {"max_gap": timedelta(minutes=11)},
    "tolerance_0": {"tolerance": timedelta(0)},
    "tolerance_2": {"tolerance": timedelta(minutes=2)},
    "zone_utc": {"zone": "UTC"},
}
INTERVALS = (5, 10, 15)
# Minutes by which a gap may exceed the polling interval before the tracking session ends.
GAP_MARGIN = 2


def tracking_sensitivity(
    models: Models, scenarios: Mapping[str, Mapping] = SCENARIOS
) -> DataFrame:
    """Aggregate outcomes and headways per period under each scenario's rule overrides. The feed is parsed once."""
    models.keep("queues")
    models.keep("timetables")
    results = []
    for name, overrides in scenarios.items():
        scenario = models.under(**overrides)
        calls = scenario.use(
            "fct_bus_calls",
            spool(
                scenario.fct_bus_calls.select(
                    *CALL_KEY, "last_eta", "outcome", "arrived_at"
                )
            ),
        )
        label = lit(name).alias("setting")
        results.append(
            calls.select(
                label,
                service_period("last_eta", scenario.rules.zone).alias("period"),
                "outcome",
            )
        )
        results.append(
            scenario.fct_headways.select(
                label, "period", "headway_minutes", "scheduled_max_minutes"
            )
        )
    return (
        union_all(results)
        .groupBy("setting", "period")
        .agg(
            *[
                expr(f"count_if(outcome = '{name}') AS n_{name}")
                for name in ("arrived", "vanished", "unknown")
            ],
            count("headway_minutes").alias("n_headways"),
            exact_mean("headway_minutes").alias("mean_headway_minutes"),
            count_if(expr(OVER_SCHEDULE)).alias("n_over"),
        )
    )


def polling_rate_tradeoff(
    models: Models, intervals: Sequence[int] = INTERVALS
) -> DataFrame:
    """Downsample to the first poll per interval (in minutes) and report bytes saved and arrivals detected per stop."""
    bucket_key = ["bus_stop_code", "interval_minutes", "slot"]
    polls = (
        models.inputs["raw_arrivals"]
        .select(
            *POLL_KEY,
            octet_length("payload").alias("size"),
            explode(lit(list(intervals))).alias("interval_minutes"),
        )
        .withColumn(
            "slot",
            floor(
                unix_micros("polled_at")
                / (col("interval_minutes").cast("long") * MINUTE)
            ),
        )
    )
    first_polls = polls.groupBy(*bucket_key).agg(F.min("polled_at").alias("first_at"))
    polls = spool(
        polls.join(first_polls, bucket_key).selectExpr(
            *POLL_KEY, "interval_minutes", "size", "polled_at = first_at AS is_kept"
        )
    )

    queues = models.use("queues", spool(models.queues.filter("service_no IS NOT NULL")))
    sampled_calls = []
    for minutes in intervals:
        sampled_models = models.under(max_gap=timedelta(minutes=minutes + GAP_MARGIN))
        sampled_models.use("slices", models.slices.uncut())
        sampled_models.use(
            "queues",
            queues.join(
                polls.filter(f"is_kept AND interval_minutes = {minutes}"),
                list(POLL_KEY),
                "left_semi",
            ),
        )
        sampled_calls.append(
            sampled_models.fct_bus_calls.selectExpr(
                f"{minutes} AS interval_minutes", *SERIES_KEY, "outcome", "arrived_at"
            )
        )
    sampled_calls = spool(union_all(sampled_calls))

    baseline = models.fct_bus_calls.select(*SERIES_KEY, "arrived_at").dropna()
    return (
        union_all(
            [
                polls,
                sampled_calls.drop("arrived_at"),
                _flag_recovered_arrivals(baseline, sampled_calls, intervals),
            ]
        )
        .groupBy("interval_minutes", "bus_stop_code")
        .agg(
            expr("count_if(is_kept) AS n_polls"),
            expr("sum(if(is_kept, 0, size)) AS saved_bytes"),
            expr("count(outcome) AS n_calls"),
            expr("count_if(outcome = 'arrived') AS n_arrived"),
            expr("count_if(outcome = 'vanished') AS n_vanished"),
            expr("coalesce(sum(n_full), 0) AS n_full_arrived"),
            expr("sum(if(is_recovered, n_full, 0)) AS n_recovered"),
        )
    )


def _flag_recovered_arrivals(
    baseline: DataFrame, sampled_calls: DataFrame, intervals: Sequence[int]
) -> DataFrame:
    """Flag each baseline arrival that has a downsampled arrival within one minute.

    It is enough to check the earliest and latest arrivals in its own minute bucket and the two adjacent buckets.
    """
    key = ["interval_minutes", *SERIES_KEY]
    minute_bucket = time_bucket("arrived_at", MINUTE).alias("minute")
    candidates = (
        sampled_calls.dropna()
        .groupBy(*key, minute_bucket)
        .agg(array(F.min("arrived_at"), F.max("arrived_at")).alias("found"))
        .withColumn("minute", expr("explode(sequence(minute - 1, minute + 1))"))
        .groupBy(*key, "minute")
        .agg(flatten(collect_list("found")).alias("found"))
    )
    is_recovered = exists(
        "found", lambda ts: F.abs(micros_between("arrived_at", ts)) <= MINUTE
    )
    return (
        baseline.groupBy(*SERIES_KEY, "arrived_at")
        .agg(count("*").alias("n_full"))
        .select(
            "*", minute_bucket, explode(lit(list(intervals))).alias("interval_minutes")
        )
        .join(candidates, [*key, "minute"], "left")
        .select(*key, "n_full", is_recovered.alias("is_recovered"))
    )
