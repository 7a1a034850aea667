"""Approximate quantiles and distinct counts using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    lit,
    percentile_approx,
    sequence,
    xxhash64,
)

from kerbside.functions.clock import local_date
from kerbside.reliability.accuracy import ERROR_QUANTILES
from kerbside.rules import LOCAL_ZONE, SERIES_KEY

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# KLL sketches of this size have a rank error of about 0.3%.
KLL_SIZE = 1024
# HyperLogLog with 2^14 registers has a standard error of about 0.8%.
HLL_LOG_REGISTERS = 14
ROLLING_DAYS = 3


def approx_error_quantiles(
    predictions: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute exact counts and approximate error quantiles per stop and horizon."""
    quantiles = percentile_approx(
        col("error_minutes").cast("double"), list(ERROR_QUANTILES.values()), accuracy
    )
    return (
        predictions.filter("error_minutes IS NOT NULL")
        .groupBy("bus_stop_code", "horizon")
        .agg(
            count("*").alias("n_scored"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(ERROR_QUANTILES)
            ],
        )
    )


def daily_headway_sketches(headways: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute the headway count and a KLL quantile sketch per service and local date."""
    return (
        headways.filter("service_no IS NOT NULL")
        .groupBy("service_no", local_date("arrived_at", zone).alias("local_date"))
        .agg(
            count("*").alias("n_headways"),
            kll_sketch_agg_double(
                col("headway_minutes").cast("double"), KLL_SIZE
            ).alias("sketch"),
        )
    )


def compute_rolling_headways(
    sketches: DataFrame, window_days: int = ROLLING_DAYS
) -> DataFrame:
    """Merge daily sketches to estimate headway quantiles over a trailing window ending on each date."""
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy("service_no", date_add("local_date", "age").alias("local_date"))
        .agg(
            F.min("age").alias("youngest"),
            F.sum("n_headways").alias("n_headways"),
            kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"),
        )
        .filter("youngest = 0")
        .selectExpr(
            "service_no",
            "local_date",
            "n_headways",
            "kll_sketch_get_quantile_double(sketch, 0.5D) AS median_minutes",
            "kll_sketch_get_quantile_double(sketch, 0.9D) AS p90_minutes",
        )
    )


def approx_feed_coverage(arrivals: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Estimate distinct stops, services and series per date. The total row (null date) merges the daily sketches."""
    distinct_keys = {
        "n_stops": ["bus_stop_code"],
        "n_services": ["service_no"],
        "n_series": SERIES_KEY,
    }
    return (
        arrivals.filter("service_no IS NOT NULL")
        .groupBy(local_date("polled_at", zone).alias("local_date"))
        .agg(
            count("*").alias("n_predictions"),
            *[
                hll_sketch_agg(xxhash64(*key), HLL_LOG_REGISTERS).alias(name)
                for name, key in distinct_keys.items()
            ],
        )
        .rollup("local_date")
        .agg(
            F.sum("n_predictions").alias("n_predictions"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ],
        )
    )
