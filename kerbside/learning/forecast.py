"""Forecast hourly headways as a learned multiple of the scheduled headway, which generalises to unseen services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnotnull, median, timestamp_micros

from kerbside.functions.clock import (
    HOUR,
    is_weekday,
    local_hour,
    shift_timestamp,
    time_bucket,
)
from kerbside.functions.stats import exact_mean
from kerbside.learning.additive import AdditiveModel, QuantileLoss
from kerbside.learning.holdout import HOLDOUT_PERIOD, PredictionTask
from kerbside.models.facts import infer_stop_direction
from kerbside.network.timetable import compute_hourly_headways
from kerbside.rules import LINE_KEY, SERIES_KEY, Rules
from kerbside.sources.scratch import spool

# Fallback when there is no scheduled headway; the first model stage corrects its bias.
DEFAULT_HEADWAY_MINUTES = 12
MIN_HEADWAY_MINUTES = 0.1


class ForecastTask(PredictionTask):
    """A prediction task with a simpler baseline, since even the model's constant term relies on the timetable."""

    def baseline(
        self, model: AdditiveModel, train: DataFrame, predictions: DataFrame
    ) -> DataFrame:
        """Predict the median hourly headway of the training set, ignoring the timetable."""
        return predictions.withColumn(
            "forecast_minutes",
            train.agg(median(F.round("mean_headway_minutes", 2))).scalar(),
        )


HEADWAY_FORECAST = ForecastTask(
    name="headway_forecast",
    target=f"round(ln(greatest(mean_headway_minutes, {MIN_HEADWAY_MINUTES}) / planned_minutes), 2)",
    stages=(
        ("is_planned", "is_weekday", "local_hour"),
        ("service_no", "planned_minutes"),
        ("service_no", "is_weekday", "local_hour"),
    ),
    loss=QuantileLoss({"log_ratio": 0.5}, digits=2, prior_rows=15),
    shown=(*SERIES_KEY, "hour_start", "mean_headway_minutes"),
    outputs={"forecast_minutes": "planned_minutes * exp(log_ratio)"},
    scores={"mean_abs_miss": "avg(abs(mean_headway_minutes - forecast_minutes))"},
)


def build_hourly_features(
    headways: DataFrame, routes: DataFrame, services: DataFrame
) -> DataFrame:
    """Compute the mean headway per series and clock hour, and add calendar and timetable features."""
    zone = Rules.of(headways.sparkSession).zone
    return (
        headways.filter("service_no IS NOT NULL")
        .groupBy(
            *SERIES_KEY,
            timestamp_micros(time_bucket("arrived_at", HOUR) * HOUR).alias(
                "hour_start"
            ),
        )
        .agg(exact_mean("headway_minutes").alias("mean_headway_minutes"))
        .withColumns(
            {
                "local_hour": local_hour("hour_start", zone),
                "is_weekday": is_weekday("hour_start", zone),
            }
        )
        .join(infer_stop_direction(routes), list(SERIES_KEY), "left")
        .join(compute_hourly_headways(services), list(LINE_KEY), "left")
        .withColumn("planned_minutes", get("planned_by_hour", col("local_hour")))
        .withColumn("is_planned", isnotnull("planned_minutes"))
        .fillna({"planned_minutes": DEFAULT_HEADWAY_MINUTES})
        .drop("direction", "planned_by_hour")
    )


def split_by_hour(features: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (complete hours before the holdout period) and a holdout set (the rest)."""
    features = spool(features)
    is_train = time_bucket("hour_start", HOUR) < time_bucket(
        shift_timestamp(as_of, -HOLDOUT_PERIOD), HOUR
    )
    return features.filter(is_train), features.filter(~is_train)
