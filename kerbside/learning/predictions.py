"""Model the reliability of the app's ETAs: median error, prediction interval and ghost bus probability."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, rint, when

from kerbside.functions.clock import (
    MINUTE,
    is_weekday,
    local_hour,
    micros_between,
    shift_timestamp,
)
from kerbside.learning.additive import LogOddsLoss, QuantileLoss
from kerbside.learning.holdout import HOLDOUT_PERIOD, PredictionTask
from kerbside.rules import Rules
from kerbside.sources.scratch import spool

RUSH_HOURS = (6, 7, 8, 16, 17, 18)
BAND_MINUTES = 2
MAX_BAND = 20
PROBABILITY_DIGITS = 5

ERROR_STAGES = (
    ("is_monitored", "minutes_band", "is_rush"),
    ("is_monitored", "slot", "slip"),
    ("is_monitored", "service_no", "horizon"),
)
GHOST_STAGES = (
    ("minutes_band", "slot"),
    ("is_monitored", "is_rush", "slip"),
    ("service_no",),
)
FEATURES = (
    "service_no",
    "slot",
    "is_monitored",
    "horizon",
    "minutes_band",
    "is_rush",
    "slip",
)


class RankingTask(PredictionTask):
    """A prediction task evaluated on how well it ranks ghost buses above real ones."""

    def score(self, predictions: DataFrame) -> DataFrame:
        """Compute ROC AUC from the class counts at each rounded probability, giving ties half weight."""
        window = (
            Window.partitionBy("predictor")
            .orderBy("ghost_probability")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            predictions.groupBy("predictor", "ghost_probability")
            .agg(
                expr("double(count_if(is_ghost)) AS ghosts"),
                expr("double(count_if(NOT is_ghost)) AS others"),
            )
            .withColumn("outranked", F.sum("others").over(window) - col("others") / 2)
            .groupBy("predictor")
            .agg(
                expr("bigint(sum(ghosts + others)) AS n_rows"),
                expr(
                    "try_divide(sum(ghosts * outranked), sum(ghosts) * sum(others)) AS area_under_roc"
                ),
            )
        )


ETA_CORRECTION = PredictionTask(
    name="eta_correction",
    target="error_minutes",
    stages=ERROR_STAGES,
    loss=QuantileLoss({"median": 0.5}),
    shown=("call_id", "polled_at", "error_minutes"),
    outputs={"predicted_error_minutes": "median"},
    scores={"mean_abs_miss": "avg(abs(error_minutes - predicted_error_minutes))"},
)

ETA_INTERVAL = PredictionTask(
    name="eta_interval",
    target="error_minutes",
    stages=ERROR_STAGES,
    loss=QuantileLoss({"p10": 0.1, "p90": 0.9}, prior_rows=60),
    shown=("call_id", "polled_at", "error_minutes"),
    # Round the bounds to the errors' 0.1-minute precision: a lower bound of 0.001 would exclude all zero errors.
    outputs={
        "low_minutes": "round(least(p10, p90), 1)",
        "high_minutes": "round(greatest(p10, p90), 1)",
    },
    scores={
        "share_inside": "avg(int(error_minutes BETWEEN low_minutes AND high_minutes))",
        "interval_score": (
            "avg(high_minutes - low_minutes"
            " + 10 * greatest(low_minutes - error_minutes, error_minutes - high_minutes, 0))"
        ),
    },
)

GHOST_RISK = RankingTask(
    name="ghost_risk",
    target="int(is_ghost)",
    stages=GHOST_STAGES,
    loss=LogOddsLoss(),
    shown=("call_id", "polled_at", "is_ghost"),
    outputs={
        "ghost_probability": f"round(1 / (1 + exp(-log_odds)), {PROBABILITY_DIGITS})"
    },
    scores={},
)


def with_features(sightings: DataFrame) -> DataFrame:
    """Add features available at poll time. ``slip`` is the change from the previous ETA, in minutes."""
    zone = Rules.of(sightings.sparkSession).zone
    eta_change = rint(micros_between("earlier_eta", "eta") / MINUTE)
    band = floor(col("minutes_away").cast("double") / BAND_MINUTES)
    return sightings.withColumns(
        {
            "minutes_band": _clip(band, -1, MAX_BAND),
            "is_rush": is_weekday("polled_at", zone)
            & local_hour("polled_at", zone).isin(*RUSH_HOURS),
            "slip": _clip(eta_change, -2, 5),
        }
    )


def _clip(value: Column, low: int, high: int) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value).cast("int")


def split_by_time(
    examples: DataFrame, label: str, as_of: Column, margin: timedelta = timedelta()
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows (calls ending more than ``margin`` before the holdout period) and holdout rows."""
    cutoff = shift_timestamp(as_of, -HOLDOUT_PERIOD)
    is_holdout = col("polled_at") >= cutoff
    holdout_id = when(is_holdout, col("call_id")).alias("call_id")
    examples = spool(
        examples.select(
            holdout_id, "polled_at", "last_seen_at", label, *FEATURES
        ).dropna(subset=[label])
    )
    return examples.filter(
        col("last_seen_at") < shift_timestamp(cutoff, -margin)
    ), examples.filter(is_holdout)
