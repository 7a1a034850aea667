"""Train a model on historical data, save it, and evaluate the saved model on the held-out last day."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from kerbside.learning.additive import AdditiveModel, Loss
from kerbside.sources.tables import Table

log = logging.getLogger(__name__)

HOLDOUT_PERIOD = timedelta(hours=24)


@dataclass(frozen=True)
class PredictionTask:
    """A prediction task defined by SQL expressions.

    ``outputs`` map the raw model outputs to the published columns. ``scores`` are evaluation metrics aggregated over
    those columns, and are reported for both the model and its constant baseline.
    """

    name: str
    target: str
    stages: Sequence[Sequence[str]]
    loss: Loss
    shown: Sequence[str]
    outputs: Mapping[str, str]
    scores: Mapping[str, str]

    def predict(self, model: AdditiveModel, df: DataFrame) -> DataFrame:
        return model.predict(df).selectExpr(
            *self.shown, *[f"{expr} AS {name}" for name, expr in self.outputs.items()]
        )

    def baseline(
        self, model: AdditiveModel, train: DataFrame, predictions: DataFrame
    ) -> DataFrame:
        return self.predict(
            AdditiveModel(model.baselines, [], []), predictions.select(*self.shown)
        )

    def score(self, predictions: DataFrame) -> DataFrame:
        metrics = [F.expr(expr).alias(name) for name, expr in self.scores.items()]
        return predictions.groupBy("predictor").agg(
            count("*").alias("n_rows"), *metrics
        )

    def run(self, train: DataFrame, holdout: DataFrame, output_dir: str) -> DataFrame:
        """Write ``model``, ``predictions`` and ``scores`` under ``output_dir/NAME`` and return the predictions."""
        model_table, predictions_table, scores_table = (
            Table(train.sparkSession, f"{output_dir}/{self.name}/{name}")
            for name in ("model", "predictions", "scores")
        )
        AdditiveModel.fit(train, F.expr(self.target), self.stages, self.loss).save(
            model_table
        )
        model = AdditiveModel.load(model_table)
        predictions_table.overwrite(self.predict(model, holdout))

        predictions = predictions_table.read()
        baseline = self.baseline(model, train, predictions).withColumn(
            "predictor", lit("baseline")
        )
        scores_table.overwrite(
            self.score(
                predictions.withColumn("predictor", lit("model")).unionByName(baseline)
            )
        )
        for row in scores_table.read().collect():
            log.info("%s on held-out rows: %s", self.name, row.asDict())
        return predictions
