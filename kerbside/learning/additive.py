"""Additive models over categorical features, fitted with aggregations and applied with joins.

A prediction is a baseline plus one effect from each *stage*. A stage is a table of effects keyed by a subset of the
feature columns, fitted to the residuals of the previous stages and shrunk towards zero for small groups. An
unseen key contributes zero.

Effect tables stay distributed, so a stage may be keyed by millions of services. Fitting takes one aggregation per
stage, with no sampling and only exact sums, so the model is deterministic regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    expr,
    lit,
    struct,
    xxhash64,
)

from kerbside.operators.joins import join_null_safe, union_all
from kerbside.operators.tasks import spread
from kerbside.sources.scratch import spool
from kerbside.sources.tables import Table

# Up to this many groups, each is partially aggregated across all tasks. Above it, rows are partitioned by group key.
FEW_GROUPS = 1000


class Loss(Protocol):
    """Aggregate expressions over rows with a ``target``, a ``weight`` and the current predictions."""

    def baselines(self) -> dict[str, Column]: ...

    def effects(self) -> dict[str, Column]: ...


@dataclass(frozen=True)
class QuantileLoss:
    """Predicts quantiles of the target. Residuals are rounded to ``digits``, which keeps each histogram small."""

    levels: Mapping[str, float]
    digits: int = 1
    prior_rows: int = 30

    def baselines(self) -> dict[str, Column]:
        return {
            name: expr(f"percentile(double(target), {level}, weight)")
            for name, level in self.levels.items()
        }

    def effects(self) -> dict[str, Column]:
        scale = 10**self.digits
        shrinkage = f"sum(weight) / (sum(weight) + {self.prior_rows})"
        return {
            name: expr(
                f"percentile(rint((target - {name}) * {scale}), {level}, weight) / {scale} * {shrinkage}"
            )
            for name, level in self.levels.items()
        }


@dataclass(frozen=True)
class LogOddsLoss:
    """Predicts the ``log_odds`` of a binary target. An effect compares a group's observed and predicted odds."""

    prior_events: int = 5

    def baselines(self) -> dict[str, Column]:
        return {
            "log_odds": expr(
                "ln((sum(weight * target) + 1) / (sum(weight * (1 - target)) + 1))"
            )
        }

    def effects(self) -> dict[str, Column]:
        def log_odds(events: str) -> str:
            return f"ln(({events} + {self.prior_events}) / (sum(weight) - {events} + {self.prior_events}))"

        expected = "double(sum(cast(weight / (1 + exp(-log_odds)) AS decimal(28,6))))"
        return {
            "log_odds": expr(
                f"{log_odds('sum(weight * target)')} - {log_odds(expected)}"
            )
        }


def _add_effects(
    df: DataFrame, keys: Sequence[str], effects: DataFrame, outputs: Sequence[str]
) -> DataFrame:
    joined = join_null_safe(df, effects.select(*keys, "effect"), keys, "left")
    return joined.withColumns(
        {name: expr(f"{name} + coalesce(effect.{name}, 0)") for name in outputs}
    ).drop("effect")


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: a baseline per output, plus the key columns and effect table of each stage."""

    baselines: dict[str, float]
    stages: list[list[str]]
    effects: list[DataFrame]

    @classmethod
    def fit(
        cls, df: DataFrame, target: Column, stages: Sequence[Sequence[str]], loss: Loss
    ) -> AdditiveModel:
        """Fit the stages on distinct combinations of features and target, weighted by row count.

        There can be nearly as many combinations as rows, so each step's parallelism scales with its input size.
        """
        features = list(dict.fromkeys(name for keys in stages for name in keys))
        examples = spread(
            df.select(*features, target.alias("target")),
            df.count(),
            *features,
            "target",
        )
        weighted = spool(
            examples.groupBy(*features, "target").agg(count("*").alias("weight"))
        )
        cardinality_exprs = [approx_count_distinct(xxhash64(*keys)) for keys in stages]
        n_combinations, *stage_cardinalities = weighted.agg(
            count("*"), *cardinality_exprs
        ).first()
        baseline_row = weighted.agg(
            *[value.alias(name) for name, value in loss.baselines().items()]
        ).first()
        baselines = {
            name: value or 0.0 for name, value in baseline_row.asDict().items()
        }

        fitted = weighted.withColumns(
            {name: lit(value) for name, value in baselines.items()}
        )
        effect = struct(
            *[value.alias(name) for name, value in loss.effects().items()]
        ).alias("effect")
        effects = []
        for keys, n_groups in zip(stages, stage_cardinalities):
            repartitioned = spread(
                fitted,
                n_combinations,
                *(keys if n_groups > FEW_GROUPS else [*features, "target"]),
            )
            effects.append(spool(repartitioned.groupBy(*keys).agg(effect)))
            fitted = _add_effects(fitted, keys, effects[-1], list(baselines))
        return cls(baselines, [list(keys) for keys in stages], effects)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add one prediction column per output. Predictions are never null."""
        df = df.withColumns(
            {name: lit(value) for name, value in self.baselines.items()}
        )
        for keys, effects in zip(self.stages, self.effects):
            df = _add_effects(df, keys, effects, list(self.baselines))
        return df

    def save(self, table: Table) -> None:
        all_effects = union_all(
            effects.withColumn("stage", lit(index))
            for index, effects in enumerate(self.effects)
        )
        table.overwrite(all_effects, baselines=self.baselines, stages=self.stages)

    @classmethod
    def load(cls, table: Table) -> AdditiveModel:
        all_effects = table.read()
        stages = table.note("stages")
        return cls(
            table.note("baselines"),
            stages,
            [all_effects.filter(col("stage") == index) for index in range(len(stages))],
        )
