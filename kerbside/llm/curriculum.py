"""Mix sources to target weights that change over the course of training.

A source's *schedule* lists its weights at evenly spaced points from the start of training to the end, with linear
interpolation between them. Its integral determines how many words the source supplies. The normalized cumulative
integral (CDF) is the fraction of those words required by a given point; inverting it gives the training progress
(``moment``) at which each document is scheduled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    expr,
    first,
    forall,
    get,
    greatest,
    isnull,
    least,
    lit,
    raise_error,
    regexp_count,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from kerbside.llm.frames import with_exclusive_prefix_sum
from kerbside.llm.words import WORD_PATTERN
from kerbside.operators.joins import join_null_safe
from kerbside.operators.salting import SaltPlan
from kerbside.sources.scratch import spool


@dataclass(frozen=True)
class Curriculum:
    """A sampling plan for a training data mixture.

    ``sized`` has each document's ``size`` with its source's ``source_size`` and ``target``. ``draws`` has a row
    for each time a document is sampled, with its ``epoch`` and scheduled ``moment`` (training progress from 0 to 1).
    """

    sized: DataFrame
    draws: DataFrame

    def positions(self) -> DataFrame:
        """Return the draws with their ``position``: the number of preceding words in training order."""
        return with_exclusive_prefix_sum(
            self.draws, [], ["moment", "doc_key", "epoch"], col("size"), "position"
        )

    def usage(self) -> DataFrame:
        """Return each document's words sampled across epochs (``taken``) and the start ``positions`` of its draws."""
        doc_usage = (
            self.positions()
            .groupBy("doc_key")
            .agg(
                F.sum("size").alias("taken"),
                sort_array(collect_list("position")).alias("positions"),
            )
        )
        return self.sized.join(doc_usage, "doc_key", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
            "coalesce(positions, array()) AS positions",
        )

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return one row of the planned ``docs`` per draw, range-partitioned and sorted in training order."""
        unique_docs = docs.select(_doc_key(), struct("*").alias("row")).dropDuplicates(
            ["doc_key"]
        )
        return (
            unique_docs.join(self.draws, "doc_key")
            .orderBy("moment", "doc_key", "epoch")
            .select("row.*")
        )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> Curriculum:
    """Plan a mixture of ``budget`` times the word count of ``docs``, using ``schedules`` of ``(source, weights)``.

    The budget is allocated in proportion to the area under each schedule. Each source is capped at ``max_epochs``
    times its size, and any shortfall is redistributed among the rest. A source is read in the same seeded order every
    epoch. A document is sampled in full if its midpoint is below the target, so targets are met to within half a
    document.

    Null is a valid source. Sources without a schedule, and null or blank texts, are never sampled. Rows are
    deduplicated on ``doc_id`` (including null), source and text. Other columns are ignored.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "the budget cannot be negative, and at least one epoch is needed"
        )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = spool(
        docs.select(_doc_key(), "doc_id", "source", word_count.alias("size")).distinct()
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _allocate_budget(
        spool(
            join_null_safe(
                source_sizes, _integrate_schedules(schedules), ["source"], "left"
            )
        ),
        budget,
        max_epochs,
    )

    with_sort_key = doc_sizes.withColumn("lot", xxhash64(lit(seed), "doc_key"))
    with_offsets = with_exclusive_prefix_sum(
        with_sort_key, ["source"], ["lot", "doc_key"], col("size"), "words_before"
    )
    salt_plan = SaltPlan.measure(doc_sizes, ["source"])
    draws = (
        salt_plan.join(
            with_offsets.filter("size > 0"), targets, ["doc_key"], null_safe=True
        )
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("middle", expr("epoch * source_size + words_before + size / 2"))
        .filter("middle < target")
        .select(
            "doc_key",
            "doc_id",
            "source",
            "size",
            "epoch",
            _inverse_schedule_cdf(expr("middle / target")).alias("moment"),
        )
    )
    return Curriculum(
        salt_plan.join(
            doc_sizes, targets.drop("weights", "areas"), ["doc_key"], null_safe=True
        ),
        spool(draws),
    )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources of ``docs``, sorted by code point with null last."""
    sources = docs.select("source").distinct().withColumn("unnamed", isnull("source"))
    ranked = with_exclusive_prefix_sum(
        sources, [], ["unnamed", "source"], lit(1), "rank"
    )
    schedule_array = array(
        *(array(*(lit(float(weight)) for weight in weights)) for weights in schedules)
    )
    return ranked.select(
        "source",
        get(schedule_array, (col("rank") % len(schedules)).cast("int")).alias(
            "weights"
        ),
    )


def _doc_key() -> Column:
    return concat_ws(":", "doc_id", xxhash64(isnull("source"), "source", "text")).alias(
        "doc_key"
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add each schedule's cumulative ``areas`` (trapezoidal rule, unit-width segments) and mean ``weight``."""
    weights = col("weights").cast("array<double>")
    is_valid = (size(weights) > 0) & forall(
        weights, lambda weight: (weight >= 0) & (weight < math.inf)
    )
    validated = when(
        is_valid & (col("n") == 1),
        when(size(weights) == 1, concat(weights, weights)).otherwise(weights),
    )
    areas_sql = """aggregate(
        sequence(1, size(weights) - 1), array(0D),
        (so_far, i) -> array_append(so_far, so_far[i - 1] + (weights[i - 1] + weights[i]) / 2))"""
    validation_error = raise_error(
        "each source needs one schedule, of finite weights that are not negative"
    )
    return (
        schedules.groupBy("source")
        .agg(first("weights").alias("weights"), count("*").alias("n"))
        .select("source", validated.otherwise(validation_error).alias("weights"))
        .withColumn("areas", expr(areas_sql))
        .withColumn("weight", expr("element_at(areas, -1) / (size(weights) - 1)"))
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling: raise words per unit weight until no more sources are capped."""
    capacity = col("source_size") * float(max_epochs)
    weight = coalesce("weight", lit(0.0))
    rate, prev_n_capped = 0.0, None
    while True:
        is_capped = capacity <= weight * rate
        total_words, capped_words, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(capacity, weight * rate)).drop(
                "weight"
            )
        rate = max(rate, (budget * total_words - (capped_words or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def _inverse_schedule_cdf(fraction: Column) -> Column:
    """Solve a quadratic for the training progress at which a source's schedule reaches ``fraction`` of its words."""
    weights, areas = col("weights"), col("areas")
    target_area = fraction * element_at(areas, -1)
    n_segments = size(weights) - 1
    segment = (
        least(size(F.filter(areas, lambda area: area <= target_area)), n_segments) - 1
    )
    start = get(weights, segment)
    slope = get(weights, segment + 1) - get(weights, segment)
    remaining_area = target_area - get(areas, segment)
    offset = try_divide(
        2 * remaining_area,
        start + sqrt(greatest(start * start + 2 * slope * remaining_area, lit(0.0))),
    )
    return (segment + coalesce(offset, lit(0.0))) / n_segments
