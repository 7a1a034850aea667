from __future__ import annotations

from itertools import accumulate

import pytest

from kerbside.llm.curriculum import assign_schedules_round_robin, plan_curriculum
from tests.llm.corpora import documents, with_conflicting_columns

SCHEMA = "doc_id long, source string, text string"


def make_schedules(spark, **weights):
    rows = [(source, [*map(float, points)]) for source, points in weights.items()]
    return documents(spark, rows, "source string, weights array<double>")


def test_budget_is_redistributed_until_no_target_exceeds_its_cap(spark):
    # Assigned in code point order, the weights are B 5, a 2, é 1 and null 5. The budget is 1.5 * 1000 words.
    sources = ["B"] * 5 + ["a"] * 30 + ["é"] * 55 + [None] * 10
    rows = [(n, source, "word " * 10) for n, source in enumerate(sources)]
    docs = documents(
        spark, [*rows, rows[0], (100, "a", None), (None, "a", " ")], SCHEMA
    )
    docs = with_conflicting_columns(docs, ["size", "target", "doc_key", "weights"])
    usage = (
        plan_curriculum(
            docs, assign_schedules_round_robin(docs, [[5], [2], [1]]), budget=1.5
        )
        .usage()
        .collect()
    )

    assert len(usage) == 102
    expected = {"B": (50, 100), "a": (300, 600), "é": (550, 600), None: (100, 200)}
    assert {row.source: (row.source_size, row.target) for row in usage} == expected
    for source, (_, target) in expected.items():
        assert sum(row.taken for row in usage if row.source == source) == target
    assert all(
        row.taken == row["size"] * len(row.positions) <= 2 * row["size"]
        for row in usage
    )
    assert sorted(position for row in usage for position in row.positions) == list(
        range(0, 1500, 10)
    )


def test_mixture_follows_schedules_throughout_training(spark):
    rows = [
        (n, ("early", "late", "unlisted")[n % 3], "word " * (1 + n % 5))
        for n in range(900)
    ]
    docs = with_conflicting_columns(
        documents(spark, rows, SCHEMA), ["moment", "row", "epoch"]
    )
    plan = plan_curriculum(
        docs, make_schedules(spark, early=[1, 0], late=[0, 1]), budget=1.0
    )
    samples = plan.positions().orderBy("position").collect()

    assert [row.position for row in samples] == [
        0,
        *accumulate(row["size"] for row in samples),
    ][:-1]
    assert {row.source for row in samples} == {"early", "late"}
    for progress in (0.25, 0.5, 0.75, 1):
        late_words = sum(
            row["size"]
            for row in samples
            if row.position < 2700 * progress and row.source == "late"
        )
        assert late_words == pytest.approx(1350 * progress**2, abs=8)

    ordered_docs = plan.arrange(docs.unionByName(docs).repartition(5))
    assert ordered_docs.columns == docs.columns
    assert [row.doc_id for row in ordered_docs.collect()] == [
        row.doc_id for row in samples
    ]


def test_sampling_is_deterministic_and_skips_zero_weight_intervals(spark):
    docs = documents(
        spark,
        [(n, "s", "word " * (50_000 if n == 7 else 3)) for n in range(60)],
        SCHEMA,
    )
    schedules = make_schedules(spark, s=[1, 0, 0, 1])
    first, second = (
        sorted(plan_curriculum(df, schedules, 2.0).draws.collect())
        for df in (docs, docs.repartition(7))
    )
    assert first == second and len(first) == 120
    assert not any(1 / 3 < row.moment < 2 / 3 for row in first)


def test_empty_corpus_produces_empty_mixture(spark):
    docs = documents(spark, [], SCHEMA)
    assert (
        plan_curriculum(docs, assign_schedules_round_robin(docs, [[1]])).usage().count()
        == 0
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="not negative"):
        plan_curriculum(
            documents(spark, [(1, "s", "word")], SCHEMA),
            make_schedules(spark, s=[1, -1]),
        )
